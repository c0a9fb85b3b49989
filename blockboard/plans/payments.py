"""What delivered blocks earned and paid, from the block measurements.

A block may be measured again later; its latest measurement counts.  Deliveries
and measurements meet on the block hash, which is nearly unique, so both sides
are shuffled by it once and no block's rows outgrow a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockboard.operators import window as w
from blockboard.session import run_folder
from blockboard.sinks import tables as sink
from blockboard.sources import schemas
from blockboard.sources import tables as src

KEY = "builder_pubkey"
SLOTS_PER_DAY = 7200
WEI = "decimal(38,0)"

# Measurements by age; equal times are told apart by the amounts, then by the rest.
_FIRST = ["measured_at", "proposer_payment_wei", "builder_profit_wei"]
NEWEST = _FIRST + [name for name in schemas.BLOCK_PROFITABILITY.fieldNames() if name not in _FIRST]


def latest_measurements(measured: DataFrame) -> DataFrame:
    """One row per ``block_hash``: its latest measurement, NULL amounts kept."""
    others = [name for name in NEWEST if name != "block_hash"]
    latest = measured.groupBy("block_hash").agg(F.max(F.struct(*others)).alias("latest"))
    return latest.select("block_hash", "latest.*")


def profitability_ingest(spark: SparkSession, source: str, *, output: str | None = None) -> DataFrame:
    """The current measurement of each block, all columns as stored.

    Superseded measurements go to the partition ``kind=history`` of ``output``
    and current ones to ``kind=current``; exact copies are written once.  A
    rerun replaces both.
    """
    out = output or run_folder(spark, "profitability_ingest")
    newest_first = Window.partitionBy("block_hash").orderBy(*[F.desc_nulls_last(name) for name in NEWEST])
    # distinct rows and the window both keep the shuffle by block
    rows = src.profitability(spark, source).repartition("block_hash").distinct()
    kind = F.when(F.row_number().over(newest_first) == 1, "current").otherwise("history")
    rows.withColumn("kind", kind).write.mode("overwrite").partitionBy("kind").parquet(out)
    return read_measurements(spark, out, "current")


def read_measurements(spark: SparkSession, output: str, kind: str) -> DataFrame:
    """The ``current`` or ``history`` rows written by :func:`profitability_ingest`."""
    schema = T.StructType([*schemas.BLOCK_PROFITABILITY.fields, T.StructField("kind", T.StringType())])
    return sink.read_partitioned(spark, output, schema).where(F.col("kind") == kind).drop("kind")


def builder_profit_daily(spark: SparkSession, source: str) -> DataFrame:
    """Profit and proposer payments of each builder key's delivered blocks, per day.

    ``(as_of, builder_pubkey, blocks, measured, builder_profit_wei,
    proposer_payment_wei)``.  A block counts once however often it is stored;
    sums cover the measured blocks and are NULL where there is no value.
    """
    rows = src.deliveries(spark, source).select("inserted_at", KEY, "block_hash").repartition("block_hash")
    blocks = w.with_day_ticks(rows).select("as_of", KEY, "block_hash").distinct()
    latest = latest_measurements(src.profitability(spark, source)).select("block_hash", *_FIRST)
    return blocks.join(latest, "block_hash", "left").groupBy("as_of", KEY).agg(
        F.count("block_hash").alias("blocks"),
        F.count("measured_at").alias("measured"),
        F.sum("builder_profit_wei").cast(WEI).alias("builder_profit_wei"),
        F.sum("proposer_payment_wei").cast(WEI).alias("proposer_payment_wei"),
    )


def relay_payment_gap(spark: SparkSession, source: str, *, output: str | None = None) -> DataFrame:
    """How far measured proposer payments differ from the bids, per day.

    Every delivery of a day is written to ``output`` with its ``gap``, payment
    minus bid; those that differ are in the partition ``differs=true``.  Returns
    ``(as_of, compared, underpaid, underpaid_wei, overpaid, overpaid_wei,
    largest_gap_wei)``.  A delivery without both amounts is not compared.
    """
    out = output or run_folder(spark, "relay_payment_gap")
    rows = src.deliveries(spark, source).select("id", "inserted_at", "block_hash", "value")
    latest = latest_measurements(src.profitability(spark, source)).select("block_hash", "proposer_payment_wei")
    gaps = w.with_day_ticks(rows.dropDuplicates(["id"]).join(latest, "block_hash", "left")).select(
        "as_of", "id", "block_hash", "value", "proposer_payment_wei",
        (F.col("proposer_payment_wei") - F.col("value")).cast(WEI).alias("gap"),
    )
    differs = F.coalesce(F.col("gap") != 0, F.lit(False))
    gaps.withColumn("differs", differs).write.mode("overwrite").partitionBy("differs").parquet(out)

    def total(value: Column) -> Column:
        return F.coalesce(value, F.lit(0)).cast(WEI)

    gap, under, over = F.col("gap"), F.col("gap") < 0, F.col("gap") > 0
    return spark.read.schema(gaps.schema).parquet(out).groupBy("as_of").agg(
        F.count("gap").alias("compared"),
        F.count_if(under).alias("underpaid"),
        total(F.sum(F.when(under, -gap))).alias("underpaid_wei"),
        F.count_if(over).alias("overpaid"),
        total(F.sum(F.when(over, gap))).alias("overpaid_wei"),
        total(F.max(F.abs(gap))).alias("largest_gap_wei"),
    )


def builder_relay_share_daily(spark: SparkSession, source: str) -> DataFrame:
    """The part of each builder's measured blocks that this relay delivered, per day of slots.

    ``(slot_day, builder_pubkey, measured, relayed, relayed_pct)``; slot and key
    are those of the block's latest measurement.
    """
    delivered = src.deliveries(spark, source).select(F.col("block_hash").alias("delivered")).distinct()
    latest = latest_measurements(src.profitability(spark, source)).select("block_hash", "slot", KEY)
    blocks = latest.join(delivered, F.col("block_hash") == F.col("delivered"), "left")
    per_day = blocks.groupBy(F.expr(f"slot div {SLOTS_PER_DAY}").alias("slot_day"), KEY).agg(
        F.count(F.lit(1)).alias("measured"), F.count("delivered").alias("relayed")
    )
    return per_day.withColumn("relayed_pct", F.col("relayed") * 100.0 / F.col("measured"))
