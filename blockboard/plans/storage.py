"""Loading and laying out the relay tables.

* :func:`deliveries_ingest` -- read raw deliveries with the declared schema,
  drop repeated records, quarantine invalid rows, write the clean table.
* :func:`quarantine_readmit` -- move quarantined rows whose key can be repaired
  to the clean table.
* :func:`deliveries_day_partitioned_write` -- rewrite deliveries partitioned
  by calendar day, so daily reports prune to the days they read.
* :func:`registry_snapshot_load` -- keep a dated snapshot of the registry as
  stored, since the reports depend on its repeats.

Each job writes under ``output`` (default: a new folder under
``spark.checkpoint.dir``) and returns its result read back from storage.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockboard.functions import time as t
from blockboard.functions.text import is_canonical_key, repaired_key
from blockboard.plans import params
from blockboard.session import run_folder
from blockboard.sinks import merge
from blockboard.sinks import tables as sink
from blockboard.sinks.tables import replace_partitions
from blockboard.sources import schemas
from blockboard.sources import tables as src

KEY = "builder_pubkey"
# Rows per output file when rewriting by day, so a busy day spreads over files.
MAX_RECORDS_PER_FILE = 5_000_000

# The delivery table laid out by calendar day, and the dated registry snapshots.
DAY_PARTITIONED = T.StructType([*schemas.PAYLOAD_DELIVERIES.fields, T.StructField("day", T.DateType())])
SNAPSHOT = T.StructType([T.StructField("snapshot_date", T.DateType()), *schemas.BLOCK_BUILDERS.fields])


def invalid_reason() -> F.Column:
    """Why a delivery row is invalid, or NULL when it is valid.

    NULL ``inserted_at`` first, then a non-NULL key that is not ``0x`` plus 96
    lower-case hex digits.  A NULL key is valid.
    """
    key = F.col(KEY)
    return F.when(F.col("inserted_at").isNull(), F.lit("null_inserted_at")).when(
        key.isNotNull() & ~is_canonical_key(key), F.lit("bad_builder_pubkey")
    )


def deliveries_ingest(spark: SparkSession, source: str, *, output: str | None = None) -> DataFrame:
    """Clean delivery table: one row per distinct id among valid rows.

    Invalid rows go, one per id, to the partition ``kind=quarantine`` of
    ``output`` with a ``reason``, and the clean rows to ``kind=clean``.  A rerun
    replaces both.  The table is read, shuffled and written once.
    """
    out = output or run_folder(spark, "deliveries_ingest")
    kind = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    rows = src.deliveries(spark, source).withColumn("reason", invalid_reason()).withColumn("kind", kind)
    rows.dropDuplicates(["id", "kind"]).write.mode("overwrite").partitionBy("kind").parquet(out)
    return _ingested(spark, out, "clean").drop("reason")


def _ingested(spark: SparkSession, output: str, kind: str) -> DataFrame:
    """The rows of one kind; ``kind`` is a partition, so only its files are read."""
    extra = [T.StructField(name, T.StringType()) for name in ("reason", "kind")]
    schema = T.StructType([*schemas.PAYLOAD_DELIVERIES.fields, *extra])
    return sink.read_partitioned(spark, output, schema).where(F.col("kind") == kind).drop("kind")


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """The quarantined rows written by :func:`deliveries_ingest`, with their ``reason``."""
    return _ingested(spark, output, "quarantine")


def _replace_quarantine(rows: DataFrame, output: str) -> None:
    """Make ``rows`` the whole quarantine of an ingested table, also if there are none."""
    rows.write.mode("overwrite").parquet(f"{output}/kind=quarantine")


def quarantine_readmit(spark: SparkSession, output: str) -> DataFrame:
    """Move quarantined deliveries whose key is only spelled differently to the clean table.

    ``output`` is a table written by :func:`deliveries_ingest`.  Rows with the reason
    ``bad_builder_pubkey`` move if trimming and lower-casing makes their key canonical.
    They get that key and keep their reason, which tells them from rows that were clean
    from the start.  Returns the clean table: ``(id, inserted_at, builder_pubkey,
    block_hash, value, readmitted)``.

    The rows are first added to the clean table and then taken out of quarantine.  A run
    that ended in between is completed by the next one, which adds no id that is there.
    """
    kept = T.StructType([*schemas.PAYLOAD_DELIVERIES.fields, T.StructField("reason", T.StringType())])
    merge.finish_pending(spark, output, kept, _replace_quarantine)
    quarantine, key = read_quarantine(spark, output), repaired_key(F.col(KEY))
    repairable = F.coalesce((F.col("reason") == "bad_builder_pubkey") & key.isNotNull(), F.lit(False))
    repaired = quarantine.where(repairable).withColumn(KEY, key)
    if not repaired.isEmpty():
        # the repaired ids are the small side, so the clean table is only scanned for them
        present = _ingested(spark, output, "clean").join(repaired.select("id"), "id", "left_semi").select("id")
        fresh = repaired.join(present, "id", "left_anti").select(*kept.fieldNames())
        fresh.write.mode("append").parquet(f"{output}/kind=clean")
        merge.replace_rows(quarantine.where(~repairable), output, _replace_quarantine)
    clean = _ingested(spark, output, "clean")
    return clean.select("id", "inserted_at", KEY, "block_hash", "value", F.col("reason").isNotNull().alias("readmitted"))


def write_by_day(deliveries: DataFrame, path: str) -> None:
    """Write deliveries partitioned by ``day`` = date of ``inserted_at``.

    Only the days present are replaced.  Rows are sorted by day within each
    task (no shuffle), so a task keeps one file open at a time; NULL
    timestamps land in the default partition.
    """
    rows = deliveries.withColumn("day", F.to_date("inserted_at")).sortWithinPartitions("day")
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy("day")
        .parquet(path)
    )


def deliveries_day_partitioned_write(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Rewrite deliveries partitioned by day; return the table read back.

    ``(day, id, inserted_at, builder_pubkey, block_hash, value)``: every stored
    row, repeats included, unchanged.  A later rewrite of some days replaces
    only those days.
    """
    out = output or run_folder(spark, "deliveries_by_day")
    write_by_day(src.deliveries(spark, source), out)
    back = spark.read.schema(DAY_PARTITIONED).parquet(out)
    return back.select("day", "id", "inserted_at", KEY, "block_hash", "value")


def registry_snapshot_load(
    spark: SparkSession,
    source: str,
    *,
    run_date: date | str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load the registry as stored into the snapshot partition of ``run_date``.

    Repeated keys and exact repeats are kept, with no trimming or repair; a
    rerun for the same date replaces that date's snapshot.  ``run_date``
    defaults to today.
    """
    day = params.resolve_run_date(run_date)
    out = output or run_folder(spark, "registry_snapshots")
    rows = src.registry(spark, source).withColumn("snapshot_date", t.date_lit(day))
    replace_partitions(rows, out, ["snapshot_date"])
    back = spark.read.schema(SNAPSHOT).parquet(out).where(F.col("snapshot_date") == t.date_lit(day))
    return back.select(*SNAPSHOT.fieldNames())
