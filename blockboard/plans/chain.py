"""Jobs on the chain that delivered blocks form: rival blocks of a slot, and streaks.

A block names its parent by hash, so these jobs join the delivery table with itself.
Repeated records of a block never change a result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blockboard.session import work_dir
from blockboard.sources import tables as src

KEY = "builder_pubkey"


def slot_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Slots for which more than one block was delivered; only one can be on the chain.

    ``(slot, blocks, builders, proposers, double_signers, measured_blocks)``: distinct
    texts per slot.  ``double_signers`` are proposers with two or more blocks in the
    slot, and ``measured_blocks`` those blocks that have a profitability measurement.
    Slots are told apart by their least and greatest hash, so only the rows of
    conflicting slots are compared in full.
    """
    deliveries = src.deliveries(spark, source).select("slot", "block_hash", KEY, "proposer_pubkey")
    several = F.min("block_hash") < F.max("block_hash")
    rivals = deliveries.groupBy("slot").agg(several.alias("several")).where("several").select("slot")
    measured = src.profitability(spark, source).select("block_hash", F.lit(True).alias("measured")).distinct()
    seen = deliveries.join(rivals, "slot", "left_semi").distinct().join(measured, "block_hash", "left")
    signers = seen.groupBy("slot", "proposer_pubkey").agg(several.alias("several")).groupBy("slot").agg(
        F.count("proposer_pubkey").alias("proposers"),
        F.count_if(F.col("several") & F.col("proposer_pubkey").isNotNull()).alias("double_signers"),
    )
    blocks = seen.groupBy("slot").agg(
        F.countDistinct("block_hash").alias("blocks"),
        F.countDistinct(KEY).alias("builders"),
        F.countDistinct(F.when(F.col("measured"), F.col("block_hash"))).alias("measured_blocks"),
    )
    return blocks.join(signers, "slot").select(
        "slot", "blocks", "builders", "proposers", "double_signers", "measured_blocks"
    )


def _steps(deliveries: DataFrame) -> DataFrame:
    """Each block that follows one of the same builder: the stretch back to that one.

    ``(last, last_slot, builder_pubkey, blocks, value, end)``: the blocks of a stretch
    from ``last`` back to just before ``end``, and the amount that they bring.
    """
    lowest = F.min_by(F.struct("parent_hash", KEY, "slot", "value"), "id")
    blocks = deliveries.groupBy("block_hash").agg(lowest.alias("row")).select("block_hash", "row.*")
    blocks = blocks.where(F.col(KEY).isNotNull())
    whole = F.lit(False).alias("whole")
    earlier = blocks.select(
        F.col(KEY).alias("builder"), F.struct(F.col("block_hash").alias("hash"), "slot", "value", whole).alias("end")
    )
    follows = (
        (F.col("parent_hash") == F.col("end.hash")) & (F.col(KEY) == F.col("builder")) & (F.col("end.slot") < F.col("slot"))
    )
    return blocks.join(earlier, follows).select(
        F.col("block_hash").alias("last"), F.col("slot").alias("last_slot"), KEY, F.lit(1).cast("bigint").alias("blocks"), "value", "end"
    )


def _sum(a: str, b: str) -> Column:
    """The sum of two amounts, NULLs left out."""
    return F.coalesce(F.col(a) + F.col(b), F.col(a), F.col(b)).cast("decimal(38,0)")


def _extended(stretches: DataFrame) -> DataFrame:
    """Every stretch with the one that goes on where it ends; it is whole if none does."""
    onward = stretches.select(
        F.col("last").alias("at"), F.col("blocks").alias("more"), F.col("value").alias("more_value"), F.col("end").alias("next")
    )
    return stretches.join(onward, F.col("end.hash") == F.col("at"), "left").select(
        "last", "last_slot", KEY, (F.col("blocks") + F.coalesce("more", F.lit(0))).alias("blocks"),
        _sum("value", "more_value").alias("value"),
        F.coalesce("next", F.col("end").withField("whole", F.lit(True))).alias("end"),
    )


def builder_block_streaks(spark: SparkSession, source: str) -> DataFrame:
    """Every streak of two or more successive blocks in the chain by one builder.

    ``(last_block_hash, first_block_hash, builder_pubkey, blocks, first_slot, last_slot,
    value_wei)``.  A block follows its parent if the parent has a lower slot and the same
    builder.  A streak goes from a block that none follows back to one that follows none,
    so streaks that fork share their earlier blocks.

    Each round joins every stretch of blocks with the one before it, which doubles its
    length: a streak of ``n`` blocks takes about ``log2 n`` rounds, and no task ever holds
    a whole streak.  Stretches are checkpointed between rounds.
    """
    work_dir(spark)  # checkpoints go there
    steps = _steps(src.deliveries(spark, source)).checkpoint()
    stretches = steps
    while not stretches.where("not end.whole").isEmpty():
        stretches = _extended(stretches).checkpoint()
    followed = steps.select(F.col("end.hash").alias("last"))
    return stretches.join(followed, "last", "left_anti").select(
        F.col("last").alias("last_block_hash"), F.col("end.hash").alias("first_block_hash"), KEY,
        (F.col("blocks") + 1).alias("blocks"), F.col("end.slot").alias("first_slot"), "last_slot",
        _sum("value", "end.value").alias("value_wei"),
    )
