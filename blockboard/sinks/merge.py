"""Idempotent merges into stored tables, without a table format.

Two merges keep stored data current from new batches:

* :func:`append_new_ids` inserts the records of a batch whose ids the target
  lacks.  The target has a folder for each range of ids, and only the ranges that
  the batch touches are read: the newest one for most records, and one more for an
  old record that comes again.
* :func:`merge_daily_counts` adds a batch's per-key daily counts into a
  counts table partitioned by day.  Each day partition records the batches
  merged into it, so merging a batch twice -- or re-running a merge that died
  half-way -- adds nothing the second time.  The merged partitions are written
  beside the table before they replace the partitions they were read from.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockboard.functions import time as t
from blockboard.operators import counts as c
from blockboard.sinks.tables import read_if_present, read_partitioned, replace_partitions

KEY = "builder_pubkey"

STORED_COUNTS = T.StructType(
    [
        T.StructField("as_of", T.TimestampNTZType()),
        T.StructField(KEY, T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("batches", T.ArrayType(T.StringType())),
        T.StructField("day", T.DateType()),
    ]
)


#: Ids that share a folder of a table that :func:`append_new_ids` keeps.
IDS_PER_RANGE = 10_000_000
ID_RANGE = "id_range"


def read_by_id(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """A table kept by :func:`append_new_ids` with its ranges, or None before its first record."""
    return read_if_present(spark, path, T.StructType([*schema.fields, T.StructField(ID_RANGE, T.LongType())]))


def append_new_ids(
    spark: SparkSession, target_path: str, batch: DataFrame, key: str = "id", per_range: int = IDS_PER_RANGE
) -> None:
    """Append the batch's records whose ``key`` the target does not hold yet.

    A key repeated in the batch is inserted once; a key already stored is left
    unchanged.  Appending the same batch again inserts nothing.  The target is new or
    one that this function wrote, always with the same ``per_range``.
    """
    fresh = batch.dropDuplicates([key]).withColumn(ID_RANGE, F.floor(F.col(key) / per_range))
    target = read_by_id(spark, target_path, batch.schema)
    if target is not None:
        # literal ranges are known before the scan, so other folders are not even listed for it
        ranges = batch.select(F.floor(F.col(key) / per_range).alias(ID_RANGE)).distinct()
        touched = [row[0] for row in ranges.collect()]
        known = target.where(F.col(ID_RANGE).isin(touched)).select(key)
        # ids are a small part of the rows, so a batch that comes again is not shuffled whole
        if batch.select(key).join(known, key, "left_anti").isEmpty():
            return
        fresh = fresh.join(known, key, "left_anti")
    fresh.write.mode("append").partitionBy(ID_RANGE).parquet(target_path)


def replace_days(rows: DataFrame, path: str) -> None:
    """Replace the ``day`` partitions that ``rows`` holds."""
    replace_partitions(rows, path, ["day"])


def replace_rows(rows: DataFrame, path: str, put: Callable[[DataFrame, str], None] = replace_days) -> None:
    """Replace stored rows by ``rows`` made from them, in a way that a crash can't undo.

    Spark removes old files before it moves new ones in.  So the new rows first go to
    a folder beside the table; once they are complete there, they are marked ready, and
    :func:`finish_pending` hands them to ``put``, which writes them to the table.
    """
    rows.write.mode("overwrite").parquet(f"{path}.pending/rows")
    _mark(rows.sparkSession, path, True)
    finish_pending(rows.sparkSession, path, rows.schema, put)


def _mark(spark: SparkSession, path: str, ready: bool) -> None:
    spark.createDataFrame([(ready,)], "ready boolean").write.mode("overwrite").parquet(f"{path}.pending/ready")


def finish_pending(
    spark: SparkSession, path: str, schema: T.StructType, put: Callable[[DataFrame, str], None] = replace_days
) -> None:
    """Put in place the rows that an earlier run of :func:`replace_rows` left ready, if any."""
    marks = read_if_present(spark, f"{path}.pending/ready", T.StructType.fromDDL("ready boolean"))
    if marks is not None and not marks.where("ready").isEmpty():
        put(spark.read.schema(schema).parquet(f"{path}.pending/rows"), path)
        _mark(spark, path, False)


def merge_daily_counts(
    spark: SparkSession,
    table_path: str,
    batch: DataFrame,
    batch_id: str,
    at: str | time | timedelta = t.DEFAULT_AT,
) -> None:
    """Add ``batch``'s ``(as_of, builder_pubkey, n)`` daily counts into the stored table.

    Only the days the batch touches are rewritten.  A day that already lists
    ``batch_id`` is skipped, so a batch is never counted twice.
    """
    finish_pending(spark, table_path, STORED_COUNTS)
    fresh = c.daily_counts(batch, at=at).withColumn("day", F.to_date("as_of"))
    stored = read_if_present(spark, table_path, STORED_COUNTS)
    if stored is None:
        merged = fresh.select("as_of", KEY, "n", F.array(F.lit(batch_id)).alias("batches"), "day")
    else:
        done = stored.where(F.array_contains("batches", batch_id)).select("day").distinct()
        todo = fresh.select("day").distinct().join(done, "day", "left_anti")
        old = stored.join(todo, "day", "left_semi")
        new = fresh.join(todo, "day", "left_semi")
        sums = (
            old.select("day", "as_of", KEY, "n")
            .unionByName(new.select("day", "as_of", KEY, "n"))
            .groupBy("day", "as_of", KEY)
            .agg(F.sum("n").alias("n"))
        )
        day_batches = (
            old.select("day", F.explode("batches").alias("b"))
            .unionByName(todo.select("day", F.lit(batch_id).alias("b")))
            .groupBy("day")
            .agg(F.array_sort(F.collect_set("b")).alias("batches"))
        )
        merged = sums.join(day_batches, "day").select("as_of", KEY, "n", "batches", "day")
    replace_rows(merged, table_path)


def read_daily_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored counts: ``(as_of, builder_pubkey, n)``."""
    return spark.read.schema(STORED_COUNTS).parquet(table_path).select("as_of", KEY, "n")


CURRENT_COUNTS = T.StructType(
    [
        T.StructField("as_of", T.TimestampNTZType()),
        T.StructField(KEY, T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("day", T.DateType()),
    ]
)


def upsert_counts(spark: SparkSession, path: str, updates: DataFrame) -> None:
    """Replace the stored ``(as_of, builder_pubkey)`` counts that ``updates`` carries.

    ``updates`` holds ``(as_of, builder_pubkey, n, day)`` with each row's full
    current count; stored rows of the same days that were not updated are
    kept.  Only the touched day partitions are rewritten.
    """
    finish_pending(spark, path, CURRENT_COUNTS)
    stored = read_if_present(spark, path, CURRENT_COUNTS)
    if stored is None:
        merged = updates.select(*CURRENT_COUNTS.fieldNames())
    else:
        changed = updates.select(F.col("as_of").alias("_as_of"), F.col(KEY).alias("_key"))
        kept = stored.join(updates.select("day").distinct(), "day", "left_semi").join(
            changed,
            (F.col("as_of") == F.col("_as_of")) & F.col(KEY).eqNullSafe(F.col("_key")),
            "left_anti",
        )
        merged = kept.select(*CURRENT_COUNTS.fieldNames()).unionByName(
            updates.select(*CURRENT_COUNTS.fieldNames())
        )
    replace_rows(merged, path)


def read_current_counts(spark: SparkSession, path: str) -> DataFrame:
    """The upserted counts: ``(as_of, builder_pubkey, n)``; none before the first upsert."""
    return read_partitioned(spark, path, CURRENT_COUNTS).select("as_of", KEY, "n")
