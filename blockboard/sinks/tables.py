"""Partitioned tables that reports publish to.

Writes replace only the partitions present in the new output (dynamic
partition overwrite), so a rerun of one day rewrites that day and leaves every
other day alone, and writing the same rows twice equals writing them once.
A lost executor only re-runs its tasks.  A run that dies while Spark swaps the new
partitions in may leave one of them out; running it again restores it, because
reports are computed from the source tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockboard.sources import schemas


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write ``df`` under ``path``, replacing only the partitions it holds.

    An empty ``df`` changes nothing.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def read_if_present(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The table at ``path`` with ``schema``, or None when nothing is stored yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned table back with its declared schema; empty before its first write."""
    table = read_if_present(spark, path, schema)
    return spark.createDataFrame([], schema) if table is None else table.select(*schema.fieldNames())


def publish_digests(digests: DataFrame, path: str) -> None:
    """Publish ``(report, as_of, message)`` rows to the report sink.

    The sink holds one row per ``(report, report_date)``; each write replaces
    the days it carries.  The sink is partitioned by report and date, so a
    notifier reads a day's messages from one folder.
    """
    rows = digests.select(
        "report", F.to_date("as_of").alias("report_date"), "as_of", "message"
    )
    replace_partitions(rows, path, ["report", "report_date"])


def read_sink(spark: SparkSession, path: str) -> DataFrame:
    """The report sink's contents: ``(report, report_date, as_of, message)``."""
    return read_partitioned(spark, path, schemas.SINK_ROWS)


def publish_report_rows(rows: DataFrame, path: str) -> None:
    """Publish report rows carrying ``as_of``, partitioned by its date."""
    replace_partitions(rows.withColumn("report_date", F.to_date("as_of")), path, ["report_date"])


def publish_report_day(rows: DataFrame, path: str, day: date) -> None:
    """Publish one date's report rows; without rows, the date's partition becomes empty."""
    rows.write.mode("overwrite").parquet(f"{path}/report_date={day.isoformat()}")


def read_report_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Report rows published by :func:`publish_report_rows`, with ``report_date``."""
    full = T.StructType([*schema.fields, T.StructField("report_date", T.DateType())])
    return read_partitioned(spark, path, full)

