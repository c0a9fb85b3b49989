"""Constant tables written inline, such as a hand-kept alias map."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def inline_values(
    spark: SparkSession, rows: Sequence[Sequence[str | None]], columns: Sequence[str]
) -> DataFrame:
    """A small string table with named columns, like ``VALUES ... AS t(k, v)``.

    The rows become a local relation in the plan; Spark broadcasts it to any
    join without a shuffle.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.createDataFrame([tuple(r) for r in rows], schema)
