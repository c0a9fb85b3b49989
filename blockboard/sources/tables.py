"""Readers for the relay tables.

A *source* is a folder holding one Parquet dataset per table, named
``<table>.parquet`` (a file or a folder of part files).  Each reader applies
the declared schema, so Catalyst sees typed columns and can push the time
filter and the column selection into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from blockboard.sources import schemas

DELIVERIES = "payload_deliveries"
REGISTRY = "block_builders"
ALIASES = "builder_aliases"
PROFITABILITY = "block_profitability"

RELAY_TABLES = (DELIVERIES, REGISTRY, ALIASES, PROFITABILITY)


def table_path(source: str, name: str) -> str:
    """Location of table ``name`` inside the source folder."""
    return f"{source.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read one table of the source with its declared schema.

    A missing table raises ``AnalysisException`` here, before any job runs.
    """
    schema = schemas.SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(source, name))


def deliveries(spark: SparkSession, source: str) -> DataFrame:
    """The delivery fact table: one row per payload the relay delivered."""
    return read_table(spark, source, DELIVERIES)


def registry(spark: SparkSession, source: str) -> DataFrame:
    """The builder registry: builder key to free-text description."""
    return read_table(spark, source, REGISTRY)


def aliases(spark: SparkSession, source: str) -> DataFrame:
    """The alias map: exact description text ``k`` to organisation ``v``."""
    return read_table(spark, source, ALIASES)


def profitability(spark: SparkSession, source: str) -> DataFrame:
    """Per-block profitability measurements."""
    return read_table(spark, source, PROFITABILITY)


def read_tables(spark: SparkSession, source: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Read several tables by name, failing on the first that is missing."""
    return {name: read_table(spark, source, name) for name in names}
