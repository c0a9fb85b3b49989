"""Small hand-built relay tables for the report edge cases.

All keys, descriptions and aliases are made up for the tests.  Key ``A`` is
``0x`` followed by 96 ``a`` characters, and so on.  Rows are stamped
2024-01-01 20:00 unless stated; the reports run at 2024-01-02 08:00.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as psf

from blockboard.sources import schemas

AS_OF = "2024-01-02 08:00:00"
STAMP = datetime(2024, 1, 1, 20)
ALIASES = [("alpha-1", "alpha"), ("alpha-2", "alpha"), ("alpha-3", "alpha"), ("beta max-profit", "beta")]


def key(ch: str) -> str:
    return "0x" + ch * 96


A, B, C, D, E, F, IDLE = (key(c) for c in "abcdef9")


def deliveries(spark: SparkSession, rows: list[tuple[str | None, datetime | None]]) -> DataFrame:
    """A delivery table holding ``(builder_pubkey, inserted_at)`` rows; other columns NULL."""
    data = [(i, ts, k) for i, (k, ts) in enumerate(rows)]
    narrow = spark.createDataFrame(data, "id bigint, inserted_at timestamp_ntz, builder_pubkey string")
    return narrow.select(
        *[
            narrow[f.name] if f.name in narrow.columns else _null(f)
            for f in schemas.PAYLOAD_DELIVERIES.fields
        ]
    )


def _null(field):
    return psf.lit(None).cast(field.dataType).alias(field.name)


def registry(spark: SparkSession, rows: list[tuple[str, str | None]]) -> DataFrame:
    return spark.createDataFrame(rows, "builder_pubkey string, description string")


def aliases(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(ALIASES, "k string, v string")


def base_rows() -> list[tuple[str | None, datetime | None]]:
    """E0: 80 rows in the window, three rows of A outside it."""
    rows = [(A, STAMP)] * 28
    rows += [(A, datetime(2024, 1, 1, 8)), (A, datetime(2024, 1, 2, 8))]
    rows += [(A, datetime(2024, 1, 1, 7, 59, 59, 999999)), (A, datetime(2024, 1, 2, 8, 0, 0, 1)), (A, None)]
    rows += [(B, STAMP)] * 15 + [(C, STAMP)] * 12 + [(D, STAMP)] * 11 + [(E, STAMP)] * 10
    rows += [(F, STAMP), (None, STAMP)]
    return rows


BASE_REGISTRY = [(A, "alpha-1"), (B, "alpha-2"), (C, ""), (E, "beta max-profit"), (F, None), (IDLE, "idle")]
