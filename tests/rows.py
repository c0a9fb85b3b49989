"""Comparing result sets as multisets of rows."""

from __future__ import annotations

import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("payload_deliveries", "block_builders", "builder_aliases", "block_profitability")


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if isinstance(value, Decimal):
        return int(value) if value == value.to_integral_value() else value
    if isinstance(value, list | tuple):
        return tuple(_norm(v) for v in value)
    return value


def normalise(rows) -> Counter:
    """Rows as a multiset of tuples with comparable values."""
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df) -> Counter:
    return normalise(tuple(r) for r in df.collect())


def duck_rows(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    return list(rel.columns), normalise(rel.fetchall())


def diff(left: Counter, right: Counter, limit: int = 5) -> str:
    """A short description of how two multisets differ."""
    only_l = list((left - right).elements())[:limit]
    only_r = list((right - left).elements())[:limit]
    return f"only in Spark: {only_l}\nonly in SQL: {only_r}"


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with a view per relay table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = os.path.join(folder, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con
