"""Counting delivered rows per key, per window or per daily tick.

The counts are the only step whose input grows with the fact table.  Each is a
single ``groupBy`` whose partial aggregation runs before the shuffle, so a key
holding a third of all rows still reaches the shuffle as one row per map task
and day: skew costs nothing here.  Everything downstream (joins, roll-ups,
ranking) works on one row per key and day.

Counts keep the NULL key as a group of its own with ``n`` = its rows, so that a
day's ``n`` add up to its row count; reports derive *blocks* (0 for the NULL
key) and the window total from the same aggregate.  Computing the total from
the counts rather than from a second ``count(*)`` lets both branches share one
exchange: one fact scan per report.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockboard.functions import time as t
from blockboard.operators import window as w

KEY = "builder_pubkey"


def key_counts(rows: DataFrame, key: str = KEY, by: list[str] | None = None) -> DataFrame:
    """``(*by, key, n)``: rows per exact key text; the NULL key is one group."""
    cols = [*(by or []), key]
    return rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))


def blocks(key: str = KEY) -> Column:
    """Blocks of a count row: ``n``, or 0 for the NULL key (``count(key)``)."""
    return F.when(F.col(key).isNull(), F.lit(0).cast("bigint")).otherwise(F.col("n"))


def window_counts(
    events: DataFrame,
    as_of: datetime | str,
    lookback: timedelta | str | int = "1 day",
    key: str = KEY,
    ts: str = "inserted_at",
) -> DataFrame:
    """``(as_of, key, n)`` over one trailing window; ``as_of`` is a literal."""
    rows = w.trailing_window(events, as_of, lookback, ts).select(key)
    return key_counts(rows, key).select(t.ts_lit(as_of).alias("as_of"), key, "n")


def daily_counts(
    events: DataFrame,
    start: date | datetime | str | None = None,
    end: date | datetime | str | None = None,
    at: str | time | timedelta = t.DEFAULT_AT,
    key: str = KEY,
    ts: str = "inserted_at",
) -> DataFrame:
    """``(as_of, key, n)`` for every tick's closed day.

    With ``start`` and ``end`` only those ticks are counted and the scan reads
    only their rows; without them every day holding a row is counted,
    outlying timestamps included.
    """
    rows = events
    if start is not None and end is not None:
        rows = w.range_rows(rows, start, end, at, ts)
    days = w.with_day_ticks(rows.select(key, ts), at, ts)
    if start is not None and end is not None:
        days = days.where(
            F.col("as_of").between(t.ts_lit(t.tick_of(start, at)), t.ts_lit(t.tick_of(end, at)))
        )
    return key_counts(days, key, by=["as_of"])


def day_totals(counts: DataFrame, by: list[str] | None = None) -> DataFrame:
    """``(*by, total)``: all rows of each window, NULL keys included."""
    by = by or ["as_of"]
    return counts.groupBy(*by).agg(F.sum("n").cast("bigint").alias("total"))


def hourly_counts(events: DataFrame, key: str = KEY, ts: str = "inserted_at") -> DataFrame:
    """``(hour_start, key, n)``: rows per clock hour, half-open ``[h, h + 1 hour)``."""
    hour = F.timestamp_add("HOUR", F.hour(ts), F.to_date(ts).cast("timestamp_ntz"))
    rows = events.where(F.col(ts).isNotNull()).select(hour.alias("hour_start"), key)
    return key_counts(rows, key, by=["hour_start"])
