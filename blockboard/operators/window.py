"""Row selection by time: trailing windows and daily ticks."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockboard.functions import time as t


DAY_PARTITION = "day"


def _prune_days(events: DataFrame, lo: datetime, hi: datetime) -> DataFrame:
    """Add the ``day`` partition predicate that ``lo <= ts <= hi`` implies.

    Spark does not derive a partition filter from a filter on ``ts``; on a
    table laid out by calendar day this predicate lets the scan skip every
    other day's folder.  Tables without a ``day`` column are returned as is.
    """
    if DAY_PARTITION not in events.columns:
        return events
    return events.where(F.col(DAY_PARTITION).between(t.date_lit(lo), t.date_lit(hi)))


def trailing_window(
    events: DataFrame,
    as_of: datetime | str,
    lookback: timedelta | str | int = "1 day",
    ts: str = "inserted_at",
) -> DataFrame:
    """Rows with ``as_of - lookback <= ts <= as_of``, both ends included.

    The bounds are literals, so the predicate is pushed into the Parquet scan,
    and on a table laid out by day only the window's days are listed.  NULL
    timestamps never qualify; repeated rows are kept.
    """
    lo, hi = t.trailing_bounds(as_of, lookback)
    return _prune_days(events, lo, hi).where(t.in_trailing_window(F.col(ts), as_of, lookback))


def range_rows(
    events: DataFrame,
    start: date | datetime | str,
    end: date | datetime | str,
    at: str | time | timedelta = t.DEFAULT_AT,
    ts: str = "inserted_at",
) -> DataFrame:
    """Rows that fall in the day of some tick from ``start`` to ``end``."""
    first, last = t.tick_of(start, at) - t.DAY, t.tick_of(end, at)
    return _prune_days(events, first, last).where(F.col(ts).between(t.ts_lit(first), t.ts_lit(last)))


def with_day_ticks(
    events: DataFrame,
    at: str | time | timedelta = t.DEFAULT_AT,
    ts: str = "inserted_at",
    name: str = "as_of",
) -> DataFrame:
    """One row per (row, tick whose closed day holds it), tick in column ``name``.

    A row exactly on a tick appears twice, once for each day; NULL timestamps
    drop out.
    """
    return events.select("*", F.explode(t.day_ticks(F.col(ts), at)).alias(name))
