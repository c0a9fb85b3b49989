"""Time helpers: trailing windows, daily ticks and zone-free timestamps.

All event times are UTC wall-clock values without a zone
(``timestamp_ntz``).  Literals are built from text and cast, never from a naive
Python ``datetime`` (which PySpark would read in the machine's zone), and every
expression here gives the same result whatever ``spark.sql.session.timeZone``
is.

A *daily tick* is a date at a fixed time of day (08:00 by default).  The day of
tick ``T`` holds the rows with ``T - 1 day <= ts <= T``: both ends are
included, so a row stamped exactly on a tick counts in two days.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1)
DEFAULT_AT = "08:00"

_UNITS = {
    "microsecond": timedelta(microseconds=1),
    "millisecond": timedelta(milliseconds=1),
    "second": timedelta(seconds=1),
    "minute": timedelta(minutes=1),
    "hour": timedelta(hours=1),
    "day": timedelta(days=1),
    "week": timedelta(weeks=1),
}


def utc_now() -> datetime:
    """The current UTC wall-clock time, read once, without a zone."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def to_datetime(value: datetime | date | str) -> datetime:
    """A naive UTC ``datetime`` from a datetime, a date (midnight) or ISO text."""
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, date):
        return datetime.combine(value, time())
    return to_datetime(datetime.fromisoformat(str(value).strip()))


def to_date(value: date | datetime | str) -> date:
    """A calendar date from a date, a datetime or ISO text."""
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    return to_datetime(value).date()


def parse_duration(value: timedelta | str | int) -> timedelta:
    """A ``timedelta`` from one, from whole days, or from text such as
    ``"1 day"``, ``"10 minutes"`` or ``"1 day 1 microsecond"``."""
    if isinstance(value, timedelta):
        return value
    if isinstance(value, int):
        return timedelta(days=value)
    words = str(value).replace(",", " ").lower().split()
    if not words or len(words) % 2:
        raise ValueError(f"cannot read duration {value!r}")
    total = timedelta()
    for number, unit in zip(words[0::2], words[1::2]):
        unit = unit[:-1] if unit.endswith("s") else unit
        if not number.isdigit() or unit not in _UNITS:
            raise ValueError(f"cannot read duration {value!r}")
        total += int(number) * _UNITS[unit]
    return total


def time_of_day(at: str | time | timedelta) -> timedelta:
    """The tick's offset from midnight, from ``"08:00"``, a ``time`` or a delta."""
    if isinstance(at, timedelta):
        return at
    if isinstance(at, str):
        at = time.fromisoformat(at)
    return timedelta(hours=at.hour, minutes=at.minute, seconds=at.second,
                     microseconds=at.microsecond)


def micros(delta: timedelta) -> int:
    """Whole microseconds of a duration."""
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def spark_duration(delta: timedelta) -> str:
    """A duration as text that ``F.window`` and ``withWatermark`` accept."""
    return f"{micros(delta)} microseconds"


def ts_text(value: datetime) -> str:
    """ISO text of a timestamp, with microseconds only when present."""
    return value.isoformat(sep=" ", timespec="microseconds" if value.microsecond else "seconds")


def ts_lit(value: datetime | date | str) -> Column:
    """A ``timestamp_ntz`` literal; constant-folded, so filters on it reach the scan."""
    return F.lit(ts_text(to_datetime(value))).cast("timestamp_ntz")


def date_lit(value: date | datetime | str) -> Column:
    """A ``date`` literal."""
    return F.lit(to_date(value).isoformat()).cast("date")


def tick_of(day: date | datetime | str, at: str | time | timedelta = DEFAULT_AT) -> datetime:
    """The tick of a calendar date: that date at the tick time."""
    return datetime.combine(to_date(day), time()) + time_of_day(at)


def latest_tick_at_or_before(moment: datetime, at: str | time | timedelta = DEFAULT_AT) -> datetime:
    """The greatest tick that is not after ``moment``."""
    offset = time_of_day(at)
    return datetime.combine((moment - offset).date(), time()) + offset


def trailing_bounds(as_of: datetime | str, lookback: timedelta | str | int) -> tuple[datetime, datetime]:
    """``(as_of - lookback, as_of)``, the closed bounds of a trailing window."""
    end = to_datetime(as_of)
    return end - parse_duration(lookback), end


def in_trailing_window(ts: Column, as_of: datetime | str, lookback: timedelta | str | int) -> Column:
    """``as_of - lookback <= ts <= as_of``; a NULL ``ts`` is never inside."""
    lo, hi = trailing_bounds(as_of, lookback)
    return ts.between(ts_lit(lo), ts_lit(hi))


def floor_tick(ts: Column, at: str | time | timedelta = DEFAULT_AT) -> Column:
    """The greatest tick at or before ``ts``."""
    offset = F.lit(time_of_day(at))
    return F.to_date(ts - offset).cast("timestamp_ntz") + offset


def day_ticks(ts: Column, at: str | time | timedelta = DEFAULT_AT) -> Column:
    """The ticks whose closed day holds ``ts``: one, or two when ``ts`` is on a tick.

    A NULL ``ts`` gives an empty array, so it lands in no day.
    """
    floor = floor_tick(ts, at)
    nxt = floor + F.lit(DAY)
    return (
        F.when(ts.isNull(), F.array().cast("array<timestamp_ntz>"))
        .when(floor == ts, F.array(ts, nxt))
        .otherwise(F.array(nxt))
    )


def ntz_to_instant(ts: Column) -> Column:
    """The ``timestamp`` instant whose UTC wall clock is the ``timestamp_ntz`` value.

    Watermarks need a ``timestamp``; this conversion does not depend on the
    session time zone, unlike a cast.
    """
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", ts_lit(EPOCH), ts))


def instant_to_ntz(ts: Column) -> Column:
    """Inverse of :func:`ntz_to_instant`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), ts_lit(EPOCH))


def tick_range(
    spark: SparkSession,
    start: date | datetime | str,
    end: date | datetime | str,
    at: str | time | timedelta = DEFAULT_AT,
) -> DataFrame:
    """One row ``as_of`` per tick of the dates ``start`` to ``end`` inclusive."""
    first, last = to_date(start), to_date(end)
    n = (last - first).days + 1
    if n < 1:
        raise ValueError(f"empty date range {first} to {last}")
    return spark.range(n, numPartitions=1).select(
        F.timestamp_add("DAY", F.col("id"), ts_lit(tick_of(first, at))).alias("as_of")
    )
