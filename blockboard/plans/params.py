"""Run parameters of the jobs.

A scheduled run passes its moment or its date.  Without one, a report is for the
current time and a daily run for today.  Date ranges have no default: which days a
series or a backfill covers is for the caller to say, not for the data or the
clock.
"""

from __future__ import annotations

from datetime import date, datetime

from blockboard.functions import time as t


def resolve_as_of(as_of: datetime | date | str | None) -> datetime:
    """``as_of`` as a datetime; None and "now" are the current time."""
    if as_of is None or isinstance(as_of, str) and as_of.strip().lower() == "now":
        return t.utc_now()
    return t.to_datetime(as_of)


def resolve_range(start: date | datetime | str, end: date | datetime | str) -> tuple[date, date]:
    """``(start, end)`` as dates; both belong to the range."""
    first, last = t.to_date(start), t.to_date(end)
    if last < first:
        raise ValueError(f"end date {last} is before start date {first}")
    return first, last


def resolve_run_date(run_date: date | datetime | str | None) -> date:
    """``run_date`` as a date; None is today."""
    return t.utc_now().date() if run_date is None else t.to_date(run_date)
