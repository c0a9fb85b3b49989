"""First runs, reruns and runs at another time of the report jobs."""

from __future__ import annotations

from datetime import datetime, timedelta

from blockboard.functions import time as t
from blockboard.plans import reports, streams
from data import DATES, dated, source
from rows import spark_rows

ODD = source("odd")


def test_rerun_without_rows_clears_the_date(spark, scratch):
    run = dict(as_of=DATES["as_of"], output=scratch)
    assert not reports.daily_org_share(spark, ODD, **run).isEmpty()
    assert reports.daily_org_share(spark, ODD, lookback=timedelta(microseconds=1), **run).isEmpty()


def test_streams_are_empty_before_a_day_closes(spark, scratch):
    for job in (streams.stream_daily_leaderboard, streams.stream_daily_org_share, streams.stream_report_digests):
        assert job(spark, ODD, delay="100000 days").isEmpty()


def test_given_dates_do_not_depend_on_the_clock(spark, monkeypatch):
    job = dated(reports.org_share_series)
    before = spark_rows(job(spark, ODD))
    monkeypatch.setattr(t, "utc_now", lambda: datetime(2027, 3, 1))
    assert spark_rows(job(spark, ODD)) == before
