"""Results do not depend on the session time zone.

Stamps are UTC wall-clock values without a zone; every job must give the
same rows whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from functools import partial

import pytest

from blockboard.plans import reports, streams, trends
from data import dated, source
from rows import diff, spark_rows

JOBS = {
    "builder_leaderboard_series": reports.builder_leaderboard_series,
    "report_digest": reports.report_digest,
    "builder_hourly_counts": trends.builder_hourly_counts,
    "builder_daily_counts": trends.builder_daily_counts,
    "stream_daily_builder_counts": streams.stream_daily_builder_counts,
}


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Asia/Kathmandu"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_same_rows_in_any_session_zone(spark, zone, name):
    run = partial(dated(JOBS[name]), spark, source("odd"))
    want = spark_rows(run())
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = spark_rows(run())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == want, diff(got, want)
