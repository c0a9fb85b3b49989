"""Streaming jobs: closed days once, restarts from the checkpoint, late rows."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from blockboard.functions import time as t
from blockboard.operators import counts as c
from blockboard.operators import reports
from blockboard.plans import streams
from blockboard.sources import tables as src
from cases import deliveries
from data import source
from rows import spark_rows

SF = source("sf0.01")
CUT = "2026-06-01 08:00:00"


@pytest.fixture
def landing(spark, scratch):
    """A landing folder and a function that drops one part of the deliveries into it.

    Parts are cut at a tick, so no row of the second part belongs to a day the
    first part closes.
    """
    folder = os.path.join(scratch, "landing")
    table = src.deliveries(spark, SF)
    ts = F.col("inserted_at")
    parts = [table.where(ts.isNull() | (ts < t.ts_lit(CUT))), table.where(ts >= t.ts_lit(CUT))]

    def land(i: int) -> None:
        parts[i].coalesce(1).write.mode("append").parquet(folder)

    return folder, land, table


def closed_counts(table):
    limit = table.agg(F.max("inserted_at")).first()[0]
    days = c.daily_counts(table)
    return days.where(F.col("as_of") < t.ts_lit(limit - t.parse_duration("10 minutes")))


def test_counts_survive_a_restart(spark, scratch, landing):
    folder, land, table = landing
    out = os.path.join(scratch, "counts")
    kwargs = {"output": out, "folder": folder, "glob": "*.parquet"}
    land(0)
    early = streams.stream_daily_builder_counts(spark, SF, **kwargs).count()
    land(1)
    final = streams.stream_daily_builder_counts(spark, SF, **kwargs)
    assert 0 < early < final.count()
    assert spark_rows(final) == spark_rows(closed_counts(table))


def test_leaderboard_stream_equals_series_after_restart(spark, scratch, landing):
    folder, land, table = landing
    out = os.path.join(scratch, "board")
    kwargs = {"output": out, "folder": folder, "glob": "*.parquet"}
    land(0)
    streams.stream_daily_leaderboard(spark, SF, **kwargs)
    land(1)
    streamed = streams.stream_daily_leaderboard(spark, SF, **kwargs)
    counts = closed_counts(table)
    days = counts.select("as_of").distinct()
    want = reports.leaderboard_series(counts, src.registry(spark, SF), days)
    assert spark_rows(streamed) == spark_rows(want)


def test_ingest_keeps_one_row_per_id_across_restarts(spark, scratch, landing):
    folder, land, table = landing
    out = os.path.join(scratch, "ingest")
    kwargs = {"output": out, "folder": folder, "glob": "*.parquet"}
    land(0)
    streams.stream_deliveries_ingest(spark, SF, **kwargs)
    land(1)
    land(1)
    final = streams.stream_deliveries_ingest(spark, SF, **kwargs)
    assert spark_rows(final) == spark_rows(table.distinct())


def test_intraday_counts_upsert_across_restarts(spark, scratch, landing):
    folder, land, table = landing
    out = os.path.join(scratch, "intraday")
    kwargs = {"output": out, "folder": folder, "glob": "*.parquet"}
    land(0)
    streams.stream_intraday_builder_counts(spark, SF, **kwargs)
    land(1)
    final = streams.stream_intraday_builder_counts(spark, SF, **kwargs)
    assert spark_rows(final) == spark_rows(c.daily_counts(table))


@pytest.fixture
def parts(spark, scratch):
    """A source folder whose delivery table is a folder of two part files, and that table."""
    for day in (1, 3):
        rows = deliveries(spark, [("0x" + "a" * 96, datetime(2024, 1, day, 12))] * 2).withColumn("id", F.col("id") + day * 10)
        rows.coalesce(1).write.mode("append").parquet(src.table_path(scratch, src.DELIVERIES))
    return scratch, src.deliveries(spark, scratch)


def test_ingest_reads_a_table_of_part_files(spark, parts):
    folder, table = parts
    ingested = streams.stream_deliveries_ingest(spark, folder)
    assert ingested.count() == 4 and spark_rows(ingested) == spark_rows(table)


def test_ingest_before_the_first_file(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.mkdir(landing)
    assert streams.stream_deliveries_ingest(spark, SF, folder=landing).isEmpty()


def test_intraday_counts_of_a_table_of_part_files(spark, parts):
    folder, table = parts
    counts = streams.stream_intraday_builder_counts(spark, folder)
    assert counts.count() == 2 and spark_rows(counts) == spark_rows(c.daily_counts(table))


def test_intraday_counts_before_the_first_file(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.mkdir(landing)
    assert streams.stream_intraday_builder_counts(spark, SF, folder=landing).isEmpty()


def test_late_rows_are_dropped_and_reported(spark, scratch):
    folder = os.path.join(scratch, "late")
    a = "0x" + "a" * 96
    files = [
        [(a, datetime(2024, 1, 1, 12)), (a, datetime(2024, 1, 3, 12))],
        # The watermark passed 2024-01-02 08:00 after the first file, so the
        # day closes (and is emitted) while this file is processed.
        [(a, datetime(2024, 1, 3, 13))],
        # A row for that closed day, arriving after it was emitted.
        [(a, datetime(2024, 1, 1, 20)), (a, datetime(2024, 1, 4, 12))],
    ]
    for rows in files:
        deliveries(spark, rows).coalesce(1).write.mode("append").parquet(folder)
    report = streams.stream_late_rows_dropped(
        spark, SF, output=os.path.join(scratch, "out"), folder=folder, glob="*.parquet",
        max_files_per_trigger=1,
    )
    got = {r.as_of: (r.streamed, r.recounted, r.dropped) for r in report.collect()}
    assert got[datetime(2024, 1, 2, 8)] == (1, 2, 1)
    assert got[datetime(2024, 1, 4, 8)] == (2, 2, 0)


def test_digest_stream_equals_batch_digests_after_restart(spark, scratch, landing):
    folder, land, table = landing
    out = os.path.join(scratch, "digests")
    kwargs = {"output": out, "folder": folder, "glob": "*.parquet"}
    land(0)
    streams.stream_report_digests(spark, SF, **kwargs)
    land(1)
    sink_rows = streams.stream_report_digests(spark, SF, **kwargs)
    counts = closed_counts(table)
    days = counts.select("as_of").distinct()
    registry = src.registry(spark, SF)
    want = reports.digests(
        reports.leaderboard_series(counts, registry, days),
        reports.org_share_series(counts, registry, src.aliases(spark, SF)),
        days,
    )
    assert spark_rows(sink_rows.select("report", "as_of", "message")) == spark_rows(want)
    assert sink_rows.count() == sink_rows.select("report", "report_date").distinct().count()


def test_org_share_stream_equals_series_after_restart(spark, scratch, landing):
    folder, land, table = landing
    out = os.path.join(scratch, "share")
    kwargs = {"output": out, "folder": folder, "glob": "*.parquet"}
    land(0)
    streams.stream_daily_org_share(spark, SF, **kwargs)
    land(1)
    streamed = streams.stream_daily_org_share(spark, SF, **kwargs)
    counts = closed_counts(table)
    want = reports.org_share_series(counts, src.registry(spark, SF), src.aliases(spark, SF))
    assert spark_rows(streamed) == spark_rows(want)
