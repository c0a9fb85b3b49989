"""Publishing: partition-replacing writes, reruns and resumable backfills."""

from __future__ import annotations

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from blockboard.plans import reports
from blockboard.sinks import tables as sink
from data import source
from rows import spark_rows

SF = source("sf0.01")


def digest_rows(df):
    return spark_rows(df.select("report", "as_of", "message"))


def test_rerun_replaces_only_its_days(spark, scratch):
    out = os.path.join(scratch, "sink")
    reports.report_sink(spark, SF, start="2026-05-01", end="2026-05-10", output=out)
    first = {(r.report, r.report_date): r.message for r in sink.read_sink(spark, out).collect()}
    back = reports.report_sink(spark, SF, start="2026-05-08", end="2026-05-12", output=out)
    rows = back.collect()
    assert len(rows) == 2 * 12
    assert len({(r.report, r.report_date) for r in rows}) == 2 * 12
    for r in rows:
        if r.report_date < date(2026, 5, 8):
            assert first[(r.report, r.report_date)] == r.message
    whole = reports.report_digest(spark, SF, start="2026-05-01", end="2026-05-12")
    assert digest_rows(back) == digest_rows(whole)


def test_writing_twice_equals_once(spark, scratch):
    out = os.path.join(scratch, "sink")
    once = digest_rows(reports.report_sink(spark, SF, start="2026-06-01", end="2026-06-03", output=out))
    twice = digest_rows(reports.report_sink(spark, SF, start="2026-06-01", end="2026-06-03", output=out))
    assert once == twice


def test_daily_rerun_keeps_one_copy(spark, scratch):
    out = os.path.join(scratch, "daily")
    kwargs = {"as_of": "2026-06-10 08:00:00", "output": out}
    first = spark_rows(reports.daily_org_share(spark, SF, **kwargs))
    again = spark_rows(reports.daily_org_share(spark, SF, **kwargs))
    assert first == again
    assert sink.read_sink(spark, f"{out}/digests").count() == 1


def test_backfill_resumes_where_it_stopped(spark, scratch):
    out = os.path.join(scratch, "backfill")
    span = {"start": "2026-05-01", "end": "2026-05-12", "output": out, "chunk_days": 5}
    part = reports.report_backfill_resume(spark, SF, max_chunks=1, **span)
    assert part.select("report_date").distinct().count() == 5
    full = reports.report_backfill_resume(spark, SF, **span)
    rows = full.collect()
    assert len(rows) == 24 and len({(r.report, r.report_date) for r in rows}) == 24
    whole = reports.report_digest(spark, SF, start="2026-05-01", end="2026-05-12")
    assert digest_rows(full) == digest_rows(whole)
    ledger = spark.read.parquet(f"{out}/_published")
    assert ledger.count() == 24


def test_daily_run_publishes_the_healthy_report(spark, scratch, monkeypatch):
    out = os.path.join(scratch, "run")
    real = reports.series_digests

    def share_fails(spark_, source_, start, end, at, chosen):
        if chosen == (reports.r.ORG_SHARE,):
            raise RuntimeError("made-up failure of one report")
        return real(spark_, source_, start, end, at, chosen)

    monkeypatch.setattr(reports, "series_digests", share_fails)
    with pytest.raises(RuntimeError, match="org_share"):
        reports.daily_stats_run(spark, SF, run_date="2026-06-10", output=out)
    published = sink.read_sink(spark, out).collect()
    assert [r.report for r in published] == ["builder_leaderboard"]


def test_daily_run_has_both_messages(spark, scratch):
    out = os.path.join(scratch, "run")
    rows = reports.daily_stats_run(spark, SF, run_date="2026-06-10", output=out).collect()
    assert sorted(r.report for r in rows) == ["builder_leaderboard", "org_share"]
    board = next(r.message for r in rows if r.report == "builder_leaderboard")
    lines = board.split("\n")
    assert lines[0] == "Builders submitting to the relay, past 24 hours"
    assert lines[1] == "```" and lines[-1] == "```"
    assert lines[2] == lines[4] == lines[-2] and set(lines[2]) == {"+", "-"}
    assert all(len(line) == len(lines[2]) for line in lines[2:-1])
    assert [cell.strip() for cell in lines[3].strip("|").split("|")] == ["builder_pubkey", "blocks", "description"]
    assert sink.read_sink(spark, out).where(F.col("report_date") == "2026-06-10").count() == 2
