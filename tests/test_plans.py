"""Physical plans: one fact scan per report, pushed filters, no Python workers."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from blockboard.functions import time as t
from blockboard.operators import reports
from blockboard.plans import reports as jobs
from blockboard.plans import storage
from blockboard.sources import tables as src
from data import source

SF = source("sf0.01")
AS_OF = "2026-06-30 08:00:00"


def executed_plan(df) -> str:
    df.collect()
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def fact_scans(plan: str) -> list[str]:
    """Details of the scans of the delivery table in the final adaptive plan."""
    final = plan.split("== Initial Plan ==")[0]
    ids = re.findall(r"Scan parquet\s+\((\d+)\)", final)
    blocks = {}
    for block in plan.split("\n\n"):
        m = re.match(r"\((\d+)\) Scan parquet", block.strip())
        if m:
            blocks[m.group(1)] = block
    return [blocks[i] for i in ids if "payload_deliveries" in blocks.get(i, "")]


@pytest.fixture(scope="module")
def tables(spark):
    return src.deliveries(spark, SF), src.registry(spark, SF), src.aliases(spark, SF)


def test_leaderboard_reads_the_fact_table_once(tables):
    dl, reg, _ = tables
    plan = executed_plan(reports.leaderboard_at(dl, reg, AS_OF))
    scans = fact_scans(plan)
    assert len(scans) == 1
    assert "ReusedExchange" in plan
    assert "GreaterThanOrEqual(inserted_at,2026-06-29T08:00)" in scans[0]
    assert "LessThanOrEqual(inserted_at,2026-06-30T08:00)" in scans[0]
    assert "ReadSchema: struct<inserted_at:timestamp_ntz,builder_pubkey:string>" in scans[0]


def test_org_share_reads_the_fact_table_once(tables):
    dl, reg, al = tables
    scans = fact_scans(executed_plan(reports.org_share_at(dl, reg, al, AS_OF)))
    assert len(scans) == 1
    assert "LessThanOrEqual(inserted_at,2026-06-30T08:00)" in scans[0]


def test_series_and_digests_read_the_fact_table_once(spark, tables):
    dl, reg, _ = tables
    counts = reports.range_counts(dl, "2026-05-01", "2026-06-30")
    series = reports.leaderboard_series(counts, reg, t.tick_range(spark, "2026-05-01", "2026-06-30"))
    scans = fact_scans(executed_plan(series))
    assert len(scans) == 1
    assert "GreaterThanOrEqual(inserted_at,2026-04-30T08:00)" in scans[0]
    assert len(fact_scans(executed_plan(jobs.series_digests(spark, SF, "2026-05-01", "2026-06-30")))) == 1


def test_no_python_in_report_plans(spark, tables):
    dl, reg, al = tables
    for df in (
        reports.leaderboard_at(dl, reg, AS_OF),
        reports.org_share_at(dl, reg, al, AS_OF),
        jobs.series_digests(spark, SF, "2026-06-01", "2026-06-30"),
    ):
        plan = executed_plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_registry_is_broadcast(tables):
    dl, reg, _ = tables
    plan = executed_plan(reports.leaderboard_at(dl, reg, AS_OF))
    assert "BroadcastHashJoin" in plan


@pytest.fixture(scope="module")
def day_laid_out(spark, tmp_path_factory):
    """The sf0.01 tables with deliveries rewritten by day."""
    folder = str(tmp_path_factory.mktemp("by_day"))
    storage.write_by_day(src.deliveries(spark, SF), src.table_path(folder, src.DELIVERIES))
    for name in (src.REGISTRY, src.ALIASES, src.PROFITABILITY):
        src.read_table(spark, SF, name).write.parquet(src.table_path(folder, name))
    return folder


def test_day_layout_prunes_partitions_and_changes_nothing(spark, tables, day_laid_out):
    _, reg, al = tables
    laid_out = spark.read.schema(storage.DAY_PARTITIONED).parquet(src.table_path(day_laid_out, src.DELIVERIES))
    plan = executed_plan(reports.org_share_at(laid_out, reg, al, AS_OF))
    assert "PartitionFilters: [isnotnull(day" in plan and "(day#" in plan
    flat = jobs.daily_org_share(spark, SF, as_of=AS_OF).collect()
    by_day = jobs.daily_org_share(spark, day_laid_out, as_of=AS_OF).collect()
    assert flat == by_day
    assert jobs.report_digest(spark, day_laid_out, start="2026-06-01", end="2026-06-05").count() == 10

