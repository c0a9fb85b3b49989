"""A date-range series equals the one-moment report at each of its ticks."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from blockboard.functions import time as t
from blockboard.operators import counts as c
from blockboard.operators import reports
from blockboard.sources import tables as src
from cases import AS_OF, BASE_REGISTRY, aliases, base_rows, deliveries, registry
from data import source

SF = source("sf0.01")
TICKS = ["2026-05-01", "2026-05-20", "2026-06-15", "2026-06-30"]


def rows(df, *cols):
    return [tuple(r) for r in df.orderBy(*cols).collect()]


@pytest.fixture(scope="module")
def tables(spark):
    return src.deliveries(spark, SF), src.registry(spark, SF), src.aliases(spark, SF)


def test_leaderboard_series_equals_snapshots(spark, tables):
    dl, reg, _ = tables
    counts = reports.range_counts(dl, TICKS[0], TICKS[-1])
    series = reports.leaderboard_series(counts, reg, t.tick_range(spark, TICKS[0], TICKS[-1]))
    for day in TICKS:
        tick = t.tick_of(day)
        one = reports.leaderboard_at(dl, reg, tick)
        assert rows(series.where(F.col("as_of") == t.ts_lit(tick)), "pos") == rows(one, "pos")


def test_org_share_series_equals_snapshots(spark, tables):
    dl, reg, al = tables
    counts = reports.range_counts(dl, TICKS[0], TICKS[-1])
    series = reports.org_share_series(counts, reg, al)
    for day in TICKS:
        tick = t.tick_of(day)
        one = reports.org_share_at(dl, reg, al, tick)
        assert rows(series.where(F.col("as_of") == t.ts_lit(tick)), "pos") == rows(one, "pos")


def test_rows_on_a_tick_count_in_both_days(spark):
    dl = deliveries(spark, base_rows())
    daily = c.daily_counts(dl, "2024-01-01", "2024-01-03")
    per_day = {(r.as_of, r.builder_pubkey): r.n for r in daily.collect()}
    a = "0x" + "a" * 96
    # 2024-01-01 08:00 closes the day before and opens 2024-01-02's.
    assert per_day[(datetime(2024, 1, 1, 8), a)] == 2
    assert per_day[(datetime(2024, 1, 2, 8), a)] == 30
    assert per_day[(datetime(2024, 1, 3, 8), a)] == 2


def test_series_has_others_for_empty_days(spark):
    dl = deliveries(spark, base_rows())
    counts = reports.range_counts(dl, "2023-12-30", "2024-01-02")
    series = reports.leaderboard_series(counts, registry(spark, BASE_REGISTRY), t.tick_range(spark, "2023-12-30", "2024-01-02"))
    others = {r.as_of: r.blocks for r in series.where("builder_pubkey = 'others'").collect()}
    assert others[datetime(2023, 12, 30, 8)] is None
    assert others[datetime(2024, 1, 2, 8)] == 12
    assert len(others) == 4
    share = reports.org_share_series(counts, registry(spark, BASE_REGISTRY), aliases(spark))
    assert {r.as_of for r in share.collect()} == {datetime(2024, 1, 1, 8), datetime(2024, 1, 2, 8)}


def test_one_moment_equals_series_at_hand_built_tick(spark):
    dl, reg = deliveries(spark, base_rows()), registry(spark, BASE_REGISTRY)
    counts = reports.range_counts(dl, "2024-01-02", "2024-01-02")
    series = reports.leaderboard_series(counts, reg, t.tick_range(spark, "2024-01-02", "2024-01-02"))
    assert rows(series, "pos") == rows(reports.leaderboard_at(dl, reg, AS_OF), "pos")


def test_multi_lookback_equals_one_window_each(spark, tables):
    from blockboard.plans import reports as jobs

    dl, reg, _ = tables
    as_of = "2026-06-20 08:00:00"
    combined = jobs.multi_lookback_leaderboard(spark, SF, as_of=as_of)
    for days in (1, 7, 30):
        one = reports.leaderboard_at(dl, reg, as_of, f"{days} days").drop("as_of")
        part = combined.where(F.col("lookback_days") == days).drop("lookback_days")
        assert rows(part, "pos") == rows(one, "pos")
