"""Every step of the reports on one small case, worked out by hand.

In the day before ``cases.AS_OF`` key A has 30 rows, two of them on the window's ends,
B 15, C 12, D 11, E 10, F 1 and the NULL key 1: 80 in all.  A and B carry labels of
alpha, E one of beta, C an empty one and F none; D is not registered.
"""

from __future__ import annotations

from collections import Counter

import pytest

import cases
from blockboard.plans import breakdowns, registry, reports, trends
from blockboard.sources import schemas
from cases import A, AS_OF, B, C, D, E, F, IDLE

SHORT_C, SHORT_F = "0xcccccc..cccccc", "0xffffff..ffffff"
ORGS = {"alpha": 45, SHORT_C: 12, None: 11, "beta": 10, SHORT_F: 1}
DAY = {"start": "2024-01-02", "end": "2024-01-02"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("relay"))
    cases.deliveries(spark, cases.base_rows()).write.parquet(f"{path}/payload_deliveries.parquet")
    known = [{"builder_pubkey": key, "description": text} for key, text in cases.BASE_REGISTRY]
    spark.createDataFrame(known, schemas.BLOCK_BUILDERS).write.parquet(f"{path}/block_builders.parquet")
    cases.aliases(spark).write.parquet(f"{path}/builder_aliases.parquet")
    return path


def rows(df, *columns):
    return {tuple(row) for row in df.select(*columns).collect()}


def test_window_and_counts(spark, folder):
    window = breakdowns.trailing_window_filter(spark, folder, as_of=AS_OF).collect()
    assert Counter(row.builder_pubkey for row in window) == {A: 30, B: 15, C: 12, D: 11, E: 10, F: 1, None: 1}
    counts = {(A, 30), (B, 15), (C, 12), (D, 11), (E, 10), (F, 1), (None, 0)}
    assert rows(breakdowns.blocks_per_builder(spark, folder, as_of=AS_OF), "builder_pubkey", "blocks") == counts
    above = breakdowns.builders_above_threshold(spark, folder, as_of=AS_OF)
    assert rows(above, "builder_pubkey", "blocks") == {(A, 30), (B, 15), (C, 12), (D, 11)}


def test_descriptions_join_without_losing_keys(spark, folder):
    described = breakdowns.builder_counts_with_description(spark, folder, as_of=AS_OF)
    assert rows(described, "builder_pubkey", "blocks", "description") == {
        (A, 30, "alpha-1"), (B, 15, "alpha-2"), (C, 12, ""), (D, 11, None), (E, 10, "beta max-profit"), (F, 1, None), (None, 0, None)
    }
    top = breakdowns.top_builders_by_blocks(spark, folder, as_of=AS_OF)
    assert [tuple(row)[:3] for row in sorted(top.collect())] == [(1, A, 30), (2, B, 15), (3, C, 12), (4, D, 11), (5, E, 10), (6, F, 1)]


def test_labels(spark, folder):
    looked = registry.registry_alias_lookup(spark, folder)
    assert rows(looked, "builder_pubkey", "v") == {(A, "alpha"), (B, "alpha"), (C, None), (E, "beta"), (F, None), (IDLE, None)}
    labels = {(A, "alpha"), (B, "alpha"), (C, SHORT_C), (E, "beta"), (F, SHORT_F), (IDLE, "idle")}
    assert rows(registry.resolve_org_labels(spark, folder), "builder_pubkey", "org") == labels
    keys = {row.org: (row.n_keys, row.builder_pubkeys) for row in registry.org_builder_keys(spark, folder).collect()}
    assert keys == {"alpha": (2, [A, B]), "beta": (1, [E]), "idle": (1, [IDLE]), SHORT_C: (1, [C]), SHORT_F: (1, [F])}


def test_organisations(spark, folder):
    counts = breakdowns.builder_counts_with_org(spark, folder, as_of=AS_OF)
    assert rows(counts, "builder_pubkey", "blocks", "org") == {
        (A, 30, "alpha"), (B, 15, "alpha"), (C, 12, SHORT_C), (D, 11, None), (E, 10, "beta"), (F, 1, SHORT_F), (None, 0, None)
    }
    assert rows(breakdowns.blocks_per_org(spark, folder, as_of=AS_OF), "org", "blocks") == set(ORGS.items())
    # the week also holds a row of A just before the day
    week = [tuple(row) for row in reports.weekly_org_share(spark, folder, as_of=AS_OF).collect()]
    assert sorted(week, key=lambda row: -row[1]) == [
        ("alpha", 46, "56.8%"), (SHORT_C, 12, "14.8%"), (None, 11, "13.6%"), ("beta", 10, "12.3%"), (SHORT_F, 1, "1.2%")
    ]


def test_shares_by_day(spark, folder):
    series = trends.org_daily_share_series(spark, folder, **DAY)
    assert rows(series, "org", "blocks", "total", "share_pct") == {(org, n, 80, n / 0.8) for org, n in ORGS.items()}
    # the day before holds two rows, both of A
    change = trends.org_share_day_over_day(spark, folder, **DAY)
    assert rows(change, "org", "prev_blocks", "delta_pct") == {
        ("alpha", 2, -43.75), (SHORT_C, 0, 15.0), (None, 0, 13.75), ("beta", 0, 12.5), (SHORT_F, 0, 1.25)
    }
