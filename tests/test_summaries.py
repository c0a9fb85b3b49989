"""Retention, subtotals, share shifts and ranges of days against plain Python over whole tables."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

import cases
from blockboard.plans import approximate, registry, trends
from blockboard.sources import tables as src
from data import source


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return source(request.param)


@pytest.fixture(scope="module")
def rows(spark, folder):
    return src.deliveries(spark, folder).select("id", "inserted_at", "slot", "builder_pubkey", "proposer_pubkey", "value").collect()


def test_retention_counts_returning_keys(spark, folder, rows):
    active = defaultdict(set)
    for row in rows:
        if row.builder_pubkey is not None:
            active[row.builder_pubkey].add(row.slot // 7200)
    sizes = Counter(min(days) for days in active.values())
    want = Counter((min(days), day - min(days)) for days in active.values() for day in days)
    got = {(row.cohort_day, row.days_later): row for row in trends.builder_retention(spark, folder).collect()}
    assert {key: row.active for key, row in got.items()} == want
    assert all(row.builders == sizes[day] and row.active_pct == pytest.approx(100 * row.active / sizes[day]) for (day, _), row in got.items())


def test_every_level_adds_up_to_single_deliveries(spark, folder, rows):
    labels = {row.builder_pubkey: row.description for row in registry.registry_latest_by_key(spark, folder).collect()}
    aliases = {row.k: row.v for row in src.aliases(spark, folder).collect()}

    def org(key):
        if key not in labels:
            return None
        return aliases.get(labels[key]) or labels[key] or f"{key[:8]}..{key[-6:]}"

    blocks, values = Counter(), defaultdict(list)
    for row in {row.id: row for row in rows if row.inserted_at is not None}.values():
        day, label = row.inserted_at.date(), org(row.builder_pubkey)
        for group in (
            ("total", None, None, None), ("day", day, None, None), ("org", None, label, None),
            ("day_org", day, label, None), ("day_org_builder", day, label, row.builder_pubkey),
        ):
            blocks[group] += 1
            values[group] += [] if row.value is None else [int(row.value)]
    got = trends.org_subtotals(spark, folder).collect()
    assert len(got) == len(blocks)
    assert {tuple(row)[:4]: row.blocks for row in got} == blocks
    assert {tuple(row)[:4]: row.value_wei for row in got} == {group: sum(v) if v else None for group, v in values.items()}


def test_ranges_are_near_the_exact_numbers(spark, folder, rows):
    days = defaultdict(lambda: (set(), set()))
    eight, day = timedelta(hours=8), timedelta(days=1)
    for row in rows:
        if row.inserted_at is not None:
            floor = datetime.combine((row.inserted_at - eight).date(), datetime.min.time()) + eight
            for tick in {floor + day, floor if floor == row.inserted_at else floor + day}:
                days[tick][0].add(row.builder_pubkey)
                days[tick][1].add(row.proposer_pubkey)
    got = approximate.distinct_builders_any_range(spark, folder).collect()
    assert {(row.span_days, row.as_of) for row in got} == {(span, tick) for span in (7, 30) for tick in days}
    for row in got:
        held = [days[tick] for k in range(row.span_days) if (tick := row.as_of - k * day) in days]
        for found, which in ((row.builders, 0), (row.proposers, 1)):
            assert found == pytest.approx(len(set().union(*(keys[which] for keys in held)) - {None}), rel=0.1)


def test_a_new_day_leaves_stored_summaries_unchanged(spark, scratch):
    first = [(cases.A, datetime(2024, 1, 1, 12)), (None, datetime(2024, 1, 1, 12))]
    approximate.store_day_summaries(cases.deliveries(spark, first), scratch)
    files = set(spark.read.parquet(scratch).inputFiles())
    approximate.store_day_summaries(cases.deliveries(spark, [*first, (cases.B, datetime(2024, 1, 2, 12))]), scratch)
    stored = spark.read.schema(approximate.SUMMARIES).parquet(scratch)
    assert files < set(stored.inputFiles())
    got = approximate.distinct_in_ranges(stored, [1, 2]).collect()
    assert {(row.span_days, row.as_of.day): (row.builders, row.proposers) for row in got} == {
        (1, 2): (1, 0), (2, 2): (1, 0), (1, 3): (1, 0), (2, 3): (2, 0)
    }


def test_a_lasting_shift_is_found_and_a_steady_share_is_not(spark, scratch):
    """Alpha falls from 60 % to 20 % on the eleventh day; gamma always has 10 %."""
    made = []
    for day in range(20):
        at = datetime(2024, 1, 1, 12) + timedelta(days=day)
        alpha = 12 if day < 10 else 4
        made += [(cases.A, at)] * alpha + [(cases.E, at)] * (18 - alpha) + [(cases.D, at)] * 2
    cases.deliveries(spark, made).write.parquet(f"{scratch}/payload_deliveries.parquet")
    src_registry = spark.createDataFrame(
        [(cases.A, "alpha-1"), (cases.E, "beta max-profit"), (cases.D, "gamma")], "builder_pubkey string, description string"
    )
    src_registry.write.parquet(f"{scratch}/block_builders.parquet")
    cases.aliases(spark).write.parquet(f"{scratch}/builder_aliases.parquet")
    got = {row.org: row for row in trends.share_change_points(spark, scratch, start="2024-01-02", end="2024-01-21").collect()}
    assert got["alpha"].shifted and got["beta"].shifted
    assert got["alpha"].change_as_of == datetime(2024, 1, 12, 8)
    assert (got["alpha"].before_pct, got["alpha"].after_pct) == (60.0, 20.0)
    # ten days at 200 tenths from the mean, by a deviation of 200 and the root of 20 days
    assert got["alpha"].score == pytest.approx(10 / math.sqrt(20))
    assert tuple(got["gamma"]) == ("gamma", 0.0, False, None, None, None)
