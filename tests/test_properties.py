"""Properties of the two reports over generated inputs."""

from __future__ import annotations

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from blockboard.operators import counts as c
from blockboard.operators import labels, ranking, reports
from cases import AS_OF, aliases, deliveries, registry

KEYS = [f"0x{ch * 6}" for ch in "abcdefgh"]
START = datetime(2024, 1, 1, 8)

row = st.tuples(
    st.one_of(st.none(), st.sampled_from(KEYS)),
    st.integers(min_value=-60, max_value=24 * 60 + 60).map(lambda m: START + timedelta(minutes=m)),
)
registered = st.dictionaries(
    st.sampled_from(KEYS), st.sampled_from(["alpha-1", "alpha-2", "beta max-profit", "", "solo", None])
)
slow = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@slow
@given(st.lists(row, max_size=80), registered, st.integers(min_value=0, max_value=6))
def test_leaderboard_adds_up_to_the_window(spark, rows, reg, above):
    board = reports.leaderboard_at(
        deliveries(spark, rows), registry(spark, list(reg.items())), AS_OF, above=above, limit=5
    ).collect()
    total = sum(1 for _, ts in rows if START <= ts <= START + timedelta(days=1))
    listed = [r for r in board if r.builder_pubkey != "others"]
    others = board[-1]
    assert others.builder_pubkey == "others" and others.pos == len(listed) + 1
    if listed:
        assert sum(r.blocks for r in listed) + others.blocks == total
    else:
        assert others.blocks is None
    assert all(r.blocks > above for r in listed) and len(listed) <= 5


@slow
@given(st.lists(row, max_size=80), registered)
def test_all_org_blocks_add_up_to_keyed_rows(spark, rows, reg):
    dl = deliveries(spark, rows)
    counts = c.window_counts(dl, AS_OF)
    lab = labels.resolve_labels(registry(spark, list(reg.items())), aliases(spark))
    per_org = ranking.org_blocks(counts, lab).collect()
    keyed = sum(1 for k, ts in rows if k is not None and START <= ts <= START + timedelta(days=1))
    assert sum(r.blocks for r in per_org) == keyed


@slow
@given(st.lists(row, max_size=80), registered, st.integers(min_value=1, max_value=7))
def test_partitioning_changes_nothing(spark, rows, reg, parts):
    dl = deliveries(spark, rows)
    reg_df = registry(spark, list(reg.items()))
    one = reports.org_share_at(dl, reg_df, aliases(spark), AS_OF).collect()
    many = reports.org_share_at(dl.repartition(parts), reg_df.repartition(parts), aliases(spark), AS_OF).collect()
    assert sorted(map(tuple, one), key=repr) == sorted(map(tuple, many), key=repr)


stamp = st.one_of(
    st.none(),
    st.integers(min_value=0, max_value=4 * 24).map(lambda h: START + timedelta(hours=h)),
    st.integers(min_value=-10**6, max_value=4 * 86400 * 10**6).map(lambda us: START + timedelta(microseconds=us)),
)


@slow
@given(st.lists(st.tuples(st.sampled_from(KEYS[:3] + [None]), stamp), max_size=60))
def test_daily_counts_match_closed_days(spark, rows):
    got = {(r.as_of, r.builder_pubkey): r.n for r in c.daily_counts(deliveries(spark, rows)).collect()}
    want: dict = {}
    for key, ts in rows:
        if ts is None:
            continue
        first = START + timedelta(days=-2)
        for d in range(8):
            tick = first + timedelta(days=d)
            if tick - timedelta(days=1) <= ts <= tick:
                want[(tick, key)] = want.get((tick, key), 0) + 1
    assert got == want
