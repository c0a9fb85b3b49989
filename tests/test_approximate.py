"""Sketch-based jobs stay within their stated error of the exact answers."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from blockboard.operators import counts as c
from blockboard.plans import approximate, params
from blockboard.sources import tables as src
from data import DATES, dated, source

FOLDERS = [name for name in ("sf0.01", "odd") if os.path.isdir(source(name))]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_builders_within_ten_percent(spark, folder):
    path = source(folder)
    got = {r.as_of: r.approx_builders for r in dated(approximate.approx_distinct_builders_daily)(spark, path).collect()}
    days = c.daily_counts(src.deliveries(spark, path)).where(F.col("builder_pubkey").isNotNull())
    exact = {r.as_of: r.k for r in days.groupBy("as_of").agg(F.count(F.lit(1)).alias("k")).collect()}
    assert got and set(got) <= set(exact)
    for day, estimate in got.items():
        assert abs(estimate - exact[day]) <= 0.1 * exact[day]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("lookback", ["1 day", "30 days"])
def test_heavy_hitters_guarantee(spark, folder, lookback):
    path = source(folder)
    phi, eps = 0.01, 0.001
    got = {
        r.builder_pubkey: r.est_blocks
        for r in dated(approximate.approx_builder_heavy_hitters)(
            spark, path, lookback=lookback, phi=phi, eps=eps
        ).collect()
    }
    deliveries = src.deliveries(spark, path)
    counts = c.window_counts(deliveries, params.resolve_as_of(DATES["as_of"]), lookback).where(F.col("builder_pubkey").isNotNull())
    exact = {r.builder_pubkey: r.n for r in counts.collect()}
    keyed = sum(exact.values())
    for k, f in exact.items():
        if f >= phi * keyed:
            assert k in got
        if f < (phi - eps) * keyed:
            assert k not in got
    for k, est in got.items():
        assert exact[k] - eps * keyed <= est <= exact[k] + eps * keyed


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantiles_land_near_their_ranks(spark, folder):
    path = source(folder)
    got = {r.as_of: r for r in dated(approximate.approx_daily_count_quantiles)(spark, path).collect()}
    days = c.daily_counts(src.deliveries(spark, path)).where(F.col("builder_pubkey").isNotNull())
    lists = days.groupBy("as_of").agg(F.array_sort(F.collect_list("n")).alias("c")).collect()
    assert got
    for row in lists:
        if row.as_of not in got:
            continue
        values, q = row.c, got[row.as_of]
        keys = len(values)
        assert q.keys == keys
        slack = max(1, 0.01 * keys)
        for p, value in ((0.5, q.p50), (0.9, q.p90)):
            target = math.ceil(p * keys)
            positions = [i + 1 for i, v in enumerate(values) if v == value]
            assert any(abs(pos - target) <= slack for pos in positions)
