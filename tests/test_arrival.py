"""The two-level prefix maximum equals a plain scan in id order."""

from __future__ import annotations

import pandas as pd
import pytest

from blockboard.operators.arrival import late_rows, prefix_max_before
from blockboard.sources import tables as src
from data import source
from datetime import timedelta


@pytest.mark.parametrize("rows_per_bucket", [1, 7, 100, 1_000_000])
def test_prefix_max_matches_a_scan(spark, rows_per_bucket):
    data = [(i, (i * 7919) % 1000) for i in range(0, 600, 3)]
    df = spark.createDataFrame(data, "id bigint, v bigint")
    got = {r.id: r.max_before for r in prefix_max_before(df, "id", "v", rows_per_bucket).collect()}
    frame = pd.DataFrame(data, columns=["id", "v"]).sort_values("id")
    want = frame["v"].cummax().shift(1)
    for i, value in zip(frame["id"], want):
        assert got[i] == (None if pd.isna(value) else int(value))


def test_late_rows_do_not_depend_on_bucketing(spark):
    deliveries = src.deliveries(spark, source("odd"))
    args = (deliveries, "2026-05-01 00:00:00", "2026-07-01 00:00:00", timedelta(minutes=10))
    one = sorted(tuple(r) for r in late_rows(*args).collect())
    many = sorted(tuple(r) for r in late_rows(*args, rows_per_bucket=50).collect())
    assert one and one == many
