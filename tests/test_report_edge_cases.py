"""The two reports on hand-built cases, row order included.

The expected rows follow from the report definitions: a NULL key counts in
the total only, ``others`` is NULL when nothing is listed and may go
negative when a key is registered twice, shares round half up, and labels
match aliases by exact text.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from blockboard.operators import reports
from cases import (
    A,
    AS_OF,
    B,
    BASE_REGISTRY,
    C,
    D,
    E,
    STAMP,
    aliases,
    base_rows,
    deliveries,
    registry,
)


def board(spark, rows, reg):
    df = reports.leaderboard_at(deliveries(spark, rows), registry(spark, reg), AS_OF)
    return [(r.builder_pubkey, r.blocks, r.description) for r in df.orderBy("pos").collect()]


def share(spark, rows, reg):
    df = reports.org_share_at(deliveries(spark, rows), registry(spark, reg), aliases(spark), AS_OF)
    return [(r.org, r.blocks, r.share) for r in df.orderBy("pos").collect()]


E0_SHARE = [
    ("alpha", 45, "56.3%"),
    ("0xcccccc..cccccc", 12, "15.0%"),
    (None, 11, "13.8%"),
    ("beta", 10, "12.5%"),
    ("0xffffff..ffffff", 1, "1.3%"),
]


def test_base_case(spark):
    assert board(spark, base_rows(), BASE_REGISTRY) == [
        (A, 30, "alpha-1"),
        (B, 15, "alpha-2"),
        (C, 12, ""),
        (D, 11, None),
        ("others", 12, "others"),
    ]
    assert share(spark, base_rows(), BASE_REGISTRY) == E0_SHARE


def test_no_deliveries(spark):
    assert board(spark, [], BASE_REGISTRY) == [("others", None, "others")]
    assert share(spark, [], BASE_REGISTRY) == []


def test_nobody_above_threshold(spark):
    rows = [(E, STAMP)] * 10
    assert board(spark, rows, BASE_REGISTRY) == [("others", None, "others")]
    assert share(spark, rows, BASE_REGISTRY) == [("beta", 10, "100.0%")]


def test_key_registered_twice_identically(spark):
    reg = BASE_REGISTRY + [(A, "alpha-1")]
    got = board(spark, base_rows(), reg)
    assert got[:2] == [(A, 30, "alpha-1"), (A, 30, "alpha-1")]
    assert got[-1] == ("others", -18, "others")
    assert share(spark, base_rows(), reg) == E0_SHARE


def test_key_registered_twice_with_two_descriptions(spark):
    reg = BASE_REGISTRY + [(A, "alpha-2")]
    got = board(spark, base_rows(), reg)
    assert got[:2] == [(A, 30, "alpha-1"), (A, 30, "alpha-2")]
    assert got[-1] == ("others", -18, "others")
    assert share(spark, base_rows(), reg) == [("alpha", 75, "93.8%")] + E0_SHARE[1:]


def test_ties_at_the_limit(spark):
    keys = [f"k{i:02d}" for i in range(25)]
    rows = [(k, STAMP) for k in keys for _ in range(11)]
    reg = [(k, k) for k in keys]
    got = board(spark, rows, reg)
    assert got == [(k, 11, k) for k in keys[:20]] + [("others", 55, "others")]
    assert share(spark, rows, reg) == [(k, 11, "4.0%") for k in keys[:10]]


def test_only_null_keys(spark):
    rows = [(None, STAMP)] * 3
    assert board(spark, rows, BASE_REGISTRY) == [("others", None, "others")]
    assert share(spark, rows, BASE_REGISTRY) == [(None, 0, "0.0%")]


def test_labels_are_exact_text(spark):
    rows = [(k, STAMP) for k in ("abc", "p", "q", "r", "s")]
    reg = [("abc", ""), ("p", " "), ("q", "Alpha-1"), ("r", "alpha"), ("s", "alpha-3")]
    assert board(spark, rows, reg) == [("others", None, "others")]
    assert share(spark, rows, reg) == [
        ("alpha", 2, "40.0%"),
        (" ", 1, "20.0%"),
        ("Alpha-1", 1, "20.0%"),
        ("abc..abc", 1, "20.0%"),
    ]


@pytest.mark.parametrize("name, n", [("deliveries", 83), ("registry", 6)])
def test_one_row_limit_applies_after_counting(spark, name, n):
    df = {"deliveries": deliveries(spark, base_rows()), "registry": registry(spark, BASE_REGISTRY)}[name]
    assert df.agg(F.count(F.lit(1))).limit(1).first()[0] == n
