"""Readers, inline tables, missing tables and the command-line job list."""

from __future__ import annotations

import pytest

from blockboard.__main__ import _convert
from blockboard.operators import labels
from blockboard.sources import schemas
from blockboard.sources import tables as src
from blockboard.sources.inline import inline_values
from cases import ALIASES, BASE_REGISTRY, registry
from data import source


def test_tables_read_with_declared_schemas(spark):
    for name in src.RELAY_TABLES:
        df = src.read_table(spark, source("sf0.01"), name)
        assert df.schema == schemas.SCHEMAS[name]


def test_inline_alias_table_labels_like_a_stored_one(spark):
    inline = inline_values(spark, ALIASES, ["k", "v"])
    assert inline.columns == ["k", "v"] and inline.count() == 4
    got = labels.resolve_labels(registry(spark, BASE_REGISTRY), inline)
    orgs = {r.builder_pubkey[:4] + r.builder_pubkey[-1]: r.org for r in got.collect()}
    assert orgs["0xaaa"] == "alpha" and orgs["0xeee"] == "beta" and orgs["0xccc"] == "0xcccccc..cccccc"
    assert orgs["0x999"] == "idle"


def test_command_line_values_follow_defaults():
    assert _convert("12", 10) == 12
    assert _convert("1,7", (1, 7, 30)) == (1, 7)
    assert _convert("2026-06-30", None) == "2026-06-30"


def test_rows_up_to_now_counts_against_its_own_clock(spark):
    from blockboard.plans import breakdowns

    row = breakdowns.rows_up_to_now(spark, source("odd")).first()
    stamps = src.deliveries(spark, source("odd")).select("inserted_at").toPandas()["inserted_at"]
    assert row.n == int((stamps.dropna() <= row.now_ts).sum())


def test_command_line_runs_a_job(spark, scratch, capsys):
    import os

    from blockboard.__main__ import main

    out = os.path.join(scratch, "counts")
    args = ["window_row_count", "--source", source("sf0.001"), "--as-of", "2026-06-30 08:00:00", "--write", out]
    assert main(args) == 0
    row = spark.read.parquet(out).first()
    assert row.as_of.isoformat() == "2026-06-30T08:00:00" and row.total > 0
