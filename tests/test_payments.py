"""Profit and payment jobs against plain Python over small tables made up for the test."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from blockboard.plans import payments, reports
from blockboard.sources import schemas

TICK = datetime(2026, 5, 3, 8)
BIG = 10**24


def _write(spark, folder, name, rows):
    schema = schemas.SCHEMAS[name]
    full = [tuple(row.get(field) for field in schema.fieldNames()) for row in rows]
    spark.createDataFrame(full, schema).write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture
def relay(spark, scratch):
    def delivery(id, at, key, block, value):
        value = None if value is None else Decimal(value)
        return {"id": id, "inserted_at": at, "builder_pubkey": key, "block_hash": block, "value": value}

    def measure(block, at, payment, profit, key="m", slot=7200):
        payment = None if payment is None else Decimal(payment)
        return {
            "block_hash": block, "measured_at": at, "proposer_payment_wei": payment,
            "builder_profit_wei": Decimal(profit), "builder_pubkey": key, "slot": slot,
        }

    early, late = datetime(2026, 5, 2, 12), datetime(2026, 5, 6)
    first = delivery(1, early, "a", "x", BIG)
    _write(spark, scratch, "payload_deliveries", [
        first, first, delivery(2, TICK, "a", "y", 5), delivery(3, early, None, "z", 7),
        delivery(4, early, "b", "unmeasured", 1), delivery(5, None, "a", "x", 1),
    ])
    again = measure("x", late, BIG - 3, -2)
    _write(spark, scratch, "block_profitability", [
        measure("x", early, 1, 1), again, again, measure("y", early, None, 9), measure("y", early, 8, 4, slot=14399),
        measure("z", late, None, 6, None), measure("elsewhere", early, 1, 1),
    ])
    _write(spark, scratch, "block_builders", [
        {"builder_pubkey": "a", "description": "one"}, {"builder_pubkey": "b", "description": "One"},
    ])
    return scratch


def test_profit_takes_each_blocks_latest_measurement_once(spark, relay):
    found = {tuple(row) for row in payments.builder_profit_daily(spark, relay).collect()}
    assert found == {
        (TICK, "a", 2, 2, Decimal(2), Decimal(BIG + 5)),
        (TICK, None, 1, 1, Decimal(6), None),
        (TICK, "b", 1, 0, None, None),
        (datetime(2026, 5, 4, 8), "a", 1, 1, Decimal(4), Decimal(8)),
    }


def test_payment_gaps_and_their_table(spark, relay, scratch):
    found = {tuple(row) for row in payments.relay_payment_gap(spark, relay, output=f"{scratch}/gaps").collect()}
    assert found == {(TICK, 2, 1, 3, 1, 3, 3), (datetime(2026, 5, 4, 8), 1, 0, 0, 1, 3, 3)}
    differing = spark.read.parquet(f"{scratch}/gaps").where("differs = 'true'")
    assert sorted((row["id"], int(row["gap"])) for row in differing.collect()) == [(1, -3), (2, 3), (2, 3)]


def test_current_and_superseded_measurements(spark, relay, scratch):
    for _ in range(2):
        current = payments.profitability_ingest(spark, relay, output=f"{scratch}/measured")
        assert {(row["block_hash"], row["proposer_payment_wei"]) for row in current.collect()} == {
            ("x", BIG - 3), ("y", 8), ("z", None), ("elsewhere", 1)
        }
        assert current.count() == 4
        history = payments.read_measurements(spark, f"{scratch}/measured", "history").collect()
        assert sorted((row["block_hash"], row["builder_profit_wei"]) for row in history) == [("x", 1), ("y", 9)]


def test_relayed_part_of_measured_blocks(spark, relay):
    found = {tuple(row) for row in payments.builder_relay_share_daily(spark, relay).collect()}
    assert found == {(1, "m", 3, 2, 200 / 3), (1, None, 1, 1, 100.0)}


def test_share_with_given_aliases_needs_no_stored_map(spark, relay):
    found = reports.daily_org_share(spark, relay, as_of=TICK, aliases={"one": "first"}).collect()
    assert [tuple(row) for row in found] == [("first", 3, "60.0%"), ("One", 1, "20.0%"), (None, 0, "0.0%")]
