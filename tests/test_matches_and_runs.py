"""Streamed payment matches and delivery runs, with restarts, on rows made up for the test."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq

from blockboard.plans import streams
from blockboard.sources import schemas

START = datetime(2024, 1, 1)


def file(spark, path, table, rows):
    """One Parquet file of ``table``, with NULL in the columns that ``rows`` lack."""
    schema = schemas.SCHEMAS[table]
    full = [tuple(row.get(name) for name in schema.fieldNames()) for row in rows]
    pq.write_table(spark.createDataFrame(full, schema).toArrow(), path)


def after(hours=0.0, **more):
    return START + timedelta(hours=hours, **more)


def test_measurements_match_within_a_day_and_once(spark, scratch):
    def delivery(id, block, at, value):
        return {"id": id, "block_hash": block, "inserted_at": at, "value": None if value is None else Decimal(value)}

    def measure(block, at, payment):
        return {"block_hash": block, "measured_at": at, "proposer_payment_wei": None if payment is None else Decimal(payment)}

    big = 10**24
    deliveries = [
        delivery(1, "x", START, big), delivery(1, "x", START, big), delivery(2, "y", after(5), None),
        delivery(3, "z", None, 1), delivery(4, "x", after(1), 7), delivery(5, "alone", START, 1),
    ]
    measured = [
        measure("x", START, big + 2), measure("x", START, big + 2), measure("x", after(24), None),
        measure("x", after(24, microseconds=1), 1), measure("y", after(4), 1), measure("y", after(6), 3),
        measure("z", after(1), 1), measure("elsewhere", after(1), 1),
    ]
    file(spark, f"{scratch}/payload_deliveries.parquet", "payload_deliveries", deliveries)
    file(spark, f"{scratch}/block_profitability.parquet", "block_profitability", measured)
    want = [
        (1, START, Decimal(2)), (1, after(24), None), (2, after(6), None), (4, after(24), None),
        (4, after(24, microseconds=1), Decimal(-6)),
    ]
    for _ in range(2):
        rows = streams.stream_payment_match(spark, scratch, output=f"{scratch}/out").collect()
        assert sorted((row.id, row.measured_at, row.gap_wei) for row in rows) == want


def test_runs_are_appended_once_after_their_silence(spark, scratch):
    def rows(*times, key="a"):
        return [{"builder_pubkey": key, "inserted_at": at} for at in times]

    pause = timedelta(hours=6)
    first = rows(START, after(5.999), after(5.999)) + rows(after(5.999) + pause, after(20)) + rows(after(1), None, key="b") + rows(after(2), key=None)
    folder = f"{scratch}/files"
    spark.createDataFrame([], "a int").write.parquet(folder)
    given = {"output": f"{scratch}/out", "folder": folder, "glob": "deliveries*.parquet"}
    file(spark, f"{folder}/deliveries1.parquet", "payload_deliveries", first)
    closed = [("a", START, after(5.999), 3), ("a", after(5.999) + pause, after(5.999) + pause, 1), ("b", after(1), after(1), 1)]
    for _ in range(2):
        got = streams.stream_builder_sessions(spark, scratch, **given).collect()
        assert sorted(map(tuple, got)) == closed
    file(spark, f"{folder}/deliveries2.parquet", "payload_deliveries", rows(after(22)) + rows(after(40), key="c"))
    got = streams.stream_builder_sessions(spark, scratch, **given).collect()
    assert sorted(map(tuple, got)) == sorted([*closed, ("a", after(20), after(22), 2)])
