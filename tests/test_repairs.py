"""Repair jobs on small tables: late reports, readmission from quarantine, dated registries.

All keys, labels and amounts are made up for the tests.
"""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

import cases
from blockboard.operators import counts as c
from blockboard.plans import repairs, storage, trends
from blockboard.sinks import merge
from blockboard.sinks import tables as sink
from blockboard.sources import schemas


def write(spark, folder, deliveries, registry=cases.BASE_REGISTRY):
    deliveries.write.mode("overwrite").parquet(f"{folder}/payload_deliveries.parquet")
    known = spark.createDataFrame([{"builder_pubkey": k, "description": d} for k, d in registry], schemas.BLOCK_BUILDERS)
    known.write.mode("overwrite").parquet(f"{folder}/block_builders.parquet")
    cases.aliases(spark).write.mode("overwrite").parquet(f"{folder}/builder_aliases.parquet")


def messages(rows):
    return {(row.report, row.as_of.day): row.message for row in rows}


def test_only_days_that_lost_rows_are_republished(spark, scratch):
    noon = [datetime(2024, 1, day, 12) for day in (1, 2, 3, 5)]
    arrived = [(cases.A, noon[0])] * 12 + [(cases.B, noon[2])] * 14 + [(cases.A, noon[3])]
    late = [(cases.B, noon[0])] * 15 + [(cases.A, noon[1])] * 11
    source, counts, reports = (f"{scratch}/{name}" for name in ("source", "counts", "reports"))
    write(spark, source, cases.deliveries(spark, arrived + late))
    emitted = c.daily_counts(cases.deliveries(spark, arrived)).where("as_of < timestamp_ntz'2024-01-05 00:00'")
    emitted.write.parquet(counts)
    sent = repairs.day_digests(spark, source, emitted).withColumn(
        "message", F.when(F.dayofmonth("as_of") == 4, "as sent").otherwise(F.col("message"))
    )
    sink.publish_digests(sent, reports)
    before = messages(sink.read_sink(spark, reports).collect())
    assert {day for _, day in before} == {2, 4}

    rows = repairs.late_reports_repair(spark, source, counts=counts, reports=reports).collect()
    assert {(row.as_of.day, row.repaired) for row in rows} == {(2, True), (3, True), (4, False)}
    after = messages(rows)
    assert len(rows) == len(after) == 6
    assert all(after[report, 4] == "as sent" for report, _ in after)
    whole = messages(repairs.day_digests(spark, source, c.daily_counts(cases.deliveries(spark, arrived + late))).collect())
    assert all(after[report, day] == whole[report, day] for report, day in after if day != 4)
    assert all(before[report, 2] != after[report, 2] for report, _ in after)

    files = set(sink.read_sink(spark, reports).inputFiles())
    again = repairs.late_reports_repair(spark, source, counts=counts, reports=reports)
    assert messages(again.collect()) == after
    assert set(sink.read_sink(spark, reports).inputFiles()) == files


@pytest.fixture
def ingested(spark, scratch):
    """Ids 0 and 1 are clean, 2 and 3 are respelled, 4 is no key, 5 has no time."""
    keys = [cases.A, None, " " + cases.A.upper() + "\n", cases.B.upper(), "0xnokey", cases.C.upper()]
    rows = [(key, None if k == 5 else cases.STAMP) for k, key in enumerate(keys)]
    deliveries = cases.deliveries(spark, rows)
    deliveries.unionByName(deliveries).write.parquet(f"{scratch}/source/payload_deliveries.parquet")
    storage.deliveries_ingest(spark, f"{scratch}/source", output=f"{scratch}/table")
    return f"{scratch}/table"


def check_readmitted(spark, table):
    rows = storage.quarantine_readmit(spark, table).collect()
    assert sorted((row.id, row.builder_pubkey, row.readmitted) for row in rows if row.id != 1) == [
        (0, cases.A, False), (2, cases.A, True), (3, cases.B, True)
    ]
    assert len(rows) == 4
    assert sorted(row.id for row in storage.read_quarantine(spark, table).collect()) == [4, 5]


def test_respelled_keys_return_from_quarantine_once(spark, ingested):
    check_readmitted(spark, ingested)
    check_readmitted(spark, ingested)


@pytest.mark.parametrize("step", ["replace_rows", "finish_pending"])
def test_a_stopped_readmission_is_completed_by_the_next_run(spark, ingested, monkeypatch, step):
    """The run stops before the new quarantine is staged, or when it is staged but not in place."""
    whole, calls = getattr(merge, step), []

    def stops(*args, **kwargs):
        calls.append(step)
        if step == "finish_pending" and len(calls) == 1:
            return whole(*args, **kwargs)
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patched:
        patched.setattr(merge, step, stops)
        with pytest.raises(RuntimeError, match="stopped for the test"):
            storage.quarantine_readmit(spark, ingested)
    check_readmitted(spark, ingested)


def test_quarantine_may_become_empty(spark, scratch):
    cases.deliveries(spark, [(cases.A.upper(), cases.STAMP)]).write.parquet(f"{scratch}/source/payload_deliveries.parquet")
    storage.deliveries_ingest(spark, f"{scratch}/source", output=f"{scratch}/table")
    assert [row.readmitted for row in storage.quarantine_readmit(spark, f"{scratch}/table").collect()] == [True]
    assert storage.read_quarantine(spark, f"{scratch}/table").isEmpty()


def test_a_relabelled_builder_keeps_its_label_on_old_days(spark, scratch):
    days = [datetime(2024, 1, day, 7) for day in (1, 2, 3)]
    write(spark, scratch, cases.deliveries(spark, [(key, day) for day in days for key in (cases.A, cases.A, cases.B, None)]))
    snapshots = f"{scratch}/snapshots"
    for day, label in ((date(2024, 1, 2), "alpha-1"), (date(2024, 1, 3), "renamed")):
        write(spark, f"{scratch}/{day}", cases.deliveries(spark, []), [(cases.A, label)])
        storage.registry_snapshot_load(spark, f"{scratch}/{day}", run_date=day, output=snapshots)
    rows = trends.org_share_as_registered(spark, scratch, snapshots=snapshots).collect()
    assert {(row.as_of.day, row.snapshot_date and row.snapshot_date.day, row.org, row.blocks, row.total, row.share_pct) for row in rows} == {
        (1, None, None, 3, 4, 75.0),
        (2, 2, "alpha", 2, 4, 50.0), (2, 2, None, 1, 4, 25.0),
        (3, 3, "renamed", 2, 4, 50.0), (3, 3, None, 1, 4, 25.0),
    }
