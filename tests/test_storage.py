"""Ingest, day layout, snapshots and the two idempotent merges."""

from __future__ import annotations

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from blockboard.operators import counts as c
from blockboard.plans import storage
from blockboard.sinks import merge
from blockboard.sources import tables as src
from data import source
from rows import spark_rows

ODD = source("odd")


def test_ingest_splits_clean_and_quarantine(spark, scratch):
    out = os.path.join(scratch, "ingest")
    clean = storage.deliveries_ingest(spark, ODD, output=out)
    quarantine = storage.read_quarantine(spark, out)
    raw = src.deliveries(spark, ODD)
    assert clean.count() == clean.select("id").distinct().count()
    assert quarantine.count() == quarantine.select("id").distinct().count()
    assert clean.join(quarantine, "id").count() == 0
    assert clean.count() + quarantine.count() == raw.select("id").distinct().count()
    reasons = {r.reason for r in quarantine.select("reason").distinct().collect()}
    assert reasons == {"null_inserted_at", "bad_builder_pubkey"}
    assert quarantine.where("reason = 'bad_builder_pubkey' AND inserted_at IS NULL").count() == 0
    first = spark_rows(clean)
    again = storage.deliveries_ingest(spark, ODD, output=out)
    assert spark_rows(again) == first


def test_day_rewrite_replaces_only_its_days(spark, scratch):
    out = os.path.join(scratch, "by_day")
    day = date(2026, 6, 1)
    full = storage.deliveries_day_partitioned_write(spark, ODD, output=out)
    others_before = spark_rows(full.where(~F.col("day").eqNullSafe(F.lit(day))))
    subset = src.deliveries(spark, ODD).where(F.to_date("inserted_at") == F.lit(day)).limit(3)
    storage.write_by_day(subset, out)
    back = spark.read.schema(storage.DAY_PARTITIONED).parquet(out).select(*full.columns)
    assert back.where(F.col("day") == F.lit(day)).count() == 3
    assert spark_rows(back.where(~F.col("day").eqNullSafe(F.lit(day)))) == others_before
    nulls = src.deliveries(spark, ODD).where("inserted_at IS NULL").count()
    assert nulls > 0 and back.where(F.col("day").isNull()).count() == nulls


def test_snapshot_rerun_replaces_its_date(spark, scratch):
    out = os.path.join(scratch, "snap")
    storage.registry_snapshot_load(spark, ODD, run_date="2026-06-01", output=out)
    storage.registry_snapshot_load(spark, ODD, run_date="2026-06-02", output=out)
    storage.registry_snapshot_load(spark, ODD, run_date="2026-06-02", output=out)
    stored = spark.read.schema(storage.SNAPSHOT).parquet(out)
    n = src.registry(spark, ODD).count()
    assert {r.snapshot_date: r["count"] for r in stored.groupBy("snapshot_date").count().collect()} == {
        date(2026, 6, 1): n,
        date(2026, 6, 2): n,
    }


def test_append_new_ids_is_idempotent(spark, scratch):
    target = os.path.join(scratch, "target")
    deliveries = src.deliveries(spark, ODD)
    merge.append_new_ids(spark, target, deliveries.where("id % 3 = 0"))
    merge.append_new_ids(spark, target, deliveries)
    once = spark_rows(merge.read_by_id(spark, target, deliveries.schema).drop("id_range"))
    merge.append_new_ids(spark, target, deliveries)
    assert spark_rows(merge.read_by_id(spark, target, deliveries.schema).drop("id_range")) == once
    assert once == spark_rows(deliveries.distinct())


def test_a_batch_that_comes_again_is_known_by_its_ids(spark, scratch):
    target = os.path.join(scratch, "again")
    merge.append_new_ids(spark, target, spark.range(10).withColumn("value", F.lit("stored")))
    unread = F.raise_error(F.lit("more than the ids was read")).cast("string")
    merge.append_new_ids(spark, target, spark.range(10).withColumn("value", unread))
    assert spark.read.parquet(target).where("value = 'stored'").count() == 10


def test_append_into_a_new_table(spark, scratch):
    target = os.path.join(scratch, "fresh")
    deliveries = src.deliveries(spark, ODD)
    merge.append_new_ids(spark, target, deliveries)
    assert spark_rows(merge.read_by_id(spark, target, deliveries.schema).drop("id_range")) == spark_rows(deliveries.distinct())


def test_a_batch_reads_only_the_ranges_it_touches(spark, scratch):
    """A range that the batch does not touch may even be unreadable, as its made-up content is here."""
    target = os.path.join(scratch, "ranges")
    merge.append_new_ids(spark, target, spark.range(40), per_range=10)
    for name in os.listdir(os.path.join(target, "id_range=1")):
        with open(os.path.join(target, "id_range=1", name), "w") as file:
            file.write("no parquet")
    # one old id, some stored ones and some new ones
    merge.append_new_ids(spark, target, spark.range(35, 45).union(spark.range(3, 4)), per_range=10)
    stored = merge.read_by_id(spark, target, spark.range(0).schema)
    assert sorted(row.id for row in stored.where("id_range <> 1").collect()) == [*range(10), *range(20, 45)]


def test_merged_counts_equal_a_recount_and_skip_repeats(spark, scratch):
    table = os.path.join(scratch, "counts")
    deliveries = src.deliveries(spark, ODD)
    ts = F.col("inserted_at")
    parts = [
        deliveries.where(ts < "2026-05-20"),
        deliveries.where((ts >= "2026-05-20") & (ts < "2026-06-10")),
        deliveries.where((ts >= "2026-06-10") | ts.isNull()),
    ]
    for i, part in enumerate(parts):
        merge.merge_daily_counts(spark, table, part, f"batch-{i}")
    merge.merge_daily_counts(spark, table, parts[1], "batch-1")
    merge.merge_daily_counts(spark, table, parts[0], "batch-0")
    assert spark_rows(merge.read_daily_counts(spark, table)) == spark_rows(c.daily_counts(deliveries))


@pytest.mark.parametrize("step", ["replace_partitions", "finish_pending"])
def test_merge_that_died_is_finished_by_the_next(spark, scratch, monkeypatch, step):
    deliveries = src.deliveries(spark, ODD)
    parts = [deliveries.where("id % 2 = 0"), deliveries.where("id % 2 = 1")]
    table = os.path.join(scratch, "counts")
    merge.merge_daily_counts(spark, table, parts[0], "batch-0")

    def died(*_):
        raise RuntimeError("executor lost")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(merge, step, died)
        merge.merge_daily_counts(spark, table, parts[1], "batch-1")
    merge.merge_daily_counts(spark, table, parts[1], "batch-1")
    assert spark_rows(merge.read_daily_counts(spark, table)) == spark_rows(c.daily_counts(deliveries))
