"""Repair of published reports after deliveries that came too late for them."""

from __future__ import annotations

from datetime import time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockboard.functions import time as t
from blockboard.operators import counts as c
from blockboard.operators import reports as r
from blockboard.plans.streams import dropped_rows
from blockboard.session import work_dir
from blockboard.sinks import tables as sink
from blockboard.sources import schemas
from blockboard.sources import tables as src
from blockboard.streaming import daily


def day_digests(spark: SparkSession, source: str, counts: DataFrame) -> DataFrame:
    """``(report, as_of, message)`` of both reports for every day of the daily ``counts``."""
    days, registry = counts.select("as_of").distinct(), src.registry(spark, source)
    board = r.leaderboard_series(counts, registry, days)
    return r.digests(board, r.org_share_series(counts, registry, src.aliases(spark, source)), days)


def late_reports_repair(
    spark: SparkSession,
    source: str,
    *,
    counts: str,
    reports: str,
    at: str | time | timedelta = t.DEFAULT_AT,
    delay: timedelta | str = daily.DEFAULT_DELAY,
) -> DataFrame:
    """Republish both reports of every closed day from which the stream dropped late rows.

    ``counts`` is the table of daily counts that the stream emitted, and ``reports`` the
    sink that it published to.  The stream's counts are compared with a recount of the
    whole delivery table.  Days that lack rows are ranked and rendered again from the
    recount, and only messages that differ replace those in the sink, so a second run
    writes nothing.  Returns the sink's closed days: ``(report, report_date, as_of,
    message, repaired)``; ``repaired`` marks the days that lost rows.
    """
    work_dir(spark)  # checkpoints go there
    deliveries = src.deliveries(spark, source)
    streamed = spark.read.schema(schemas.DAILY_COUNTS).parquet(counts)
    recount = c.daily_counts(deliveries, at=at).persist()
    try:
        closed = dropped_rows(deliveries, recount, streamed, delay)
        closed = closed.select("as_of", (F.col("dropped") > 0).alias("repaired")).checkpoint()
        late = recount.join(closed.where("repaired").select("as_of"), "as_of", "left_semi")
        published = sink.read_sink(spark, reports).select("report", "as_of", "message")
        changed = day_digests(spark, source, late).join(published, ["report", "as_of", "message"], "left_anti")
        # the sink is read to find what changed, so that is fixed before it is written
        sink.publish_digests(changed.checkpoint(), reports)
    finally:
        recount.unpersist()
    return sink.read_sink(spark, reports).join(closed, "as_of").select("report", "report_date", "as_of", "message", "repaired")
