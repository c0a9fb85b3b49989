"""Streaming jobs: daily counts, reports and digests as days close, and ingest.

Each job reads the delivery table as a stream (``folder`` with ``glob``,
defaulting to the source folder's delivery table), runs over everything
available now, and stops; started again with the same ``output`` it resumes
from its checkpoint in ``output/_checkpoint``.  Each returns its sink table
read back.
"""

from __future__ import annotations

from datetime import time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockboard.functions import time as t
from blockboard.operators import counts as c
from blockboard.operators import reports as r
from blockboard.session import run_folder
from blockboard.sinks import merge
from blockboard.sinks import tables as sink
from blockboard.sources import schemas
from blockboard.sources import tables as src
from blockboard.streaming import daily

KEY = "builder_pubkey"
Delay = timedelta | str


def _stream(spark, source, folder, glob, max_files_per_trigger):
    if folder:
        return daily.delivery_stream(spark, folder, glob, max_files_per_trigger)
    return daily.table_stream(spark, source, src.DELIVERIES, max_files_per_trigger)


def stream_daily_builder_counts(
    spark: SparkSession,
    source: str,
    *,
    at: str | time | timedelta = t.DEFAULT_AT,
    delay: Delay = daily.DEFAULT_DELAY,
    output: str | None = None,
    folder: str | None = None,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """``(as_of, builder_pubkey, n)`` for every closed day, each appended once.

    The Parquet file sink commits each micro-batch exactly once, so a restart
    neither loses nor repeats a day.
    """
    out = output or run_folder(spark, "stream_daily_counts")
    stream = _stream(spark, source, folder, glob, max_files_per_trigger)
    counts = daily.closed_day_counts(stream, at, delay)
    daily.run_available(counts, f"{out}/_checkpoint", path=f"{out}/counts")
    return spark.read.schema(schemas.DAILY_COUNTS).parquet(f"{out}/counts")


def _closed_days_job(spark, source, name, publish, at, delay, output, folder, glob, max_files):
    out = output or run_folder(spark, name)
    stream = _stream(spark, source, folder, glob, max_files)

    def on_batch(counts: DataFrame, batch_id: int) -> None:
        counts = counts.persist()
        try:
            days = counts.select("as_of").distinct()
            publish(counts, days, out)
        finally:
            counts.unpersist()

    daily.run_available(daily.closed_day_counts(stream, at, delay), f"{out}/_checkpoint", batch=on_batch)
    return out


def stream_daily_leaderboard(
    spark: SparkSession,
    source: str,
    *,
    at: str | time | timedelta = t.DEFAULT_AT,
    delay: Delay = daily.DEFAULT_DELAY,
    above: int = 10,
    limit: int = 20,
    output: str | None = None,
    folder: str | None = None,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The builder leaderboard of each day as it closes, ranked once per day.

    ``(as_of, pos, builder_pubkey, blocks, description)``, labelled with the
    registry as it stands when the day closes.
    """

    def publish(counts, days, out):
        board = r.leaderboard_series(counts, src.registry(spark, source), days, above, limit)
        sink.publish_report_rows(board, f"{out}/rows")

    out = _closed_days_job(
        spark, source, "stream_leaderboard", publish, at, delay, output, folder, glob, max_files_per_trigger
    )
    return sink.read_report_rows(spark, f"{out}/rows", schemas.LEADERBOARD_ROWS).drop("report_date")


def stream_daily_org_share(
    spark: SparkSession,
    source: str,
    *,
    at: str | time | timedelta = t.DEFAULT_AT,
    delay: Delay = daily.DEFAULT_DELAY,
    limit: int = 10,
    output: str | None = None,
    folder: str | None = None,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The organisation share report of each day as it closes: ``(as_of, pos, org, blocks, share)``."""

    def publish(counts, days, out):
        share = r.org_share_series(counts, src.registry(spark, source), src.aliases(spark, source), limit)
        sink.publish_report_rows(share, f"{out}/rows")

    out = _closed_days_job(
        spark, source, "stream_org_share", publish, at, delay, output, folder, glob, max_files_per_trigger
    )
    return sink.read_report_rows(spark, f"{out}/rows", schemas.ORG_SHARE_ROWS).drop("report_date")


def stream_report_digests(
    spark: SparkSession,
    source: str,
    *,
    at: str | time | timedelta = t.DEFAULT_AT,
    delay: Delay = daily.DEFAULT_DELAY,
    output: str | None = None,
    folder: str | None = None,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Digest messages of both reports for each day as it closes, in the report sink.

    Returns the sink: ``(report, report_date, as_of, message)``.
    """

    def publish(counts, days, out):
        registry = src.registry(spark, source)
        board = r.leaderboard_series(counts, registry, days)
        share = r.org_share_series(counts, registry, src.aliases(spark, source))
        sink.publish_digests(r.digests(board, share, days), f"{out}/sink")

    out = _closed_days_job(
        spark, source, "stream_digests", publish, at, delay, output, folder, glob, max_files_per_trigger
    )
    return sink.read_sink(spark, f"{out}/sink")


def stream_intraday_builder_counts(
    spark: SparkSession,
    source: str,
    *,
    at: str | time | timedelta = t.DEFAULT_AT,
    delay: Delay = daily.DEFAULT_DELAY,
    output: str | None = None,
    folder: str | None = None,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running ``(as_of, builder_pubkey, n)`` of open and recent days, upserted each trigger.

    The stream runs in update mode: each trigger emits the current count of
    every (day, key) that changed, and those rows replace their earlier
    values in the sink, one day partition at a time.  Rows for days the
    watermark has passed are dropped and their state discarded.
    """
    out = output or run_folder(spark, "stream_intraday_counts")
    path = f"{out}/counts"
    stream = _stream(spark, source, folder, glob, max_files_per_trigger)

    def on_batch(updates: DataFrame, batch_id: int) -> None:
        updates = updates.withColumn("day", F.to_date("as_of")).persist()
        try:
            merge.upsert_counts(spark, path, updates)
        finally:
            updates.unpersist()

    daily.run_available(
        daily.closed_day_counts(stream, at, delay), f"{out}/_checkpoint", mode="update", batch=on_batch
    )
    return merge.read_current_counts(spark, path)


def stream_deliveries_ingest(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    folder: str | None = None,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream deliveries into a table, keeping one row per id; returns the table.

    Each micro-batch appends only the ids the table lacks (see
    :func:`blockboard.sinks.merge.append_new_ids`), so the table itself is
    the deduplication state: no per-id state store grows with the feed, and
    a re-executed batch appends nothing twice.
    """
    out = output or run_folder(spark, "stream_ingest")
    path = f"{out}/deliveries"
    stream = _stream(spark, source, folder, glob, max_files_per_trigger)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            merge.append_new_ids(spark, path, batch)
        finally:
            batch.unpersist()

    daily.run_available(stream, f"{out}/_checkpoint", batch=on_batch)
    return sink.read_partitioned(spark, path, schemas.PAYLOAD_DELIVERIES)


def stream_late_rows_dropped(
    spark: SparkSession,
    source: str,
    *,
    at: str | time | timedelta = t.DEFAULT_AT,
    delay: Delay = daily.DEFAULT_DELAY,
    output: str | None = None,
    folder: str | None = None,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Rows the streaming day counts dropped as late, per closed day.

    Runs the streaming daily counts, then reconciles each emitted day with a
    batch recount of the same input: ``(as_of, streamed, recounted,
    dropped)``, ``dropped = recounted - streamed``, the rows whose day had
    already closed when they arrived.
    """
    out = output or run_folder(spark, "stream_late_rows")
    streamed = stream_daily_builder_counts(
        spark,
        source,
        at=at,
        delay=delay,
        output=out,
        folder=folder,
        glob=glob,
        max_files_per_trigger=max_files_per_trigger,
    )
    if folder:
        reader = spark.read.schema(schemas.PAYLOAD_DELIVERIES)
        batch = (reader.option("pathGlobFilter", glob) if glob else reader).parquet(folder)
    else:
        batch = src.deliveries(spark, source)
    return dropped_rows(batch, c.daily_counts(batch, at=at), streamed, delay)


def dropped_rows(deliveries: DataFrame, counts: DataFrame, streamed: DataFrame, delay: Delay) -> DataFrame:
    """``(as_of, streamed, recounted, dropped)`` for every day that the stream has closed.

    ``counts`` are the daily counts of all ``deliveries``, and ``streamed`` those that
    the stream emitted for the same rows.
    """
    per_day = streamed.groupBy("as_of").agg(F.sum("n").alias("streamed"))
    recount = c.day_totals(counts).withColumnRenamed("total", "recounted")
    # the final watermark has closed every day before it, also days that lost all rows
    newest = deliveries.agg(F.max("inserted_at")).first()[0]
    if newest is None:
        closed = recount.where(F.lit(False))
    else:
        closed = recount.where(F.col("as_of") < t.ts_lit(newest - t.parse_duration(delay)))
    counted = F.coalesce("streamed", F.lit(0)).cast("bigint")
    return closed.join(per_day, "as_of", "left").select(
        "as_of",
        counted.alias("streamed"),
        F.col("recounted").cast("bigint").alias("recounted"),
        (F.col("recounted") - counted).cast("bigint").alias("dropped"),
    )


def stream_payment_match(
    spark: SparkSession,
    source: str,
    *,
    within: Delay = "1 day",
    delay: Delay = "2 days",
    output: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Each delivered block with its payment measurements, matched as both arrive.

    A measurement matches the delivery of its block hash that it follows by ``within`` at
    most.  ``(id, block_hash, inserted_at, measured_at, value, proposer_payment_wei,
    gap_wei)``, one row per distinct id, measurement time and payment, appended once.
    Either side waits for the other; rows that are more than ``delay`` behind the newest
    of both streams can match no more and leave the state.
    """
    out = output or run_folder(spark, "stream_payment_match")
    late = t.spark_duration(t.parse_duration(delay))
    deliveries = _stream(spark, source, None, None, max_files_per_trigger).select(
        "id", "block_hash", "inserted_at", "value", t.ntz_to_instant(F.col("inserted_at")).alias("_delivered")
    )
    measured = daily.table_stream(spark, source, src.PROFITABILITY, max_files_per_trigger).select(
        F.col("block_hash").alias("_hash"), "measured_at", "proposer_payment_wei", t.ntz_to_instant(F.col("measured_at")).alias("_measured")
    )
    near = F.col("_measured").between(F.col("_delivered"), F.col("_delivered") + F.lit(t.parse_duration(within)))
    matches = deliveries.withWatermark("_delivered", late).join(
        measured.withWatermark("_measured", late), (F.col("block_hash") == F.col("_hash")) & near
    )
    # one event time is left, by which the state of seen matches is dropped as well
    once = matches.drop("_delivered", "_hash").dropDuplicates(["id", "_measured", "proposer_payment_wei"])
    gap = (F.col("proposer_payment_wei") - F.col("value")).cast("decimal(38,0)").alias("gap_wei")
    rows = once.select("id", "block_hash", "inserted_at", "measured_at", "value", "proposer_payment_wei", gap)
    daily.run_available(rows, f"{out}/_checkpoint", path=f"{out}/matches")
    return spark.read.schema(rows.schema).parquet(f"{out}/matches")


def stream_builder_sessions(
    spark: SparkSession,
    source: str,
    *,
    pause: Delay = "6 hours",
    delay: Delay = daily.DEFAULT_DELAY,
    output: str | None = None,
    folder: str | None = None,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Each builder's unbroken runs of deliveries, appended once it has been silent for ``pause``.

    ``(builder_pubkey, first_at, last_at, blocks)``.  In a run each row comes less than
    ``pause`` after the one before; repeated rows count each time, and rows without key
    or ``inserted_at`` not at all.  Rows that come after their run was emitted are dropped.
    """
    out = output or run_folder(spark, "stream_sessions")
    stream = _stream(spark, source, folder, glob, max_files_per_trigger)
    rows = stream.where(F.col(KEY).isNotNull() & F.col("inserted_at").isNotNull())
    rows = rows.select(KEY, "inserted_at", t.ntz_to_instant(F.col("inserted_at")).alias("_event"))
    # a window takes in a row at its very end, so it ends before the pause does
    session = F.session_window("_event", t.spark_duration(t.parse_duration(pause) - timedelta(microseconds=1)))
    runs = rows.withWatermark("_event", t.spark_duration(t.parse_duration(delay))).groupBy(session, KEY).agg(
        F.min("inserted_at").alias("first_at"), F.max("inserted_at").alias("last_at"), F.count(F.lit(1)).alias("blocks")
    )
    runs = runs.select(KEY, "first_at", "last_at", "blocks")
    daily.run_available(runs, f"{out}/_checkpoint", path=f"{out}/runs")
    return spark.read.schema(runs.schema).parquet(f"{out}/runs")
