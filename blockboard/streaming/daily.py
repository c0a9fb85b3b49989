"""Streaming daily counts, and the reports that rank each day once it closes.

The stream keeps one counter per key per open day in the state store.  A day
``T`` covers ``T - 1 day <= inserted_at <= T``: a tumbling window of one day
plus one microsecond, sliding by one day and offset to the tick time, so a row
stamped exactly on a tick falls in both days.  The watermark trails the newest
``inserted_at`` seen by ``delay`` and moves between micro-batches: day ``T`` is
emitted once, by the first micro-batch that runs with the watermark past
``T`` (rows of that batch still count), and rows for it arriving in any later
batch are dropped.  A batch rerun of that day repairs it.

Watermarks need a ``timestamp`` event time, while the tables hold
``timestamp_ntz``; the conversion goes through epoch microseconds, so it does
not depend on the session time zone.

Ranking cannot run on the stream itself (a sort over an unbounded input), so
it runs in ``foreachBatch`` over the days each micro-batch closes -- a few
thousand count rows -- and publishes by replacing those days' partitions,
which makes a re-executed batch harmless.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockboard.functions import time as t
from blockboard.sources import schemas
from blockboard.sources import tables as src

KEY = "builder_pubkey"
DEFAULT_DELAY = "10 minutes"


def table_stream(
    spark: SparkSession, source: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Table ``name`` of a source folder as a stream, be it one file or a folder of part files."""
    reader = spark.readStream.schema(schemas.SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # a stream can't start from the path of a single file, but from a pattern that fits it alone
    path = src.table_path(source, name)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def delivery_stream(
    spark: SparkSession,
    folder: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Deliveries arriving as Parquet files in ``folder``, with the declared schema.

    ``glob`` picks the files of the folder to read, by default all.
    """
    reader = spark.readStream.schema(schemas.PAYLOAD_DELIVERIES)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def day_window(event: str, at: str | time | timedelta = t.DEFAULT_AT) -> F.Column:
    """The closed-day window column over an event-time instant."""
    return F.window(
        event,
        t.spark_duration(t.DAY + timedelta(microseconds=1)),
        t.spark_duration(t.DAY),
        t.spark_duration(t.time_of_day(at)),
    )


def closed_day_counts(
    stream: DataFrame,
    at: str | time | timedelta = t.DEFAULT_AT,
    delay: timedelta | str = DEFAULT_DELAY,
    key: str = KEY,
    ts: str = "inserted_at",
) -> DataFrame:
    """``(as_of, key, n)`` per day and key; in append mode, once the day closes.

    NULL keys form one group and NULL timestamps fall in no day.
    """
    rows = stream.select(key, t.ntz_to_instant(F.col(ts)).alias("_event"))
    counts = (
        rows.withWatermark("_event", t.spark_duration(t.parse_duration(delay)))
        .groupBy(day_window("_event", at).alias("_day"), key)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    as_of = t.instant_to_ntz(F.col("_day.start") + F.lit(t.DAY))
    return counts.select(as_of.alias("as_of"), key, "n")


def run_available(
    df: DataFrame,
    checkpoint: str,
    *,
    mode: str = "append",
    path: str | None = None,
    batch: Callable[[DataFrame, int], None] | None = None,
) -> None:
    """Run a streaming query over everything available now, then stop.

    Either writes to a Parquet file sink at ``path`` (exactly once, through
    the sink's own log) or hands each micro-batch to ``batch``.  Restarting
    with the same ``checkpoint`` resumes after the last committed batch.
    """
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if batch is not None:
        writer = writer.foreachBatch(batch)
    else:
        writer = writer.format("parquet").option("path", path)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
