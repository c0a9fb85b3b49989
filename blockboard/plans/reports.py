"""The report jobs: daily runs, date-range series, digests and publishing.

Every job is a function of ``(spark, source, **parameters)``: ``source`` is the
folder holding the relay tables, parameters default as described in
:mod:`blockboard.plans.params`, and jobs that publish write under ``output``
(by default a new folder under ``spark.checkpoint.dir``) and return what they
published, read back from the table.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockboard.functions import time as t
from blockboard.operators import reports as r
from blockboard.plans import params
from blockboard.session import run_folder
from blockboard.sinks import merge
from blockboard.sinks import tables as sink
from blockboard.sources import schemas
from blockboard.sources import tables as src
from blockboard.sources.inline import inline_values


def _publish_day(
    spark: SparkSession,
    rows: DataFrame,
    digest: DataFrame,
    output: str,
    schema: T.StructType,
    as_of: datetime,
) -> DataFrame:
    """Publish one day's rows and digest; return the rows read back, in rank order."""
    sink.publish_report_day(rows, f"{output}/rows", as_of.date())
    sink.publish_digests(digest, f"{output}/digests")
    back = sink.read_report_rows(spark, f"{output}/rows", schema)
    return back.where(F.col("report_date") == t.date_lit(as_of)).orderBy("pos")


def daily_builder_leaderboard(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime | str | None = None,
    lookback: timedelta | str | int = "1 day",
    above: int = 10,
    limit: int = 20,
    output: str | None = None,
) -> DataFrame:
    """The daily builder leaderboard, published with its digest.

    Builders with more than ``above`` delivered rows in the trailing window,
    the ``limit`` busiest with their raw registry descriptions, plus
    ``('others', total - listed, 'others')``.  Rows go to ``output/rows``
    (partition ``report_date``) and the digest to ``output/digests``; a rerun
    for the same date replaces that date.  Returns
    ``(builder_pubkey, blocks, description)`` in rank order.
    """
    deliveries = src.deliveries(spark, source)
    moment = params.resolve_as_of(as_of)
    rows = r.leaderboard_at(deliveries, src.registry(spark, source), moment, lookback, above, limit)
    rows = rows.cache()
    digest = r.digests(rows, None, r.moment(deliveries, moment))
    out = output or run_folder(spark, "daily_builder_leaderboard")
    back = _publish_day(spark, rows, digest, out, schemas.LEADERBOARD_ROWS, moment)
    rows.unpersist()
    return back.select("builder_pubkey", "blocks", "description")


def daily_org_share(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime | str | None = None,
    lookback: timedelta | str | int = "1 day",
    limit: int = 10,
    aliases: Mapping[str, str] | None = None,
    output: str | None = None,
) -> DataFrame:
    """The daily organisation share report, published with its digest.

    The ``limit`` organisations with most delivered rows in the trailing
    window, with ``int`` block counts and text shares of all window rows.
    ``aliases`` maps description texts to organisations in place of the stored
    alias table.  Publishes like :func:`daily_builder_leaderboard`; returns
    ``(org, blocks, share)`` in rank order.
    """
    if aliases is None:
        alias_rows = src.aliases(spark, source)
    else:
        alias_rows = inline_values(spark, list(aliases.items()), ["k", "v"])
    deliveries = src.deliveries(spark, source)
    moment = params.resolve_as_of(as_of)
    rows = r.org_share_at(
        deliveries, src.registry(spark, source), alias_rows, moment, lookback, limit
    ).cache()
    digest = r.digests(None, rows, r.moment(deliveries, moment))
    out = output or run_folder(spark, "daily_org_share")
    back = _publish_day(spark, rows, digest, out, schemas.ORG_SHARE_ROWS, moment)
    rows.unpersist()
    return back.select("org", "blocks", "share")


def weekly_org_share(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime | str | None = None,
    limit: int = 10,
) -> DataFrame:
    """The organisation share report over a trailing week: ``(org, blocks, share)``."""
    deliveries = src.deliveries(spark, source)
    moment = params.resolve_as_of(as_of)
    rows = r.org_share_at(
        deliveries, src.registry(spark, source), src.aliases(spark, source), moment, "7 days", limit
    )
    return rows.select("org", "blocks", "share")


def multi_lookback_leaderboard(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime | str | None = None,
    lookback_days: tuple[int, ...] = (1, 7, 30),
    above: int = 10,
    limit: int = 20,
) -> DataFrame:
    """Leaderboards for several lookbacks ending at one ``as_of``, in one scan.

    Returns ``(lookback_days, pos, builder_pubkey, blocks, description)``.
    """
    deliveries = src.deliveries(spark, source)
    moment = params.resolve_as_of(as_of)
    counts = r.multi_lookback_counts(deliveries, moment, list(lookback_days))
    groups = spark.createDataFrame([(d,) for d in lookback_days], "lookback_days int")
    return r.ranking.leaderboard(
        counts, src.registry(spark, source), groups, above, limit, by=["lookback_days"]
    )


def _series_inputs(spark, source, start, end, at) -> tuple[DataFrame, DataFrame]:
    """Daily counts of the range and its ticks."""
    deliveries = src.deliveries(spark, source)
    first, last = params.resolve_range(start, end)
    return r.range_counts(deliveries, first, last, at), t.tick_range(spark, first, last, at)


def builder_leaderboard_series(
    spark: SparkSession,
    source: str,
    *,
    start: date | str,
    end: date | str,
    at: str | time | timedelta = t.DEFAULT_AT,
    above: int = 10,
    limit: int = 20,
) -> DataFrame:
    """The daily leaderboard for every tick of a date range, in one job.

    Equal to :func:`daily_builder_leaderboard` at each tick; every tick has
    its ``others`` row, also with an empty window.  Returns
    ``(as_of, pos, builder_pubkey, blocks, description)``.
    """
    counts, ticks = _series_inputs(spark, source, start, end, at)
    return r.leaderboard_series(counts, src.registry(spark, source), ticks, above, limit)


def org_share_series(
    spark: SparkSession,
    source: str,
    *,
    start: date | str,
    end: date | str,
    at: str | time | timedelta = t.DEFAULT_AT,
    limit: int = 10,
) -> DataFrame:
    """The daily organisation share report for every tick of a date range.

    Returns ``(as_of, pos, org, blocks, share)``; ticks with empty windows
    have no rows.
    """
    counts, _ = _series_inputs(spark, source, start, end, at)
    return r.org_share_series(counts, src.registry(spark, source), src.aliases(spark, source), limit)


def series_digests(
    spark: SparkSession,
    source: str,
    start: date | str,
    end: date | str,
    at: str | time | timedelta = t.DEFAULT_AT,
    reports: tuple[str, ...] = (r.LEADERBOARD, r.ORG_SHARE),
    counts: DataFrame | None = None,
) -> DataFrame:
    """``(report, as_of, message)`` for the chosen reports over a date range.

    Both reports read one count of the range (the plan reuses its exchange);
    ``counts`` may hold daily counts computed earlier, covering at least the
    range.
    """
    if counts is None:
        counts = r.range_counts(src.deliveries(spark, source), start, end, at)
    else:
        bounds = (t.ts_lit(t.tick_of(start, at)), t.ts_lit(t.tick_of(end, at)))
        counts = counts.where(F.col("as_of").between(*bounds))
    ticks = t.tick_range(spark, start, end, at)
    registry = src.registry(spark, source)
    board = share = None
    if r.LEADERBOARD in reports:
        board = r.leaderboard_series(counts, registry, ticks)
    if r.ORG_SHARE in reports:
        share = r.org_share_series(counts, registry, src.aliases(spark, source))
    return r.digests(board, share, ticks)


def report_digest(
    spark: SparkSession,
    source: str,
    *,
    start: date | str,
    end: date | str,
    at: str | time | timedelta = t.DEFAULT_AT,
) -> DataFrame:
    """Digest messages of both reports for every tick of a date range.

    One row ``(report, as_of, message)`` per report and tick; a tick without
    rows gets a header-only table.
    """
    first, last = params.resolve_range(start, end)
    return series_digests(spark, source, first, last, at)


def report_sink(
    spark: SparkSession,
    source: str,
    *,
    start: date | str,
    end: date | str,
    at: str | time | timedelta = t.DEFAULT_AT,
    output: str | None = None,
) -> DataFrame:
    """Publish the digests of a date range to the report sink; return its contents.

    The sink is partitioned by ``report`` and ``report_date`` and each write
    replaces only the days it carries, so rerunning a range (or any part of
    it, in any order) leaves one row per report and day.
    """
    first, last = params.resolve_range(start, end)
    path = output or run_folder(spark, "report_sink")
    sink.publish_digests(series_digests(spark, source, first, last, at), path)
    return sink.read_sink(spark, path)


def daily_stats_run(
    spark: SparkSession,
    source: str,
    *,
    run_date: date | str | None = None,
    at: str | time | timedelta = t.DEFAULT_AT,
    output: str | None = None,
) -> DataFrame:
    """The scheduled daily run: both digests for the run date's tick, published.

    The two reports run independently: each is computed and published on its
    own, and a failure of one is raised only after the other was published.
    Missed earlier dates are not caught up.  Returns ``(report, as_of,
    message)`` for the run date, read back from the sink.
    """
    day = params.resolve_run_date(run_date)
    path = output or run_folder(spark, "daily_stats_run")
    failures = []
    for report in (r.LEADERBOARD, r.ORG_SHARE):
        try:
            sink.publish_digests(series_digests(spark, source, day, day, at, (report,)), path)
        except Exception as exc:  # one report's failure must not block the other
            failures.append((report, exc))
    if failures:
        report, exc = failures[0]
        raise RuntimeError(f"daily run for {day}: report {report} failed") from exc
    back = sink.read_sink(spark, path).where(F.col("report_date") == t.date_lit(day))
    return back.select("report", "as_of", "message")


PUBLISHED = "report string, report_date date"


def _runs(days: list[date], size: int) -> list[tuple[date, date]]:
    """Cut sorted dates into runs of consecutive dates of at most ``size`` days."""
    runs: list[tuple[date, date]] = []
    for day in days:
        if runs and (day - runs[-1][1]).days == 1 and (day - runs[-1][0]).days < size:
            runs[-1] = (runs[-1][0], day)
        else:
            runs.append((day, day))
    return runs


def report_backfill_resume(
    spark: SparkSession,
    source: str,
    *,
    start: date | str,
    end: date | str,
    at: str | time | timedelta = t.DEFAULT_AT,
    output: str | None = None,
    chunk_days: int = 7,
    max_chunks: int | None = None,
) -> DataFrame:
    """Backfill both digests over a date range, resumably; return the sink.

    The days still to publish are counted in one pass into ``output/_counts``;
    they are then published in chunks of ``chunk_days`` consecutive dates.  After
    each chunk's digests are in the sink (``output/sink``), its dates are
    recorded in ``output/_published``; a later call with the same ``output``
    skips the recorded dates and runs the rest.  ``max_chunks`` bounds the
    work of one call.  A chunk that died after publishing but before being
    recorded is simply published again, replacing its own partitions, so no
    day is ever missing or doubled.  Returns ``(report, report_date, as_of,
    message)`` for the range.
    """
    first, last = params.resolve_range(start, end)
    out = output or run_folder(spark, "report_backfill")
    ledger = f"{out}/_published"
    done: set[date] = set()
    published = merge.read_if_present(spark, ledger, T.StructType.fromDDL(PUBLISHED))
    if published is not None:
        per_day = published.groupBy("report_date").agg(F.countDistinct("report").alias("n"))
        done = {row["report_date"] for row in per_day.where("n = 2").collect()}
    days = [first + timedelta(days=i) for i in range((last - first).days + 1)]
    runs = _runs([d for d in days if d not in done], chunk_days)
    runs = runs[:max_chunks] if max_chunks is not None else runs
    if runs:
        # Count the days still to publish once and store the counts beside
        # the sink: every chunk then ranks and renders from that small table
        # without scanning the fact table again.
        counts_path = f"{out}/_counts"
        counts = r.range_counts(src.deliveries(spark, source), runs[0][0], runs[-1][1], at)
        counts.write.mode("overwrite").parquet(counts_path)
        counts = spark.read.schema(schemas.DAILY_COUNTS).parquet(counts_path)
    for lo, hi in runs:
        digests = series_digests(spark, source, lo, hi, at, counts=counts)
        sink.publish_digests(digests, f"{out}/sink")
        record = [(report, lo + timedelta(days=i)) for i in range((hi - lo).days + 1)
                  for report in (r.LEADERBOARD, r.ORG_SHARE)]
        spark.createDataFrame(record, PUBLISHED).write.mode("append").parquet(ledger)
    back = sink.read_sink(spark, f"{out}/sink")
    return back.where(F.col("report_date").between(t.date_lit(first), t.date_lit(last)))
