"""Approximate answers in bounded memory, for any table size.

* distinct builders per day -- HyperLogLog++ (``approx_count_distinct``),
  a fixed-size register array per day however many keys deliver;
* heavy hitters -- Spark's ``approx_top_k`` frequent-items sketch, a fixed
  number of tracked items per partition, merged across partitions;
* quantiles of daily per-key counts -- Greenwald-Khanna summaries
  (``percentile_approx``) of bounded size;
* distinct keys over any range of days -- HyperLogLog sketches stored per day
  and merged on reading.

Each sketch is built per partition and merged, so no raw rows are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockboard.operators import counts as c
from blockboard.operators.window import trailing_window, with_day_ticks, range_rows
from blockboard.functions import time as t
from blockboard.plans import params
from blockboard.session import run_folder
from blockboard.sinks import tables as sink
from blockboard.sources import tables as src

KEY = "builder_pubkey"
Day = date | str | None

# Relative standard deviation asked of HyperLogLog++: 2% keeps every day well
# inside a 10% error budget (five standard deviations).
DISTINCT_RSD = 0.02


def approx_distinct_builders_daily(
    spark: SparkSession, source: str, *, start: Day, end: Day, rsd: float = DISTINCT_RSD
) -> DataFrame:
    """``(as_of, approx_builders)``: estimated distinct non-NULL keys per day with keys."""
    deliveries = src.deliveries(spark, source)
    first, last = params.resolve_range(start, end)
    rows = range_rows(deliveries, first, last).select(KEY, "inserted_at")
    days = with_day_ticks(rows).where(
        F.col("as_of").between(t.ts_lit(t.tick_of(first)), t.ts_lit(t.tick_of(last)))
        & F.col(KEY).isNotNull()
    )
    return days.groupBy("as_of").agg(
        F.approx_count_distinct(KEY, rsd).cast("double").alias("approx_builders")
    )


def approx_builder_heavy_hitters(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime | str | None = None,
    lookback: timedelta | str | int = "1 day",
    phi: float = 0.01,
    eps: float = 0.001,
) -> DataFrame:
    """``(builder_pubkey, est_blocks)``: keys holding at least ``phi`` of the keyed rows.

    Every key with a true share of at least ``phi`` is reported, none below
    ``phi - eps``, and each estimate is within ``eps`` of the keyed rows.  The
    sketch tracks ``8 / eps`` items, which bounds its error by about
    ``eps / 2`` of the rows; a key is reported when its estimate reaches
    ``phi - eps / 2``.
    """
    deliveries = src.deliveries(spark, source)
    moment = params.resolve_as_of(as_of)
    keyed = trailing_window(deliveries, moment, lookback).select(KEY).where(F.col(KEY).isNotNull())
    k = math.ceil(1 / (phi - eps))
    tracked = math.ceil(8 / eps)
    sketch = keyed.agg(
        F.count(F.lit(1)).alias("keyed"),
        F.expr(f"approx_top_k({KEY}, {k}, {tracked})").alias("top"),
    )
    items = sketch.select("keyed", F.explode("top").alias("item"))
    return items.where(
        F.col("item.count") >= F.lit(phi - eps / 2) * F.col("keyed")
    ).select(F.col("item.item").alias(KEY), F.col("item.count").cast("double").alias("est_blocks"))


def approx_daily_count_quantiles(
    spark: SparkSession,
    source: str,
    *,
    start: Day,
    end: Day,
    accuracy: int = 10_000,
) -> DataFrame:
    """``(as_of, keys, p50, p90)``: approximate quantiles of per-key daily counts.

    ``keys`` is exact; with ``accuracy`` 10,000 each quantile's rank is off by
    at most ``keys / 10,000`` positions.
    """
    deliveries = src.deliveries(spark, source)
    first, last = params.resolve_range(start, end)
    counts = c.daily_counts(deliveries, first, last).where(F.col(KEY).isNotNull())
    q = counts.groupBy("as_of").agg(
        F.count(F.lit(1)).alias("keys"),
        F.percentile_approx("n", [0.5, 0.9], accuracy).alias("q"),
    )
    return q.select(
        "as_of",
        F.col("keys").cast("bigint").alias("keys"),
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
    )


SUMMARIES = T.StructType(
    [
        T.StructField("as_of", T.TimestampNTZType()),
        T.StructField("builders", T.BinaryType()),
        T.StructField("proposers", T.BinaryType()),
        T.StructField("day", T.DateType()),
    ]
)


def store_day_summaries(deliveries: DataFrame, path: str) -> None:
    """Add a sketch of its builders and proposers for each day that ``path`` lacks.

    Stored days are left unchanged.  To renew one after late deliveries, remove its
    partition first.
    """
    days = with_day_ticks(deliveries.select("inserted_at", "builder_pubkey", "proposer_pubkey"))
    days = days.withColumn("day", F.to_date("as_of"))
    stored = sink.read_if_present(deliveries.sparkSession, path, SUMMARIES)
    if stored is not None:
        days = days.join(stored.select("day"), "day", "left_anti")
    sketches = days.groupBy("as_of", "day").agg(
        F.hll_sketch_agg("builder_pubkey").alias("builders"), F.hll_sketch_agg("proposer_pubkey").alias("proposers")
    )
    sink.replace_partitions(sketches, path, ["day"])


def distinct_in_ranges(summaries: DataFrame, spans: Sequence[int]) -> DataFrame:
    """``(span_days, as_of, builders, proposers)`` for the ranges that end on each stored day.

    Each summary is merged into the ranges that it belongs to; deliveries are not read.
    """
    span = F.explode(F.array(*[F.lit(days) for days in spans])).alias("span_days")
    each = summaries.select("*", span).withColumn("later", F.explode(F.sequence(F.lit(0), F.col("span_days") - 1)))
    each = each.withColumn("as_of", F.col("as_of") + F.make_dt_interval(F.col("later")))
    each = each.join(summaries.select("as_of"), "as_of", "left_semi")
    numbers = [F.hll_sketch_estimate(F.hll_union_agg(name)).cast("double").alias(name) for name in ("builders", "proposers")]
    return each.groupBy("span_days", "as_of").agg(*numbers)


def distinct_builders_any_range(
    spark: SparkSession, source: str, *, spans: tuple[int, ...] = (7, 30), output: str | None = None
) -> DataFrame:
    """Approximate numbers of distinct builders and proposers over ranges of days.

    Days that ``output`` lacks are summarised there, and the answers are merged from the
    stored summaries (HyperLogLog sketches, about 2 % off).  One row per span and day
    holding rows, for the range that ends on it; a key active on several days counts
    once, and NULL keys not at all.
    """
    out = output or run_folder(spark, "day_summaries")
    store_day_summaries(src.deliveries(spark, source), out)
    return distinct_in_ranges(sink.read_partitioned(spark, out, SUMMARIES), spans)
