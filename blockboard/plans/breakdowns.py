"""The building blocks of the two reports, each runnable on its own.

These jobs expose the intermediate results of the reports -- the window's
rows, its counts, the threshold, the registry joins, the remainder and the
share text -- so that a number in a posted report can be traced back.  All
take ``as_of`` (default: the latest tick of the data) and ``lookback``
(default one day) and read the fact table once.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockboard.functions import numbers as num
from blockboard.functions import time as t
from blockboard.functions.text import short_key
from blockboard.operators import counts as c
from blockboard.operators import labels, ranking
from blockboard.operators import reports as r
from blockboard.operators.window import trailing_window
from blockboard.plans import params
from blockboard.sources import tables as src

When = datetime | str | None
Lookback = timedelta | str | int


def _window(spark: SparkSession, source: str, as_of: When):
    deliveries = src.deliveries(spark, source)
    return deliveries, params.resolve_as_of(as_of)


def trailing_window_filter(
    spark: SparkSession, source: str, *, as_of: When = None, lookback: Lookback = "1 day"
) -> DataFrame:
    """The delivery rows of the trailing window: ``(id, inserted_at, builder_pubkey)``.

    Both bounds included, repeats kept as stored, NULL keys kept.
    """
    deliveries, moment = _window(spark, source, as_of)
    return trailing_window(deliveries, moment, lookback).select("id", "inserted_at", "builder_pubkey")


def window_row_count(
    spark: SparkSession, source: str, *, as_of: When = None, lookback: Lookback = "1 day"
) -> DataFrame:
    """``(as_of, total)``: all rows of the window, NULL keys included; 0 if empty."""
    deliveries, moment = _window(spark, source, as_of)
    return trailing_window(deliveries, moment, lookback).select("inserted_at").agg(
        t.ts_lit(moment).alias("as_of"), F.count(F.lit(1)).alias("total")
    )


def blocks_per_builder(
    spark: SparkSession, source: str, *, as_of: When = None, lookback: Lookback = "1 day"
) -> DataFrame:
    """``(builder_pubkey, blocks)`` per exact key; the NULL key shows 0 blocks."""
    deliveries, moment = _window(spark, source, as_of)
    counts = c.window_counts(deliveries, moment, lookback)
    return counts.select("builder_pubkey", c.blocks().alias("blocks"))


def builders_above_threshold(
    spark: SparkSession,
    source: str,
    *,
    as_of: When = None,
    lookback: Lookback = "1 day",
    above: int = 10,
) -> DataFrame:
    """``(builder_pubkey, blocks)`` for keys with strictly more than ``above`` rows."""
    deliveries, moment = _window(spark, source, as_of)
    counts = c.window_counts(deliveries, moment, lookback)
    return counts.where(F.col("builder_pubkey").isNotNull() & (F.col("n") > above)).select(
        "builder_pubkey", F.col("n").alias("blocks")
    )


def builder_counts_with_description(
    spark: SparkSession, source: str, *, as_of: When = None, lookback: Lookback = "1 day"
) -> DataFrame:
    """``(builder_pubkey, blocks, description)``: every key left-joined to the registry.

    One row per matching registry row (a key registered twice gives two),
    NULL description when unregistered; no threshold, no limit.
    """
    deliveries, moment = _window(spark, source, as_of)
    counts = c.window_counts(deliveries, moment, lookback)
    reg = src.registry(spark, source).select("builder_pubkey", "description")
    return counts.join(reg, "builder_pubkey", "left").select(
        "builder_pubkey", c.blocks().alias("blocks"), "description"
    )


def top_builders_by_blocks(
    spark: SparkSession,
    source: str,
    *,
    as_of: When = None,
    lookback: Lookback = "1 day",
    k: int = 20,
) -> DataFrame:
    """``(pos, builder_pubkey, blocks, description)``: the ``k`` busiest registry rows.

    No threshold; ties by key then description, ascending, NULLs last.
    """
    deliveries, moment = _window(spark, source, as_of)
    counts = c.window_counts(deliveries, moment, lookback)
    top = ranking.listed_keys(counts, src.registry(spark, source), above=0, limit=k)
    return top.select("pos", "builder_pubkey", "blocks", "description")


def others_remainder(
    spark: SparkSession,
    source: str,
    *,
    as_of: When = None,
    lookback: Lookback = "1 day",
    above: int = 10,
    limit: int = 20,
) -> DataFrame:
    """``(total, listed, others)``: how the leaderboard's remainder row is made."""
    deliveries, moment = _window(spark, source, as_of)
    counts = c.window_counts(deliveries, moment, lookback)
    rem = ranking.remainder(
        counts, src.registry(spark, source), r.moment(deliveries, moment), above, limit
    )
    return rem.select("total", "listed", "others")


def builder_counts_with_org(
    spark: SparkSession, source: str, *, as_of: When = None, lookback: Lookback = "1 day"
) -> DataFrame:
    """``(builder_pubkey, blocks, org)``: every key with its resolved labels.

    One row per distinct (key, description) registry row; unregistered keys
    and the NULL key get org NULL.
    """
    deliveries, moment = _window(spark, source, as_of)
    counts = c.window_counts(deliveries, moment, lookback)
    lab = labels.resolve_labels(src.registry(spark, source), src.aliases(spark, source))
    return counts.join(lab.select("builder_pubkey", "org"), "builder_pubkey", "left").select(
        "builder_pubkey", c.blocks().alias("blocks"), "org"
    )


def blocks_per_org(
    spark: SparkSession, source: str, *, as_of: When = None, lookback: Lookback = "1 day"
) -> DataFrame:
    """``(org, blocks)`` for every organisation label of the window, no limit."""
    deliveries, moment = _window(spark, source, as_of)
    counts = c.window_counts(deliveries, moment, lookback)
    lab = labels.resolve_labels(src.registry(spark, source), src.aliases(spark, source))
    return ranking.org_blocks(counts, lab).select("org", "blocks")


def share_percent_text(
    spark: SparkSession, source: str, *, as_of: When = None, lookback: Lookback = "1 day"
) -> DataFrame:
    """``(builder_pubkey, blocks, tenths, share)``: each key's share of all window rows.

    ``tenths`` is ``1000 * blocks / total`` rounded half up in exact integer
    arithmetic and ``share`` its text, such as ``6.3%``.
    """
    deliveries, moment = _window(spark, source, as_of)
    counts = c.window_counts(deliveries, moment, lookback)
    # written against the counts, so the key filter stays above the one scan
    has_key = F.when(F.col("builder_pubkey").isNull(), F.lit(False)).otherwise(F.col("n") > 0)
    keyed = counts.where(has_key).join(c.day_totals(counts), "as_of")
    tenths = num.percent_tenths(F.col("n"), F.col("total"))
    return keyed.select(
        "builder_pubkey",
        F.col("n").alias("blocks"),
        num.checked_int(tenths, "tenths").alias("tenths"),
        num.percent_text(tenths).alias("share"),
    )


def shortened_key_labels(spark: SparkSession, source: str) -> DataFrame:
    """``(builder_pubkey, short_key)`` for every distinct key of deliveries or registry."""
    keys = (
        src.deliveries(spark, source)
        .select("builder_pubkey")
        .unionByName(src.registry(spark, source).select("builder_pubkey"))
        .where(F.col("builder_pubkey").isNotNull())
        .distinct()
    )
    return keys.select("builder_pubkey", short_key(F.col("builder_pubkey")).alias("short_key"))


def rows_up_to_now(spark: SparkSession, source: str) -> DataFrame:
    """``(now_ts, n)``: deliveries recorded at or before the clock, read once."""
    now = t.utc_now()
    rows = src.deliveries(spark, source).select("inserted_at")
    return rows.where(F.col("inserted_at") <= t.ts_lit(now)).agg(
        t.ts_lit(now).alias("now_ts"), F.count(F.lit(1)).alias("n")
    )
