"""Jobs over the builder registry and its alias map.

The registry is a dimension table kept by hand: keys repeat, descriptions are
free text.  These jobs show how it labels keys and where it distorts the
reports (repeated keys, near-miss alias spellings, idle or missing keys).
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockboard.functions import time as t
from blockboard.functions.text import folded_label
from blockboard.operators import counts as c
from blockboard.operators import labels
from blockboard.operators.window import trailing_window
from blockboard.plans import params
from blockboard.sources import tables as src

KEY = "builder_pubkey"


def resolve_org_labels(spark: SparkSession, source: str) -> DataFrame:
    """``(builder_pubkey, description, org)`` per distinct (key, description)."""
    return labels.resolve_labels(src.registry(spark, source), src.aliases(spark, source))


def registry_alias_lookup(spark: SparkSession, source: str) -> DataFrame:
    """``(builder_pubkey, description, v)`` per stored registry row, repeats kept."""
    return labels.alias_lookup(src.registry(spark, source), src.aliases(spark, source))


def org_builder_keys(spark: SparkSession, source: str) -> DataFrame:
    """``(org, n_keys, builder_pubkeys)``: the keys carrying each label, sorted."""
    return labels.org_keys(resolve_org_labels(spark, source))


def registry_latest_by_key(spark: SparkSession, source: str) -> DataFrame:
    """One registry row per exact key: the most recently updated one.

    NULL ``updated_at`` ranks below any value; remaining ties by description
    ascending, NULL last, then by the other columns, so the pick never
    depends on row order.  An upper-case spelling stays a key of its own.
    """
    reg = src.registry(spark, source)
    newest = Window.partitionBy(KEY).orderBy(
        F.desc_nulls_last("updated_at"),
        F.asc_nulls_last("description"),
        *[F.asc_nulls_last(c) for c in ("created_at", "is_high_prio", "is_blacklisted", "collateral_wei")],
    )
    return reg.withColumn("_rank", F.row_number().over(newest)).where("_rank = 1").drop("_rank")


def registry_key_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """``(builder_pubkey, n_rows, n_descriptions, exact_repeat)`` for repeated keys.

    ``n_descriptions`` counts NULL as one value and ``''`` as another;
    ``exact_repeat`` is true when all of the key's rows are identical.
    """
    reg = src.registry(spark, source)
    row = F.struct(*[F.col(name) for name in reg.columns])
    per_key = reg.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        (
            F.countDistinct("description")
            + F.max(F.col("description").isNull().cast("int"))
        ).cast("bigint").alias("n_descriptions"),
        (F.countDistinct(row) == 1).alias("exact_repeat"),
    )
    return per_key.where(F.col("n_rows") > 1)


def alias_near_misses(spark: SparkSession, source: str) -> DataFrame:
    """``(description, k, v, n_keys)``: descriptions that miss an alias by case or spacing.

    A description that equals no alias exactly but whose trimmed,
    space-collapsed, lower-cased text equals that of an alias.  Its builders
    are *not* merged into the organisation; this job shows where a registry
    fix would merge them.  Lookalike characters are not folded.
    """
    reg = src.registry(spark, source).where(F.col("description").isNotNull())
    aliases = src.aliases(spark, source)
    per_desc = reg.groupBy("description").agg(F.countDistinct(KEY).alias("n_keys"))
    unmatched = per_desc.join(aliases, F.col("description") == F.col("k"), "left_anti")
    folded_aliases = aliases.select("k", "v", folded_label(F.col("k")).alias("_fold"))
    return unmatched.join(
        folded_aliases, folded_label(F.col("description")) == F.col("_fold")
    ).select("description", "k", "v", "n_keys")


def idle_registered_builders(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime | str | None = None,
    lookback: timedelta | str | int = "1 day",
) -> DataFrame:
    """``(builder_pubkey, n_registry_rows)``: registered keys with no delivery in the window."""
    deliveries = src.deliveries(spark, source)
    moment = params.resolve_as_of(as_of)
    active = trailing_window(deliveries, moment, lookback).select(KEY)
    reg = src.registry(spark, source).groupBy(KEY).agg(F.count(F.lit(1)).alias("n_registry_rows"))
    return reg.join(active.where(F.col(KEY).isNotNull()).distinct(), KEY, "left_anti")


def unregistered_builder_activity(spark: SparkSession, source: str) -> DataFrame:
    """``(builder_pubkey, rows, first_seen, last_seen)`` for keys with no registry row.

    Exact text: an upper-case or padded spelling of a registered key is a
    different, unregistered key.
    """
    per_key = (
        src.deliveries(spark, source)
        .where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("inserted_at").alias("first_seen"),
            F.max("inserted_at").alias("last_seen"),
        )
    )
    return per_key.join(src.registry(spark, source).select(KEY), KEY, "left_anti")


def registered_keys(spark: SparkSession, source: str) -> DataFrame:
    """The distinct registry keys, one column ``builder_pubkey``."""
    return src.registry(spark, source).select(KEY).distinct()


def with_registration(counts: DataFrame, keys: DataFrame) -> DataFrame:
    """Counts with ``registered``: whether the key equals a registry key exactly."""
    flagged = keys.select(KEY, F.lit(True).alias("registered"))
    return counts.join(flagged, KEY, "left").withColumn(
        "registered", F.coalesce(F.col("registered"), F.lit(False))
    )


def builder_registry_coverage(
    spark: SparkSession,
    source: str,
    *,
    start=None,
    end=None,
) -> DataFrame:
    """``(as_of, total, registered, unregistered, null_key)`` for each tick of a range.

    Each row counts once however often its key is registered; ticks with
    empty days give zeros.
    """
    deliveries = src.deliveries(spark, source)
    first, last = params.resolve_range(start, end)
    counts = with_registration(c.daily_counts(deliveries, first, last), registered_keys(spark, source))
    key = F.col(KEY)
    per_day = counts.groupBy("as_of").agg(
        F.sum("n").alias("total"),
        F.sum(F.when(F.col("registered"), F.col("n")).otherwise(0)).alias("registered"),
        F.sum(F.when(key.isNotNull() & ~F.col("registered"), F.col("n")).otherwise(0)).alias(
            "unregistered"
        ),
        F.sum(F.when(key.isNull(), F.col("n")).otherwise(0)).alias("null_key"),
    )
    ticks = t.tick_range(spark, first, last)
    return ticks.join(per_day, "as_of", "left").select(
        "as_of",
        *[
            F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)
            for name in ("total", "registered", "unregistered", "null_key")
        ],
    )


def registry_rules_audit(spark: SparkSession, source: str) -> DataFrame:
    """Builders that delivered although blacklisted, or blocks worth more than their collateral.

    ``(builder_pubkey, is_blacklisted, collateral_wei, blocks, uncovered,
    largest_shortfall_wei)``.  A key stored more than once is blacklisted if any of its
    rows is, and has the greatest collateral of them; none stored covers nothing.
    Repeated deliveries of an id count once.
    """
    rules = src.registry(spark, source).groupBy(KEY).agg(
        F.max("is_blacklisted").alias("is_blacklisted"), F.max("collateral_wei").alias("collateral_wei")
    )
    rows = src.deliveries(spark, source).where(F.col(KEY).isNotNull()).select("id", KEY, "value").dropDuplicates(["id"])
    shortfall = F.col("value") - F.coalesce("collateral_wei", F.lit(0).cast("decimal(38,0)"))
    audited = rows.join(rules, KEY).withColumn("shortfall", shortfall).groupBy(KEY, "is_blacklisted", "collateral_wei").agg(
        F.count(F.lit(1)).alias("blocks"),
        F.count_if(F.col("shortfall") > 0).alias("uncovered"),
        F.greatest(F.max("shortfall"), F.lit(0)).cast("decimal(38,0)").alias("largest_shortfall_wei"),
    )
    return audited.where(F.col("is_blacklisted") | (F.col("uncovered") > 0))


def _largest_org() -> Column:
    """``(less, name)`` of the ``org`` with most ``n``, ties to the first name; NULL is none."""
    named = F.struct((-F.col("n")).alias("less"), F.col("org").alias("name"))
    return F.min(F.when(F.col("org").isNotNull(), named))


def unregistered_org_suggestions(spark: SparkSession, source: str) -> DataFrame:
    """An organisation for each unregistered key, by the graffiti it shares with registered ones.

    ``(builder_pubkey, blocks, org, matching)``.  Each text in ``extra_data`` belongs to
    the organisation whose registered keys deliver most blocks with it.  A key is
    suggested the organisation that owns the texts of most of its blocks; ``matching``
    counts these.  Repeated deliveries of an id count once.  Blocks are counted by key and
    text before any join, so a common text costs one row per key.
    """
    rows = src.deliveries(spark, source).where(F.col(KEY).isNotNull()).select("id", KEY, "extra_data").dropDuplicates(["id"])
    mark = F.nullif(F.col("extra_data"), F.lit("")).alias("mark")
    uses = rows.groupBy(KEY, mark).agg(F.count(F.lit(1)).alias("n"))
    known = labels.resolve_labels(registry_latest_by_key(spark, source), src.aliases(spark, source)).select(KEY, "org")
    by_org = uses.where("mark is not null").join(known, KEY).groupBy("mark", "org").agg(F.sum("n").alias("n"))
    owners = by_org.groupBy("mark").agg(_largest_org().alias("owner")).select("mark", F.col("owner.name").alias("org"))
    unknown = uses.join(known, KEY, "left_anti").join(owners, "mark", "left")
    per_org = unknown.groupBy(KEY, "org").agg(F.sum("n").alias("n"))
    best = per_org.groupBy(KEY).agg(F.sum("n").alias("blocks"), _largest_org().alias("best"))
    return best.select(
        KEY, "blocks", F.col("best.name").alias("org"), F.coalesce(-F.col("best.less"), F.lit(0).cast("bigint")).alias("matching")
    )
