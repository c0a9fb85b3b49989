"""Day-by-day and whole-table activity of builder keys and organisations.

All daily jobs count each tick's closed day (``T - 1 day <= ts <= T``) once,
then work on one row per key (or organisation) and day: ranks, runs and
day-over-day changes are window functions partitioned by day or by key over
those small counts, never over raw rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockboard.functions import time as t
from blockboard.functions.numbers import percent_tenths
from blockboard.operators import counts as c
from blockboard.operators import labels, ranking
from blockboard.plans import params
from blockboard.plans.registry import registry_latest_by_key
from blockboard.plans.storage import SNAPSHOT
from blockboard.sources import tables as src

KEY = "builder_pubkey"
Day = date | str | None


def builder_daily_counts(spark: SparkSession, source: str) -> DataFrame:
    """``(as_of, builder_pubkey, n)`` for every day of the whole table.

    The stored form behind the daily reports; outlying timestamps make their
    own days and the NULL key is one group.
    """
    return c.daily_counts(src.deliveries(spark, source))


def builder_hourly_counts(spark: SparkSession, source: str) -> DataFrame:
    """``(hour_start, builder_pubkey, n)`` per clock hour of the whole table."""
    return c.hourly_counts(src.deliveries(spark, source))


def builder_first_last_seen(spark: SparkSession, source: str) -> DataFrame:
    """``(builder_pubkey, rows, first_seen, last_seen, active_days)`` per key.

    Two levels of aggregation -- per key and calendar day, then per key --
    count the active days without a distinct aggregate, and the first level
    runs partially before its shuffle, so a dominant key costs nothing extra.
    """
    per_day = (
        src.deliveries(spark, source)
        .where(F.col(KEY).isNotNull())
        .groupBy(KEY, F.to_date("inserted_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("inserted_at").alias("first_seen"),
            F.max("inserted_at").alias("last_seen"),
        )
    )
    return per_day.groupBy(KEY).agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.count("day").alias("active_days"),
    )


def _range(spark, source, start, end, before: int = 0):
    deliveries = src.deliveries(spark, source)
    first, last = params.resolve_range(start, end)
    counts = c.daily_counts(deliveries, first - t.DAY * before, last)
    return deliveries, first, last, counts


def _org_day(spark, source, counts) -> DataFrame:
    lab = labels.resolve_labels(src.registry(spark, source), src.aliases(spark, source))
    return ranking.org_blocks(counts, lab).join(c.day_totals(counts), "as_of")


def org_daily_share_series(
    spark: SparkSession, source: str, *, start: Day, end: Day
) -> DataFrame:
    """``(as_of, org, blocks, total, share_pct)`` for every org of every day, no limit."""
    _, _, _, counts = _range(spark, source, start, end)
    return _org_day(spark, source, counts).select(
        "as_of", "org", "blocks", "total", (F.col("blocks") * 100.0 / F.col("total")).alias("share_pct")
    )


def org_share_as_registered(spark: SparkSession, source: str, *, snapshots: str) -> DataFrame:
    """Every organisation's share of each day, labelled with the registry as it stood then.

    ``snapshots`` is a table of dated registry snapshots
    (:func:`blockboard.plans.storage.registry_snapshot_load`).  A day uses the latest one
    dated its tick's date or earlier, so a builder that is registered or relabelled later
    keeps its old label on old days.  ``(as_of, snapshot_date, org, blocks, total,
    share_pct)`` for all days holding rows; keys that the snapshot lacks, and all keys of
    days before the first one, fall under org NULL.
    """
    registries = spark.read.schema(SNAPSHOT).parquet(snapshots)
    # one date per snapshot; as a literal it needs no range join
    dates = sorted(row[0] for row in registries.select("snapshot_date").distinct().collect())
    known = F.array(*[t.date_lit(day) for day in dates]).cast("array<date>")
    latest = F.array_max(F.filter(known, lambda day: day <= F.to_date("as_of")))
    counts = c.daily_counts(src.deliveries(spark, source)).withColumn("snapshot_date", latest)
    dated = labels.resolve_labels(registries, src.aliases(spark, source), by=["snapshot_date"])
    per_org = (
        counts.withColumn("blocks", c.blocks())
        .join(dated.select("snapshot_date", KEY, "org"), ["snapshot_date", KEY], "left")
        .groupBy("as_of", "snapshot_date", "org")
        .agg(F.sum("blocks").alias("blocks"))
    )
    return per_org.join(c.day_totals(counts), "as_of").select(
        "as_of", "snapshot_date", "org", "blocks", "total", (F.col("blocks") * 100.0 / F.col("total")).alias("share_pct")
    )


def org_share_day_over_day(
    spark: SparkSession, source: str, *, start: Day, end: Day
) -> DataFrame:
    """Each organisation's share change from the previous day.

    ``(as_of, org, blocks, prev_blocks, share_pct, prev_share_pct,
    delta_pct)`` for every org with rows on day ``T`` or ``T - 1 day``; absent
    counts are 0 and so is the share of an empty day.
    """
    _, first, last, counts = _range(spark, source, start, end, before=1)
    per_day = _org_day(spark, source, counts).select(
        "as_of", "org", "blocks", (F.col("blocks") * 100.0 / F.col("total")).alias("share_pct")
    )
    prev = per_day.select(
        (F.col("as_of") + F.lit(t.DAY)).alias("as_of"),
        F.col("org").alias("_org"),
        F.col("blocks").alias("prev_blocks"),
        F.col("share_pct").alias("prev_share_pct"),
    )
    both = per_day.join(
        prev,
        (per_day["as_of"] == prev["as_of"]) & per_day["org"].eqNullSafe(prev["_org"]),
        "full",
    ).select(
        F.coalesce(per_day["as_of"], prev["as_of"]).alias("as_of"),
        F.when(per_day["as_of"].isNotNull(), per_day["org"]).otherwise(prev["_org"]).alias("org"),
        F.coalesce(F.col("blocks"), F.lit(0)).cast("bigint").alias("blocks"),
        F.coalesce(F.col("prev_blocks"), F.lit(0)).cast("bigint").alias("prev_blocks"),
        F.coalesce(F.col("share_pct"), F.lit(0.0)).alias("share_pct"),
        F.coalesce(F.col("prev_share_pct"), F.lit(0.0)).alias("prev_share_pct"),
    )
    in_range = F.col("as_of").between(t.ts_lit(t.tick_of(first)), t.ts_lit(t.tick_of(last)))
    return both.where(in_range).withColumn("delta_pct", F.col("share_pct") - F.col("prev_share_pct"))


def daily_key_ranks(counts: DataFrame) -> DataFrame:
    """``(as_of, builder_pubkey, blocks, rank)``: dense 1, 2, 3 ranks per day.

    Non-NULL keys by rows descending, ties by key ascending, so no rank is
    shared.
    """
    order = Window.partitionBy("as_of").orderBy(F.desc("n"), F.asc(KEY))
    return counts.where(F.col(KEY).isNotNull()).select(
        "as_of", KEY, F.col("n").alias("blocks"), F.row_number().over(order).cast("int").alias("rank")
    )


def builder_rank_movement(
    spark: SparkSession, source: str, *, start: Day, end: Day
) -> DataFrame:
    """``(as_of, builder_pubkey, blocks, rank, prev_rank)`` over a date range.

    ``prev_rank`` is the key's rank the day before (also for the day before
    the range), NULL if it had no rows then.
    """
    _, first, last, counts = _range(spark, source, start, end, before=1)
    by_day = Window.partitionBy(KEY).orderBy("as_of")
    day_before = F.lag("as_of").over(by_day) == F.col("as_of") - F.lit(t.DAY)
    ranks = daily_key_ranks(counts).withColumn("prev_rank", F.when(day_before, F.lag("rank").over(by_day)))
    in_range = F.col("as_of").between(t.ts_lit(t.tick_of(first)), t.ts_lit(t.tick_of(last)))
    return ranks.where(in_range).select("as_of", KEY, "blocks", "rank", "prev_rank")


def builder_concentration_daily(
    spark: SparkSession, source: str, *, start: Day, end: Day
) -> DataFrame:
    """``(as_of, total, keyed, keys, top1_pct, top5_pct, hhi)`` per day with keyed rows.

    Shares ``s_k`` are of the day's keyed rows; ``hhi`` is ``10000 * sum s_k^2``.
    """
    _, _, _, counts = _range(spark, source, start, end)
    keyed = F.col(KEY).isNotNull()
    order = Window.partitionBy("as_of").orderBy(F.col(KEY).isNull(), F.desc("n"), F.asc(KEY))
    ranked = counts.withColumn("_rank", F.when(keyed, F.row_number().over(order)))
    per_day = ranked.groupBy("as_of").agg(
        F.sum("n").alias("total"),
        F.sum(F.when(keyed, F.col("n")).otherwise(0)).alias("keyed"),
        F.count(F.col(KEY)).alias("keys"),
        F.max(F.when(keyed, F.col("n"))).alias("_top1"),
        F.sum(F.when(keyed & (F.col("_rank") <= 5), F.col("n")).otherwise(0)).alias("_top5"),
        F.sum(F.when(keyed, F.col("n").cast("double") * F.col("n"))).alias("_squares"),
    )
    return per_day.where(F.col("keyed") > 0).select(
        "as_of",
        F.col("total").cast("bigint").alias("total"),
        F.col("keyed").cast("bigint").alias("keyed"),
        F.col("keys").cast("bigint").alias("keys"),
        (F.col("_top1") * 100.0 / F.col("keyed")).alias("top1_pct"),
        (F.col("_top5") * 100.0 / F.col("keyed")).alias("top5_pct"),
        (F.col("_squares") * 10000.0 / (F.col("keyed").cast("double") * F.col("keyed"))).alias("hhi"),
    )


def consecutive_days_above_threshold(
    spark: SparkSession, source: str, *, start: Day, end: Day, above: int = 10
) -> DataFrame:
    """``(builder_pubkey, run_days, first_as_of, last_as_of)``: each key's longest run.

    A run is a maximal set of consecutive ticks on which the key has more
    than ``above`` rows; among equally long runs the earliest wins.  Classic
    gaps and islands: consecutive ticks minus their row number per key give a
    constant island id.
    """
    _, _, _, counts = _range(spark, source, start, end)
    hot = counts.where(F.col(KEY).isNotNull() & (F.col("n") > above)).select(KEY, "as_of")
    seq = F.row_number().over(Window.partitionBy(KEY).orderBy("as_of"))
    island = F.timestamp_add("DAY", -seq, F.col("as_of"))
    runs = (
        hot.withColumn("_island", island)
        .groupBy(KEY, "_island")
        .agg(
            F.count(F.lit(1)).cast("int").alias("run_days"),
            F.min("as_of").alias("first_as_of"),
            F.max("as_of").alias("last_as_of"),
        )
    )
    best = Window.partitionBy(KEY).orderBy(F.desc("run_days"), F.asc("first_as_of"))
    return (
        runs.withColumn("_best", F.row_number().over(best))
        .where("_best = 1")
        .select(KEY, "run_days", "first_as_of", "last_as_of")
    )


#: Slots of twelve seconds in a day.
SLOTS_PER_DAY = 7200


def builder_retention(spark: SparkSession, source: str) -> DataFrame:
    """How many builders that first delivered on a slot day deliver again on each later one.

    ``(cohort_day, days_later, builders, active, active_pct)``: ``builders`` is the size
    of the cohort, the keys whose first active day is ``cohort_day``.  Each key's set of
    active days is merged within tasks before the only shuffle of deliveries, and a set
    holds a number per day at most.
    """
    day = F.floor(F.col("slot") / SLOTS_PER_DAY)
    keyed = src.deliveries(spark, source).where(F.col(KEY).isNotNull())
    days = keyed.groupBy(KEY).agg(F.collect_set(day).alias("days"))
    later = days.select(F.array_min("days").alias("cohort_day"), F.explode("days").alias("day"))
    active = later.groupBy("cohort_day", (F.col("day") - F.col("cohort_day")).alias("days_later")).agg(
        F.count(F.lit(1)).alias("active")
    )
    # all of a cohort are active on its first day
    size = F.max(F.when(F.col("days_later") == 0, F.col("active"))).over(Window.partitionBy("cohort_day"))
    return active.withColumn("builders", size).select(
        "cohort_day", "days_later", "builders", "active", (F.col("active") * 100.0 / F.col("builders")).alias("active_pct")
    )


#: The cumulative-sum score that a steady series exceeds in one case of twenty.
SHIFTED_ABOVE = 1.36


def share_change_points(spark: SparkSession, source: str, *, start: Day, end: Day) -> DataFrame:
    """The day on which each organisation's share of blocks shifted most, and whether lastingly.

    ``(org, score, shifted, change_as_of, before_pct, after_pct)``.  The shares are the
    tenths of a percent that the reports print, 0 on days without the organisation.
    Their running sum is compared with that of an even series; where it is furthest
    away, the share changed.  ``score`` is this distance by standard deviation and root
    of the number of days.  A share that never changes has score 0 and no such day.
    """
    _, first, last, counts = _range(spark, source, start, end)
    n = (last - first).days + 1
    tenths = percent_tenths(F.col("blocks"), F.col("total")).cast("bigint")
    number = F.datediff("as_of", t.date_lit(first)) + 1
    shares = _org_day(spark, source, counts).groupBy("org").agg(
        F.map_from_entries(F.collect_list(F.struct(number, tenths))).alias("shares")
    )
    series = shares.select("org", "shares", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("i")).select(
        "org", "i", F.coalesce(F.try_element_at("shares", "i"), F.lit(0)).alias("s")
    )
    org = Window.partitionBy("org")
    series = series.select(
        "org", "i", F.sum("s").over(org.orderBy("i")).alias("sum"), F.sum("s").over(org).alias("all"),
        F.sum(F.col("s") * F.col("s")).over(org).alias("squares"),
    )
    # whole numbers, n times the distance, so that ties are exact
    away = F.abs(n * F.col("sum") - F.col("i") * F.col("all"))
    top = series.where((F.col("i") < n) | (F.lit(n) == 1)).groupBy("org").agg(
        F.max(F.struct(away.alias("away"), (-F.col("i")).alias("less"), "sum", "all", "squares")).alias("top")
    ).select("org", "top.*", (-F.col("top.less")).alias("k"))
    spread = n * F.col("squares") - F.col("all") * F.col("all")
    score = F.when(spread > 0, F.col("away") / F.sqrt(spread.cast("double") * n)).otherwise(0.0)
    tick = t.ts_lit(t.tick_of(first)) + F.make_dt_interval(F.col("k"))
    return top.select(
        "org", score.alias("score"), (score > SHIFTED_ABOVE).alias("shifted"), F.when(spread > 0, tick).alias("change_as_of"),
        F.when(spread > 0, F.col("sum") / F.col("k") / 10).alias("before_pct"),
        F.when(spread > 0, (F.col("all") - F.col("sum")) / (n - F.col("k")) / 10).alias("after_pct"),
    )


def org_subtotals(spark: SparkSession, source: str) -> DataFrame:
    """Delivered blocks and their value by day, organisation and builder, with all subtotals.

    ``(level, day, org, builder_pubkey, blocks, value_wei)``.  ``level`` is total, day,
    org, day_org or day_org_builder; columns that a level does not group by are NULL.
    A key has the label of its latest registry row, so every level adds up to the total.
    Repeated ids count once, and rows without ``inserted_at`` are left out.  Deliveries
    are summed per day and key first; the levels are made from these sums.
    """
    rows = src.deliveries(spark, source).where(F.col("inserted_at").isNotNull())
    rows = rows.select("id", F.to_date("inserted_at").alias("day"), KEY, "value").dropDuplicates(["id"])
    sums = rows.groupBy("day", KEY).agg(F.count(F.lit(1)).alias("blocks"), F.sum("value").alias("value_wei"))
    latest = labels.resolve_labels(registry_latest_by_key(spark, source), src.aliases(spark, source))
    labelled = sums.join(latest.select(KEY, "org"), KEY, "left")
    levels = {"total": [], "day": ["day"], "org": ["org"], "day_org": ["day", "org"], "day_org_builder": ["day", "org", KEY]}
    grouped = labelled.groupingSets(list(levels.values()), "day", "org", KEY).agg(
        F.grouping_id().alias("left_out"), F.sum("blocks").alias("blocks"), F.sum("value_wei").cast("decimal(38,0)").alias("value_wei")
    )
    # a bit for each column that the level leaves out, the last column's lowest
    names = {sum(bit for bit, name in ((4, "day"), (2, "org"), (1, KEY)) if name not in by): level for level, by in levels.items()}
    level = F.coalesce(*[F.when(F.col("left_out") == bits, F.lit(name)) for bits, name in names.items()])
    return grouped.select(level.alias("level"), "day", "org", KEY, "blocks", "value_wei")
