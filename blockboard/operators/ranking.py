"""The two report rankings, over counts of ``(group, key, n)``.

One ranking serves a single moment, every tick of a range, several lookbacks
and a stream's closed days: the group columns (``as_of`` by default) tell them
apart.  Its input is the per-key counts, one row per key and group, so the
window functions here sort at most a few thousand rows per group; Spark turns
``row_number() <= limit`` into a per-partition group limit before the shuffle.

Behaviours kept on purpose, because they define what the published numbers
mean (they look unintended, but changing them would change the reports):

* a NULL key counts in the total but in no listed group, so it lands in
  ``others`` and dilutes every share;
* ``others`` is NULL when no key passes the threshold (a sum over nothing), not
  the total;
* a key registered twice is listed twice, so ``others`` can go negative;
* in the share report a key with two different descriptions counts once under
  each label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blockboard.functions.numbers import checked_int, percent_tenths, percent_text
from blockboard.operators.counts import blocks, day_totals

KEY = "builder_pubkey"
OTHERS = "others"


def _order(by: Sequence[str], *cols) -> Window:
    return Window.partitionBy(*by).orderBy(*cols)


def listed_keys(
    counts: DataFrame,
    registry: DataFrame,
    above: int = 10,
    limit: int = 20,
    by: Sequence[str] = ("as_of",),
    key: str = KEY,
) -> DataFrame:
    """``(*by, pos, key, blocks, description)``: the leaderboard without ``others``.

    Keys with more than ``above`` rows are left-joined to the registry on exact
    key (one row per registry row; NULL description when unregistered), and
    the ``limit`` rows with most blocks are kept, ties by key then
    description, ascending, NULLs last.  The description is shown raw.
    """
    by = list(by)
    reg = registry.select(key, "description")
    # Written against the aggregate's output, so Catalyst cannot push a
    # "key IS NOT NULL" below the count: the branch keeps the same scan and
    # exchange as the window total and the plan reads the fact table once.
    passes = F.when(F.col(key).isNull(), F.lit(False)).otherwise(F.col("n") > above)
    listed = (
        counts.where(passes)
        .join(reg, key, "left")
        .select(*by, key, F.col("n").alias("blocks"), "description")
    )
    rank = F.row_number().over(
        _order(by, F.desc("blocks"), F.asc_nulls_last(key), F.asc_nulls_last("description"))
    )
    top = listed.withColumn("pos", rank.cast("int")).where(F.col("pos") <= limit)
    return top.select(*by, "pos", key, "blocks", "description")


def leaderboard(
    counts: DataFrame,
    registry: DataFrame,
    groups: DataFrame,
    above: int = 10,
    limit: int = 20,
    by: Sequence[str] = ("as_of",),
    key: str = KEY,
) -> DataFrame:
    """``(*by, pos, key, blocks, description)``: the listed keys plus ``others``.

    The listed rows are :func:`listed_keys`.  Each group of ``groups`` then
    gets ``('others', total - listed sum, 'others')`` as its last row, also
    when its window is empty.
    """
    by = list(by)
    top = listed_keys(counts, registry, above, limit, by, key)
    # One aggregate per group gives the window total (over all counts) and
    # the listed sum and last position (over the kept rows).
    none = F.lit(None).cast("bigint")
    parts = counts.select(*by, F.col("n").alias("_n"), none.alias("_b"), none.alias("_p")).unionByName(
        top.select(*by, none.alias("_n"), F.col("blocks").alias("_b"), F.col("pos").cast("bigint").alias("_p"))
    )
    summary = parts.groupBy(*by).agg(
        F.sum("_n").alias("total"), F.sum("_b").alias("listed"), F.max("_p").alias("last_pos")
    )
    others = groups.select(*by).join(summary, by, "left").select(
        *by,
        (F.coalesce(F.col("last_pos"), F.lit(0)) + 1).cast("int").alias("pos"),
        F.lit(OTHERS).alias(key),
        (F.coalesce(F.col("total"), F.lit(0)) - F.col("listed")).cast("bigint").alias("blocks"),
        F.lit(OTHERS).alias("description"),
    )
    return top.unionByName(others)


def remainder(
    counts: DataFrame,
    registry: DataFrame,
    groups: DataFrame,
    above: int = 10,
    limit: int = 20,
    by: Sequence[str] = ("as_of",),
    key: str = KEY,
) -> DataFrame:
    """``(*by, total, listed, others, repeated_keys)``: how the leaderboard adds up.

    ``listed`` is NULL when no key is listed, and then so is ``others``;
    ``repeated_keys`` counts keys listed more than once.
    """
    by = list(by)
    top = listed_keys(counts, registry, above, limit, by, key)
    per_key = top.groupBy(*by, key).agg(F.count(F.lit(1)).alias("times"))
    sums = top.groupBy(*by).agg(F.sum("blocks").alias("listed"))
    repeats = per_key.groupBy(*by).agg(
        F.sum(F.when(F.col("times") > 1, 1).otherwise(0)).cast("int").alias("repeated_keys")
    )
    totals = groups.select(*by).join(day_totals(counts, by), by, "left")
    return (
        totals.join(sums, by, "left")
        .join(repeats, by, "left")
        .select(
            *by,
            F.coalesce(F.col("total"), F.lit(0)).cast("bigint").alias("total"),
            F.col("listed").cast("bigint").alias("listed"),
            (F.coalesce(F.col("total"), F.lit(0)) - F.col("listed")).cast("bigint").alias("others"),
            F.coalesce(F.col("repeated_keys"), F.lit(0)).cast("int").alias("repeated_keys"),
        )
    )


def org_blocks(
    counts: DataFrame, labels: DataFrame, by: Sequence[str] = ("as_of",), key: str = KEY
) -> DataFrame:
    """``(*by, org, blocks)`` for every organisation, no limit.

    Each key's blocks count once under every distinct (key, description)
    registry row it has; unregistered keys and the NULL key (as 0 blocks) fall
    under org NULL.
    """
    by = list(by)
    keyed = counts.select(*by, key, blocks(key).alias("blocks"))
    return (
        keyed.join(labels.select(key, "org"), key, "left")
        .groupBy(*by, "org")
        .agg(F.sum("blocks").cast("bigint").alias("blocks"))
    )


def org_share(
    counts: DataFrame,
    labels: DataFrame,
    limit: int = 10,
    by: Sequence[str] = ("as_of",),
    key: str = KEY,
) -> DataFrame:
    """``(*by, pos, org, blocks, share)``: the ``limit`` busiest organisations.

    ``blocks`` is an ``int`` (overflow fails the job); ``share`` is the
    round-half-up tenths of a percent of all window rows, printed like
    ``6.3%``.  Ties by org ascending, NULL last.  An empty window has no rows.
    """
    by = list(by)
    per_org = org_blocks(counts, labels, by, key).join(day_totals(counts, by), by)
    rank = F.row_number().over(_order(by, F.desc("blocks"), F.asc_nulls_last("org")))
    ranked = per_org.select(
        *by,
        "org",
        checked_int(F.col("blocks"), "blocks").alias("blocks"),
        percent_text(percent_tenths(F.col("blocks"), F.col("total"))).alias("share"),
    ).withColumn("pos", rank.cast("int"))
    return ranked.where(F.col("pos") <= limit).select(*by, "pos", "org", "blocks", "share")
