"""Mixing sources to target weights by Poisson replication.

Each source gets a mean repetition rate that brings its share of the text to a
target weight.  Each document draws its number of copies from the Poisson
distribution with that mean, by inverting it at a number hashed from the
document, so that a rerun gives the same corpus.  Copies then go to hashed
places in one global shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from blockboard.llm.tables import attach, packed, stored

#: A mean above this is drawn as a sum of draws with smaller means.
LARGEST_MEAN = 32
#: Counts that one such draw can reach; more has no measurable probability.
LARGEST_DRAW = 160


def repetition_rates(
    docs: DataFrame, weights: dict[str, float] | None, smoothing: float, size: float
) -> DataFrame:
    """One row per source: ``source`` and ``rate``, its mean number of copies."""
    mass = docs.groupBy("source").agg(
        F.sum(F.coalesce(F.length("text"), F.lit(0)) + F.lit(1)).cast("double").alias("mass")
    )
    mass = stored(mass, "source-mass")
    if weights is None:
        weighted = mass.withColumn("weight", F.pow("mass", F.lit(smoothing)))
    else:
        given = docs.sparkSession.createDataFrame(list(weights.items()), "named string, weight double")
        named = F.coalesce("source", F.lit("")) == F.col("named")
        weighted = mass.join(given, named, "left").select("source", "mass", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    total = weighted.agg(F.sum("mass").alias("mass"), F.sum("weight").alias("weight")).first()
    per_weight = size * (total["mass"] or 0.0) / (total["weight"] or 1.0)
    return weighted.select("source", (F.lit(per_weight) * F.col("weight") / F.col("mass")).alias("rate"))


def _cumulative(mean: Column) -> Column:
    """P(X <= k) for k from 0 to LARGEST_DRAW, X Poisson with ``mean``."""
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("upto"))
    steps = F.aggregate(
        F.sequence(F.lit(1), F.lit(LARGEST_DRAW)),
        start,
        lambda s, k: F.struct(
            (s["p"] * mean / k).alias("p"),
            F.array_append(s["upto"], F.element_at(s["upto"], -1) + s["p"] * mean / k).alias("upto"),
        ),
    )
    return steps["upto"]


def mix_sources(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    smoothing: float = 0.7,
    size: float = 1.0,
    seed: int = 20,
) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights.

    ``weights`` gives each source's share of the mixed text, in characters; a
    source that it does not name gets none, and NULL counts as "".  Without
    ``weights``, shares follow each source's text size to the power
    ``smoothing``.  ``size`` is the mixed text's expected size against the
    input's.  Needs the columns doc_id, text and source.

    Returns one row per copy with the input's columns and ``repeat``, the copy's
    number from 1 (an input column of that name is replaced).  Repeated rows
    draw the same count.  Rows with NULL or empty text take part like others.
    An empty table gives an empty table.
    """
    rates = repetition_rates(docs, weights, smoothing, size)
    draws = F.greatest(F.ceil(F.col("rate") / LARGEST_MEAN), F.lit(1)).cast("int")
    table = stored(
        rates.select(
            "source", F.struct(draws.alias("draws"), _cumulative(F.col("rate") / draws).alias("upto")).alias("law")
        ),
        "repetition-laws",
    )
    kept = docs.drop("repeat")
    rows = kept.select(
        packed(kept).alias("row"), "source", F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw_key")
    )
    rows = attach(rows, table, ["source"], "law")

    def drawn(part: Column) -> Column:
        uniform = F.shiftrightunsigned(F.xxhash64("draw_key", part), 11) * F.lit(2.0**-53)
        return F.size(F.filter(F.col("law.upto"), lambda p: p <= uniform))

    copies = F.aggregate(F.sequence(F.lit(1), F.col("law.draws")), F.lit(0), lambda n, part: n + drawn(part))
    copied = rows.withColumn("copies", copies).where("copies > 0").select(
        "row", "draw_key", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("repeat")
    )
    place = F.xxhash64("draw_key", "repeat", F.lit(seed))
    return (
        copied.withColumn("place", place)
        .repartition("place")
        .sortWithinPartitions("place")
        .select("row.*", "repeat")
    )
