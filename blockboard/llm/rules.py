"""Quality rules whose thresholds follow each language and source.

Fixed limits reject sound text in one source and pass junk in another.  Here
every (lang, source) group gets its own limits, read from mergeable KLL quantile
sketches of the groups' text measures.  Everything is DataFrame functions.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, functions as F

from blockboard.llm.tables import attach, packed, stored

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
SYMBOL = "[#*$%&|<>]"

#: Fewer words than this fail.
LEAST_WORDS = 50
#: Repeated words above this percentage fail.
MOST_REPEATED = 50
#: A measure fails above its group's median plus this many times the distance from
#: the lower quartile to the median.  Junk lies above sound text, so neither
#: quantile moves far while less than half of a group is junk.
REACH = 8.0
#: A limit is at least this part of the median above it, however alike a group is.
MARGIN = 0.5
#: A limit is at most this many times that of the next wider group: the language for
#: a source, all rows for a language, and the floor for all rows.  This holds where
#: most of a group is junk, and leaves room for sources that are unlike others.
ROOM = 3.0
#: Values up to which a measure never fails, and which bound the limits of all rows.
#: Word length has no such value, and languages don't bound one another's.
FLOORS = {"symbols": 40.0, "dup_lines": 300.0, "repeats": 300.0}
MEASURES = [*FLOORS, "word_length"]
#: The wider group's limit counts like this many rows of the group itself, so the
#: limits of a small group move away from it gradually as the group grows.
WIDER_ROWS = 50
BASE = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeat_words(hashes: Column) -> Column:
    """Words covered by the windows whose hash occurs again in ``hashes``."""
    placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def covered(windows: Column) -> Column:
        again = F.filter(
            windows,
            lambda x, i: (F.get(windows, i - 1)["h"] == x["h"]) | (F.get(windows, i + 1)["h"] == x["h"]),
        )
        return F.aggregate(
            F.sort_array(F.transform(again, lambda x: x["i"])),
            F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last")),
            lambda s, i: F.struct((s["n"] + F.least(F.lit(3), i - s["last"])).alias("n"), i.alias("last")),
        )["n"]

    # a lambda over one sorted array keeps it from being sorted for every element
    return F.transform(F.array(placed), covered)[0]


def measured(docs: DataFrame, keep: list[Column]) -> DataFrame:
    """The columns ``keep`` and the counts named in ``BASE``, from the whole ``text``."""
    text = F.btrim(F.coalesce("text", F.lit("")), F.lit(" \t\n\x0b\f\r"))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(WORD))
    split = docs.select(
        *keep,
        F.regexp_count("text", F.lit(SYMBOL)).alias("symbols"),
        F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, SPACE)).alias("words"),
        lines.alias("lines"),
    )
    names = [c for c in split.columns if c not in ("symbols", "words", "lines")]
    hashes = F.transform(
        F.slice("words", 3, F.greatest(F.size("words"), F.lit(1))),
        lambda w, i: F.xxhash64(F.get("words", i), F.get("words", i + 1), w),
    )
    counted = split.select(
        *names,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.coalesce("symbols", F.lit(0)).cast("long").alias("n_symbols"),
        F.coalesce(F.size("lines") - F.size(F.array_distinct("lines")), F.lit(0)).cast("long").alias("n_dup_lines"),
        F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        hashes.alias("windows"),
    )
    repeats = F.when(F.size(F.array_distinct("windows")) < F.size("windows"), _repeat_words(F.col("windows")))
    return counted.withColumn("n_repeat_words", F.coalesce(repeats, F.lit(0).cast("long"))).drop("windows")


def _rates() -> dict[str, Column]:
    """The measures that thresholds apply to: parts per 1,000, and 1,000 times the mean word length."""
    def per(part: str, whole: str) -> Column:
        return 1000.0 * F.col(part) / F.greatest(F.col(whole), F.lit(1))

    return {
        "symbols": per("n_symbols", "word_chars"),
        "dup_lines": per("n_dup_lines", "n_lines"),
        "repeats": per("n_repeat_words", "n_words"),
        "word_length": per("word_chars", "n_words"),
    }


def thresholds(counts: DataFrame) -> DataFrame:
    """One row per (lang, source): ``limits``, a struct with one limit per measure.

    Each group is sketched once; languages and the whole corpus merge the
    groups' sketches, and bound the limits of the groups within them.
    """
    sketches = [F.kll_sketch_agg_double(rate).alias(name) for name, rate in _rates().items()]
    groups = stored(
        counts.where(~F.col("base_failed")).groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"), *sketches),
        "rule-sketches",
    )
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(name).alias(name) for name in MEASURES]]

    def own(measure: str) -> Column:
        lower = F.kll_sketch_get_quantile_double(measure, F.lit(0.25))
        middle = F.kll_sketch_get_quantile_double(measure, F.lit(0.5))
        above = F.greatest(REACH * (middle - lower), MARGIN * middle)
        return F.greatest(F.lit(FLOORS.get(measure, 0.0)), middle + above)

    def blended(measure: str, wider: Column) -> Column:
        bound = F.least(own(measure), ROOM * wider)
        return ((F.col("n") * bound + WIDER_ROWS * wider) / (F.col("n") + WIDER_ROWS)).alias(measure)

    bounded = [F.least(own(measure), F.lit(ROOM * floor)).alias(measure) for measure, floor in FLOORS.items()]
    whole = groups.agg(*merged).where("n > 0").select(*bounded).first()
    overall = FLOORS if whole is None else whole.asDict()
    of_lang = [blended(measure, F.lit(overall[measure])) for measure in FLOORS]
    langs = groups.groupBy(F.col("lang").alias("of_lang")).agg(*merged)
    langs = langs.select("of_lang", F.struct(*of_lang, own("word_length").alias("word_length")).alias("lang_limits"))
    within = groups.join(langs, F.col("lang").eqNullSafe(F.col("of_lang")))
    limits = F.struct(*[blended(measure, F.col("lang_limits")[measure]) for measure in MEASURES])
    return within.select("lang", "source", limits.alias("limits"))


def judged(docs: DataFrame, keep: list[Column]) -> DataFrame:
    """Every row of ``docs`` with its measures and the verdict ``kept``.

    ``docs`` has text, lang and source.  ``keep`` lists further columns to carry
    along; none may be named like a measure.  Returns them with the counts of
    ``BASE`` (long), ``base_failed`` and ``kept``.  Base rules fail texts of
    under ``LEAST_WORDS`` words, so also NULL and empty ones, and texts with
    over ``MOST_REPEATED`` percent of words in repeated three-word windows.  The
    other texts are kept unless a measure exceeds their group's threshold.
    NULL lang or source is a group of its own.  Repeated rows are judged alike.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    counts = stored(
        measured(docs, [*keep, F.col("lang"), F.col("source")]).withColumn("base_failed", failed), "rule-measures"
    )
    limited = attach(counts, stored(thresholds(counts), "rule-thresholds"), ["lang", "source"], "limits")
    within = [rate <= F.col(f"limits.{name}") for name, rate in _rates().items()]
    kept = reduce(and_, within, ~F.col("base_failed"))
    return limited.withColumn("kept", F.coalesce(kept, F.lit(False))).drop("limits", "lang", "source", "n_lines")


def keep_sound(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns."""
    return judged(docs, [packed(docs).alias("row")]).where("kept").select("row.*")
