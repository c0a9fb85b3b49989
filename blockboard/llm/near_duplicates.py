"""Near-duplicate documents by bottom-k sketches of one hash function.

A document is its set of distinct five-word shingles.  Its sketch holds the
``SKETCH`` smallest shingle hashes.  Documents with equal sets form a class, and
each class takes part once.  Inverted lists of the sketches' values bring classes
together, the sketch of their union estimates the similarity, and the exact
Jaccard similarity of the full sets decides.

Texts at the limit of 0.75 share about 53 of 64 retained values if each has words of
its own, and 48 if one is part of the other, give or take 4.  So two linked classes
have two fifths of their values in common, and then they meet in a list of one of the values that are rarest in the corpus: only a sketch's
``size - half + 1`` rarest values need lists.  A passage that half the corpus quotes
makes no list for documents with enough text of their own.

A list is first compared with its most central member, then with others.  What that links is joined,
and only pairs that are still in different components are compared after that,
so thousands of similar texts need about one comparison each, not one per pair.
These last pairs meet in lists of the full sets' rarest shingles, where two texts
with three quarters in common can't miss each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from xxhash import xxh3_128_digest

from blockboard.llm.components import connected
from blockboard.llm.shingles import mapped
from blockboard.llm.tables import Scratch, packed, stored

#: Hashes in a sketch.
SKETCH = 64
#: Linked documents have at least this percentage of their union in common.
SIMILAR = 75
#: Part of their sketches that linked classes have in common; less is over six
#: deviations off the limit.
ESTIMATE = 0.4
#: Rounds that compare classes with chance members of their lists before all open pairs are.
ROUNDS = 3


def _summary(shingles: np.ndarray) -> tuple:
    key = xxh3_128_digest(shingles.tobytes()) if len(shingles) else None
    return len(shingles), key, shingles[:SKETCH]


def signatures(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` with ``n_shingles``, ``class`` (equal for equal sets) and ``sketch``."""
    fields = [pa.field("n_shingles", pa.int64()), pa.field("class", pa.binary()), pa.field("sketch", pa.list_(pa.int64()))]
    types = {name: kind for name, kind in docs.select(*keep).dtypes}
    schema = ", ".join([f"`{k}` {v}" for k, v in types.items()] + ["n_shingles long, class binary, sketch array<long>"])
    return docs.select(*keep, F.col("text").alias("whole text")).mapInArrow(mapped(_summary, fields), schema)


def _list_keys(classes: DataFrame, values: str, common: float) -> DataFrame:
    """``value``, ``class`` and ``central``: each class in the lists of its rarest shared values.

    ``size`` counts its values and ``rest`` those that another class has too, from
    this one on in the order from rare to common.
    ``central`` says how many classes have one of its values on average; it is
    highest for a text that others were made from.
    Classes that have at least the part ``common`` of their ``values`` in common
    meet in at least one list.
    """
    entries = classes.select("class", F.size(values).alias("size"), F.explode(values).alias("value"))
    shared = entries.groupBy("value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    of_class = entries.join(shared, "value").groupBy("class", "size").agg(
        F.sort_array(F.collect_list(F.struct("n", "value"))).alias("values"), (F.sum("n") / F.col("size")).alias("central")
    )
    unshared = F.col("size") - F.size("values")
    lists = F.col("size") - F.ceil(F.col("size") * common).cast("int") + 1 - unshared
    listed = of_class.where(lists > 0).select(
        "class", "size", "central", F.size("values").alias("shared"), F.posexplode(F.slice("values", 1, lists)).alias("place", "v")
    )
    return listed.select("class", "size", "central", (F.col("shared") - F.col("place")).alias("rest"), F.col("v.value").alias("value"))


def _similar(pairs: DataFrame, sets: DataFrame, scratch: Scratch) -> DataFrame:
    """The pairs (a, b) of classes whose full sets are similar enough."""

    def both(of: DataFrame, column: str) -> DataFrame:
        side = sets.select("class", "n_shingles", F.col(column).alias("set"))
        for name in ("a", "b"):
            one = side.select(F.col("class").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("set").alias(f"set_{name}"))
            of = of.join(one, name)
        return of

    sketched = both(pairs, "sketch")
    union = F.slice(F.sort_array(F.array_union("set_a", "set_b")), 1, SKETCH)
    common = F.size(F.array_intersect(F.array_intersect("set_a", "set_b"), union))
    sized = (100 * F.least("n_a", "n_b") >= SIMILAR * F.greatest("n_a", "n_b")) & (common >= ESTIMATE * F.size(union))
    likely = scratch.store(sketched.where(sized).select("a", "b"), "near-pairs")
    common = F.size(F.array_intersect("set_a", "set_b"))
    exact = 100 * common >= SIMILAR * (F.col("n_a") + F.col("n_b") - common)
    return both(likely, "shingles").where(exact).select("a", "b")


def _open_lists(keys: DataFrame, roots: DataFrame, scratch: Scratch) -> DataFrame:
    """The lists whose classes are in several components: value, class, root and ``first``, the most central."""
    placed = keys.join(roots, F.col("class") == F.col("node"), "left").select(
        *keys.columns, F.coalesce("root", "class").alias("root")
    )
    several = placed.groupBy("value").agg(
        F.min("root").alias("low"), F.max("root").alias("high"),
        F.max_by(F.struct("class", "root"), F.struct("central", "class")).alias("first"),
    )
    several = several.where("low <> high").select("value", "first")
    return scratch.store(placed.drop("central").join(several, "value"), "near-lists")


def _open_pairs(lists: DataFrame) -> DataFrame:
    """The pairs within ``lists`` that are in different components and may be similar.

    After the rarest value that two sets have in common, they share at most the
    smaller rest.  If that falls short of the limit, the pair is not made; other
    values in common need not make it again.
    """

    def side(name: str) -> DataFrame:
        columns = [F.col(c).alias(f"{c}_{name}") for c in ("root", "size", "rest")]
        return lists.select("value", F.col("class").alias(name), *columns)

    most = F.least("rest_a", "rest_b")
    possible = 100 * most >= SIMILAR * (F.col("size_a") + F.col("size_b") - most)
    pairs = side("a").join(side("b"), "value").where((F.col("a") < F.col("b")) & (F.col("root_a") != F.col("root_b")))
    return pairs.where(possible).select("a", "b").distinct()


def _first_pairs(lists: DataFrame) -> DataFrame:
    """Each class of ``lists`` with its list's ``first`` member, if they are in different components."""
    pair = F.least("class", "first.class").alias("a"), F.greatest("class", "first.class").alias("b")
    return lists.where("root <> first.root").select(*pair).distinct()


def _components(keys: DataFrame, sets: DataFrame, scratch: Scratch) -> DataFrame:
    """``node`` and ``root`` of the classes that are linked with others."""
    roots = keys.sparkSession.createDataFrame([], "node binary, root binary")
    pairs = _first_pairs(_open_lists(keys, roots, scratch))
    links = scratch.store(_similar(pairs, sets, scratch), "near-links")
    roots = scratch.store(connected(links, scratch), "near-roots")

    # what is still open meets again by full sets, where sharing two fifths is not enough
    still = _open_lists(keys, roots, scratch).select("class").distinct()
    scratch.remove("near-keys")
    exact = _list_keys(sets.join(still, "class", "left_semi"), "shingles", SIMILAR / 100)
    exact = scratch.store(exact, "near-exact-keys")
    for turn in range(ROUNDS):
        # another member of each list by chance, so a class meets many of a large component
        lists = exact.withColumn("central", F.xxhash64("class", "value", F.lit(turn)))
        pairs = _first_pairs(_open_lists(lists, roots, scratch))
        links = scratch.store(links.unionByName(_similar(pairs, sets, scratch)), "near-links")
        roots = scratch.store(connected(links, scratch), "near-roots")
    pairs = _open_pairs(_open_lists(exact, roots, scratch))
    links = scratch.store(links.unionByName(_similar(pairs, sets, scratch)), "near-links")
    return scratch.store(connected(links, scratch), "near-roots")


def grouped(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Each row's columns ``keep``, ``n_shingles`` and ``group``, equal for connected rows.

    ``group`` is NULL for texts without words.  ``keep`` must hold doc_id.
    """
    scratch = Scratch()
    docs = docs.select(*keep, "text", F.md5("text").alias("text key"))
    rows = stored(signatures(docs, [*keep, "text key"]), "near-signatures")
    worded = rows.where("n_shingles > 0")
    keys = _list_keys(worded.select("class", "sketch").dropDuplicates(["class"]), "sketch", ESTIMATE)
    keys = scratch.store(keys, "near-keys")

    # full sets only for the classes that are in a list, from one text of each
    chosen = worded.join(keys.select("class").distinct(), "class", "left_semi").groupBy("class").agg(
        F.min(F.struct("doc_id", "text key")).alias("one")
    )
    chosen = chosen.select(F.col("class").alias("of class"), F.col("one.doc_id").alias("id"), F.col("one.text key").alias("key"))
    match = (F.col("text key") == F.col("key")) & F.col("doc_id").eqNullSafe(F.col("id"))
    texts = docs.select("doc_id", "text", "text key").join(chosen, match).select("of class", "text")
    fields = [
        pa.field("n_shingles", pa.int64()), pa.field("sketch", pa.list_(pa.int64())), pa.field("shingles", pa.list_(pa.int64())),
    ]
    sets = texts.withColumnRenamed("of class", "class").mapInArrow(
        mapped(lambda s: (len(s), s[:SKETCH], s), fields),
        "class binary, n_shingles long, sketch array<long>, shingles array<long>",
    )
    sets = scratch.store(sets.dropDuplicates(["class"]), "near-sets")
    roots = _components(keys, sets, scratch)
    scratch.remove("near-sets", "near-exact-keys", "near-lists", "near-pairs", "near-links", "component-edges")
    return rows.join(roots, F.col("class") == F.col("node"), "left").select(
        *keep, "n_shingles", F.coalesce("root", "class").alias("group")
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    ``docs`` has doc_id and text.  ``component_id`` is the smallest doc_id that
    links lead to, the document's own included, and ``kept`` marks the document
    with that id.  NULL, empty and blank texts are linked with nothing.  Rows
    without doc_id pass links on, can't name a component and are not kept;
    repeated rows get the same answer.
    """
    rows = stored(grouped(docs, ["doc_id"]), "near-groups")
    least = rows.where("group is not null").groupBy(F.col("group").alias("of")).agg(F.min("doc_id").alias("least"))
    named = rows.join(least, F.col("group") == F.col("of"), "left")
    component = F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("least"))
    return named.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))
    )


def keep_one(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, all columns unchanged.

    The row with the smallest doc_id stays; a NULL doc_id counts as the largest.
    Rows without words are no duplicates and stay.
    """
    worded = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    keyed = docs.select(packed(docs).alias("row"), "doc_id", "text").withColumn("key", F.md5("text"))
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    groups = grouped(keyed.where(worded), ["doc_id", "key"])
    first = groups.groupBy("group").agg(F.min(rank).alias("first"))
    first = stored(first.select(F.col("first.doc_id").alias("id"), F.col("first.key").alias("of")), "near-kept")
    match = (F.col("key") == F.col("of")) & F.col("doc_id").eqNullSafe(F.col("id"))
    kept = keyed.where(worded).join(first, match).groupBy("of", "id").agg(F.first("row").alias("row"))
    return kept.select("row.*").unionByName(docs.where(~worded))
