"""Near-duplicate documents by SimHash fingerprints a few bits apart.

A fingerprint has a bit for each at which most shingle hashes of a text have one.
Two of them at distance 3 meet in the middle: from each, changing about half of the
differing bits leads to the same variant.  So every fingerprint emits its variants,
and those that emit the same one are linked.

* All emit themselves and every variant with one bit changed.
* For distance 3 one side has to change two bits.  Their numbers of ones differ in
  parity then, so it is enough that the even side does; and of three bits two are in
  the same half, so only pairs within a half are changed.

Members of a variant are linked with one of its members that changed a bit at most.
Together they changed three, so each such link holds, and a variant that many share
needs one link for each of them, not one for each pair.

Before that, fingerprints without any other one close by are left out: at distance 3
one of the halves differs in a bit at most, and halves meet in the middle likewise.

Variants outnumber the fingerprints many times, which Spark's estimates leave out.  So
joins on them are merge joins by name; a broadcast would take the driver's memory.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from xxhash import xxh64_intdigest

from blockboard.llm.components import connected
from blockboard.llm.tables import Scratch, stored
from blockboard.llm.texts import each_text

#: Words in a shingle, and the seed of their hash.
WORDS, SEED = 3, 42
#: Shingles whose bits are counted at once.
AT_ONCE = 1 << 16
HALF = 32


def fingerprint(text: bytes) -> int:
    """The fingerprint of ``text`` as a signed number; 0 for one without words.

    A-Z count as a-z, and words are split at ASCII white space.  Repeated shingles
    count each time.  Fewer than ``WORDS`` words are one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(WORDS, len(words))
    shingles = map(b" ".join, zip(*[words[k:] for k in range(width)]))
    count = len(words) - width + 1
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8", count)
    ones = np.zeros(64, np.int64)
    for first in range(0, count, AT_ONCE):
        bits = np.unpackbits(hashes[first : first + AT_ONCE].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


_SINGLE = [_signed(1 << k) for k in range(64)]
_DOUBLE = [
    _signed(1 << a | 1 << b) for half in (0, HALF) for a, b in combinations(range(half, half + HALF), 2)
]


def _changed(rows: DataFrame, value: str, masks: list[int], name: str) -> DataFrame:
    """Each of ``rows`` once for each of ``masks``, with the changed ``value`` as ``name``."""
    each = rows.select("*", F.explode(F.lit(masks)).alias("mask"))
    return each.withColumn(name, F.col(value).bitwiseXOR(F.col("mask"))).drop("mask")


def _odd(value: Column) -> Column:
    return F.bit_count(value) % 2 == 1


def _close(prints: DataFrame) -> DataFrame:
    """The fingerprints that have a half which differs from another one's in a bit at most.

    Some that differ in two bits are returned too.
    """
    low = F.col("print").bitwiseAND(F.lit((1 << HALF) - 1))
    high = F.shiftrightunsigned("print", HALF)
    sides = F.array(F.struct(F.lit(0).alias("side"), low.alias("half")), F.struct(F.lit(1).alias("side"), high.alias("half")))
    halves = prints.select("print", F.explode(sides).alias("s")).select("print", "s.*")
    # equal halves meet as they are; of two that differ in one bit, the odd one turns into the even one
    moved = _changed(halves.where(_odd(F.col("half"))), "half", _SINGLE[:HALF], "half")
    variants = halves.unionByName(moved)
    shared = variants.groupBy("side", "half").agg(F.min("print").alias("a"), F.max("print").alias("b")).where("a <> b")
    return variants.join(shared.select("side", "half").hint("merge"), ["side", "half"], "left_semi").select("print").distinct()


def links(prints: DataFrame, scratch: Scratch) -> DataFrame:
    """Pairs a and b of distinct fingerprints that connect all those at distance 3 or less.

    ``prints`` has one row for each fingerprint, in ``print``.  Every pair returned is
    that close itself.
    """
    close = scratch.store(_close(prints), "simhash-close")
    near = close.withColumn("variant", F.col("print")).unionByName(_changed(close, "print", _SINGLE, "variant"))
    far = _changed(close.where(~_odd(F.col("print"))), "print", _DOUBLE, "variant")
    centres = near.groupBy("variant").agg(F.min("print").alias("centre"))
    met = near.unionByName(far).join(centres.hint("merge"), "variant").where("print <> centre")
    return met.select(F.col("print").alias("a"), F.col("centre").alias("b")).distinct()


def similar_fingerprints(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hexadecimal digits) and component_id.

    ``docs`` has doc_id and text.  ``component_id`` is the smallest doc_id that links
    lead to, the document's own included.  NULL, empty and blank texts have the
    fingerprint 0 and are linked like others.  Rows without doc_id pass links on but
    can't name a component; repeated rows get the same answer.
    """
    scratch = Scratch()
    rows = stored(each_text(docs, ["doc_id"], lambda text: (fingerprint(text),), {"print": ("long", pa.int64())}), "simhash-prints")
    prints = scratch.store(rows.groupBy("print").agg(F.min("doc_id").alias("least")), "simhash-distinct")
    found = scratch.store(links(prints.select("print"), scratch), "simhash-links")
    roots = connected(found, scratch)
    placed = prints.join(roots, F.col("print") == F.col("node"), "left").select(
        "print", "least", F.coalesce("root", "print").alias("group")
    )
    named = placed.groupBy("group").agg(F.min("least").alias("component_id"))
    named = stored(placed.join(named, "group").select(F.col("print").alias("of"), "component_id"), "simhash-components")
    scratch.remove("simhash-close", "simhash-distinct", "simhash-links", "component-edges")
    digits = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return rows.join(named, F.col("print") == F.col("of")).select("doc_id", digits.alias("fingerprint"), "component_id")
