"""Spelling variants: rare words one letter away from a far more common one.

The words of a whole corpus are counted, and each is compared with the words near it
by a bit-sliced index: for each position and letter a bit set over the words that have
this letter there.  Reading a word letter by letter, a few operations on whole sets
keep track of the words that agree so far and of those with one letter changed, left
out or put in.

Of two words one letter apart, the front half or the back half is the same.  So words
are dealt into tiles by their halves, and a tile's index holds a bounded number of
words, however many the corpus has.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from blockboard.llm.tables import Scratch, stored

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
#: Least letters and occurrences of a word that takes part.
LEAST_LETTERS, LEAST_COUNT = 6, 5
#: A word's form is this many times as common, or more.
TIMES = 5
#: Words in a tile's index, about.
TILE = 4096
#: Tiles that one task works through.
TASK_TILES = 16
#: Texts whose words are counted together before they are shuffled.
AT_ONCE = 2000


def runs_of_letters(text: bytes | None) -> list[str]:
    """The longest runs of letters in ``text``, with only A-Z in lower case."""
    return LETTERS.findall(text.lower().decode()) if text else []


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for first in range(0, whole.num_rows, AT_ONCE):
            counts: Counter[str] = Counter()
            for text in whole.column(0).slice(first, AT_ONCE).cast(pa.binary()):
                counts.update(runs_of_letters(text.as_py()))
            long = {word: n for word, n in counts.items() if len(word) >= LEAST_LETTERS}
            yield pa.RecordBatch.from_arrays([pa.array(long, pa.string()), pa.array(long.values(), pa.int64())], ["word", "n"])


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and its number of occurrences ``n``, for the words that take part."""
    counts = docs.select("text").mapInArrow(_counted, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


class SlicedIndex:
    """Finds the words of a list that are one letter away from a given one."""

    def __init__(self, words: list[str]) -> None:
        self.words = words
        self.having: defaultdict[tuple[int, str], int] = defaultdict(int)
        self.sized: defaultdict[int, int] = defaultdict(int)
        for number, word in enumerate(words):
            bit = 1 << number
            self.sized[len(word)] |= bit
            for place in enumerate(word):
                self.having[place] |= bit

    def near(self, word: str) -> Iterator[int]:
        """Places in the list of the words with one letter changed, put in or left out."""
        having, sized, size = self.having.get, self.sized.get, len(word)
        same = (1 << len(self.words)) - 1
        changed = longer = shorter = 0
        for place, letter in enumerate(word):
            here = having((place, letter), 0)
            shorter = shorter & having((place - 1, letter), 0) | same
            longer = (longer | same) & having((place + 1, letter), 0)
            changed = changed & here | same & ~here
            same &= here
        found = changed & sized(size, 0) | (longer | same) & sized(size + 1, 0) | shorter & sized(size - 1, 0)
        while found:
            last = found & -found
            yield last.bit_length() - 1
            found ^= last


def _halves() -> Column:
    """The front and the back half of a word, as the shorter and as the longer one of a pair."""
    keys = []
    for less in (0, 1):
        size = F.length("word") - less
        front = F.floor(size / 2).cast("int")
        for side, part in enumerate((F.substring("word", F.lit(1), front), F.substring("word", front - size, size - front))):
            keys.append(F.when(size >= LEAST_LETTERS, F.xxhash64(size, F.lit(side), part)))
    return F.array_compact(F.array(*keys))


def _near_in_tile(tile: pd.DataFrame) -> pd.DataFrame:
    listed = tile[~tile.asked]
    index, counts = SlicedIndex(listed.word.tolist()), listed.n.tolist()
    rows = [(word, index.words[k], counts[k]) for word in tile.word[tile.asked].unique() for k in index.near(word)]
    return pd.DataFrame(rows, columns=["word", "near", "near_n"])


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n``: every word with each one that is a letter away.

    ``words`` has distinct words of ``LEAST_LETTERS`` letters or more in ``word`` and
    their counts in ``n``.  Words that share a half are compared in one tile; if they
    are more than it should hold, in one tile for each two parts of them.
    """
    keyed = words.select("word", "n", F.explode(_halves()).alias("half"))
    sizes = keyed.groupBy("half").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    total = sizes.agg(F.sum("size")).first()[0] or 0
    keyed = keyed.join(sizes, "half").withColumn("parts", F.ceil(F.col("size") / TILE).cast("int"))
    own = F.pmod(F.xxhash64("word"), "parts").cast("int")
    each = keyed.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))

    def dealt(asked: bool) -> DataFrame:
        cell = F.xxhash64("half", "other", "own") if asked else F.xxhash64("half", "own", "other")
        return each.select("word", "n", F.lit(asked).alias("asked"), F.pmod(cell, F.lit(total // TILE + 1)).alias("tile"))

    # a word is in a tile once for the index, even if both of its halves lead there
    tiles = dealt(False).unionByName(dealt(True)).distinct()
    # a number of its own, because the work for a tile is far more than its bytes suggest
    tiles = tiles.repartition(total // TILE // TASK_TILES + 1, "tile")
    return tiles.groupBy("tile").applyInPandas(_near_in_tile, "word string, near string, near_n long").distinct()


def _roots(forms: DataFrame, most: int, scratch: Scratch) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms, for words with a form.

    Each step of a chain is ``TIMES`` as common as the last, so chains are short;
    every round doubles the part of them that is done.
    """
    roots, reach = scratch.store(forms.select("word", F.col("form").alias("root")), "spelling-roots"), 1
    while LEAST_COUNT * TIMES**reach < most:
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(on, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
        roots, reach = scratch.store(roots, "spelling-roots"), 2 * reach
    return roots


def spelling_variants(docs: DataFrame) -> DataFrame:
    """One row per word of the texts: word, form, root, n, n_near and form_n.

    ``docs`` has the column text.  Words are runs of Latin letters, compared with A-Z
    in lower case, that have ``LEAST_LETTERS`` letters and occur ``LEAST_COUNT`` times
    in all.  ``n_near`` counts the words one letter away.  The most common of them,
    the first by code points if several are, is the word's ``form`` if it occurs
    ``TIMES`` as often or more; ``form_n`` is its count.  ``root`` is where following
    forms ends, the word itself if it has none.  NULL and empty texts have no words;
    repeated rows count each time.
    """
    scratch = Scratch()
    words = stored(word_counts(docs), "spelling-words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    enough = -F.col("best.less") >= TIMES * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(enough, F.col("best.form")).alias("form"), F.when(enough, -F.col("best.less")).alias("form_n"),
    )
    found = stored(found, "spelling-forms")
    roots = _roots(found.where("form is not null"), words.agg(F.max("n")).first()[0] or 0, scratch)
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
