"""Runs of words that repeat with a period, such as looping text.

A run is a stretch of words in which words ``period`` apart are identical, four
periods and six words long at least, that no neighbouring word extends.

Every run repeats a Lyndon word: one that is smaller than all its proper suffixes,
by the order of words or by the reverse order.  So for each place and either order
the longest Lyndon word that starts there is a candidate.  It ends where the next
smaller suffix starts.  Suffix trees of the words and of their reversal tell in
constant time how far the repetition goes on in both directions.

Trees are only built for the parts of a text that can hold a run: there, each three
words come again within a third of the stretch in which this is so.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from blockboard.llm.suffix_tree import Extensions, SuffixTree
from blockboard.llm.texts import each_text

#: Least number of words and of periods in a run.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Words looked at together to find the parts that can hold runs.
GRAM = 3
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _parts(words: np.ndarray) -> list[tuple[int, int]]:
    """Bounds of the disjoint parts of ``words`` that hold all runs, with a word to spare on both sides.

    In a run of period q the ``GRAM`` words at a place come again q further on, at
    ``3 * q - GRAM + 1`` successive places or more.  Hashes stand for these words;
    two that collide only make a part larger.
    """
    if len(words) < LEAST_WORDS:
        return []
    grams = np.zeros(len(words) - GRAM + 1, np.uint64)
    for k in range(GRAM):
        grams = (grams + words[k : len(grams) + k].astype(np.uint64)) * _ODD
        grams ^= grams >> np.uint64(31)
    order = np.argsort(grams, kind="stable")
    again = np.flatnonzero(grams[order[1:]] == grams[order[:-1]])
    away = np.full(len(grams) + 1, len(words))
    away[order[again]] = order[again + 1] - order[again]
    marked = away <= len(words) // LEAST_PERIODS
    while True:
        edges = np.flatnonzero(np.diff(marked, prepend=False))
        first, last = edges[::2], edges[1::2]
        longest = (last - first + GRAM - 1) // (LEAST_PERIODS - 1)
        limit = np.zeros(len(away), np.int64)
        limit[marked] = np.repeat(longest, last - first)
        still = marked & (away <= limit)
        if still.sum() == marked.sum():
            break
        marked = still
    parts: list[tuple[int, int]] = []
    for low, high in zip(np.maximum(first - 1, 0).tolist(), np.minimum(last + longest + GRAM, len(words)).tolist()):
        if parts and low <= parts[-1][1]:
            parts[-1] = parts[-1][0], max(high, parts[-1][1])
        else:
            parts.append((low, high))
    return parts


def _next_smaller(ranks: list[int]) -> list[int]:
    """For each place the next one with a smaller rank, or the length."""
    following, open_places = [len(ranks)] * len(ranks), []
    for place, rank in enumerate(ranks):
        while open_places and ranks[open_places[-1]] > rank:
            following[open_places.pop()] = place
        open_places.append(place)
    return following


def runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and period of each run in ``words``, whole numbers, by start and period."""
    found = []
    for low, high in _parts(words):
        part = np.unique(words[low:high], return_inverse=True)[1] + 1
        size = len(part)
        ahead, back = Extensions(SuffixTree(part)), Extensions(SuffixTree(part[::-1]))
        for ranks in (ahead.rank, -ahead.rank):
            start, end = np.arange(size), np.array(_next_smaller(ranks[:size].tolist()))
            start, end = start[end < size], end[end < size]
            more = ahead.common(start, end)
            # a Lyndon word in a run's first period is followed by all its other periods but one
            go_on = np.flatnonzero(more >= (LEAST_PERIODS - 2) * (end - start))
            start, end, more = start[go_on], end[go_on], more[go_on]
            first = start - back.common(size - start, size - end)
            period, length = end - start, end + more - first
            long = np.flatnonzero((length >= LEAST_WORDS) & (length >= LEAST_PERIODS * period))
            found += zip((first[long] + low).tolist(), period[long].tolist(), length[long].tolist())
    return [(start, length, period) for start, period, length in sorted(set(found))]


def _described(text: bytes) -> tuple[list[dict[str, int]], bytes]:
    words = text.split()
    numbers: dict[bytes, int] = {}
    found = runs(np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64))
    if found:
        start, length, period = np.array(found).T
        inside = np.zeros(len(words) + 1, np.int64)
        np.add.at(inside, start + period, 1)
        np.add.at(inside, start + length, -1)
        words = [words[k] for k in np.flatnonzero(np.cumsum(inside[:-1]) == 0)]
    return [dict(zip(("start", "length", "period"), run)) for run in found], b" ".join(words)


def periodic_runs(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` with each text's ``runs`` and the text ``collapsed`` to one period of each.

    ``runs`` holds start (a word's number, from 0), length and period, by start and
    period.  ``collapsed`` leaves out the words that a run contains after its first
    period, and joins the others by one space.  Words are split at ASCII white space
    and compared exactly.  NULL, empty and blank texts have no runs and collapse to
    an empty text; repeated rows get equal answers.  A text must fit into a task.
    """
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
    return each_text(docs, keep, _described, {
        "runs": ("array<struct<start: long, length: long, period: long>>", pa.list_(run)),
        "collapsed": ("binary", pa.binary()),
    }).withColumn("collapsed", F.col("collapsed").cast("string"))


def digested(found: DataFrame) -> DataFrame:
    """``periodic_runs`` with the number of runs, the longest one and hashes in place of runs and text.

    Of equally long runs the first one counts, then the one of the least period.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), -r.start, -r.period)))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    kept = [name for name in found.columns if name not in ("runs", "collapsed")]
    top = found.withColumn("top", longest)
    return top.select(
        *kept, F.size("runs").cast("long").alias("n_runs"), (-F.col("top.col2")).alias("start"), F.col("top.length").alias("length"),
        (-F.col("top.col3")).alias("period"), F.expr("top.length * 1000 div -top.col3").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
