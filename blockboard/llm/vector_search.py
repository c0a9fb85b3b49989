"""Exact top-k search by inner product over a pivot-distance index.

Vectors are keyed by their nearest pivot and their distance to it.  Distances around
each pivot are cut into annuli of about equal size.  A query sorts all annuli by how
far they are from its own distance and expands over them in this order: the nearest
first, then a few more, then the rest.  Its k-th best score so far bounds how far a
better answer can be, and by the triangle inequality an annulus beyond this bound
holds none, so the search stops there.

Inner products become distances by one more component that gives all indexed
vectors the same length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from blockboard.llm.tables import stored

#: Pivots grow with the square root of the table, one for so many of its units, up to a limit.
ROOTS, MOST_PIVOTS = 8, 1_024
#: Vectors that pivots are chosen from, for each pivot.
SAMPLE = 16
#: Annuli around each pivot.
RINGS = 4
#: Annuli that a query has searched after each step but the last, which takes all in reach.
STEPS_OUT = (1, 8)
#: Vectors in a block of an annulus, and queries handled together.
BLOCK, QUERIES = 2_048, 512
#: Components count in steps of 1/256.
STEPS = 256
#: Rounding allowance of distances, as a part of the longest vector.
SLACK = 1e-6


def scaled(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``v``, the floor of 256 times each component, of the usable rows."""
    values = F.transform("embedding", lambda x: x.cast("double"))
    usable = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vectors.where(F.coalesce(usable, F.lit(False))).select(
        "vec_id", F.transform(values, lambda x: F.floor(x * STEPS).cast("double")).alias("v")
    )


def _matrix(vectors, width: int) -> np.ndarray:
    """Vectors as rows of ``width``, short ones filled with zeros, long ones cut."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector[:width]
    return out


def _pivots(rows: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` rows that lie far from one another, each the farthest from those before."""
    chosen = [0]
    gap = np.full(len(rows), np.inf)
    while len(chosen) < min(count, len(rows)):
        gap = np.minimum(gap, np.linalg.norm(rows - rows[chosen[-1]], axis=1))
        if gap.max() <= 0:
            break
        chosen.append(int(gap.argmax()))
    return rows[chosen]


def _exact_scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Integer inner products; floats hold them exactly up to 2**53."""
    if np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * left.shape[1] < 2**53:
        return (left @ right.T).astype(np.int64)
    return left.astype(np.int64) @ right.astype(np.int64).T


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to smaller ids."""
    if len(scores) > k:
        least = np.partition(scores, -k)[-k]
        places = np.flatnonzero(scores >= least)
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))][:k]


def expanded(away: np.ndarray, near: np.ndarray, far: np.ndarray, reach: np.ndarray, first: int, last: int | None) -> np.ndarray:
    """Which annuli each query searches in one step, as a row of booleans per query.

    ``away`` holds the queries' distances to the pivot of each annulus, which spans
    ``near`` to ``far``.  Annuli are ordered by their gap to the query's distance, then by
    the distance to their pivot.  The step takes those from place ``first`` up to ``last``
    whose gap is within the query's ``reach``.
    """
    gaps = np.maximum(np.maximum(near - away, away - far), 0)
    place = np.empty(gaps.shape, int)
    np.put_along_axis(place, np.lexsort((away, gaps), axis=1), np.arange(gaps.shape[1])[None, :], 1)
    return (place >= first) & (place < (gaps.shape[1] if last is None else last)) & (gaps <= reach[:, None])


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of each query: query_id, rank, vec_id, score.

    Both tables have vec_id and embedding.  A query never finds its own id; ties go
    to smaller ids.  Fewer than ``k`` candidates are all returned.  Rows that are
    NULL or hold NULL or non-finite components take no part; shorter vectors count
    as filled with zeros.  Repeated rows are found once each, and a repeated query
    counts once.
    """
    points = scaled(vectors.where("vec_id is not null"))
    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    bounds = points.agg(
        F.max(F.size("v")).alias("width"), F.max(square).alias("longest"), F.count(F.lit(1)).alias("n")
    ).first()
    width, longest = max(bounds["width"] or 1, 1), bounds["longest"] or 0.0
    slack = SLACK * (longest**0.5 + 1)
    count = min(MOST_PIVOTS, 1 + int(bounds["n"] ** 0.5 / ROOTS))
    sample = points.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE * count).select("v").collect()

    def lifted(rows: np.ndarray) -> np.ndarray:
        return np.column_stack([rows, np.sqrt(np.maximum(longest - (rows**2).sum(1), 0))])

    pivots = _pivots(lifted(_matrix([row["v"] for row in sample], width)), count) if sample else np.zeros((1, width + 1))

    def distances(rows: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum((rows**2).sum(1)[:, None] - 2 * rows @ pivots.T + (pivots**2).sum(1), 0))

    def keyed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            far = distances(lifted(_matrix(frame["v"], width)))
            yield frame.assign(pivot=far.argmin(1), distance=far.min(1))

    kinds = "vec_id long, v array<double>, pivot int, distance double"
    keys = stored(points.select(F.col("vec_id").cast("long"), "v").mapInPandas(keyed, kinds), "vector-keys")
    parts = [ring / RINGS for ring in range(1, RINGS)]
    cuts = dict(keys.groupBy("pivot").agg(F.percentile_approx("distance", parts)).collect())  # one row per pivot

    def annuli(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for pivot, around in frame.groupby("pivot", sort=False):
                rings = np.searchsorted(cuts[pivot], around["distance"], side="right")
                for ring, same in around.groupby(rings, sort=False):
                    for start in range(0, len(same), BLOCK):
                        part = same[start : start + BLOCK]
                        yield pd.DataFrame({
                            "pivot": [pivot], "ring": [ring], "near": [part["distance"].min()], "far": [part["distance"].max()],
                            "ids": [part["vec_id"].to_numpy(np.int64).tobytes()], "points": [_matrix(part["v"], width).tobytes()],
                        })

    index = keys.repartitionByRange("pivot", "distance", "vec_id").sortWithinPartitions("pivot", "distance", "vec_id")
    kinds = "pivot int, ring int, near double, far double, ids binary, points binary"
    index = stored(index.mapInPandas(annuli, kinds), "vector-annuli")
    # at most MOST_PIVOTS * RINGS rows
    rings = index.groupBy("pivot", "ring").agg(F.min("near").alias("near"), F.max("far").alias("far")).toPandas()
    near, end = rings["near"].to_numpy(float), rings["far"].to_numpy(float)
    of_pivot, of_ring = rings["pivot"].to_numpy(int), rings["ring"].to_numpy(int)

    def asked(first: int, last: int | None):
        """Blocks of queries for each annulus that they search in this step."""

        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for whole in frames:
                for start in range(0, len(whole), QUERIES):
                    frame = whole[start : start + QUERIES]
                    rows, least = _matrix(frame["v"], width), frame["least"].to_numpy(float)
                    away = distances(np.column_stack([rows, np.zeros(len(rows))]))[:, of_pivot]
                    reach = np.sqrt(np.maximum((rows**2).sum(1) + longest - 2 * least, 0)) + slack
                    reach[np.isnan(reach)] = np.inf
                    wanted = expanded(away, near, end, reach, first, last)
                    for place in np.flatnonzero(wanted.any(0)):
                        here = wanted[:, place]
                        yield pd.DataFrame({
                            "pivot": [of_pivot[place]], "ring": [of_ring[place]],
                            "query_ids": [frame["vec_id"].to_numpy(np.int64)[here].tobytes()],
                            "queries": [rows[here].tobytes()], "away": [away[here, place].tobytes()],
                            "reach": [reach[here].tobytes()], "least": [least[here].tobytes()],
                        })

        return run

    def searched(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                away, reach = np.frombuffer(row.away), np.frombuffer(row.reach)
                inside = np.flatnonzero((away - reach <= row.far) & (away + reach >= row.near))
                query_ids, ids = np.frombuffer(row.query_ids, np.int64)[inside], np.frombuffer(row.ids, np.int64)
                queries = np.frombuffer(row.queries).reshape(-1, width)[inside]
                scores = _exact_scores(queries, np.frombuffer(row.points).reshape(-1, width))
                good = (ids != query_ids[:, None]) & ~(scores < np.frombuffer(row.least)[inside][:, None])
                found = []
                for place in np.flatnonzero(good.any(1)):
                    others = np.flatnonzero(good[place])
                    best = others[_best(scores[place, others], ids[others], k)]
                    found.append((np.full(len(best), query_ids[place]), ids[best], scores[place, best]))
                if found:
                    columns = [np.concatenate(x) for x in zip(*found)]
                    yield pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns)))

    blocks = "pivot int, ring int, query_ids binary, queries binary, away binary, reach binary, least binary"
    answers = "query_id long, vec_id long, score long"
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    questions = scaled(queries.where("vec_id is not null")).dropDuplicates(["vec_id"]).select(F.col("vec_id").cast("long"), "v")
    questions = stored(questions, "vector-queries")
    found = None
    for first, last in zip((0, *STEPS_OUT), (*STEPS_OUT, None)):
        asking = questions.withColumn("least", F.lit(None).cast("long"))
        if found is not None:
            least = F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("least")
            asking = questions.join(found.groupBy(F.col("query_id").alias("vec_id")).agg(least), "vec_id", "left")
        # a query is repeated for each annulus that it searches, so neither side is small enough to broadcast
        blocked = asking.mapInPandas(asked(first, last), blocks).hint("merge")
        pairs = index.join(blocked, ["pivot", "ring"]).drop("pivot", "ring")
        more = pairs.mapInPandas(searched, answers)
        found = (more if found is None else found.unionByName(more)).withColumn("rank", rank).where(F.col("rank") <= k)
        if last is not None:
            found = stored(found.drop("rank"), "vector-found")
    return found.select("query_id", "rank", "vec_id", "score")
