"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from blockboard.llm.tables import Scratch


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Hang the neighbours of each node on the smallest of them and the node.

    ``larger_only`` keeps the neighbours above the node; otherwise the smaller
    neighbours and the node itself are hung.  Minima are partial aggregates and
    the join follows them, so a node with very many edges needs no single task.
    """
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both if larger_only else both.where("b < a")
    least = near.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    root = F.least("node", "least")
    hung = near.join(least, F.col("a") == F.col("node"))
    if larger_only:
        moved = hung.where("b > a").select(F.col("b").alias("a"), root.alias("b"))
    else:
        moved = hung.select(F.col("b").alias("a"), F.col("least").alias("b"))
        moved = moved.unionByName(least.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return moved.where("a <> b").distinct()


def connected(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for nodes with edges.

    ``edges`` has the columns a and b of one orderable type.  Loops and repeated
    edges change nothing.  Alternates two steps that hang neighbours on smaller
    nodes until every component is a star; each result is written, so lineage
    stays short.  The answer reads the table "component-edges" of ``scratch``.
    """
    before, now = None, edges.where("a <> b")
    while True:
        now = scratch.store(_to_smallest(_to_smallest(now, True), False), "component-edges")
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    found = now.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return found.unionByName(found.select(F.col("root").alias("node"), "root").distinct())
