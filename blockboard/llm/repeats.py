"""Removing passages that occur elsewhere in the corpus, byte for byte.

A byte goes if a string of ``SPAN`` bytes that covers it also starts anywhere else.
Texts are first cut into units whose anchors every repeated string must share (see
``windows``).  Units that occur twice are repeated as a whole.  Different units with
an equal anchor may share a part; their contents, once each, are sorted by suffixes
with the difference-cover method in ``suffixes``, and neighbours in this order are
compared.  Spark deals the units out by their anchors; each task sorts groups of a
bounded size.  Anchors with more different units than that, such as those at the
edge of a very common passage, have their strings counted by hash instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from xxhash import xxh3_128_digest

from blockboard.llm.suffixes import MOST, repeated
from blockboard.llm.tables import packed, stored
from blockboard.llm.windows import SPAN, units

#: Different units of one anchor that fit into one sort; a unit has under twice ``SPAN`` bytes.
GROUP = MOST // (2 * SPAN)

Batches = Iterator[pa.RecordBatch]


def _cut(batches: Batches) -> Batches:
    for whole in batches:
        for first in range(0, whole.num_rows, 200):
            batch = whole.slice(first, 200)
            found = [units(text.as_py() or b"") for text in batch.column("bytes")]
            rows = np.repeat(np.arange(len(found)), [len(x[0]) for x in found])
            anchors, contents, starts, counts = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(rows)), *map(pa.array, (anchors, contents, starts, counts))],
                names=["key", "anchor", "unit", "start", "windows"],
            )


def _contents(batches: Batches) -> Batches:
    for batch in batches:
        for text, parts in zip(batch.column("bytes"), batch.column("parts")):
            text, parts = text.as_py(), parts.as_py()
            for part in parts:
                part["content"] = text[part["start"] : part["start"] + part["windows"] + SPAN - 1]
            schema = pa.schema(
                [("anchor", pa.int64()), ("unit", pa.int64()), ("kinds", pa.int64()), ("windows", pa.int64()), ("content", pa.binary())]
            )
            yield pa.RecordBatch.from_pylist(parts, schema)


def _runs(again: np.ndarray) -> list[dict[str, int]]:
    """First and last place of each run of true values."""
    edges = np.flatnonzero(np.diff(again.astype(np.int8), prepend=0, append=0))
    return [{"first": int(a), "last": int(b) - 1} for a, b in zip(edges[::2], edges[1::2])]


_RUNS = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))


def _sorted_groups(batches: Batches) -> Batches:
    """Repeated window starts of each unit, from rows in order of their anchors."""

    def flush(rows: list[dict]) -> pa.RecordBatch:
        text = np.frombuffer(b"".join(row["content"] for row in rows), np.uint8)
        begins = np.cumsum([0, *[len(row["content"]) for row in rows]])
        counts = [row["windows"] for row in rows]
        starts = np.concatenate([np.arange(begin, begin + n) for begin, n in zip(begins, counts)])
        again = np.split(repeated(text, starts, SPAN), np.cumsum(counts)[:-1])
        return pa.RecordBatch.from_arrays(
            [pa.array([row[name] for row in rows], pa.int64()) for name in ("anchor", "unit")]
            + [pa.array([_runs(x) for x in again], _RUNS)],
            names=["anchor", "unit", "runs"],
        )

    rows, group, size, group_size = [], [], 0, 0
    for batch in batches:
        for row in batch.to_pylist():
            if group and row["anchor"] != group[0]["anchor"]:
                if rows and size + group_size > MOST - 16:
                    yield flush(rows)
                    rows, size = [], 0
                rows.extend(group)
                size, group, group_size = size + group_size, [], 0
            group.append(row)
            group_size += len(row["content"])
    if rows and size + group_size > MOST - 16:
        yield flush(rows)
        rows = []
    if rows or group:
        yield flush([*rows, *group])


def _hashed_windows(batches: Batches) -> Batches:
    for whole in batches:
        for start in range(0, whole.num_rows, 500):
            batch = whole.slice(start, 500)
            counts = batch.column("windows").to_pylist()
            rows = pa.array(np.repeat(np.arange(len(counts)), counts))
            hashes = [
                xxh3_128_digest(text[k : k + SPAN])
                for text, count in zip(batch.column("content").to_pylist(), counts)
                for k in range(count)
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("anchor").take(rows), batch.column("unit").take(rows),
                    pa.array(np.concatenate([np.arange(count) for count in counts])), pa.array(hashes, pa.binary()),
                ],
                names=["anchor", "unit", "first", "window"],
            )


def _shared_parts(cut: DataFrame, texts: DataFrame) -> DataFrame:
    """``anchor``, ``unit`` and ``runs`` of repeated window starts, for units that differ from others with their anchor."""
    kinds = cut.groupBy("anchor", "unit").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "start", "windows")).alias("at")
    )
    kinds = stored(kinds, "repeat-kinds")
    sizes = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"))
    part = F.struct("anchor", "unit", "kinds", F.col("at.start").alias("start"), F.col("at.windows").alias("windows"))
    parts = kinds.join(sizes, "anchor").groupBy(F.col("at.key").alias("key")).agg(F.collect_list(part).alias("parts"))
    contents = texts.groupBy("key").agg(F.first("bytes").alias("bytes")).join(parts, "key").select("bytes", "parts")
    contents = stored(
        contents.mapInArrow(_contents, "anchor long, unit long, kinds long, windows long, content binary"), "repeat-contents"
    )
    runs = "anchor long, unit long, runs array<struct<first: long, last: long>>"
    # sorting takes over a second a MB, so parts merged to the size that suits reading would be too few
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    few = contents.where(F.col("kinds") <= GROUP).repartition(parts, "anchor").sortWithinPartitions("anchor")
    few = few.mapInArrow(_sorted_groups, runs)

    many = contents.where(F.col("kinds") > GROUP)
    hashed = many.mapInArrow(_hashed_windows, "anchor long, unit long, first long, window binary")
    again = hashed.groupBy("window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("window")
    run = F.struct("first", F.col("first").alias("last"))
    many = hashed.join(again, "window").groupBy("anchor", "unit").agg(F.collect_list(run).alias("runs"))

    # a unit that occurs twice is repeated as a whole
    whole = F.array(F.struct(F.lit(0).cast("long").alias("first"), (F.col("at.windows") - 1).alias("last")))
    parts = few.unionByName(many).where(F.size("runs") > 0)
    twice = kinds.where("n > 1").select("anchor", "unit", whole.alias("runs"))
    once = kinds.where("n = 1").select("anchor", "unit")
    return twice.unionByName(parts.join(once, ["anchor", "unit"]))


def repeated_spans(texts: DataFrame) -> DataFrame:
    """``key`` and ``spans``, the byte ranges to remove, of the texts that have any.

    ``texts`` has ``bytes`` and ``key``, equal for equal texts, one row per document.
    """
    cut = stored(texts.mapInArrow(_cut, "key binary, anchor long, unit long, start long, windows long"), "repeat-units")
    common = cut.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("n"), (F.min("unit") != F.max("unit")).alias("mixed")
    )
    cut = stored(cut.join(common.where("n > 1").drop("n"), "anchor"), "repeat-candidates")
    alike = cut.where("not mixed").select("key", "start", F.lit(0).alias("first"), (F.col("windows") - 1).alias("last"))
    mixed = cut.where("mixed").drop("mixed")
    shared = stored(_shared_parts(mixed, texts), "repeat-runs")
    parts = mixed.join(shared, ["anchor", "unit"]).select("key", "start", F.explode("runs").alias("run"))
    spans = alike.unionByName(parts.select("key", "start", "run.first", "run.last"))
    span = F.struct((F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last") + SPAN).alias("end"))
    return spans.groupBy("key").agg(F.sort_array(F.collect_set(span)).alias("spans"))


def _without(text: bytes, spans: list[dict[str, int]]) -> tuple[bytes, int]:
    """``text`` without its sorted ``spans``, and the number of separate runs removed."""
    kept, place, runs = [], 0, 0
    for span in spans:
        if span["first"] > place or not runs:
            kept.append(text[place : span["first"]])
            runs += 1
        place = max(place, span["end"])
    return b"".join([*kept, text[place:]]), runs


def without_repeats(docs: DataFrame, keep: list[str], digests: bool = False) -> DataFrame:
    """The columns ``keep`` of every row of ``docs`` and its ``text`` without repeated passages.

    Strings are judged on the input, so all copies of a passage go, and texts that
    occur twice go as a whole if they are long enough.  NULL counts as empty; short
    texts stay as they are.  A cut inside a character drops the rest of it.  With
    ``digests`` there are ``n_bytes``, ``n_removed``, ``n_spans`` and the SHA-256 of
    the kept bytes instead of the text.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.unhex(F.md5(text)).alias("key"), text.cast("binary").alias("bytes"))
    spans = stored(repeated_spans(texts), "repeat-spans").withColumnRenamed("key", "of")
    # rows are carried as a struct without the text, so no column can clash
    kept = docs.select(*[F.col(f"`{name}`") for name in keep])
    rows = docs.select(packed(kept).alias("row"), F.unhex(F.md5(text)).alias("key"), text.cast("binary").alias("bytes"))
    rows = rows.join(spans, F.col("key") == F.col("of"), "left").select("row", "bytes", "spans")

    def run(batches: Batches) -> Batches:
        for batch in batches:
            texts = [x.as_py() for x in batch.column("bytes")]
            cut = [_without(data, spans.as_py() or []) for data, spans in zip(texts, batch.column("spans"))]
            if digests:
                made = {
                    "n_bytes": pa.array([len(x) for x in texts], pa.int64()),
                    "n_removed": pa.array([len(x) - len(y) for x, (y, _) in zip(texts, cut)], pa.int64()),
                    "n_spans": pa.array([n for _, n in cut], pa.int64()),
                    "kept_sha256": pa.array([hashlib.sha256(x).hexdigest() for x, _ in cut], pa.string()),
                }
            else:
                made = {"kept text": pa.array([x.decode(errors="ignore") for x, _ in cut], pa.string())}
            yield pa.RecordBatch.from_arrays([batch.column("row"), *made.values()], names=["row", *made])

    made = "n_bytes long, n_removed long, n_spans long, kept_sha256 string" if digests else "`kept text` string"
    cut = rows.mapInArrow(run, f"row {dict(rows.dtypes)['row']}, {made}")
    if digests:
        return cut.select("row.*", "n_bytes", "n_removed", "n_spans", "kept_sha256")
    return cut.select("row.*", F.col("kept text").alias("text"))
