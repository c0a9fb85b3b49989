"""Hashed word shingles of texts, one document at a time inside Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

#: Words in a shingle.
WORDS = 5
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def shingle_set(text: bytes | None) -> np.ndarray:
    """The distinct shingles of ``text`` as sorted signed 64-bit hashes.

    A-Z count as a-z, and words are split at ASCII white space.  A text of fewer
    than ``WORDS`` words has one shingle, all of it; one without words has none.
    """
    words = text.lower().split() if text else []
    if not words:
        return np.empty(0, np.int64)
    hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    width = min(WORDS, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        total = _mixed(total * _ODD + hashes[k : len(words) - width + 1 + k])
    return np.unique(total.view(np.int64))


def mapped(
    describe: Callable[[np.ndarray], tuple], fields: list[pa.Field]
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` that replaces the last column, the text.

    ``describe`` turns a text's shingle set into the values of ``fields``.
    Batches are cut small, because sets take more room than their texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                texts = batch.column(batch.num_columns - 1).cast(pa.binary())
                rows = [describe(shingle_set(text.as_py())) for text in texts]
                made = [pa.array([row[k] for row in rows], field.type) for k, field in enumerate(fields)]
                kept = batch.columns[:-1]
                names = [*batch.schema.names[:-1], *[field.name for field in fields]]
                yield pa.RecordBatch.from_arrays([*kept, *made], names=names)

    return run
