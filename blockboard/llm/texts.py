"""One function over every text of a table, inside Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: Texts handled at once; what a function makes of a text may take more room than the text.
AT_ONCE = 500


def each_text(
    docs: DataFrame, keep: list[str], describe: Callable[[bytes], tuple], fields: dict[str, tuple[str, pa.DataType]]
) -> DataFrame:
    """The columns ``keep`` of ``docs`` and the ``fields`` that ``describe`` makes of each text.

    ``describe`` gets the UTF-8 bytes of the whole text, none for NULL.  ``fields``
    maps each new column's name to its type in Spark and in Arrow.  A kept column
    with the name of a new one is an error.
    """
    if clash := set(keep) & set(fields):
        raise ValueError(f"rename the columns {sorted(clash)}, which the result has too")
    types = [pa.field(name, kind) for name, (_, kind) in fields.items()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, AT_ONCE):
                batch = whole.slice(first, AT_ONCE)
                texts = batch.column(batch.num_columns - 1).cast(pa.binary())
                rows = [describe(text.as_py() or b"") for text in texts]
                made = [pa.array([row[k] for row in rows], field.type) for k, field in enumerate(types)]
                names = [*batch.schema.names[:-1], *fields]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *made], names=names)

    chosen = docs.select(*[F.col(f"`{name}`") for name in keep])
    schema = [f"`{name}` {kind}" for name, kind in chosen.dtypes]
    schema += [f"`{name}` {kind}" for name, (kind, _) in fields.items()]
    return docs.select(*chosen.columns, F.col("text").alias("whole text")).mapInArrow(run, ", ".join(schema))
