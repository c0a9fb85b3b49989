"""Language identification by compression.

A text takes fewest bytes when it is compressed with a dictionary of its own
language.  Each language's dictionary is raw text from a bounded sample of labelled
documents.  Texts are compressed in pieces, so that a long one doesn't become its
own dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window, functions as F

from blockboard.llm.tables import BROADCAST_ROWS

#: Sample documents of a language, the characters taken of each, and the bytes used of them.
SAMPLES, LONGEST, DICTIONARY = 60, 20_000, 100_000
#: Bytes of all dictionaries.  With over 500 languages each gets an equal share of them.
ALL_DICTIONARIES = 50_000_000
#: Characters that each document adds to the dictionary before the first adds more.
TURN = 2_000
#: Bytes compressed at once.
PIECE = 4096
#: Compression level.  Lower ones miss most of a raw dictionary's short matches.
LEVEL = 6
#: A best size that is closer to the second best than this part of it is doubtful.
MARGIN = 0.02


def learned_dictionaries(labelled: DataFrame) -> dict[str, bytes]:
    """Raw dictionary text by language, from ``labelled`` with doc_id, text and lang."""
    usable = labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    langs = usable.select("lang").distinct().count()
    share = max(1, min(DICTIONARY, ALL_DICTIONARIES // max(langs, 1)))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = usable.select("lang", "doc_id").withColumn("place", F.row_number().over(order)).where(F.col("place") <= SAMPLES)
    if langs * SAMPLES <= BROADCAST_ROWS:
        ids = F.broadcast(ids)
    starts = F.explode(F.sequence(F.lit(1), F.least(F.length("text"), F.lit(LONGEST)), F.lit(TURN))).alias("start")
    pieces = usable.join(ids, ["lang", "doc_id"]).select("lang", "place", "text", starts)
    pieces = pieces.select("lang", "place", "start", F.substring("text", F.col("start"), F.lit(TURN)).alias("piece"))
    before = Window.partitionBy("lang").orderBy("start", "place", "piece").rowsBetween(Window.unboundedPreceding, -1)
    used = F.coalesce(F.sum(F.octet_length("piece") + 1).over(before), F.lit(0))
    texts: dict[str, bytes] = {}
    for row in pieces.withColumn("used", used).where(F.col("used") < share).orderBy("lang", "used").collect():
        texts[row["lang"]] = (texts.get(row["lang"], b"") + row["piece"].encode() + b"\n")[:share]
    return texts


def identify(docs: DataFrame, dictionaries: dict[str, bytes], keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` with ``lang_pred``, ``score`` and ``doubtful``.

    ``lang_pred`` is the language whose dictionary makes the whole ``text``
    smallest, ties to the first in order, or ``und`` for NULL and texts without a
    letter, and for all texts if nothing was learned.  ``score`` is the second best
    size's share in both sizes: 0.5 for a tie, 0 for ``und``.  ``doubtful`` rejects
    answers with a narrow margin.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packers = {}
        for lang, text in sorted(dictionaries.items()):
            raw = zstandard.ZstdCompressionDict(text, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            raw.precompute_compress(level=LEVEL)
            packers[lang] = zstandard.ZstdCompressor(
                dict_data=raw, write_content_size=False, write_checksum=False, write_dict_id=False
            )

        def best(text: str | None) -> tuple[str, float, bool]:
            if not text or not packers or not any(c.isalpha() for c in text):
                return "und", 0.0, True
            data = text.encode()
            pieces = [data[k : k + PIECE] for k in range(0, len(data), PIECE)]
            sizes = sorted((sum(len(packer.compress(x)) for x in pieces), lang) for lang, packer in packers.items())
            least, second = sizes[0][0], sizes[1][0] if len(sizes) > 1 else 2 * sizes[0][0]
            return sizes[0][1], second / (least + second), second - least < MARGIN * second

        for batch in batches:
            rows = [best(text.as_py()) for text in batch.column(batch.num_columns - 1)]
            made = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))]
            names = [*batch.schema.names[:-1], "lang_pred", "score", "doubtful"]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *made], names=names)

    kept = docs.select(*keep)
    schema = ", ".join([*[f"`{k}` {v}" for k, v in kept.dtypes], "lang_pred string, score double, doubtful boolean"])
    return docs.select(*keep, F.col("text").alias("whole text")).mapInArrow(run, schema)
