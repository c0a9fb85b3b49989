"""From raw documents to training tokens, in five stages.

Each stage is written as Parquet before the next one reads it.  A run that is given a
folder notes there what it has finished, and a later run with that folder goes on from
the last finished stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from blockboard.llm import bpe, mixing, near_duplicates, repeats, rules
from blockboard.session import run_folder
from blockboard.sinks.tables import read_if_present


def quality_rules(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents that the adaptive quality rules reject."""
    return rules.keep_sound(docs)


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return near_duplicates.keep_one(docs)


def repeated_passage_removal(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Cut passages that occur elsewhere too, and count characters anew."""
    others = [name for name in docs.columns if name != "text"]
    cut = repeats.without_repeats(docs, others)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def source_mixing(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Repeat or leave out documents so that small sources gain weight."""
    return mixing.mix_sources(docs).select(docs.columns)


def tokenization(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Replace each text with its token ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.encoded(docs, path, ["doc_id", "lang", "source"])


NOTE = T.StructType([T.StructField("path", T.StringType())])

STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicate removal", near_duplicate_removal),
    ("repeated passage removal", repeated_passage_removal),
    ("source mixing", source_mixing),
    ("tokenization", tokenization),
]


def run(spark: SparkSession, source: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the documents table in ``source``.

    ``folder`` keeps a note of where each finished stage is; without it, all stages run.
    """
    docs = spark.read.parquet(f"{source}/documents.parquet")
    notes = folder or run_folder(spark, "corpus-notes")
    for name, stage in STAGES:
        name = name.replace(" ", "-")
        note = read_if_present(spark, f"{notes}/{name}", NOTE)
        path = note.first() if note is not None else None
        if path is None:
            path = (run_folder(spark, f"corpus-{name}"),)
            stage(spark, docs, source).write.parquet(path[0])
            spark.createDataFrame([path], NOTE).write.mode("append").parquet(f"{notes}/{name}")
        docs = spark.read.parquet(path[0])
    return docs
