"""Jobs that apply each operator to the whole of its table.

Every function takes the session and the folder that holds the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from blockboard.llm import (
    bpe,
    language,
    mixing,
    near_duplicates,
    quality,
    repeats,
    rules,
    simhash,
    url_rules,
    vector_search,
)

#: Documents whose hashed id leaves this remainder are held out of all learning.
HELD_OUT, PARTS = 2, 4


def _table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def mixed_sources(spark: SparkSession, source: str) -> DataFrame:
    """The documents, repeated so that small sources gain weight on large ones."""
    return mixing.mix_sources(_table(spark, source, "documents"))


def rule_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Text measures and the rules' verdict for every document."""
    return rules.judged(_table(spark, source, "documents"), [F.col("doc_id")]).select(
        "doc_id", *rules.BASE, "base_failed", "kept"
    )


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Every document's near-duplicate component and whether it is the one to keep."""
    return near_duplicates.near_duplicates(_table(spark, source, "documents"))


def similar_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Every document's SimHash fingerprint and the component that close ones form."""
    return simhash.similar_fingerprints(_table(spark, source, "documents"))


def _with_held_out(docs: DataFrame) -> DataFrame:
    part = F.crc32(F.col("doc_id").cast("string")) % PARTS
    return docs.withColumn("held_out", F.coalesce(part == HELD_OUT, F.lit(False)))


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Every document's quality score, learned from the documents labelled good."""
    docs = _with_held_out(_table(spark, source, "documents").select("doc_id", "text"))
    trusted = _with_held_out(_table(spark, source, "labels")).where("quality = 1 and not held_out")
    scored = quality.quality_scores(docs, trusted, docs.where("not held_out"), ["doc_id", "held_out"])
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.7, 1).otherwise(0))


def predicted_languages(spark: SparkSession, source: str) -> DataFrame:
    """Every document's language, learned from the labelled documents not held out."""
    docs = _with_held_out(_table(spark, source, "documents").select("doc_id", "text", "lang"))
    learned = language.learned_dictionaries(docs.where("doc_id is not null and not held_out"))
    return language.identify(docs, learned, ["doc_id", "held_out"])


def token_digests(spark: SparkSession, source: str) -> DataFrame:
    """Token counts and hashes of every document's ids and decoded text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.encoded(_table(spark, source, "documents"), path, ["doc_id"], digests=True)


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """The five best matches, among all vectors, of every fiftieth one."""
    vectors = _table(spark, source, "embeddings")
    return vector_search.top_k(vectors, vectors.where("vec_id % 50 = 0"), 5)


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Whether each page's URL is allowed, and the listed rule that says so.

    A page's path ends in the number of the document taken from it, so the
    documents' labels are the pages' labels: toxic or poor ones are bad.
    """
    pages = _table(spark, source, "pages")
    number = F.regexp_extract(url_rules.host_and_path(F.col("url"))[1], r"/(\d{1,18})(\.\w+)?/?$", 1)
    labels = _table(spark, source, "labels").groupBy("doc_id").agg(
        F.max(F.coalesce((F.col("toxic") == 1) | (F.col("quality") == 0), F.lit(False))).alias("bad")
    )
    numbered = pages.select("url", number.try_cast("long").alias("doc_id"))
    return url_rules.judge_urls(pages, numbered.join(labels, "doc_id").select("url", "bad"))


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """What is left of every document without the passages that occur elsewhere too."""
    return repeats.without_repeats(_table(spark, source, "documents"), ["doc_id"], digests=True)
