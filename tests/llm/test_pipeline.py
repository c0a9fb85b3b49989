"""The corpus pipeline goes on from its last finished stage; stages and texts are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_a_stopped_run_goes_on_from_its_last_finished_stage(spark, scratch, monkeypatch):
    spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    calls, broken = [], [True]

    def stage(mark):
        def add(spark, docs, source):
            calls.append(mark)
            if mark == "3" and broken:
                raise RuntimeError("stopped for the test")
            return docs.withColumn("text", F.concat("text", F.lit(mark)))

        return add

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(f"stage {mark}", stage(mark)) for mark in "1234"])
    with pytest.raises(RuntimeError, match="stopped for the test"):
        corpus_pipeline.run(spark, scratch, f"{scratch}/notes")
    broken.clear()
    found = corpus_pipeline.run(spark, scratch, f"{scratch}/notes").collect()
    assert {tuple(row) for row in found} == {(1, "a1234"), (2, "b1234")}
    assert calls == ["1", "2", "3", "3", "4"]
    corpus_pipeline.run(spark, scratch)
    assert calls[5:] == ["1", "2", "3", "4"]
