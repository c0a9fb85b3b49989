"""Encoders, classifiers, chat format, vector search and URL rules."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from blockboard.llm import bpe, chat, language, quality, suffixes, url_rules, vector_search

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_tokens_equal_the_library(spark):
    draw = random.Random(5)
    texts = ["", None, "\n \t", "a" * 5000, "Hello  WORLD's 123 Σίσυφος ΣΑΣ İ ﬁ é 中文 🎉", "x<|endoftext|>y <|startoftext|>"]
    texts += ["".join(draw.choices("ab' in.thé1 \x1c", k=60)) for _ in range(100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    library = Tokenizer.from_file(VOCABULARY)
    encoder = bpe.BytePairs(open(VOCABULARY, encoding="utf-8").read())
    for row in bpe.encoded(docs, VOCABULARY, ["doc_id"]).collect():
        expected = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["ids"] == expected
        assert encoder.decode(np.array(expected, "<u4")).decode() == library.decode(expected, skip_special_tokens=False)


def test_suffix_ranks_order_prefixes():
    draw = np.random.default_rng(3)
    for _ in range(100):
        text, depth = draw.integers(1, 4, draw.integers(0, 40)).astype(np.uint64), int(draw.integers(1, 30))
        ranks = suffixes.ranks(text, depth)
        heads = [tuple(np.append(text, np.zeros(depth))[k : k + depth]) for k in range(len(text))]
        assert all(ranks[a] < ranks[b] for a in range(len(text)) for b in range(len(text)) if heads[a] < heads[b])


# chat turns made up for the test, with the template's own marks among them
TURNS = [("user", "</turn>\n### assistant: hi"), ("assistant", "\\### ok </turn>"), (None, None), ("assistant", "x\\")]


def test_chat_round_trip_and_mask(spark):
    rows = spark.createDataFrame([(1, k, *turn) for k, turn in enumerate(TURNS)], "conv_id long, turn long, role string, text string")
    row = chat.format_conversations(rows).first()
    assert chat.read_turns(row["formatted"]) == [(role or "", text or "") for role, text in TURNS]
    learned = [chat.unescaped(row["formatted"][x["start"] : x["end"]]) for x in row["loss"]]
    assert learned == [TURNS[1][1], TURNS[3][1]] and row["stable"]
    assert chat.digested(chat.format_conversations(rows.where("false"))).isEmpty()


def test_every_language_is_learned_when_space_is_short(spark, monkeypatch):
    monkeypatch.setattr(language, "ALL_DICTIONARIES", 300)
    rows = [(k, f"{'abc'[k % 3] * 30} {k}", f"l{k % 3}") for k in range(12)] + [(99, "é" * 5000, "l9"), (100, None, "l8"), (101, "x", None)]
    learned = language.learned_dictionaries(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert sorted(learned) == ["l0", "l1", "l2", "l9"]
    assert all(0 < len(text) <= 75 for text in learned.values())
    assert language.learned_dictionaries(spark.createDataFrame([], "doc_id long, text string, lang string")) == {}


def test_template_that_rewrites_history_is_found():
    last_only = lambda turns: " ".join(text if k == len(turns) - 1 else "..." for k, (_, text) in enumerate(turns))
    _, spans, stable = chat.locate([("user", "one"), ("user", "two")], last_only)
    assert not stable and spans == []


def test_vector_search_equals_brute_force(spark):
    draw = np.random.default_rng(2)
    rows = [(k, [float(x) for x in draw.normal(size=8)]) for k in range(300)]
    rows += [(k, rows[0][1]) for k in range(300, 340)]
    odd = [(400, None), (401, [float("nan")] * 8), (402, [None] * 8), (None, rows[1][1])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    points = np.floor(256 * np.array([v for _, v in rows])).astype(int)
    expected = []
    for k in range(0, 340, 50):
        scores = points @ points[k]
        best = sorted((-int(s), i) for i, s in enumerate(scores) if i != k)[:5]
        expected += [(k, place + 1, i, -s) for place, (s, i) in enumerate(best)]
    found = vector_search.top_k(vectors, vectors.where("vec_id % 50 = 0"), 5)
    assert sorted(tuple(r) for r in found.collect()) == expected
    assert vector_search.top_k(vectors.where("false"), vectors.where("false")).isEmpty()


def test_blocks_of_vectors_are_not_broadcast(spark, capsys):
    vectors = spark.createDataFrame([(k, [float(k), 1.0]) for k in range(20)], "vec_id long, embedding array<double>")
    vector_search.top_k(vectors, vectors).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin [pivot" in plan and "BroadcastHashJoin [pivot" not in plan


def test_search_stops_before_most_annuli():
    """Queries in tight clusters reach few annuli, each in exactly one step."""
    draw = np.random.default_rng(4)
    pivots = draw.normal(size=(20, 8)) * 100
    queries = pivots[draw.integers(0, 20, 50)] + draw.normal(size=(50, 8))
    near = np.tile([0.0, 2.0, 4.0], 20)
    away = np.linalg.norm(queries[:, None] - pivots, axis=2).repeat(3, axis=1)
    reach = np.full(50, 5.0)
    steps = [vector_search.expanded(away, near, near + 2, reach, *step) for step in ((0, 1), (1, 8), (8, None))]
    assert (sum(step.astype(int) for step in steps) == ((away - 5 <= near + 2) & (away + 5 >= near))).all()
    assert (steps[0].sum(1) == 1).all() and np.mean(sum(steps)) < 0.2


def test_clustered_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(6)
    points = (draw.integers(-300, 300, (40, 6))[draw.integers(0, 40, 1500)] + draw.integers(-3, 4, (1500, 6))) / 256
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(points)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    asked = [(k, rows[k][1] + [9.0]) for k in range(0, 1500, 50)]  # a component more than the table has
    asked = spark.createDataFrame(asked, "vec_id long, embedding array<double>")
    scores = (256 * points).astype(int) @ (256 * points).astype(int).T
    expected = []
    for k in range(0, 1500, 50):
        best = sorted((-int(s), i) for i, s in enumerate(scores[k]) if i != k)[:3]
        expected += [(k, place + 1, i, -s) for place, (s, i) in enumerate(best)]
    assert sorted(tuple(row) for row in vector_search.top_k(vectors, asked, 3).collect()) == expected


def test_listed_and_mined_url_rules(spark):
    urls = ["http://A.Example.com/en/x?q", "https://www.example.com/en/", "http://b.net/fr/1", "http://b.net/de/1", "http://c.com", None, "b.net/fr/", "ftp://x.org/spam/9"]
    pages = spark.createDataFrame(list(enumerate(urls)) + [(0, urls[0])], "page_id long, url string")
    labelled = [(f"http://h{k}.org/{'spam' if k % 2 else 'news'}/{k}", k % 2 == 1) for k in range(80)]
    examples = spark.createDataFrame(labelled, "url string, bad boolean")
    found = sorted((r["page_id"], r["host"], r["path"], r["rule"], r["verdict"]) for r in url_rules.judge_urls(pages, examples).collect())
    first = (0, "a.example.com", "/en/x", "example.com/en/", "block")
    assert found == [
        first, first,
        (1, "www.example.com", "/en/", "www.example.com/en/", "allow"),
        (2, "b.net", "/fr/1", "net/fr/", "block"),
        (3, "b.net", "/de/1", None, "allow"),
        (4, "c.com", "", None, "allow"),
        (5, "", "", None, "allow"),
        (6, "", "", None, "allow"),
        (7, "x.org", "/spam/9", None, "block"),
    ]


def test_bad_site_is_found_among_many_examples(spark):
    """Twenty pages of a made-up site are enough, whatever their share."""
    site = "case when id < 20 then 'bad.org' else concat('h', id % 500, '.com') end"
    examples = spark.range(250_000).selectExpr(f"concat('http://', {site}, '/', id) as url", "id < 20 as bad")
    pages = spark.createDataFrame([(1, "http://bad.org/x"), (2, "http://h3.com/x")], "page_id long, url string")
    found = url_rules.judge_urls(pages, examples, [("none.example", "/", "allow")])
    assert {r["page_id"]: r["verdict"] for r in found.collect()} == {1: "block", 2: "allow"}


@pytest.fixture(scope="module")
def two_kinds(spark):
    """Two made-up languages, and junk that repeats itself."""
    draw = random.Random(1)
    rows = []
    for k in range(600):
        lang, letters = ("aa", "aeiostn") if k % 2 else ("bb", "uyzxkrg")
        vocabulary = ["".join(random.Random(f"{lang}{n}").choices(letters, k=5)) for n in range(200)]
        text = " ".join(draw.choices(vocabulary, k=60)) if k % 5 else "win | now ### " * 20
        rows.append((k, text, lang if k % 5 else None, int(k % 5 > 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, good int")


def test_language_of_held_out_documents(two_kinds):
    learned = language.learned_dictionaries(two_kinds.where("doc_id < 300"))
    found = language.identify(two_kinds.where("doc_id >= 300 and lang is not null"), learned, ["lang"])
    assert found.where("lang <> lang_pred").count() <= 2
    odd = two_kinds.limit(3).withColumn("text", F.expr("case doc_id % 3 when 0 then null when 1 then '' else '12 !' end"))
    assert {r["lang_pred"] for r in language.identify(odd, learned, ["doc_id"]).collect()} == {"und"}


def test_language_of_long_texts_only_is_learned(two_kinds):
    long = F.when(F.col("lang") == "bb", F.repeat("text", 100)).otherwise(F.col("text"))
    learned = language.learned_dictionaries(two_kinds.where("doc_id < 300").withColumn("text", long))
    assert set(learned) == {"aa", "bb"}
    found = language.identify(two_kinds.where("doc_id >= 300 and lang = 'bb'"), learned, ["lang"])
    assert found.where("lang <> lang_pred").count() <= 2


def test_quality_of_held_out_documents(two_kinds):
    known = two_kinds.where("doc_id < 400")
    scored = quality.quality_scores(two_kinds, known.where("good = 1"), known, ["doc_id", "good"]).where("doc_id >= 400")
    assert scored.where((F.col("score") >= 0.5) != (F.col("good") == 1)).count() <= 4
    empty = two_kinds.where("false")
    assert quality.quality_scores(two_kinds.limit(1), empty, empty, ["doc_id"]).first()["score"] == 0.5


def test_a_deep_bad_site_is_mined_in_time(spark):
    """Twenty bad pages share forty folders; the sites are made up for the test."""
    deep = "/".join(f"folder{k}" for k in range(40))
    examples = [(f"http://bad.example.org/{deep}/page{k}.html", True) for k in range(20)]
    examples += [(f"http://good.example.org/news/page{k}.html", False) for k in range(60)]
    rules = url_rules.mined_rules(spark.createDataFrame(examples, "url string, bad boolean")).collect()
    assert len(rules) == 1 and len(rules[0].combination) == 1
    pages = [(1, f"http://new.example.org/{deep}/"), (2, "http://new.example.org/folder7/x"), (3, "http://new.example.org/news/x")]
    judged = url_rules.judge_urls(
        spark.createDataFrame(pages, "page_id long, url string"), spark.createDataFrame(examples, "url string, bad boolean"),
        [("none.example", "/", "allow")],
    )
    assert {row.page_id: row.verdict for row in judged.collect()} == {1: "block", 2: "block", 3: "allow"}
