"""Document operators against brute force, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import random
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from blockboard.llm import mixing, near_duplicates, repeats, rules
from blockboard.llm.shingles import shingle_set

SCHEMA = "doc_id long, text string, lang string, source string, class string, row string"


def table(spark, rows):
    """Documents with two more columns whose names the operators use inside."""
    return spark.createDataFrame([(*row, "c", "r") for row in rows], SCHEMA)


def words(seed: int, count: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefgh", k=6)) for _ in range(count)]


def shingles(text):
    found = (text or "").lower().encode().split()
    return {tuple(found[k : k + 5]) for k in range(max(len(found) - 4, 1))} if found else set()


@pytest.fixture(scope="module")
def corpus():
    """Copies with changed words, exact copies, a shared passage, and odd rows; all made up."""
    rows = [(k, " ".join(words(k, 120)), "en", "a") for k in range(10)]
    for k in range(20, 50):
        text = words(k % 3, 120)
        for place in random.Random(k).sample(range(120), k % 7):
            text[place] = f"new{k}x{place}"
        rows.append((k, " ".join(text), "en", "a"))
    shared = " ".join(words(99, 60))
    rows += [(k, f"{' '.join(words(k, 50))} {shared} {' '.join(words(-k, 50))}", "de", "b") for k in range(60, 66)]
    rows += [(70, "One two THREE", None, None), (71, "one  two\tthree", None, None), (72, "", "en", None)]
    rows += [(73, None, None, "a"), (74, " \n", "en", "b"), (None, rows[0][1], "en", "a"), rows[3], (75, "ä" * 400, "en", "a")]
    return rows


def test_near_duplicates_equal_all_pairs(spark, corpus):
    sets = [shingles(row[1]) for row in corpus]
    root = list(range(len(corpus)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a, b in combinations(range(len(corpus)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            root[find(a)] = find(b)
    ids = {}
    for k, row in enumerate(corpus):
        ids.setdefault(find(k), []).append(row[0])
    expected = sorted(
        (str(row[0]), len(sets[k]), min(x for x in ids[find(k)] if x is not None)) for k, row in enumerate(corpus)
    )
    found = near_duplicates.near_duplicates(table(spark, corpus)).collect()
    assert sorted((str(r["doc_id"]), r["n_shingles"], r["component_id"]) for r in found) == expected
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_near_duplicate_whose_sketch_shares_little(spark):
    """A made-up text's last quarter holds over half of its smallest hashes, and a copy lacks it."""
    start, draw = words(7, 604), random.Random(7)
    whole = list(start)
    while len(whole) < 804:
        ends = [whole[-4:] + ["".join(draw.choices("abcdefgh", k=6))] for _ in range(4)]
        whole.append(min(ends, key=lambda end: shingle_set(" ".join(end).encode())[0])[-1])
    texts = [" ".join(start), " ".join(whole)]
    sketches = [set(shingle_set(text.encode())[: near_duplicates.SKETCH]) for text in texts]
    assert 26 <= len(sketches[0] & sketches[1]) < 32
    found = near_duplicates.near_duplicates(table(spark, [(k, text, "en", "a") for k, text in enumerate(texts)]))
    assert {r["component_id"] for r in found.collect()} == {0}


def test_keep_one_leaves_one_row_of_each_group(spark, corpus):
    docs = table(spark, corpus)
    groups = {r["component_id"] for r in near_duplicates.near_duplicates(docs).collect()}
    left = near_duplicates.keep_one(docs)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == sorted(groups)


@pytest.mark.parametrize("group", [1_000, 2])
def test_repeats_equal_brute_force(spark, corpus, group, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP", group)
    rows = [*corpus, (80, "long run " + "x" * 900, "en", "a")]
    texts = [(row[1] or "").encode() for row in rows]
    seen = {}
    for text in texts:
        for k in range(len(text) - 199):
            seen[text[k : k + 200]] = seen.get(text[k : k + 200], 0) + 1
    expected = []
    for row, text in zip(rows, texts):
        gone = set()
        for k in range(len(text) - 199):
            if seen[text[k : k + 200]] > 1:
                gone.update(range(k, k + 200))
        kept = bytes(byte for k, byte in enumerate(text) if k not in gone)
        runs = sum(k - 1 not in gone for k in gone)
        expected.append((str(row[0]), len(text), len(gone), runs, hashlib.sha256(kept).hexdigest()))
    found = repeats.without_repeats(table(spark, rows), ["doc_id"], digests=True).collect()
    assert sorted((str(r[0]), *r[1:]) for r in found) == sorted(expected)


def test_windows_of_many_units_leave_in_one_batch():
    names = ["anchor", "unit", "windows", "content"]
    made = pa.RecordBatch.from_arrays([pa.array(x) for x in ([7, 7, 8], [1, 2, 3], [2, 1, 2], [b"a" * 201, b"a" * 200, b"b" * 201])], names=names)
    (batch,) = repeats._hashed_windows(iter([made]))
    windows = batch.column("window").to_pylist()
    assert list(zip(*[batch.column(k).to_pylist() for k in range(3)])) == [(7, 1, 0), (7, 1, 1), (7, 2, 0), (8, 3, 0), (8, 3, 1)]
    assert len(set(windows[:3])) == 1 and len(set(windows)) == 2


def test_rule_measures(spark):
    """Counts worked out by hand or by plain loops."""
    many = " ".join(words(1, 60))
    rows = [(1, many), (2, "a b c a b c # |"), (3, None), (4, ""), (5, "x y\nx y\n \n \nx y"), (6, "a b c d a b c"), (7, "é é b")]
    found = rules.judged(table(spark, [(*row, None, "s") for row in rows]), [F.col("doc_id")])
    found = {r["doc_id"]: [r[name] for name in (*rules.BASE, "base_failed", "kept")] for r in found.collect()}
    assert found == {
        1: [60, 360, 0, 0, 0, False, True],
        2: [8, 8, 2, 0, 6, True, False],
        3: [0, 0, 0, 0, 0, True, False],
        4: [0, 0, 0, 0, 0, True, False],
        5: [6, 6, 0, 2, 6, True, False],
        6: [7, 7, 0, 0, 6, True, False],
        7: [2, 4, 0, 0, 0, True, False],
    }


def test_rules_reject_outliers_only(spark):
    sound = [(k, " ".join(words(k, 80)), "en", f"s{k % 2}") for k in range(40)]
    junk = [(k, " ".join(f"{word}###" for word in words(k, 80)), "en", "s0") for k in range(40, 43)]
    docs = table(spark, sound + junk)
    kept = rules.keep_sound(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(40))


@pytest.mark.parametrize("junk, sound, others", [(20, 30, 0), (100, 150, 0), (150, 100, 250)])
def test_rules_reject_junk_that_fills_much_of_a_source(spark, junk, sound, others):
    """The junk is made up: words with marks appended."""
    rows = [(k, " ".join(f"{word}###" for word in words(k, 80)), "en", "s0") for k in range(junk)]
    rows += [(k, " ".join(words(k, 80)), "en", "s0" if k < junk + sound else "s1") for k in range(junk, junk + sound + others)]
    kept = rules.keep_sound(table(spark, rows))
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(junk, len(rows)))


def test_rules_keep_a_sound_source_with_many_symbols(spark):
    rows = [(k, " ".join(words(k, 80)), "en", "prose") for k in range(600)]
    rows += [(k, " ".join([*words(k, 80), *["|"] * (30 + k % 21)]), "en", "tables") for k in range(600, 850)]
    assert rules.keep_sound(table(spark, rows)).count() == len(rows)


def test_word_length_follows_the_language(spark):
    """Texts made up for the test: long words are usual in one language and junk in the other."""
    rows = [(k, " ".join(words(k, 80)), "en", "s0") for k in range(300)]
    rows += [(k, " ".join(word * 3 for word in words(k, 80)), "xx", "s0") for k in range(300, 600)]
    rows += [(k, " ".join(word * 3 for word in words(k, 80)), "en", "s0") for k in range(600, 620)]
    rows += [(k, " ".join(word * 9 for word in words(k, 80)), "yy", "s0") for k in range(620, 625)]
    kept = rules.keep_sound(table(spark, rows))
    assert sorted(r["doc_id"] for r in kept.collect()) == [*range(600), *range(620, 625)]


def test_mixing_reaches_weights_and_repeats_runs(spark):
    rows = [(k, "word " * 20, "en", "big" if k % 10 else "small") for k in range(4000)] + [(None, None, None, None)]
    docs = table(spark, rows)
    mixed = mixing.mix_sources(docs, {"big": 0.5, "small": 0.5})
    assert mixed.columns == [*docs.columns, "repeat"]
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(counts) == {"big", "small"}
    assert all(abs(count - 2000) < 5 * 2000**0.5 * 1.5 for count in counts.values())
    again = mixing.mix_sources(docs, {"big": 0.5, "small": 0.5})
    assert mixed.exceptAll(again).isEmpty() and again.exceptAll(mixed).isEmpty()


def test_empty_tables(spark):
    docs = table(spark, [])
    assert near_duplicates.near_duplicates(docs).isEmpty()
    assert near_duplicates.keep_one(docs).isEmpty()
    assert repeats.without_repeats(docs, ["doc_id"]).isEmpty()
    assert rules.keep_sound(docs).isEmpty()
    assert mixing.mix_sources(docs).isEmpty()
