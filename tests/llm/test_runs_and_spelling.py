"""Periodic runs, SimHash groups and spelling variants against brute force, on made-up texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings, strategies as st

from blockboard.llm import periodic, queries, simhash, spelling

SCHEMA = "doc_id long, text string, runs string, print string"
ODD = [None, "", " \n\t", "ä", "One two", "A a A a A a\x0bA a"]


def table(spark, texts):
    """Documents with the odd texts, a repeated row and two columns named like ones used inside."""
    rows = [(k, text, "r", "p") for k, text in enumerate([*texts, *ODD])]
    return spark.createDataFrame([*rows, *rows[:1]], SCHEMA)


def brute_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(6, 4 * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=12), st.lists(st.integers(0, 2), min_size=1, max_size=7), st.integers(0, 40), st.lists(st.integers(0, 2), max_size=12))
def test_runs_equal_brute_force(before, period, length, after):
    words = before + [period[k % len(period)] for k in range(length)] + after
    assert periodic.runs(np.array(words, np.int64)) == sorted(brute_runs(words), key=lambda run: (run[0], run[2]))


def test_runs_of_whole_texts(spark):
    loop = "x " + "a b c " * 5 + "a z " + "q " * 7
    docs = table(spark, [loop, " ".join(map(str, range(3000)))])
    rows = periodic.digested(periodic.periodic_runs(docs, ["doc_id"])).collect()
    got = {row.doc_id: row for row in rows}
    assert len(rows) == 9
    assert tuple(got[0])[1:6] == (2, 1, 16, 3, 5333)
    assert got[0].runs_sha256 == hashlib.sha256(b"1,16,3\n18,7,1\n").hexdigest()
    assert got[0].collapsed_sha256 == hashlib.sha256(b"x a b c z q").hexdigest()
    assert tuple(got[7])[1:6] == (1, 0, 8, 2, 4000)
    for empty in (2, 3, 4):
        assert tuple(got[empty])[1:] == (0, None, None, None, None, *[hashlib.sha256(b"").hexdigest()] * 2)
    with pytest.raises(ValueError, match="runs"):
        periodic.periodic_runs(docs, ["runs"])
    assert periodic.periodic_runs(docs.limit(0), ["doc_id"]).isEmpty()


def brute_print(text):
    words = (text or "").lower().encode().split()
    if not words:
        return 0
    shingles = [words[k : k + 3] for k in range(max(len(words) - 2, 1))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_their_groups(spark, scratch):
    draw = random.Random(5)
    texts = []
    for _ in range(12):
        words = [f"w{draw.randrange(10**6)}" for _ in range(200)]
        texts += [" ".join([*words[:k], "new", *words[k + 1 :]]) for k in draw.sample(range(200), 8)]
    docs = table(spark, texts)
    docs.write.parquet(f"{scratch}/documents.parquet")
    rows = docs.collect()
    prints = [brute_print(row.text) for row in rows]
    root = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 3:
            old, new = root[b], root[a]
            root = [new if r == old else r for r in root]
    least = {r: min(row.doc_id for row, s in zip(rows, root) if s == r) for r in set(root)}
    want = Counter((row.doc_id, f"{value:016x}", least[r]) for row, value, r in zip(rows, prints, root))
    assert len(least) < len(set(prints))
    assert Counter(map(tuple, queries.similar_fingerprints(spark, scratch).collect())) == want
    assert simhash.similar_fingerprints(docs.limit(0)).isEmpty()


@pytest.mark.parametrize("away", [1, 2, 3, 4])
def test_links_reach_exactly_three_bits(spark, away):
    """Single pairs, whose differing bits lie in one half or in both."""
    from blockboard.llm.tables import Scratch

    draw, pairs = random.Random(away), []
    for _ in range(40):
        one = draw.getrandbits(64)
        pairs.append((one, one ^ sum(1 << bit for bit in draw.sample(range(64), away))))
    signed = [(value - (1 << 64) if value >> 63 else value,) for pair in pairs for value in pair]
    found = {frozenset(row) for row in simhash.links(spark.createDataFrame(signed, "print long"), Scratch()).collect()}
    assert found == ({frozenset((a[0], b[0])) for a, b in zip(signed[::2], signed[1::2])} if away <= 3 else set())


def test_variants_are_not_broadcast(spark, capsys):
    from blockboard.llm.tables import Scratch

    prints = spark.createDataFrame([(1,), (3,)], "print long")
    for rows in (simhash._close(prints), simhash.links(prints, Scratch())):
        rows.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


@pytest.mark.parametrize("tile", [4096, 40])
def test_near_words_equal_all_pairs(spark, monkeypatch, tile):
    """Few letters make many near words; small tiles split the words of common halves."""
    monkeypatch.setattr(spelling, "TILE", tile)
    draw = random.Random(3)
    words = sorted({"".join(draw.choices("abÿ", k=draw.choice([6, 6, 7, 8]))) for _ in range(400)})
    got = spelling.near_words(spark.createDataFrame([(word, 5 + len(word)) for word in words], "word string, n long")).collect()
    assert sorted(map(tuple, got)) == [(a, b, 5 + len(b)) for a in words for b in words if near(a, b)]


def test_forms_lead_to_the_most_common_spelling(spark):
    counts = {"colour": 130, "color": 500, "coloúr": 26, "colúr": 9, "coloúra": 5, "colours": 26, "colourz": 4, "Éclairs": 30, "éclairs": 6}
    texts = [f"1{word}2 " * n for word, n in counts.items()]
    got = {row.word: tuple(row)[1:] for row in spelling.spelling_variants(table(spark, texts)).collect()}
    # the first text is there twice; the capital É stays a letter of its own
    assert got == {
        "colour": (None, "colour", 260, 2, None),
        "coloúr": ("colour", "colour", 26, 2, 260),
        "coloúra": ("coloúr", "colour", 5, 1, 26),
        "colours": ("colour", "colour", 26, 1, 260),
        "Éclairs": (None, "Éclairs", 30, 1, None),
        "éclairs": ("Éclairs", "Éclairs", 6, 1, 30),
    }
    assert spelling.spelling_variants(table(spark, []).limit(0)).isEmpty()
