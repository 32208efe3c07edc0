"""Ranked search, spelling variants and nearest vectors against brute force on small tables."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tradeledger.llm import lexical_search, pivot_search, spelling

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def ascii_lower(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def rows(frame, *columns):
    return sorted((tuple(r) for r in frame.select(*columns).collect()), key=str)


def best_by_hand(docs, items, k):
    counts = {i: Counter(TERM.findall(ascii_lower(text or ""))) for i, text in docs}
    counts = {i: c for i, c in counts.items() if c}
    held = Counter(term for c in counts.values() for term in c)
    total = sum(sum(c.values()) for c in counts.values())
    found = []
    for item, text in items:
        scores = Counter()
        for term in set(TERM.findall(ascii_lower(text or ""))) & set(held):
            weight = math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * held[term] + 1)))
            for doc, c in counts.items():
                length = 10 + 90 * sum(c.values()) * len(counts) // total
                scores[doc] += weight * (10**9 * c[term] // (1000 * c[term] + 8 * length))
        best = sorted((-s, doc) for doc, s in scores.items() if s > 0)[:k]
        found += [(item, rank, doc, -s) for rank, (s, doc) in enumerate(best, 1)]
    return sorted(found, key=str)


@pytest.fixture
def texts():
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)] + ["Éclair", "straße", "漢字", "A1b2"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    made = [" ".join(draw.choices(vocabulary, weights, k=draw.randint(1, 40))) for _ in range(300)]
    # Nulls, empty texts, texts without terms, repeated texts and a very long one.
    return list(enumerate([None, "", " .,;", "W1-w2_W3", *["w40 w41"] * 15, "w50 " * 20_000, *made]))


def test_ranked_search_equals_brute_force(spark, texts, monkeypatch):
    # Small blocks and bundles, so that there are several of each.
    monkeypatch.setattr(lexical_search, "BLOCK", 100)
    monkeypatch.setattr(lexical_search, "BUNDLE", 3)
    items = [(1, "w40 w41 W40"), (2, "w0 w1 w2 w3 w30 w31"), (3, None), (4, "unknown"), (5, "ÉCLAIR Éclair 漢字"), (6, "")]
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in texts], "doc_id long, text string, n long, term string")
    found = lexical_search.ranked_documents(docs, spark.createDataFrame(items, "item_id long, text string"), 10)
    assert rows(found, "item_id", "rank", "doc_id", "score") == best_by_hand(texts, items, 10)


def test_ranked_search_of_empty_tables(spark, texts):
    none = spark.createDataFrame([], "doc_id long, text string")
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    assert lexical_search.ranked_documents(none, docs, 10, item_id="doc_id").count() == 0
    assert lexical_search.ranked_documents(docs, none, 10, item_id="doc_id").count() == 0


def near_by_hand(words):
    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    of = {w: [v for v in words if near(w, v)] for w in words}
    form = {}
    for word, others in of.items():
        best = min(others, key=lambda o: (-words[o], o), default=None)
        form[word] = best if best and words[best] >= 10 * words[word] else None
    found = []
    for word in words:
        root = word
        while form[root]:
            root = form[root]
        found.append((word, form[word], root, words[word], len(of[word]), words.get(form[word])))
    return sorted(found, key=str)


@pytest.mark.parametrize("chunk", [7, 50_000])
def test_spelling_variants_equal_brute_force(spark, monkeypatch, chunk):
    monkeypatch.setattr(spelling, "CHUNK", chunk)
    draw = random.Random(3)
    # Few letters make many neighbours; the chain aaaa... has forms of forms, and one word is very long.
    words = {"".join(draw.choices("abé", k=draw.randint(1, 5))): draw.choice([2, 3, 30, 400]) for _ in range(150)}
    words |= {"aaaaaaaa": 2, "aaaaaaa": 20, "aaaaaaac": 300, "aaaaaadc": 5000, "ÿ" * 3000: 2, "ÿ" * 2999 + "z": 50}
    table = spark.createDataFrame([(w, n, 1) for w, n in words.items()] + [(None, 5, 1), ("", 5, 1)],
                                  "word string, n int, place int")
    found = spelling.spelling_variants(table)
    assert rows(found, "word", "form", "root", "n", "n_near", "form_n") == near_by_hand(words)


def test_counted_words_are_whole_runs_of_letters(spark):
    texts = ["Straßen-STRAßEN x1straßen", "ÀÉCLAIRS àéclairs ÀÉclairs", None, "", "shorter once"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    assert rows(spelling.word_counts(docs, "text"), "word", "n") == [("straßen", 3), ("ÀÉclairs", 2)]
    assert spelling.spelling_variants(spelling.word_counts(docs.where("false"), "text")).count() == 0


def test_nearest_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(pivot_search, "ANNULUS", 16)
    monkeypatch.setattr(pivot_search, "PIVOTS", 5)
    draw = random.Random(9)
    vectors = {i: [draw.randint(-50, 50) + 200 * (i % 3) for _ in range(4)] for i in range(400)}
    # Many copies, shorter and empty vectors, the zero vector, and one far longer than the others.
    vectors |= {i: [7, 7, 7, 7] for i in range(400, 460)} | {460: [3], 461: [], 462: [0, 0, 0, 0], 463: [9000, 0, 0, 1]}
    filled = {i: v + [0] * (4 - len(v)) for i, v in vectors.items()}
    expected = []
    for query in (i for i in filled if i % 10 == 0):
        best = sorted((-sum(a * b for a, b in zip(filled[query], v)), i) for i, v in filled.items() if i != query)[:7]
        expected += [(query, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    table = spark.createDataFrame([(i, v, 1) for i, v in vectors.items()] + [(1000, None, 1), (1010, [1, None, 2, 3], 1), (None, [1], 1)],
                                  "vec long, v array<int>, bundle int")
    search = lambda t: pivot_search.top_products(t, "vec", F.col("v"), F.col("vec") % 10 == 0, 7)
    assert rows(search(table), "query_id", "rank", "id", "score") == sorted(expected, key=str)
    assert search(table.where("vec < 3")).count() == 2
    assert search(table.where("false")).count() == 0
