"""Lexical search against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from kestrel.llm import lexical_search
from kestrel.llm.lexical_search import rank_documents

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), word) for word in re.findall(WORD, text or "")]


def every_score(docs, queries, count=10):
    split = [(number, words(text)) for number, text in docs]
    split = [(number, own, Counter(own)) for number, own in split if own]
    total, length = len(split), sum(len(own) for _, own, _ in split)
    held = Counter(word for _, _, counts in split for word in counts)
    out = []
    for item, text in queries:
        scored = []
        for number, own, counts in split:
            m = 100 - 75 + 75 * len(own) * total // length
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * held[word] + 1)))
                * (10**9 * counts[word] // (1000 * counts[word] + 8 * m))
                for word in words(text)
                if counts[word]
            )
            if score > 0:
                scored.append((-score, number))
        out += [(item, rank, number, -score) for rank, (score, number) in enumerate(sorted(scored)[:count], 1)]
    return sorted(out)


def ranked(spark, docs, queries):
    table = spark.createDataFrame([(*row, "x", 1) for row in docs], "doc_id long, text string, words string, rank int")
    items = spark.createDataFrame([(*row, 5) for row in queries], "item_id string, text string, doc_id int")
    return sorted(map(tuple, rank_documents(table, items).collect()))


def test_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "FIRST_READ", 2)
    monkeypatch.setattr(lexical_search, "SHARD_POSTINGS", 900)
    monkeypatch.setattr(lexical_search, "BLOCK_CHARACTERS", 400)
    dice = random.Random(4)
    vocabulary = [f"w{n}" for n in range(60)] + ["Été", "ñ", "漢字", "İ", "x y"]
    weights = [1 / (n + 1) for n in range(len(vocabulary))]

    def text(size):
        return dice.choice(" \n-") .join(dice.choices(vocabulary, weights, k=size)).upper()

    docs = [(n, text(dice.choice((1, 3, 10, 40, 200)))) for n in range(600)]
    docs += [(n + 1000, docs[7][1]) for n in range(40)] + [(5, docs[5][1]), (2000, None), (2001, ""), (2002, "-- !")]
    queries = [(f"q{n}", text(dice.randint(1, 40))) for n in range(20)]
    queries += [("none", None), ("empty", ""), ("unknown", "zzz"), ("again", "w1 w1 W1 w9"), ("again", "w2"), (None, "w3")]
    key = lambda row: (str(row[0]), *row[1:])
    expected = [row for query in queries for row in every_score(docs, [query])]
    assert sorted(ranked(spark, docs, [q for q in queries if q[0]]), key=key) == sorted((r for r in expected if r[0]), key=key)


def test_a_search_reads_only_the_top_of_long_lists():
    import numpy as np

    size = 100_000
    docs, words_ = np.tile(np.arange(size), 2), np.repeat([0, 1], size)
    lists = lexical_search.ImpactLists(words_, docs, np.concatenate((size - np.arange(size), 2 * size - np.arange(size))))
    looked = []
    search = np.searchsorted
    try:
        np.searchsorted = lambda where, what: looked.append(len(what)) or search(where, what)
        assert lists.search({0: 1, 1: 3}, 3)[0].tolist() == [0, 1, 2]
    finally:
        np.searchsorted = search
    assert sum(looked) < 1000


def test_odd_rows(spark):
    assert ranked(spark, [], [("a", "x")]) == []
    assert ranked(spark, [(1, "x")], []) == []
    docs = [(1, "x y"), (None, "x"), (3, "z")]
    assert [row[:3] for row in ranked(spark, docs, [("a", "x")])] == [("a", 1, 1)]
