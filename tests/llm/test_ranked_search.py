"""Ranked search against scoring every document, over small made-up texts."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from poolscope.llm import ranked_search
from poolscope.llm.ranked_search import ImpactLists

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute_force(documents, queries, k):
    counts = [(i, Counter(terms(t))) for i, t in documents if i is not None]
    n_documents, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    held = Counter(w for _, c in counts for w in c)
    asked = {}
    for item, text in queries:
        if item is not None:
            asked.setdefault(item, set()).update(terms(text))
    rows = set()
    for item, words in asked.items():
        scored = []
        for i, c in counts:
            score = 0
            for w in words & c.keys():
                m = 10 + 90 * c.total() * n_documents // length
                score += math.floor(1000 * math.log((2 * n_documents + 2) / (2 * held[w] + 1))) * (10 ** 9 * c[w] // (1000 * c[w] + 8 * m))
            if score > 0:
                scored.append((-score, i))
        rows |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1)}
    return rows


@pytest.mark.parametrize("block,pass_terms", [(2_000_000, 2_000_000), (300, 25)])
def test_search_equals_scoring_everything(spark, monkeypatch, block, pass_terms):
    monkeypatch.setattr(ranked_search, "BLOCK", block)
    monkeypatch.setattr(ranked_search, "PASS_TERMS", pass_terms)
    random = np.random.default_rng(5)
    vocabulary = [f"w{i}" for i in range(60)] + ["Ünï", "漢字", "ÀB", "x1"]
    share = 1 / np.arange(1, 65)

    def text(n):
        return " ".join(random.choice(vocabulary, n, p=share / share.sum()))

    documents = [(i, text(random.integers(1, 60))) for i in range(400)]
    documents += [(i, "the same words, Again w3-w5") for i in range(400, 440)]  # ties beyond the tenth
    documents += [(500, None), (501, ""), (502, " .,- "), (None, "w1 w2"), (503, text(30_000)), (504, "İ ı K")]
    queries = [(i, text(8)) for i in range(12)] + [(20, None), (21, "nowhere"), (22, "AGAIN same"), (None, "w1"), (23, "w1"), (23, "w2 w1"), (24, "İ")]
    data = spark.createDataFrame([(i, t, 1) for i, t in documents], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame([(i, t, "t") for i, t in queries], "item_id long, text string, terms string")
    found = [tuple(r) for r in ranked_search.ranked_search(data, asked).collect()]
    assert len(found) == len(set(found)) and set(found) == brute_force(documents, queries, 10)


def test_empty_tables(spark):
    none, one = (spark.createDataFrame(rows, "doc_id long, item_id long, text string") for rows in ([], [(1, 1, "word")]))
    for documents, queries in ((none, one), (one, none), (none, none)):
        assert ranked_search.ranked_search(documents, queries).count() == 0


def test_reading_stops_early():
    # one document leads both lists by far; the rest of the lists is never looked up
    n = 5000
    impacts = np.stack([np.arange(n, 0, -1), np.arange(n, 0, -1)], axis=1).astype(np.int64)
    impacts[0] = 100_000
    lists = ImpactLists(np.arange(n), np.full(n, 2), np.tile([0, 1], n), impacts.ravel(), 2)
    looked = []
    plain = lists._look_up
    lists._look_up = lambda documents, wanted: (looked.extend(documents), plain(documents, wanted))[1]
    scores, ids = lists.search(np.array([0, 1]), 1, (np.zeros(0, np.int64), np.zeros(0, np.int64)))
    assert (ids.tolist(), scores.tolist()) == ([0], [200_000]) and len(looked) < 100
