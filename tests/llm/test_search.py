"""Ranked search against scoring every document, on small made-up texts."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from modsift.llm import search
from tests.llm.samples import documents, texts

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def ranked(docs, query, k):
    """Every document's score by the formula, the best first."""
    counts = [(i, Counter(terms(t))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    held = Counter(t for _, c in counts for t in c)
    n_docs, n_terms = len(counts), sum(sum(c.values()) for _, c in counts)
    scores = []
    for i, c in counts:
        m = 75 + 25 * sum(c.values()) * n_docs // n_terms
        score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                    for t in terms(query) if c[t])
        if score > 0:
            scores.append((-score, i))
    return [(i, -s) for s, i in sorted(scores)[:k]]


@pytest.fixture(params=["one segment", "many segments and blocks"])
def sizes(request, monkeypatch):
    if request.param != "one segment":
        monkeypatch.setattr(search, "SEGMENT_POSTINGS", 300)
        monkeypatch.setattr(search, "SLICE_BYTES", 2000)
        monkeypatch.setattr(search, "BLOCK_QUERIES", 5)
        monkeypatch.setattr(search, "SPLITS_AT_ONCE", 2)


def test_equals_scoring_every_document(spark, sizes):
    own = [*texts(), "Straße-Über, 12x", "ÜBER straße 12X", "!?", "word " * 30_000]
    docs = documents(spark, own)
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    asked = [*own[:12], own[-4], "word word a", None, "", "nowhere found", own[3], " ".join(own[5:9])]
    queries = spark.createDataFrame([(k % 16, t, 0, 0) for k, t in enumerate(asked)], "item_id int, text string, rank int, doc_id int")
    got = {}
    for r in search.search(docs, queries, k=7).orderBy("item_id", "rank").collect():
        got.setdefault(r["item_id"], []).append((r["doc_id"], r["score"]))
    for key in range(16):
        same = [q for k, q in enumerate(asked) if k % 16 == key]
        if len(same) == 1:
            assert got.get(key, []) == ranked(rows, same[0], 7)
        else:  # repeated ids are queries of their own
            assert sorted(got[key]) == sorted(x for q in same for x in ranked(rows, q, 7))
    assert sum(map(len, got.values())) > 60


def test_null_and_repeated_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(2, "a b"), (2, "a b"), (None, "a b"), (1, "a b c"), (3, "c")], "doc_id int, text string")
    query = spark.createDataFrame([(1, "b")], "item_id int, text string")
    rows = search.search(docs, query).orderBy("rank").collect()
    assert [(r["rank"], r["doc_id"]) for r in rows] == [(1, None), (2, 2), (3, 2), (4, 1)]
    for d, q in ((docs.limit(0), query), (docs, query.limit(0)), (docs.where("text = 'c'"), query)):
        assert search.search(d, q).count() == 0


def test_runs_are_split_at_their_best_document():
    rng = np.random.default_rng(0)
    held = rng.random((5, 400)) < 0.3
    impacts = np.where(held, rng.integers(1, 50, held.shape), 0)
    term, doc = np.nonzero(held)
    lists = search.Postings(term, doc, impacts[term, doc], 400)
    for weights in rng.integers(0, 9, (20, 3)):
        scores = weights @ impacts[[0, 2, 4]]
        best = np.lexsort((np.arange(400), -scores))[:20]
        found, got = lists.top(np.array([0, 2, 4]), weights, 20)
        kept = scores[best] > 0
        assert found[got > 0].tolist() == best[kept].tolist() and got[got > 0].tolist() == scores[best][kept].tolist()
