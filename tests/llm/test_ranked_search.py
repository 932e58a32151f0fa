"""Ranked search against scoring every document; all texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from hemoflow.llm import ranked_search as R

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_search(docs, queries, k):
    """Every document's score for every query, by the formula of whole numbers."""
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text) and doc_id is not None]
    total, words = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for query_id, text in queries:
        scores = []
        for doc_id, c in counts:
            m = 75 + 25 * sum(c.values()) * total // words
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in terms(text) if t in c)
            if score > 0:
                scores.append((-score, doc_id))
        out += [(query_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("small", [1, 4, 50])
def test_intervals_lose_no_document(monkeypatch, small):
    monkeypatch.setattr(R, "SMALL", small)
    rng = np.random.default_rng(small)
    lengths = rng.integers(75, 300, 500)
    for _ in range(40):
        docs = [np.sort(rng.choice(500, rng.integers(1, 300), replace=False)).astype(np.int32) for _ in range(6)]
        counts = [rng.integers(1, 4, len(d)).astype(np.int32) for d in docs]
        weights, uses = rng.integers(0, 5, 6) * 1000, rng.integers(1, 3, 6)
        sums = np.zeros(500, np.int64)
        for d, c, w, u in zip(docs, counts, weights, uses):
            sums[d] += u * w * (10**9 * c.astype(np.int64) // (1000 * c + 12 * lengths[d]))
        expected = [d for d in np.lexsort((np.arange(500), -sums))[:9] if sums[d]]
        found, score = R.Segment(docs, counts, weights, lengths).best(np.arange(6), uses, 9)
        assert found.tolist() == expected and score.tolist() == sums[expected].tolist()


@pytest.mark.parametrize("segment", [1 << 21, 600])
def test_equals_scoring_all_documents(spark, monkeypatch, segment):
    rng = random.Random(segment)
    vocabulary = [f"w{int(rng.paretovariate(0.6))}" for _ in range(3000)]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.randrange(1, 60)))) for i in range(400)]
    docs += [(1000 + i, docs[7][1]) for i in range(30)]  # equal scores
    docs += [(2000, None), (2001, ""), (2002, " -- ! "), (None, "w1 w2"), (-5, "ÄPFEL Äpfel, w1_w2\x00W1\x7fw3"), (2003, "w1 " * 5000)]
    queries = [(i, " ".join(rng.choices(vocabulary, k=rng.randrange(1, 30)))) for i in range(25)]
    queries += [(100, docs[7][1]), (101, None), (102, "unheardof"), (103, "W1 w1 Äpfel ÄPFEL"), (104, "w1")]
    monkeypatch.setattr(R, "SEGMENT_TERMS", segment)
    monkeypatch.setattr(R, "BLOCK_QUERIES", 10)
    table = spark.createDataFrame([(*d, 0) for d in docs], "doc_id bigint, text string, segment int").repartition(3)
    asked = spark.createDataFrame(queries + queries[:2], "query_id bigint, text string")
    got = sorted((tuple(r) for r in R.ranked_documents(table, asked, 7).collect()), key=str)
    assert got == plain_search(docs, queries, 7)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    asked = spark.createDataFrame([(1, "a")], "query_id bigint, text string")
    assert R.ranked_documents(docs.limit(0), asked).count() == 0
    assert R.ranked_documents(docs, asked.limit(0)).count() == 0
