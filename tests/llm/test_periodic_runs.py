"""Runs against a search of every period at every place; all texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from hemoflow.llm import periodic_runs as P


def plain_runs(words):
    """(start, end, period) of every maximal repetition, by comparing the words at each distance."""
    n, found = len(words), {}
    for period in range(1, n // 2 + 1):
        start = 0
        for i in range(n - period + 1):
            if i == n - period or words[i] != words[i + period]:
                if i - start >= period:
                    found.setdefault((start, i + period), period)
                start = i + 1
    return sorted((s, e, p) for (s, e), p in found.items())


def samples():
    rng = random.Random(11)
    for letters in (1, 2, 3, 5):
        for _ in range(60):
            yield [rng.randrange(letters) for _ in range(rng.randrange(1, 90))]
    for _ in range(150):  # repeats of repeats, some of them disturbed
        words = [rng.randrange(3) for _ in range(rng.randrange(1, 6))]
        for _ in range(rng.randrange(1, 5)):
            words = words * rng.randrange(1, 6) + words[:rng.randrange(len(words) + 1)]
            words += [rng.randrange(4)] * rng.randrange(2)
        words = words[:700]
        if rng.random() < 0.5:
            words[rng.randrange(len(words))] = 9
        yield words
    yield ([0, 1] * 40 + [0]) * 5
    yield [0] * 50 + [1] + [0] * 50 + [1] + [0] * 20
    a, b = [0], [0, 1]
    while len(b) < 600:
        a, b = b, b + a
    yield b


def test_finds_every_run():
    for words in samples():
        found = P.find_runs(np.array([*words, 99]))
        assert [tuple(r) for r in found.tolist()] == plain_runs(words), words


def test_texts_searched_together():
    texts = sorted(samples(), key=len, reverse=True)
    codes, first = [], []
    for i, words in enumerate(texts):
        first.append(len(codes))
        codes += [*words, 1000 + i]
    found = P.find_runs(np.array(codes), np.array([len(t) for t in texts]))
    expected = [(s + at, e + at, p) for at, words in zip(first, texts) for s, e, p in plain_runs(words)]
    assert [tuple(r) for r in found.tolist()] == expected


def test_documents(spark):
    line = "please read this line twice or more and go on"
    texts = {
        1: None, 2: " \t\n", 3: "word", 4: "a " * 11, 5: "a " * 12,
        6: "start " + "\n".join([line] * 3) + " end",
        7: " ".join(str(i) for i in range(200_000)) + " again" * 100,
    }
    docs = spark.createDataFrame([(k, v, 1) for k, v in texts.items()] + [(None, texts[5], 2)],
                                 "doc_id bigint, text string, runs int")
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.text) for r in P.periodic_runs(docs).collect()}
    assert got[1] == got[2] == ([], "")
    assert got[3] == ([], "word") and got[4] == ([], " ".join("a" * 11))
    assert got[5] == got[None] == ([(0, 12, 1)], "a")
    assert got[6] == ([(1, 30, 10)], f"start {line} end")
    assert got[7][0] == [(200_000, 100, 1)] and got[7][1].endswith("199999 again")
    assert P.periodic_runs(docs.limit(0)).count() == 0
