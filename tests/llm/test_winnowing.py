"""Fingerprints against a plain search of every window; all texts are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from hemoflow.llm import winnowing as W

rng = random.Random(5)
TEXTS = {
    1: None,
    2: "",
    3: " \n\t ",
    4: "One",
    5: "one TWO",
    6: " ".join(["again"] * 40),
    7: " ".join(rng.choice("abc") for _ in range(300)),
    8: " ".join(str(rng.randrange(10**6)) for _ in range(2000)),
    9: "x" * 100_000,
    10: "Übung macht\vden 😀 Meister und noch vier Wörter mehr",
}


def table(spark, texts):
    return spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")


def gram_hashes(spark, texts):
    """The hash of every gram of every text, by Spark's hash function on one gram a row."""
    rows = []
    for doc_id, text in texts.items():
        words = [w[i:i + W.LONGEST] for w in (text or "").lower().split() for i in range(0, len(w), W.LONGEST)]
        for at in range(max(1, len(words) - W.GRAM + 1) if words else 0):
            rows.append((doc_id, at, *(words[at:at + W.GRAM] + [None] * W.GRAM)[:W.GRAM]))
    names = [f"w{i}" for i in range(W.GRAM)]
    grams = spark.createDataFrame(rows, "doc_id bigint, at int, " + ", ".join(f"{n} string" for n in names))
    found = {doc_id: [] for doc_id in texts}
    for row in grams.select("doc_id", "at", F.xxhash64(*names).alias("h")).orderBy("doc_id", "at").collect():
        found[row.doc_id].append(row.h & W._HASH_MASK)
    return found


def test_keeps_the_rightmost_minimum_of_every_window(spark):
    got = {r.doc_id: [(x.position, x.hash) for x in r.fingerprint] for r in W.fingerprints(table(spark, TEXTS)).collect()}
    for doc_id, grams in gram_hashes(spark, TEXTS).items():
        kept = set()
        for start in range(max(1, len(grams) - W.WINDOW + 1) if grams else 0):
            window = [(h, -at) for at, h in enumerate(grams)][start:start + W.WINDOW]
            low = min(window)
            kept.add((-low[1], low[0]))
        assert got[doc_id] == sorted(kept), doc_id
    assert got[1] == got[2] == got[3] == []


def test_a_shared_passage_leaves_a_common_hash(spark):
    passage = [f"p{i}" for i in range(W.GRAM + W.WINDOW - 1)]
    texts = {i: " ".join([f"{i}x{k}" for k in range(rng.randrange(50))] + passage + [f"{i}y{k}" for k in range(30)])
             for i in range(40)}
    found = W.fingerprints(table(spark, texts)).select("doc_id", F.explode("fingerprint.hash").alias("hash"))
    shared = found.groupBy("hash").agg(F.count_distinct("doc_id").alias("n")).agg(F.max("n")).first()[0]
    assert shared == len(texts)


def test_likeness_and_written_form(spark):
    base = [f"w{i}" for i in range(400)]
    pairs = spark.createDataFrame([
        ("same", " ".join(base), "\n".join(base).upper()),
        ("quarter", " ".join(base), " ".join(base[:300] + [f"v{i}" for i in range(100)])),
        ("other", " ".join(base), " ".join(f"u{i}" for i in range(400))),
        ("empty", None, " "),
        ("one empty", None, "word"),
    ], "name string, a string, b string").withColumns({"a": W.fingerprint(F.col("a")), "b": W.fingerprint(F.col("b"))})
    got = {r.name: r for r in pairs.select("name", W.likeness(F.col("a"), F.col("b")).alias("near"),
                                           W.written(F.col("a")).alias("a"), W.written(F.col("b")).alias("b")).collect()}
    assert (got["same"].near, got["other"].near, got["empty"].near, got["one empty"].near) == (1.0, 0.0, 1.0, 0.0)
    assert 0.45 < got["quarter"].near < 0.75
    assert got["same"].a == got["same"].b and got["empty"].a == ""
    assert all("@" in part for part in got["same"].a.split(" "))


def test_extra_columns_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d", 7), (1, "a b c d", 7), (None, "a b c d", 8)],
                                 "doc_id bigint, text string, fingerprint int")
    rows = W.fingerprints(docs).collect()
    assert len(rows) == 3 and len({str(r.fingerprint) for r in rows}) == 1
    assert W.fingerprints(docs.limit(0)).count() == 0
