"""The exact Jaccard join against all pairs compared one by one."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from hemoflow.llm import jaccard_join, words
from hemoflow.llm.components import components
from hemoflow.llm.scratch import stored

COLUMNS = "doc_id bigint, text string, uid string, region int, n int"


def shingles(text: str | None) -> set[tuple[str, ...]]:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not found:
        return set()
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))}


def brute_force(rows: list[tuple]) -> list[tuple[int, int, int]]:
    sets = [shingles(r[1]) for r in rows]
    low = [r[0] for r in rows]
    links = [(i, j) for i in range(len(rows)) for j in range(i) if sets[i] and sets[j]
             and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    changed = True
    while changed:
        changed = False
        for i, j in links:
            if low[i] != low[j]:
                low[i] = low[j] = min(low[i], low[j])
                changed = True
    return sorted((r[0], len(s), c) for r, s, c in zip(rows, sets, low))


def corpus(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(3))
    texts: list[str | None] = [None, "", " \t\n", "one", "One", "one two", "one two three four", "ONE two\tthree\nfour",
                               "é ê", "É ê", "a b c d e f"]
    for _ in range(25):
        base = [word() for _ in range(rng.choice([5, 6, 9, 13, 14, 40, 200, 600]))]
        texts.append(" ".join(base))
        for _ in range(rng.randrange(5)):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(copy) // 25)):
                copy[rng.randrange(len(copy))] = word()
            if rng.random() < 0.4:  # a chain: each copy differs a bit more from the first
                base = copy
            texts.append(rng.choice([" ", "  ", "\n"]).join(copy))
        texts.append(" ".join(base[1:] + [word()]))  # of 13 words: exactly at the limit
        texts.append(" ".join(base + [word() for _ in range(len(base) // 5)]))
    ids = rng.sample(range(10_000), len(texts))
    return [(i, t, "x", 1, 2) for i, t in zip(ids, texts)]


def found(spark, rows: list[tuple]) -> list[tuple]:
    return sorted(map(tuple, jaccard_join.near_duplicates(spark.createDataFrame(rows, COLUMNS).repartition(6)).collect()))


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_equal_brute_force(spark, seed):
    rows = corpus(seed)
    assert found(spark, rows) == brute_force(rows)


def test_large_regions_are_split_and_lose_no_link(spark, monkeypatch):
    """Documents that all share a passage fall into common regions, here larger than a task may search."""
    monkeypatch.setattr(jaccard_join, "REGION_DOCUMENTS", 4)
    rng = random.Random(5)
    shared = [f"s{i}" for i in range(30)]
    rows = []
    for family in range(12):
        own = [f"f{family}w{i}" for i in range(12)]
        for copy in range(3):
            changed = list(own)
            changed[rng.randrange(12)] = f"c{copy}"
            rows.append((len(rows), " ".join(shared + changed), "", 0, 0))
    assert found(spark, rows) == brute_force(rows)


def near_copies(count: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    base = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(count):
        copy = list(base)
        copy[rng.randrange(150)] = f"c{i}"
        rows.append((i, " ".join(copy), "", 0, 0))
    return rows


def test_groups_stay_exact_with_few_partners_and_common_parts(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "PARTNERS", 1)
    monkeypatch.setattr(jaccard_join, "COMMON", 2)
    rows = corpus(3) + [(20_000 + i, *rest) for i, *rest in near_copies(20, 3)]
    assert found(spark, rows) == brute_force(rows)


def test_a_large_group_of_near_copies_is_not_compared_pair_by_pair(spark, monkeypatch):
    docs = spark.createDataFrame(near_copies(60, 4), COLUMNS).select(F.lit(None).cast("bigint").alias("row_id"), "doc_id", "text")
    sets = stored(jaccard_join.shingle_sets(docs))
    members = stored(sets.select(F.lit(1).cast("bigint").alias("region"), "uid", F.col("uid").alias("label")))
    compared = []
    linked_pairs = jaccard_join.linked_pairs
    monkeypatch.setattr(jaccard_join, "linked_pairs", lambda pairs, s: compared.append(pairs.count()) or linked_pairs(pairs, s))
    links = jaccard_join.links_within(members, sets, spark.createDataFrame([], "a bigint, b bigint"))
    assert components(links).select("component").distinct().count() == 1
    assert sum(compared) <= 60 * jaccard_join.PARTNERS


def test_passages_of_many_documents_bring_few_of_them_together(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "COMMON", 4)
    passage = " ".join(f"s{i}" for i in range(30))
    rows = [(i, " ".join([passage, *(f"d{i}w{j}" for j in range(200))]), "", 0, 0) for i in range(100)]
    docs = spark.createDataFrame(rows, COLUMNS).select(F.lit(None).cast("bigint").alias("row_id"), "doc_id", "text")
    assert jaccard_join.shared_signatures(stored(jaccard_join.shingle_sets(docs))).count() == 0


def test_every_pair_within_the_limit_has_a_common_signature():
    import numpy as np

    rng = np.random.default_rng(6)
    for n in [*range(1, 60), 200, 1000]:
        hashes = np.unique(rng.integers(0, 2**64, 2 * n, dtype=np.uint64) & np.uint64(0xFFFFFFFFFFFF0000))
        for _ in range(20):
            most = n // 9  # n shared, up to n / 4 more in all keep 80 %
            extra = rng.integers(0, n // 4 + 1)
            left = rng.integers(0, extra + 1)
            order = rng.permutation(hashes)
            both = order[:n]
            a = np.sort(np.concatenate((both, order[n:n + left])))
            b = np.sort(np.concatenate((both, order[n + left:n + extra])))
            assert np.intersect1d(jaccard_join.signatures(a), jaccard_join.signatures(b)).size, (n, most, extra, left)


def test_repeated_ids_and_an_empty_table(spark):
    rows = [(1, "a b c d e f g", "", 0, 0), (1, "q r s t u v w", "", 0, 0), (0, "Q r s t u v w", "", 0, 0), (None, "x y z", "", 0, 0)]
    out = jaccard_join.near_duplicates(spark.createDataFrame(rows, COLUMNS)).collect()
    assert sorted(map(tuple, out), key=str) == sorted([(1, 3, 1), (1, 3, 0), (0, 3, 0), (None, 1, None)], key=str)
    assert found(spark, []) == []


def test_one_row_of_each_group_stays_though_ids_repeat_or_lack(spark):
    rows = [(1, "a b c d e f g", "", 0, 0), (1, "q r s t u v w", "", 0, 0), (0, "Q r s t u v w", "", 0, 0),
            (2, "h i j k l m", "", 0, 0), (2, "h i j k l m", "", 0, 0), (None, "x y z", "", 0, 0),
            (None, "x y z", "", 0, 0), (None, "H i j k l m", "", 0, 0), (3, "", "", 0, 0), (4, None, "", 0, 0)]
    docs = spark.createDataFrame(rows, COLUMNS).repartition(3)
    out = jaccard_join.without_copies(docs)
    assert out.dtypes == docs.dtypes
    assert sorted(((r.doc_id, r.text) for r in out.collect()), key=str) == sorted([
        (1, "a b c d e f g"), (0, "Q r s t u v w"), (2, "h i j k l m"), (None, "x y z"), (3, ""), (4, None)], key=str)


def test_numbers_in_halves_are_whole_again():
    import numpy as np

    uids = np.array([0, 5, (7 << 33) + 1, (1 << 62) + (1 << 32) - 1])
    assert (jaccard_join._whole(jaccard_join._halves(uids)) == uids).all()


def test_texts_are_not_shuffled_to_leave_out_copies(spark):
    rows = [(i, f"a b c d e f g {i % 150}", "", 0, 0) for i in range(200)]
    out = jaccard_join.without_copies(spark.createDataFrame(rows, COLUMNS).repartition(3))
    assert sorted(r.doc_id for r in out.collect()) == list(range(150))
    assert "hashpartitioning" not in out._jdf.queryExecution().executedPlan().toString()


def test_stored_tables_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {f.getName() for f in spark.sparkContext._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        disk.getAllFiles()) if f.getName().startswith("shuffle_")}
    before = shuffled()
    kept = stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
    assert shuffled() <= before
    assert kept.count() == 7


def test_a_long_text_is_hashed_in_parts_like_a_short_one(monkeypatch):
    text = b"one  two\tthree\nfour FIVE " * 40 + b"x" * 300 + b" end"
    whole = words.word_hashes([text, b"", b"two"])
    monkeypatch.setattr(words, "CHUNK_BYTES", 64)
    parts = words.word_hashes([text, b"", b"two"])
    assert [len(w) for w in whole] == [202, 0, 1]
    assert all((a == b).all() for a, b in zip(whole, parts))
