"""Source mixing and sharding: their promises, checked on small tables."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import pytest

from hemoflow.llm import mixing, sharding

COLUMNS = "doc_id bigint, source string, text string, shard string, size string, target int"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    rows = [(0, "web", None, "x", "y", 1), (1, "web", "", "x", "y", 1), (2, None, "only \t\n white space", "x", "y", 1)]
    for i in range(3, 1500):
        source = rng.choice(["web"] * 6 + ["books", "books", "forum", "Ärzte", None, "news", "tiny"][:7 if i < 40 else 6])
        rows.append((i, source, " ".join(["wörd"] * int(rng.paretovariate(1.1) * 10 % 700)), "x", "y", 1))
    return spark.createDataFrame(rows, COLUMNS).repartition(4)


def filled(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Targets found step by step: full sources stop, the rest is shared anew by weight."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    left, still_open, targets = float(sum(sizes.values())), set(names), {}
    while True:
        total = sum(weight[s] for s in still_open)
        full = {s for s in still_open if left * weight[s] / total > 3 * sizes[s]}
        if not full:
            return targets | {s: left * weight[s] / total for s in still_open}
        targets |= {s: 3.0 * sizes[s] for s in full}
        left -= sum(targets[s] for s in full)
        still_open -= full


def test_mix_meets_its_targets(docs):
    rows = mixing.mix_report(docs).collect()
    assert len(rows) == docs.count()
    size, taken, target = Counter(), Counter(), {}
    source = {r.doc_id: r.source for r in docs.collect()}
    for r in rows:
        s = source[r.doc_id]
        size[s] += r.size
        taken[s] += r.taken
        target[s] = r.target
        assert r.taken <= 3 * r.size and (r.size == 0 or r.taken % r.size == 0)
    assert {r.source_size for r in rows} == set(size.values())
    assert target == pytest.approx(filled(size))
    for s in size:
        assert abs(taken[s] - target[s]) <= max(2, 0.01 * target[s]), s


def test_mix_is_repeatable_and_returns_whole_documents(docs):
    first = {r.doc_id: (r.taken, r.size) for r in mixing.mix_report(docs).collect()}
    again = {r.doc_id: (r.taken, r.size) for r in mixing.mix_report(docs.repartition(7)).collect()}
    assert first == again
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    copies = Counter(r.doc_id for r in mixed.collect())
    assert copies == {i: taken // size for i, (taken, size) in first.items() if taken}


def test_inclusion_follows_the_expected_copies(docs):
    """Over many seeds a document is taken as often as its rate says."""
    sized = docs.where("source = 'web'").select("doc_id", "source", mixing.n_words(docs["text"]).alias("size")).checkpoint()
    counts, rate = Counter(), {}
    for seed in range(6):
        plan = mixing.mixing_plan(sized, seed=seed)
        for r in mixing.with_copies(sized, plan, seed).select("doc_id", "size", "copies", "_copies").collect():
            level = r.size >= mixing.LONG_WORDS
            if r.size:
                counts[level, "taken"] += r.copies
                counts[level, "expected"] += r._copies
    for level in (False, True):
        assert counts[level, "taken"] == pytest.approx(counts[level, "expected"], rel=0.12)


def test_empty_tables(docs):
    assert mixing.mix_report(docs.limit(0)).count() == 0
    assert mixing.mix(docs.limit(0)).count() == 0
    assert sharding.assign_shards(docs.limit(0), 16).count() == 0


def test_shards_are_balanced_and_numbered_without_gaps(docs):
    rows = sharding.assign_shards(docs, 16).collect()
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert (r.size, r.text_crc32, r.law) == (len(texts[r.doc_id]) + 1, zlib.crc32(texts[r.doc_id]), "key")
        assert r.grown_shard in (r.shard, 16)
    assert len(rows) == len(texts) and set(slots) == set(range(16))
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert max(map(len, slots.values())) < 1.5 * len(rows) / 16
    assert 0.3 * len(rows) / 17 < sum(r.grown_shard == 16 for r in rows) < 2 * len(rows) / 17


def test_shard_depends_on_the_id_alone_and_grows_as_foretold(spark, docs):
    ids = spark.range(3000).selectExpr("id AS doc_id", "CAST(NULL AS STRING) AS text")
    known = {r.doc_id: r.shard for r in sharding.assign_shards(docs, 5).collect()}
    before = {r.doc_id: (r.shard, r.grown_shard) for r in sharding.assign_shards(ids, 5).collect()}
    after = {r.doc_id: r.shard for r in sharding.assign_shards(ids, 6).collect()}
    assert all(before[i][0] == shard for i, shard in known.items())
    assert {i: grown for i, (_, grown) in before.items()} == after


def test_written_shards_hold_every_row(spark, docs):
    from hemoflow.session import work_folder

    path = work_folder(spark, "test-shards")
    sharding.write_shards(docs.drop("shard"), path, 4)
    written = {r.doc_id: r.shard for r in spark.read.parquet(path).collect()}
    assert written == {r.doc_id: r.shard for r in sharding.assign_shards(docs, 4).collect()}


def test_repeated_and_missing_ids_keep_their_rows(spark):
    rows = [(1, "a", "x y", None, None, None)] * 3 + [(None, "a", "z", None, None, None)] * 2
    docs = spark.createDataFrame(rows, COLUMNS)
    assert sharding.assign_shards(docs, 3).count() == 5
    assert mixing.mix_report(docs).count() == 5
