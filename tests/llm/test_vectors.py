"""Vector deduplication and nearest neighbours against all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hemoflow.llm import vector_dedup, vector_search

COLUMNS = "vec_id bigint, embedding array<double>, uid string, list int"


def clusters(n: int, width: int, seed: int) -> list[tuple]:
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(max(1, n // 8), width))
    rows = centres[rng.integers(0, len(centres), n)] + rng.normal(size=(n, width)) * rng.choice([0, 0.1, 0.3, 0.45], n)[:, None]
    rows *= np.exp(rng.normal(size=n) * 3)[:, None]
    odd = [None, [], [0.0] * width, [math.nan] * width, [None] + [1.0] * (width - 1), [math.inf] + [0.0] * (width - 1),
           [1.0], [1.0] + [0.0] * (width - 1), [1e300] * width, [1e-300] * width]
    ids = rng.permutation(4 * n)
    return [(int(i), v, "x", 1) for i, v in zip(ids, [*rows.tolist(), *odd])]


def cosines(rows: list[tuple]) -> tuple[list[int], np.ndarray]:
    width = max((len(r[1]) for r in rows if r[1]), default=0)
    ids, vectors = [], []
    for i, v, *_ in rows:
        if v and all(x is not None and math.isfinite(x) for x in v) and any(v):
            full = np.array(v + [0.0] * (width - len(v)))
            full = full / np.abs(full).max()
            ids.append(i)
            vectors.append(full / np.linalg.norm(full))
    return ids, np.array(vectors) @ np.array(vectors).T


@pytest.mark.parametrize("width", [3, 48])
def test_groups_equal_brute_force(spark, width, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK", 16)
    rows = clusters(400, width, width)
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in
             vector_dedup.deduplicate(spark.createDataFrame(rows, COLUMNS).repartition(5)).collect()}
    ids, near = cosines(rows)
    links = near >= 0.9
    np.fill_diagonal(links, False)
    assert links.any() and (np.abs(near - 0.9) > 1e-9).all()
    low = np.array(ids)
    while True:
        new = np.minimum(low, np.where(links, low, np.iinfo(np.int64).max).min(axis=1))
        if (new == low).all():
            break
        low = new
    wanted = {r[0]: (0, r[0], True) for r in rows}
    wanted |= {i: (int(n), int(c), i == c) for i, n, c in zip(ids, links.sum(axis=1), low)}
    assert found == wanted


def test_blocks_travel_once_per_tile_and_all_pairs_meet(spark):
    wanted = [(a, b) for b in range(40) for a in range(b + 1)]
    needed = vector_dedup.tiles(spark.createDataFrame(wanted, "a bigint, b bigint"), 10).collect()
    held = {(r.row, r.col, r.block) for r in needed if r.partners is None}
    met = [(a, r.block) for r in needed for a in r.partners or () if (r.row, r.col, a) in held]
    assert sorted(met) == sorted(wanted)
    assert len(needed) == 40 * (4 + 1)  # 820 pairs would need 1640 blocks


def test_search_finds_the_nearest(spark):
    rows = clusters(1500, 32, 7)
    k = 5
    found: dict[int, list] = {}
    table = spark.createDataFrame(rows, COLUMNS)
    for r in vector_search.search(table, F.col("vec_id") % 10 == 0, k).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r)
    ids, near = cosines(rows)
    place = {i: n for n, i in enumerate(ids)}
    np.fill_diagonal(near, -np.inf)
    asked = [i for i in ids if i % 10 == 0]
    assert found.keys() == set(asked)
    hits = 0
    for i in asked:
        own = found[i]
        assert [r.rank for r in own] == list(range(1, k + 1))
        assert [(-r.score, r.vec_id) for r in own] == sorted((-r.score, r.vec_id) for r in own)
        assert [r.score for r in own] == pytest.approx([near[place[i], place[r.vec_id]] for r in own], abs=1e-12)
        least = np.sort(near[place[i]])[-k]
        hits += sum(r.score >= least - 1e-12 for r in own)
    assert hits >= 0.95 * k * len(asked)


def test_few_and_no_rows(spark):
    rows = [(0, [1.0, 0.0], "", 0), (1, [1.0, 1.0], "", 0), (2, None, "", 0), (3, [1.0, 1.0], "", 0)]
    table = spark.createDataFrame(rows, COLUMNS)
    out = vector_search.search(table, F.col("vec_id") == 0).collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in sorted(out, key=lambda r: r.rank)] == [(0, 1, 1), (0, 2, 3)]
    for empty in (table.limit(0), table.where("embedding IS NULL")):
        assert vector_search.search(empty, F.col("vec_id") >= 0).count() == 0
        assert vector_dedup.deduplicate(empty).count() == empty.count()


def test_search_finds_five_behind_empty_lists(spark):
    """Isolated vectors beside tight clusters and many copies of one vector."""
    rng = np.random.default_rng(3)
    points = [rng.normal(size=8) + 40 * np.eye(8)[i % 3] for i in range(900)] + [np.ones(8)] * 500
    points += [-5 * rng.random(8) * np.eye(8)[i % 8] - 1e-3 for i in range(20)]
    rows = [(i, [float(x) for x in p], "", 0) for i, p in enumerate(points)]
    found = vector_search.search(spark.createDataFrame(rows, COLUMNS), F.col("vec_id") % 5 == 0).collect()
    assert len(found) == 5 * len([i for i in range(len(rows)) if i % 5 == 0])
    copies = {(r.query_id, r.rank): r.vec_id for r in found if 900 <= r.query_id < 1400}
    assert [copies[900, k] for k in range(1, 6)] == [901, 902, 903, 904, 905]
    assert all(copies[1200, k] == 899 + k for k in range(1, 6))
