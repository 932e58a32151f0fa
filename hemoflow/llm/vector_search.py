"""Approximate nearest neighbours by an adaptive scan over dimensions.

Vectors are divided into lists around centres fitted on a bounded sample. A
query looks into the lists nearest to it. There, vectors are stored turned by
a random rotation, column block by column block. After each block the partial
distance of a candidate, scaled up to all dimensions, is tested against the
query's fifth-best distance so far, and a candidate that is worse beyond
chance is abandoned. Those that get through all blocks are scored exactly on
the original vectors.

How many lists to look into is set on the sample, such that the lists hold
the true neighbours of its queries with the wanted recall.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hemoflow.llm.columns import one_by_one
from hemoflow.llm.scratch import Scratch
from hemoflow.llm.vectors import matrix, unit, usable_vectors, within_range

SAMPLE = 16384
SAMPLE_QUERIES = 512
MAX_LISTS = 1024
RECALL = 0.99
BLOCK = 1024
COLUMNS = 16
# How many standard errors a partial distance may lie above the limit before it is abandoned.
CAUTION = 2.1
QUERY_PACK = 256
SEED = 29


class Index:
    """Centres, rotation and number of lists to look into, fitted on sample rows of unit length."""

    def __init__(self, sample: np.ndarray, k: int, recall: float = RECALL, seed: int = SEED):
        rng = np.random.default_rng(seed)
        width = sample.shape[1]
        self.turn = np.linalg.qr(rng.normal(size=(width, width)))[0]
        lists = int(np.clip(np.sqrt(len(sample)), 1, MAX_LISTS))
        centres = sample[rng.permutation(len(sample))[:lists]]
        for _ in range(8):
            own = (sample @ centres.T).argmax(axis=1)
            sums = np.zeros_like(centres)
            np.add.at(sums, own, sample)
            size = np.linalg.norm(sums, axis=1)
            centres = np.where(size[:, None] > 1e-9, sums / np.maximum(size, 1e-9)[:, None], centres)
        self.centres = centres
        own = (sample @ centres.T).argmax(axis=1)
        asked = rng.permutation(len(sample))[:SAMPLE_QUERIES]
        near = sample[asked] @ sample.T
        near[np.arange(len(asked)), asked] = -np.inf
        best = np.argsort(-near, axis=1)[:, :max(1, min(k, len(sample) - 1))]
        rank = np.argsort(np.argsort(-(sample[asked] @ centres.T), axis=1), axis=1)
        needed = np.sort(np.take_along_axis(rank, own[best], axis=1).reshape(-1))
        self.probes = int(needed[min(len(needed) - 1, int(recall * len(needed)))]) + 1 if len(sample) > 1 else 1

    def lists_of(self, rows: np.ndarray) -> np.ndarray:
        return (rows @ self.centres.T).argmax(axis=1)

    def probed(self, rows: np.ndarray) -> np.ndarray:
        return np.argsort(-(rows @ self.centres.T), axis=1, kind="stable")[:, :self.probes]


def scan(query: np.ndarray, columns: np.ndarray, limit: float) -> np.ndarray:
    """The candidates whose squared distance from `query` may be within `limit`; `columns` has one row
    per dimension."""
    width = len(query)
    alive = np.arange(columns.shape[1])
    partial = np.zeros(len(alive))
    for at in range(0, width, COLUMNS):
        end = min(at + COLUMNS, width)
        gap = columns[at:end, alive] - query[at:end, None]
        partial += (gap * gap).sum(axis=0)
        slack = (1 + CAUTION / np.sqrt(end)) ** 2 * end / width if end < width else 1.0
        keep = partial <= limit * slack + 1e-9
        alive, partial = alive[keep], partial[keep]
        if not len(alive):
            break
    return alive


def _packed(rows: DataFrame, group: str, size: int, width: int) -> DataFrame:
    """Rows of (group, vec_id, embedding) as packs of up to `size` rows of one group."""
    schema = pa.schema([(group, pa.int64()), ("ids", pa.binary()), ("vectors", pa.binary())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = batch.column(group).to_numpy()
            cuts = [0, *(np.flatnonzero(key[1:] != key[:-1]) + 1).tolist(), len(key)]
            for start, end in zip(cuts, cuts[1:]):
                for at in range(start, end, size):
                    part = batch.slice(at, min(size, end - at))
                    values = [part.column(group)[0].as_py(), part.column("vec_id").to_numpy().tobytes(),
                              matrix(part.column("embedding"), width).tobytes()]
                    yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, schema)],
                                                     schema=schema)

    # Rows of a large list spread over several tasks.
    spread = F.pmod(F.xxhash64("vec_id"), F.lit(8))
    return rows.repartition(group, spread).sortWithinPartitions(group, "vec_id").select(
        group, "vec_id", "embedding").mapInArrow(pack, f"{group} bigint, ids binary, vectors binary")


def _candidates(rows: DataFrame, k: int) -> DataFrame:
    """The rows that can be among anyone's `k` nearest: of equal vectors, those with the smallest ids. One
    more than `k` stay, as a query is no candidate of its own."""
    equal = Window.partitionBy("embedding").orderBy("vec_id")
    return rows.withColumn("copy", F.row_number().over(equal)).where(F.col("copy") <= k + 1).drop("copy")


def _nearest(stored: DataFrame, queries: DataFrame, turn: np.ndarray, k: int) -> DataFrame:
    """(query_id, vec_id, score): the best `k` of each list for every query that looks into it.

    `stored` and `queries` hold packs of (list, ids, vectors)."""
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
    turned_by = queries.sparkSession.sparkContext.broadcast(turn)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        present, asked, turned, ids, best = None, None, None, None, []

        def told() -> pa.RecordBatch:
            found = [(np.full(len(near), query_id), near, score) for query_id, (near, score) in zip(ids.tolist(), best)]
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], schema=schema)

        for batch in batches:
            for query_ids, query_data, own_ids, data in zip(*[one_by_one(batch.column(c)) for c in
                                                              ("query_ids", "query_vectors", "ids", "vectors")]):
                if present != (query_ids, query_data):
                    if best:
                        yield told()
                    present = query_ids, query_data
                    ids = np.frombuffer(query_ids, np.int64)
                    asked = within_range(np.frombuffer(query_data).reshape(len(ids), -1))
                    turned = unit(asked) @ turned_by.value
                    best = [(np.empty(0, np.int64), np.empty(0))] * len(ids)
                names = np.frombuffer(own_ids, np.int64)
                vectors = within_range(np.frombuffer(data).reshape(len(names), -1))
                lengths = np.sqrt((vectors * vectors).sum(axis=1))
                columns = np.ascontiguousarray((unit(vectors) @ turned_by.value).T)
                for i, own in enumerate(asked):
                    known, scores = best[i]
                    near = scan(turned[i], columns, 2 - 2 * float(scores[-1]) if len(known) == k else 4.0)
                    near = near[names[near] != ids[i]]
                    if len(near):
                        score = (vectors[near] * own).sum(axis=1) / (lengths[near] * np.sqrt((own * own).sum()))
                        known, scores = np.concatenate((known, names[near])), np.concatenate((scores, score))
                        order = np.lexsort((known, -scores))[:k]
                        best[i] = known[order], scores[order]
        if best:
            yield told()

    # Queries lead the join, so that a pack of them meets all vectors of its list in a row and is answered once.
    packs = queries.select("list", F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"))
    met = packs.hint("merge").join(stored, "list").select("query_ids", "query_vectors", "ids", "vectors")
    return met.mapInArrow(answer, "query_id bigint, vec_id bigint, score double")


def search(table: DataFrame, asked: Column, k: int = 5) -> DataFrame:
    """The `k` rows nearest to each row for which `asked` holds, by cosine: query_id, rank (from 1, ties to
    the smaller vec_id), vec_id and score.

    Vectors that are null, zero or hold a null or non-finite component take no part; nor do rows
    without a vec_id. A row is no candidate for a query of its own vec_id; queries that share one
    are answered as the first of them in vector order. A query whose lists hold fewer than `k` others looks
    into all lists."""
    spark = table.sparkSession
    scratch = Scratch(spark, "vector-search")
    rows = scratch.keep(usable_vectors(table).where("vec_id IS NOT NULL"), "vectors")
    sample = rows.orderBy(F.xxhash64("vec_id", "embedding")).limit(SAMPLE).select("embedding").toArrow()
    if not sample.num_rows:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    width = rows.agg(F.max(F.size("embedding"))).first()[0]
    index = Index(unit(matrix(sample.column("embedding").combine_chunks(), width)), k)
    shared = spark.sparkContext.broadcast(index)  # at most MAX_LISTS centres

    def listed(vectors: DataFrame, choose: Callable[[Index, np.ndarray], np.ndarray]) -> DataFrame:
        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = choose(shared.value, unit(matrix(batch.column("embedding"), width)))
                yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64).tolist(), pa.list_(pa.int64())),
                                                  *batch.columns], names=["lists", *batch.schema.names])

        chosen = vectors.mapInArrow(assign, "lists array<bigint>, vec_id bigint, embedding array<double>")
        return chosen.select(F.explode("lists").alias("list"), "vec_id", "embedding")

    stored = scratch.keep(_packed(listed(_candidates(rows, k), lambda index, points: index.lists_of(points)[:, None]),
                                  "list", BLOCK, width), "lists")
    queries = rows.where(asked).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    probing = listed(queries, lambda index, points: index.probed(points))
    near = scratch.keep(_ranked(_nearest(stored, _packed(probing, "list", QUERY_PACK, width), index.turn, k), k), "near")
    full = near.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    short = scratch.keep(queries.join(full, "vec_id", "left_anti"), "short")
    if short.isEmpty():
        return near
    everywhere = listed(short, lambda index, points: np.tile(np.arange(len(index.centres)), (len(points), 1)))
    rest = _ranked(_nearest(stored, _packed(everywhere, "list", QUERY_PACK, width), index.turn, k), k)
    return near.join(short, near["query_id"] == short["vec_id"], "left_anti").unionByName(rest)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
