"""Ranked lexical search over an inverted index, best documents first.

The index holds the documents in segments of bounded size. Every term of a
segment has a posting list: the numbers of its documents, and how often each
holds the term. A search scores a segment's lists for its own terms and puts
a sparse table over them, which gives the highest score in any range of a list at once. The sum of
those over the query's terms bounds every document of an interval. The interval
with the highest bound is looked at first: small ones are scored, larger ones are split at the
document where one term scores highest. When no bound is left above the k-th
best score, the segment is done.

Scores follow the usual law of term frequency, document length and rarity, in
whole numbers, so that they are equal everywhere.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hemoflow.llm.columns import documents, one_by_one
from hemoflow.llm.scratch import Scratch

# A segment ends when it holds so many terms, repeats included. It may hold one longer document alone.
SEGMENT_TERMS = 1 << 21
# Queries answered together.
BLOCK_QUERIES = 256
# Intervals of up to this many postings are scored at once.
SMALL = 8192
LENGTH_SHARE = 25  # how far a document's length counts, in percent

# Everything but letters and digits among the first 128 characters parts terms.
_SEPARATORS = "".join(c for c in map(chr, range(128)) if not c.isalnum())
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_TABLE = bytes.maketrans((_SEPARATORS + _UPPER).encode(), (" " * len(_SEPARATORS) + _LOWER).encode())

# The entry that lists all documents of a segment with their lengths stands under the empty term.
_INDEX = pa.schema([("segment", pa.int64()), ("term", pa.string()), ("size", pa.int64()), ("total", pa.int64()),
                    ("docs", pa.binary()), ("counts", pa.binary())])
_INDEX_SQL = "segment bigint, term string, size bigint, total bigint, docs binary, counts binary"


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a text: runs of letters, digits and all characters beyond the first 128, with A-Z in lower case."""
    return (text or b"").translate(_TABLE).split()


def _slices(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Stretches of an array as binary values."""
    offsets = np.concatenate(([0], ends)).astype(np.int32) * values.itemsize
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(values)])


def _segment(number: int, held: list[tuple[int, list[int]]], vocabulary: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """The index rows of some documents, given as (doc_id, term numbers)."""
    held.sort(key=lambda d: d[0])
    lengths = np.array([len(codes) for _, codes in held], np.int64)
    codes = np.concatenate([np.array(codes, np.int64) for _, codes in held])
    pairs, counts = np.unique(codes << 32 | np.repeat(np.arange(len(held)), lengths), return_counts=True)
    ends = np.searchsorted(pairs >> 32, np.arange(len(vocabulary)), side="right")
    sizes = np.diff(ends, prepend=0)
    ids = np.array([doc_id for doc_id, _ in held], np.int64)
    yield pa.RecordBatch.from_arrays([
        pa.array([number]), pa.array([""]), pa.array([len(ids)]), pa.array([len(codes)]),
        pa.array([ids.tobytes()]), pa.array([lengths.tobytes()])], schema=_INDEX)
    yield pa.RecordBatch.from_arrays([
        pa.array(np.full(len(ends), number)), pa.array(list(vocabulary), pa.binary()).cast(pa.string()), pa.array(sizes),
        pa.array(np.bincount(codes, minlength=len(ends))), _slices((pairs & 0xFFFFFFFF).astype(np.int32), ends), _slices(counts.astype(np.int32), ends)], schema=_INDEX)


def index(docs: DataFrame) -> DataFrame:
    """The inverted index of all documents with a doc_id and at least one term: segment, term, size (its
    documents), total (how often they hold it), docs and counts.

    `docs` and `counts` are arrays as bytes: 32-bit document numbers within the segment and term counts. A
    segment's entry of the empty term has 64-bit doc_ids and lengths instead. Write it once to search it often."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        held, size, vocabulary = [], 0, {}
        for batch in batches:
            for doc_id, text in zip(*[one_by_one(c) for c in (batch.column("doc_id"), batch.column("text").cast(pa.binary()))]):
                found = terms(text)
                if held and size + len(found) > SEGMENT_TERMS:
                    yield from _segment(number, held, vocabulary)
                    number, held, size, vocabulary = number + 1, [], 0, {}
                if found:
                    held.append((doc_id, [vocabulary.setdefault(term, len(vocabulary)) for term in found]))
                    size += len(found)
        if held:
            yield from _segment(number, held, vocabulary)

    return documents(docs, "doc_id", "text").where("doc_id IS NOT NULL").mapInArrow(read, _INDEX_SQL)


class Segment:
    """The posting lists of some terms in one segment, with the scores of their documents."""

    def __init__(self, docs: list[np.ndarray], counts: list[np.ndarray], weights: np.ndarray, lengths: np.ndarray):
        """`lengths` holds each document's share of the score's length part."""
        sizes = np.array([len(d) for d in docs], np.int64)
        self.end = np.cumsum(sizes)
        self.start = self.end - sizes
        self.docs = np.concatenate(docs).astype(np.int64)
        count = np.concatenate(counts).astype(np.int64)
        self.keys = np.repeat(np.arange(len(docs)), sizes) << 32 | self.docs
        scores = np.repeat(weights, sizes) * (1_000_000_000 * count // (1000 * count + 12 * lengths[self.docs]))
        # Row r holds the highest score of the next 2^r postings; a range of a list is covered by two of those.
        self.highest = np.zeros((int(sizes.max()).bit_length(), len(scores)), np.int64)
        self.highest[0] = scores
        for row in range(1, len(self.highest)):
            half = 1 << (row - 1)
            self.highest[row] = self.highest[row - 1]
            np.maximum(self.highest[row, :-half], self.highest[row - 1, half:], out=self.highest[row, :-half])

    def bounds(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The highest score in each range of postings, 0 where it is empty."""
        row = np.frexp(np.maximum(right - left, 1))[1] - 1
        found = np.maximum(self.highest[row, np.minimum(left, len(self.docs) - 1)], self.highest[row, right - (1 << row)])
        return np.where(right > left, found, 0)

    def best(self, lists: np.ndarray, uses: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The `k` documents with the highest sums over the lists, each taken `uses` times, and those sums: highest
        first, then the smaller number. Documents without any of the terms, or a sum of 0, are left out."""
        docs, sums = np.empty(0, np.int64), np.empty(0, np.int64)

        def add(found: np.ndarray, total: np.ndarray) -> None:
            nonlocal docs, sums
            docs, sums = np.concatenate((docs, found[total > 0])), np.concatenate((sums, total[total > 0]))
            order = np.lexsort((docs, -sums))[:k]
            docs, sums = docs[order], sums[order]

        waiting: list[tuple] = []

        def wait(left: np.ndarray, right: np.ndarray) -> None:
            highest = self.bounds(left, right) * uses
            if bound := int(highest.sum()):
                heapq.heappush(waiting, (-bound, len(waiting), int(left.sum()), left, right, int(highest.argmax())))

        wait(self.start[lists], self.end[lists])
        while waiting:
            bound, _, _, left, right, top = heapq.heappop(waiting)
            if len(sums) == k and -bound < sums[-1]:
                break
            sizes = right - left
            if sizes.sum() <= SMALL:
                at = np.arange(sizes.sum()) + np.repeat(left - np.cumsum(sizes) + sizes, sizes)
                found, place = np.unique(self.docs[at], return_inverse=True)
                total = np.zeros(len(found), np.int64)
                np.add.at(total, place, self.highest[0, at] * np.repeat(uses, sizes))
                add(found, total)
                continue
            middle = self.docs[left[top] + int(self.highest[0, left[top]:right[top]].argmax())]
            at = np.searchsorted(self.keys, lists << 32 | middle)
            onward = np.searchsorted(self.keys, lists << 32 | middle, side="right")
            add(np.array([middle]), np.array([(self.bounds(at, onward) * uses).sum()]))
            wait(left, at)
            wait(onward, right)
        return docs, sums


def query_terms(queries: DataFrame) -> DataFrame:
    """query_id, term and uses, how often the query has it. Rows of one query_id are one query, repeated rows count once."""
    text = F.translate(F.col("text").cast("string"), _SEPARATORS + _UPPER, " " * len(_SEPARATORS) + _LOWER)
    rows = queries.select(F.col("query_id").cast("bigint"), text.alias("text")).distinct()
    return rows.select("query_id", F.explode(F.split("text", " +")).alias("term")).where("term <> ''").groupBy(
        "query_id", "term").agg(F.count(F.lit(1)).alias("uses"))


def search(index: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The `k` highest-scoring documents of every (query_id, text) query: query_id, rank (from 1; of equal scores
    the smaller doc_id first), doc_id and score.

    A document scores for each term of the query, repeats included. Documents without any of the terms
    aren't returned. A query without terms gets no rows, and one without a query_id is answered under null."""
    documents_, words = index.where("term = ''").agg(F.sum("size"), F.sum("total")).first()
    wanted = query_terms(queries)
    blocks = 1 + wanted.agg(F.count_distinct("query_id")).first()[0] // BLOCK_QUERIES
    wanted = wanted.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)))
    # One row a term and block, so that a posting list travels once for all queries of a block.
    users = wanted.groupBy("block", "term").agg(F.collect_list(F.struct("query_id", "uses")).alias("users"))
    rarity = index.join(wanted.select("term").distinct(), "term").groupBy("term").agg(F.sum("size").alias("df")).select(
        "term", F.floor(1000 * F.log((2 * F.lit(documents_) + 2) / (2 * F.col("df") + 1))).alias("weight"))
    everything = wanted.select("block").distinct().select(
        "block", F.lit("").alias("term"), F.array().cast(users.schema["users"].dataType).alias("users"), F.lit(0).cast("bigint").alias("weight"))
    asked = users.join(rarity, "term").unionByName(everything)
    result = pa.schema([("query_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])

    def answer(group: pa.Table) -> pa.Table:
        rows = {name: group.column(name).to_pylist() for name in ("term", "docs", "counts", "weight", "users")}
        base = rows["term"].index("")
        ids, lengths = (np.frombuffer(rows[name].pop(base), np.int64) for name in ("docs", "counts"))
        del rows["weight"][base], rows["users"][base]
        if not rows["users"]:
            return result.empty_table()
        segment = Segment([np.frombuffer(d, np.int32) for d in rows["docs"]], [np.frombuffer(c, np.int32) for c in rows["counts"]],
                          np.array(rows["weight"]), 100 - LENGTH_SHARE + LENGTH_SHARE * lengths * documents_ // words)
        lists: dict[int | None, list[tuple[int, int]]] = {}
        for number, users in enumerate(rows["users"]):
            for user in users:
                lists.setdefault(user["query_id"], []).append((number, user["uses"]))
        found = []
        for query_id, used in lists.items():
            docs, sums = segment.best(*np.array(used).T, k)
            found.append(pa.table([pa.array([query_id] * len(docs), pa.int64()), pa.array(ids[docs]), pa.array(sums)], schema=result))
        return pa.concat_tables(found)

    best = index.join(asked, "term").select("segment", "block", "term", "docs", "counts", "weight", "users").groupBy(
        "segment", "block").applyInArrow(answer, "query_id bigint, doc_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "doc_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "doc_id", "score")


def ranked_documents(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """`search` over the documents themselves, whose index is written to the shared folder first. Null texts and those
    without terms are no documents to the search, nor are rows without a doc_id."""
    return search(Scratch(docs.sparkSession, "ranked-search").keep(index(docs), "index"), queries, k)
