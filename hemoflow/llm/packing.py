"""Packing tokenized documents into training sequences of a fixed length.

Best-fit decreasing: pieces are placed from the longest to the shortest, each
into the open sequence it fills most tightly. A segment tree over the
remaining capacities finds that sequence in a logarithmic number of steps.
Pieces that fill a sequence alone need no search; the others are packed in
independent groups of a bounded number of pieces, so the work spreads over
tasks and costs at most a few part-filled sequences per group.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemoflow.llm.columns import documents, one_by_one
from hemoflow.llm.scratch import Scratch
from hemoflow.llm.tokens import encoded, tokenizer_json

CAPACITY = 1024
END_OF_TEXT = 2
GROUP_PIECES = 8192


class OpenSequences:
    """Sequences with room left, by remaining capacity, under a tree of counts."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.members: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, sequence: int) -> None:
        self.members[room].append(sequence)
        node = room + self.leaves
        while node:
            self.count[node] += 1
            node >>= 1

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return (room, sequence) with the least room of at least `length`."""
        node = length + self.leaves
        if not self.count[node]:
            # Climb until a subtree to the right holds a sequence, then go down its left edge.
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        while node:
            self.count[node] -= 1
            node >>= 1
        return room, self.members[room].pop()


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each piece its sequence (from 0) and its offset there."""
    sequence = np.empty(len(lengths), dtype=np.int64)
    offset = np.empty(len(lengths), dtype=np.int64)
    still_open = OpenSequences(capacity)
    used = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        room, own = still_open.take_tightest(length) or (capacity, used)
        used = max(used, own + 1)
        sequence[i], offset[i] = own, capacity - room
        if room > length:
            still_open.add(room - length, own)
    return sequence, offset


def token_pieces(docs: DataFrame, capacity: int = CAPACITY, tokenizer_dir: str | None = None,
                 end_id: int = END_OF_TEXT, with_ids: bool = False) -> DataFrame:
    """Every document's ids, ended by `end_id`, in pieces of at most `capacity` tokens.

    Only longer documents are cut: all their pieces are full but the first. Null texts count as
    empty. Returns doc_id, piece, start, length, ids_crc32 and, if asked for, the ids themselves."""
    model = tokenizer_json(docs.sparkSession.sparkContext, tokenizer_dir)
    end = np.array([end_id], dtype="<u4").tobytes()
    fields = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
              ("ids_crc32", pa.int64())] + [("ids", pa.binary())] * with_ids
    schema = pa.schema(fields)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            size = 0
            texts = one_by_one(batch.column("text"))
            for doc_id, data in zip(batch.column("doc_id").to_pylist(), encoded(model.value, texts)):
                data += end
                n = len(data) // 4
                first = (n - 1) % capacity + 1
                for piece, stop in enumerate(range(first, n + 1, capacity)):
                    start = max(0, stop - capacity) if piece else 0
                    ids = data[4 * start:4 * stop]
                    rows.append((doc_id, piece, start, stop - start, crc32(ids)) + (ids,) * with_ids)
                    size += len(ids) * with_ids
                if size > 16 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f[1]) for c, f in zip(zip(*rows), fields)],
                                                     schema=schema)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f[1]) for c, f in zip(zip(*rows), fields)],
                                                 schema=schema)

    columns = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids binary" * with_ids
    return documents(docs, "doc_id", "text").mapInArrow(cut, columns)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add `sequence_id` and `offset` to stored pieces with a `length` of 1 to `capacity` and a unique `row_id`.

    The row ids deal the pieces to packing groups, so repeated rows don't meet in one. They must be stored: a task that
    runs again has to find the same ones. Sequences filled by one piece have negative ids. Other columns are kept."""
    groups = max(1, -(-pieces.where(F.col("length") < capacity).count() // GROUP_PIECES))
    full = pieces.where(F.col("length") == capacity).select(
        "*", (-1 - F.col("row_id")).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset")).drop("row_id")
    part = pieces.where(F.col("length") < capacity).withColumn(
        "pack_group", F.pmod(F.xxhash64("row_id"), F.lit(groups)))

    def place(table: pa.Table) -> pa.Table:
        # Sorted input makes a repeated run place every piece alike.
        table = table.sort_by([("length", "descending"), ("row_id", "ascending")])
        sequence, offset = best_fit_decreasing(table.column("length").to_numpy(), capacity)
        group = table.column("pack_group")[0].as_py()
        return table.drop_columns(["pack_group", "row_id"]).append_column(
            "sequence_id", pa.array(sequence + (group << 32))).append_column("offset", pa.array(offset))

    schema = full.schema
    return full.unionByName(part.groupBy("pack_group").applyInArrow(place, schema))


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, tokenizer_dir: str | None = None,
                   end_id: int = END_OF_TEXT, with_ids: bool = False) -> DataFrame:
    """Tokenize documents, once, and pack them into sequences of at most `capacity` tokens."""
    pieces = token_pieces(docs, capacity, tokenizer_dir, end_id, with_ids).withColumn("row_id", F.monotonically_increasing_id())
    return pack(Scratch(docs.sparkSession, "sequence-packing").keep(pieces, "pieces"), capacity)
