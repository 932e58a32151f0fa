"""Token ids of a corpus as compact binary blocks.

The ids of all documents form one stream in ascending `doc_id` order. The
stream is cut into segments of whole documents, and a segment into blocks of
256 ids in patched frame-of-reference form: the block's minimum is
subtracted, what is left is packed at the bit width that holds nine tenths of
the values, and the high bits of the others go to an exception list. Every
segment starts with the index of its blocks, so any block can be read alone.

Segments are rows of a Parquet table, which gives the files atomic commits,
retries after a lost executor, and any storage Spark can write to.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hemoflow.llm.columns import documents, one_by_one
from hemoflow.llm.tokens import encoded, tokenizer_json

BLOCK = 256
PERCENTILE = 90
SEGMENT_IDS = 1 << 18
END_OF_TEXT = 0

SEGMENT_SCHEMA = ("part int, segment int, part_start bigint, n_ids bigint, doc_ids array<bigint>, "
                  "n_tokens array<bigint>, blocks binary")

_GROUP = 64  # ids packed side by side into whole 64-bit words


def _bits(values: np.ndarray) -> np.ndarray:
    """How many bits each value needs."""
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """(rows, BLOCK) values of `width` bits to (rows, BLOCK * width / 64) words."""
    lanes = np.ascontiguousarray(values.reshape(-1, _GROUP).T)
    words = np.zeros((width, lanes.shape[1]), dtype=np.uint64)
    for i in range(_GROUP):
        word, shift = divmod(i * width, 64)
        words[word] |= lanes[i] << np.uint64(shift)
        if shift + width > 64:
            words[word + 1] |= lanes[i] >> np.uint64(64 - shift)
    return words.T.reshape(len(values), -1)


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    lanes = np.ascontiguousarray(words.reshape(-1, width).T)
    values = np.empty((_GROUP, lanes.shape[1]), dtype=np.uint64)
    for i in range(_GROUP):
        word, shift = divmod(i * width, 64)
        values[i] = lanes[word] >> np.uint64(shift)
        if shift + width > 64:
            values[i] |= lanes[word + 1] << np.uint64(64 - shift)
    return (values & np.uint64((1 << width) - 1)).T.reshape(len(words), BLOCK)


def pack_ids(ids: np.ndarray, percentile: int = PERCENTILE) -> bytes:
    """One segment: the number of ids, then per block its minimum, width, first word and first
    exception, then the packed words and the exceptions (place in the segment, high bits)."""
    n = len(ids)
    n_blocks = -(-n // BLOCK)
    padded = np.empty(n_blocks * BLOCK, dtype=np.uint64)
    padded[:n] = ids
    padded[n:] = ids[-1] if n else 0
    blocks = padded.reshape(n_blocks, BLOCK)
    low = blocks.min(axis=1) if n else np.empty(0, np.uint64)
    rest = blocks - low[:, None]
    at = (BLOCK - 1) * percentile // 100
    width = _bits(np.partition(rest, at, axis=1)[:, at]) if n else np.empty(0, np.int64)
    starts = np.concatenate(([0], np.cumsum(width * (BLOCK // 64))))
    words = np.empty(int(starts[-1]), dtype=np.uint64)
    for w in np.unique(width[width > 0]).tolist():
        rows = np.flatnonzero(width == w)
        span = starts[rows][:, None] + np.arange(w * BLOCK // 64)
        words[span] = _pack(rest[rows] & np.uint64((1 << w) - 1), w)
    high = rest >> width.astype(np.uint64)[:, None]
    row, column = np.nonzero(high)
    exceptions = np.concatenate(([0], np.cumsum(np.bincount(row, minlength=n_blocks))))
    return b"".join([
        np.array([n, len(row)], dtype="<u8").tobytes(), low.astype("<u4").tobytes(), width.astype("u1").tobytes(),
        starts.astype("<u4").tobytes(), exceptions.astype("<u4").tobytes(), words.astype("<u8").tobytes(),
        (row * BLOCK + column).astype("<u4").tobytes(), high[row, column].astype("<u4").tobytes(),
    ])


def unpack_ids(data: bytes, first_block: int = 0, last_block: int | None = None) -> np.ndarray:
    """The ids of a segment, or of its blocks from `first_block` up to before `last_block`."""
    n, n_exceptions = np.frombuffer(data, "<u8", 2).tolist()
    n_blocks = -(-n // BLOCK)
    at = 16

    def read(kind: str, count: int) -> np.ndarray:
        nonlocal at
        out = np.frombuffer(data, kind, count, at)
        at += out.nbytes
        return out

    low, width = read("<u4", n_blocks), read("u1", n_blocks)
    starts, exceptions = read("<u4", n_blocks + 1), read("<u4", n_blocks + 1)
    words = read("<u8", int(starts[-1]))
    places, high = read("<u4", n_exceptions), read("<u4", n_exceptions)
    stop = n_blocks if last_block is None else min(last_block, n_blocks)
    wanted = np.arange(first_block, stop)
    out = np.zeros((len(wanted), BLOCK), dtype=np.uint64)
    widths = width[wanted]
    for w in np.unique(widths[widths > 0]).tolist():
        rows = np.flatnonzero(widths == w)
        span = starts[wanted[rows]].astype(np.int64)[:, None] + np.arange(w * BLOCK // 64)
        out[rows] = _unpack(words[span], w)
    if len(wanted):
        own = slice(int(exceptions[first_block]), int(exceptions[stop]))
        place = places[own].astype(np.int64)
        shift = width[place // BLOCK].astype(np.uint64)
        out.reshape(-1)[place - first_block * BLOCK] |= high[own].astype(np.uint64) << shift
        out += low[wanted].astype(np.uint64)[:, None]
    return out.reshape(-1)[:max(0, min(n, stop * BLOCK) - first_block * BLOCK)].astype("<u4")


def write_token_blocks(docs: DataFrame, path: str, tokenizer_dir: str | None = None,
                       end_id: int = END_OF_TEXT) -> None:
    """Tokenize every whole text, end it with `end_id`, and write the stream's segments to `path`.

    Null and empty texts hold the end id alone. Rows that share a `doc_id` stay separate entries
    next to each other; a null `doc_id` comes first."""
    model = tokenizer_json(docs.sparkSession.sparkContext, tokenizer_dir)
    schema = pa.schema([("part", pa.int32()), ("segment", pa.int32()), ("part_start", pa.int64()),
                        ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("n_tokens", pa.list_(pa.int64())), ("blocks", pa.binary())])
    end = np.array([end_id], dtype="<u4").tobytes()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        held: list[tuple[int, bytes]] = []
        size = start = number = 0

        def close() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join([data for _, data in held]), dtype="<u4")
            row = {"part": part, "segment": number, "part_start": start, "n_ids": len(ids),
                   "doc_ids": [i for i, _ in held], "n_tokens": [len(data) // 4 for _, data in held],
                   "blocks": pack_ids(ids)}
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in batches:
            texts = one_by_one(batch.column("text"))
            for doc_id, data in zip(batch.column("doc_id").to_pylist(), encoded(model.value, texts)):
                held.append((doc_id, data + end))
                size += len(data) // 4 + 1
                if size >= SEGMENT_IDS:
                    yield close()
                    start, number, held, size = start + size, number + 1, [], 0
        if held:
            yield close()

    ordered = documents(docs, "doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(segments, SEGMENT_SCHEMA).write.parquet(path)


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a written stream: doc_id, start (ids before it in the whole stream),
    n_tokens and ids_crc32 (of its ids as little-endian 32-bit integers)."""
    files = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    schema = pa.schema([("part", pa.int32()), ("doc_id", pa.int64()), ("part_start", pa.int64()),
                        ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = {name: batch.column(name)[row] for name in batch.schema.names}
                data = unpack_ids(one["blocks"].as_py()).tobytes()
                lengths = np.array(one["n_tokens"].as_py(), dtype=np.int64)
                ends = np.cumsum(lengths)
                starts = ends - lengths
                sums = [crc32(data[a:b]) for a, b in zip((starts * 4).tolist(), (ends * 4).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ends), one["part"].as_py(), np.int32)),
                     pa.array(one["doc_ids"].as_py(), pa.int64()), pa.array(starts + one["part_start"].as_py()),
                     pa.array(lengths), pa.array(sums, pa.int64())], schema=schema)

    # One row per written file: a table as long as the number of partitions.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("ids")).select(
        "part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("ids_before"))
    rows = files.select("part", "part_start", "doc_ids", "n_tokens", "blocks").mapInArrow(
        entries, "part int, doc_id bigint, part_start bigint, n_tokens bigint, ids_crc32 bigint")
    return rows.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("ids_before") + F.col("part_start")).alias("start"), "n_tokens", "ids_crc32")
