"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors are turned to their principal directions and put in the order of
their cells on a grid as wide as the join distance. The sequence is cut into
blocks. Starting from the whole sequence joined with itself, pairs of
intervals are divided again and again, and pairs whose bounding boxes lie
further apart than the distance are dropped. Pairs of blocks that remain are
compared in full, tile by tile: a task holds one stretch of the sequence while
the blocks of another pass by, so a block travels once per tile, not per pair.

Equal vectors are one point of the join with a weight, and a pair of blocks
returns link counts and local groups, never the links themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hemoflow.llm.columns import one_by_one
from hemoflow.llm.components import components
from hemoflow.llm.scratch import Scratch, stored
from hemoflow.llm.vectors import matrix, unit, usable, usable_vectors

BLOCK = 1024
# Leading principal directions used for the grid and the boxes.
GRID_DIMENSIONS = 6
# Each step divides an interval into so many.
FAN_OUT = 16
# A tile is at most so many bytes of vectors wide, as much as a task holds.
TILE_BYTES = 1 << 26
# So many stretches at least share the work among tasks; each block travels about once per stretch.
STRETCHES = 8


def principal_directions(points: DataFrame, width: int) -> np.ndarray:
    """The directions of largest spread, from sums over all rows (one small matrix per partition)."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width))
        for batch in batches:
            rows = unit(matrix(batch.column("embedding"), width))
            total[:width] += rows.T @ rows
            total[width] += rows.sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(range(width + 1)), pa.array(list(total))], names=["i", "row"])

    parts = points.select("embedding").mapInArrow(sums, "i bigint, row array<double>")
    added = parts.groupBy("i").agg(*[F.sum(F.get("row", F.lit(j))).alias(f"c{j}") for j in range(width)])
    total = np.array([r[1:] for r in sorted(added.collect())])
    n = max(np.trace(total[:width]), 1.0)
    mean = total[width] / n
    return np.linalg.eigh(total[:width] / n - np.outer(mean, mean))[1][:, ::-1]


def _blocks(points: DataFrame, width: int, turn: np.ndarray, distance: float) -> DataFrame:
    """Blocks of points in grid order with the box of each: part, place, uids, weights, vectors, lo_*, hi_*."""
    k = min(GRID_DIMENSIONS, width)
    lead = turn[:, :k]

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.floor(unit(matrix(batch.column("embedding"), width)) @ lead / distance).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(cells), pa.list_(pa.int32()))],
                                             names=[*batch.schema.names, "cells"])

    box = [(f"{side}_{i}", pa.float64()) for side in ("lo", "hi") for i in range(k)]
    schema = pa.schema([("part", pa.int64()), ("place", pa.int64()), ("uids", pa.binary()), ("weights", pa.binary()),
                        ("vectors", pa.binary()), *box])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        place = 0
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                rows = batch.slice(at, BLOCK)
                points = unit(matrix(rows.column("embedding"), width))
                turned = points @ lead
                values = [part, place, rows.column("uid").to_numpy().tobytes(),
                          rows.column("weight").to_numpy().tobytes(), points.tobytes(),
                          *turned.min(axis=0).tolist(), *turned.max(axis=0).tolist()]
                yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, schema)], schema=schema)
                place += 1

    columns = "part bigint, place bigint, uids binary, weights binary, vectors binary, " + ", ".join(
        f"{name} double" for name, _ in box)
    located = points.mapInArrow(locate, "uid bigint, weight bigint, embedding array<double>, cells array<int>")
    return located.repartitionByRange("cells", "uid").sortWithinPartitions("cells", "uid").select(
        "uid", "weight", "embedding").mapInArrow(cut, columns)


def close_blocks(boxes: DataFrame, n_blocks: int, distance: float) -> DataFrame:
    """Pairs (a, b) of blocks, a <= b, whose boxes are within the distance, from (block, lo_*, hi_*)."""
    low = [c for c in boxes.columns if c.startswith("lo_")]
    high = [c for c in boxes.columns if c.startswith("hi_")]
    steps = max(1, math.ceil(math.log(max(n_blocks, 2), FAN_OUT)))
    levels = [boxes]
    for _ in range(steps - 1):
        levels.append(levels[-1].groupBy(F.floor(F.col("block") / FAN_OUT).alias("block")).agg(
            *[F.min(c).alias(c) for c in low], *[F.max(c).alias(c) for c in high]))
    pairs = boxes.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("a"), F.lit(0).cast("bigint").alias("b"))
    for level in reversed(levels):
        def parts(name: str):
            return F.explode(F.sequence(F.col(name) * FAN_OUT, F.col(name) * FAN_OUT + FAN_OUT - 1)).alias(name)

        pairs = pairs.select(parts("a"), "b").select("a", parts("b")).where("a <= b")
        for name in ("a", "b"):
            pairs = pairs.join(level.select(F.col("block").alias(name), *[F.col(c).alias(f"{name}_{c}")
                                                                         for c in low + high]), name)
        gaps = [F.greatest(F.lit(0.0), F.col(f"a_{lo}") - F.col(f"b_{hi}"), F.col(f"b_{lo}") - F.col(f"a_{hi}"))
                for lo, hi in zip(low, high)]
        apart = reduce(lambda x, y: x + y, [g * g for g in gaps])
        pairs = pairs.where(apart <= distance * distance + 1e-9).select("a", "b")
    return pairs


def _local_groups(links: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id each linked row and column reaches within the matrix."""
    left, right = left.copy(), right.copy()
    while True:
        rows = np.minimum(left, np.where(links, right, np.iinfo(np.int64).max).min(axis=1))
        columns = np.minimum(right, np.where(links, rows[:, None], np.iinfo(np.int64).max).min(axis=0))
        if (rows == left).all() and (columns == right).all():
            return rows, columns
        left, right = rows, columns


def tiles(pairs: DataFrame, side: int) -> DataFrame:
    """Which blocks the tiles of `side` blocks need for the pairs (a, b): row, col, block, partners.

    Blocks without partners are held, and those with partners are compared with these held ones."""
    placed = pairs.select(F.floor(F.col("a") / side).alias("row"), F.floor(F.col("b") / side).alias("col"), "a", "b")
    held = placed.select("row", "col", F.col("a").alias("block"), F.lit(None).cast("array<bigint>").alias("partners")).distinct()
    return held.unionByName(placed.groupBy("row", "col", F.col("b").alias("block")).agg(F.collect_list("a").alias("partners")))


def block_links(pairs: DataFrame, blocks: DataFrame, n_blocks: int, width: int, cosine: float) -> DataFrame:
    """Per pair of blocks and linked point: uid, links (weight of its partners there), low (the
    smallest uid it reaches there)."""
    schema = pa.schema([("uid", pa.int64()), ("links", pa.int64()), ("low", pa.int64())])
    side = max(1, min(TILE_BYTES // (8 * BLOCK * width), math.ceil(n_blocks / STRETCHES)))
    stretches = math.ceil(n_blocks / side)

    def linked(one: tuple, other: tuple, same: bool) -> pa.RecordBatch | None:
        (x, u, w), (y, v, z) = one, other
        links = x @ y.T >= cosine
        if same:
            np.fill_diagonal(links, False)
        rows, columns = np.flatnonzero(links.any(axis=1)), np.flatnonzero(links.any(axis=0))
        if not len(rows):
            return None
        links = links[np.ix_(rows, columns)]
        low_u, low_v = _local_groups(links, u[rows], v[columns])
        out = [(u[rows], links @ z[columns], low_u)]
        if not same:
            out.append((v[columns], links.T @ w[rows], low_v))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], schema=schema)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        present, held = None, {}
        for batch in batches:
            for row, col, block, partners, vectors, uids, weights in zip(*map(one_by_one, batch.columns)):
                if (row, col) != present:
                    present, held = (row, col), {}
                points = (np.frombuffer(vectors).reshape(-1, width), np.frombuffer(uids, np.int64),
                          np.frombuffer(weights, np.int64))
                if partners is None:
                    held[block] = points
                for partner in partners or ():
                    found = linked(held[partner], points, partner == block)
                    if found is not None:
                        yield found

    needed = tiles(pairs, side).join(blocks.select("block", "vectors", "uids", "weights"), "block")
    return needed.repartition(stretches * (stretches + 1) // 2, "row", "col").sortWithinPartitions(
        "row", "col", F.col("partners").isNotNull(), "block").select(
        "row", "col", "block", "partners", "vectors", "uids", "weights").mapInArrow(compare, "uid bigint, links bigint, low bigint")


def deduplicate(table: DataFrame, cosine: float = 0.9) -> DataFrame:
    """The near-duplicate group of every row of (vec_id, embedding), linking at `cosine` or more.

    Returns vec_id, n_links (other rows linked directly), component_id (the smallest vec_id reachable
    over links) and kept (whether the row's vec_id is that one). Vectors that are null, zero or hold a
    null or non-finite component link with nothing. A shorter vector counts as ending in zeros. Rows
    that share a vec_id are compared each on its own."""
    spark = table.sparkSession
    scratch = Scratch(spark, "vector-duplicates")
    distance = math.sqrt(max(0.0, 2 - 2 * cosine)) + 1e-9
    key = [F.xxhash64("embedding").alias("key_a"), F.xxhash64("embedding", F.lit(1)).alias("key_b")]
    points = usable_vectors(table).select("embedding", *key).groupBy("key_a", "key_b").agg(
        F.first("embedding").alias("embedding"), F.count(F.lit(1)).alias("weight")).withColumn(
        "uid", F.monotonically_increasing_id())
    points = scratch.keep(points, "points")
    width = points.agg(F.max(F.size("embedding"))).first()[0]
    rows = table.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")).select(
        "vec_id", usable(F.col("embedding")).alias("usable"), *key)
    alone = rows.where("NOT usable").select(
        "vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"),
        F.lit(True).alias("kept"))
    if width is None:
        return alone
    turn = principal_directions(points, width)
    cut = scratch.keep(_blocks(points.select("uid", "weight", "embedding"), width, turn, distance), "blocks")
    # Number the blocks through all partitions; the window has one row per partition.
    counts = cut.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n").over(earlier), F.lit(0))
    blocks = cut.join(F.broadcast(counts.select("part", before.alias("first"))), "part").withColumn(
        "block", F.col("first") + F.col("place"))
    boxes = blocks.select("block", *[c for c in cut.columns if c[:3] in ("lo_", "hi_")])
    n_blocks = cut.count()
    pairs = stored(close_blocks(boxes, n_blocks, distance))
    found = stored(block_links(pairs, blocks, n_blocks, width, cosine))
    groups = components(found.select(F.col("uid").alias("a"), F.col("low").alias("b")))
    linked = found.groupBy("uid").agg(F.sum("links").alias("links"))
    classes = points.select("key_a", "key_b", "uid", "weight").join(linked, "uid", "left").join(
        groups.withColumnRenamed("node", "uid"), "uid", "left").select(
        "key_a", "key_b", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
        F.coalesce("component", "uid").alias("component"))
    members = rows.where("usable").join(classes, ["key_a", "key_b"])
    smallest = members.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return members.join(smallest, "component").select(
        "vec_id", "n_links", "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept")
    ).unionByName(alone)
