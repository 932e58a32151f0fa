"""Vectors in Arrow batches as arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(embedding: Column) -> Column:
    """Whether a vector has a direction: present, not all zero, every component finite."""
    bad = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(embedding, lambda x: x != 0), F.lit(False))


def usable_vectors(table: DataFrame) -> DataFrame:
    """(vec_id, embedding) of the rows that have a direction."""
    rows = table.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>"))
    return rows.where(usable(F.col("embedding")))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """One row per vector; a shorter one counts as ending in zeros."""
    lengths = column.value_lengths().to_numpy()
    values = column.flatten().to_numpy().astype(np.float64)
    if len(lengths) and (lengths == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = values
    return out


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; scaling by the largest component first avoids overflow."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def within_range(rows: np.ndarray) -> np.ndarray:
    """Rows scaled by powers of two, which loses no digit, such that no square overflows."""
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1))[1][:, None])
