"""Join helpers: broadcast only what has a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows we hint Spark to broadcast.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_within(df: DataFrame, row_bound: int, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast when `row_bound` (an upper bound on the rows of `df`)
    is small enough; otherwise leave the join strategy to Spark (sort-merge
    join, with adaptive execution turning it into a broadcast at run time when
    the measured size allows, and splitting skewed partitions when not)."""
    return F.broadcast(df) if row_bound <= max_rows else df
