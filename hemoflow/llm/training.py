"""What the text classifiers share: labelled samples, held-out rows and calibration."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemoflow.llm.columns import documents


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold, from its id alone; 0 where it has none."""
    return F.coalesce(F.crc32(doc_id.cast("bigint").cast("string")) % folds, F.lit(0)).cast("int")


def labelled_sample(docs: DataFrame, labels: DataFrame, name: str, chosen: Column, size: int) -> DataFrame:
    """(doc_id, text, label) of at most `size` labelled documents for whose doc_id `chosen` holds, picked by
    hash, so that reruns agree. `size` bounds what is broadcast."""
    known = labels.select(F.col("doc_id").cast("bigint"), F.col(name).cast("int").alias("label")).where(
        chosen & F.col("label").isin(0, 1))
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(size)
    return documents(docs, "doc_id", "text").join(F.broadcast(picked), "doc_id")


class Isotonic:
    """A rising step function from raw scores to the share of label 1, fitted by pooling neighbours
    that are out of order. Shares are drawn towards the overall one by `prior` rows."""

    def __init__(self, raw: np.ndarray, label: np.ndarray, prior: float = 1.0):
        base = float(label.mean()) if len(label) else 0.5
        points, at = np.unique(raw, return_inverse=True)
        weight = np.bincount(at, minlength=len(points)).astype(float)
        total = np.bincount(at, weights=label, minlength=len(points))
        pools: list[list[float]] = []  # first raw score, rows, rows of label 1
        for x, n, ones in zip(points.tolist(), weight.tolist(), total.tolist()):
            pools.append([x, n, ones])
            while len(pools) > 1 and pools[-2][2] * pools[-1][1] >= pools[-1][2] * pools[-2][1]:
                _, n, ones = pools.pop()
                pools[-1][1] += n
                pools[-1][2] += ones
        self.start = np.array([p[0] for p in pools[1:]])
        shares = [(p[2] + prior * base) / (p[1] + prior) for p in pools] or [base]
        self.share = np.maximum.accumulate(np.array(shares))

    def __call__(self, raw: np.ndarray) -> np.ndarray:
        return self.share[np.searchsorted(self.start, raw, side="right")]
