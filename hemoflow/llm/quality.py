"""Text quality by kernel ridge regression on document statistics.

Random Fourier features turn the statistics of a text into the terms of a
linear model that approximates a Gaussian kernel. Each partition sums its part
of the normal equations, and the sums are solved on the driver. An isotonic
curve, fitted on predictions for rows the model had not seen, turns them into
probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemoflow.llm import words
from hemoflow.llm.scratch import Scratch
from hemoflow.llm.training import Isotonic, labelled_sample

# Labelled texts the model is fitted on, at most.
SAMPLE = 16000
FEATURES = 192
RIDGE = 0.3
KERNEL_WIDTH = 4.0
FOLDS = 4
SEED = 5
# Texts whose words a worker holds together.
TEXTS_AT_A_TIME = 500

_CLASSES = {
    "upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "other letter": range(128, 256),
    "stop": b".,;:?", "exclamation": b"!", "bar": b"|", "line": b"\n", "symbol": b"#$%&*+=@^_~<>/\\{}[]", "quote": b"\"'()-",
}
_CLASS_OF = np.full(256, len(_CLASSES))
for _i, _bytes in enumerate(_CLASSES.values()):
    _CLASS_OF[list(_bytes)] = _i
STATISTICS = len(_CLASSES) + 7


def statistics(texts: list[bytes]) -> np.ndarray:
    """One row per text: shares of character classes, lengths, and how much its words repeat."""
    out = np.zeros((len(texts), STATISTICS))
    for row, text, found in zip(out, texts, words.word_hashes(texts)):
        n, size = len(found), len(text)
        if not n:
            row[-1] = 1.0
            continue
        classes = np.bincount(_CLASS_OF[np.frombuffer(text, np.uint8)], minlength=len(_CLASSES) + 1)[:-1]
        counts = np.unique(found, return_counts=True)[1]
        shingles = words.shingles(found)
        # Square roots spread small shares, which tell most.
        row[:len(_CLASSES)] = np.sqrt(classes / size)
        row[len(_CLASSES):-1] = (
            np.log1p(n) / 4, size / n / 10, len(counts) / n ** 0.85, counts.max() / n,
            (found[1:] == found[:-1]).mean() if n > 1 else 0.0, len(shingles) / max(1, n - words.SHINGLE + 1))
    return out


class Kernel:
    """Random Fourier features of standardised statistics."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray):
        rng = np.random.default_rng(SEED)
        self.mean, self.spread = mean, np.where(spread > 1e-6, spread, 1.0)
        self.waves = rng.normal(size=(STATISTICS, FEATURES)) / KERNEL_WIDTH
        self.phase = rng.uniform(0, 2 * np.pi, FEATURES)

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        scaled = np.clip((rows - self.mean) / self.spread, -8, 8)
        waves = np.sqrt(2 / FEATURES) * np.cos(scaled @ self.waves + self.phase)
        return np.hstack([waves, np.ones((len(rows), 1))])


def _statistics_of(kept: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in kept], pa.array(list(statistics(texts)), pa.list_(pa.float64()))],
                names=[*kept, "statistics"])
    return run


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("statistics").flatten().to_numpy().reshape(-1, STATISTICS)


class Model:
    def __init__(self, kernel: Kernel, weights: np.ndarray, curve: Isotonic):
        self.kernel, self.weights, self.curve = kernel, weights, curve

    def __call__(self, texts: list[bytes]) -> np.ndarray:
        return self.curve(self.kernel(statistics(texts)) @ self.weights)


def fit_model(sample: DataFrame) -> Model:
    """Fit on (doc_id, text, label) rows."""
    scratch = Scratch(sample.sparkSession, "quality")
    rows = scratch.keep(sample.withColumn("fold", F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).cast("int")).select(
        "fold", "label", "text").mapInArrow(_statistics_of(["fold", "label"]),
                                            "fold int, label int, statistics array<double>"), "statistics")
    columns = [F.get("statistics", F.lit(i)) for i in range(STATISTICS)]
    moments = rows.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(columns)],
                       *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(columns)]).first()
    values = np.array([v or 0.0 for v in moments])
    kernel = Kernel(values[:STATISTICS], values[STATISTICS:])
    n = FEATURES + 1

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FOLDS, n, n + 1))
        for batch in batches:
            x, label = kernel(_rows(batch)), batch.column("label").to_numpy()
            own = batch.column("fold").to_numpy()
            for k in range(FOLDS):
                part = x[own == k]
                total[k] += part.T @ np.hstack([part, label[own == k][:, None]])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["sums"])

    # A few partitions hold the bounded sample; each returns one small matrix per fold.
    parts = rows.coalesce(8).mapInArrow(sums, "sums binary").collect()
    by_fold = sum((np.frombuffer(p.sums).reshape(FOLDS, n, n + 1) for p in parts), np.zeros((FOLDS, n, n + 1)))

    def solve(total: np.ndarray) -> np.ndarray:
        return np.linalg.solve(total[:, :n] + RIDGE * np.eye(n), total[:, n])

    everything = by_fold.sum(axis=0)
    unseen = np.stack([solve(everything - by_fold[k]) for k in range(FOLDS)])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = (kernel(_rows(batch)) * unseen[batch.column("fold").to_numpy()]).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(raw)], names=["label", "raw"])

    seen = rows.mapInArrow(predict, "label int, raw double").toArrow()  # at most SAMPLE rows
    return Model(kernel, solve(everything), Isotonic(seen.column("raw").to_numpy(), seen.column("label").to_numpy()))


def fit(docs: DataFrame, labels: DataFrame, train: Column) -> Callable[[Column], Column]:
    """A function from a text column to the probability that the text is of good quality.

    The model is fitted on labelled documents for whose doc_id `train` holds; without any, every score
    is 0.5. Null texts count as empty."""
    model = docs.sparkSession.sparkContext.broadcast(
        fit_model(labelled_sample(docs, labels, "quality", train, SAMPLE)))  # a small matrix

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            scores = np.empty(len(texts))
            for at in range(0, len(texts), TEXTS_AT_A_TIME):
                part = texts.slice(at, TEXTS_AT_A_TIME).cast(pa.binary()).to_pylist()
                scores[at:at + len(part)] = model.value([t or b"" for t in part])
            yield pa.array(scores)

    return score
