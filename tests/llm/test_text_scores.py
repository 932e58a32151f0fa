"""The toxicity grammar and the quality classifier: their rules, and accuracy on texts held out of the fitting."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from hemoflow.llm import quality, queries, toxicity
from hemoflow.llm.training import Isotonic


def weight(text: str) -> float:
    return toxicity.Reader(toxicity.Grammar()).raw(text)


def test_clauses_weigh_more_than_words():
    """Made-up sentences: context decides what an insult or a threat counts."""
    assert weight("a fine day in the park") == weight("") == 0
    assert weight("you are an idiot") > weight("an idiot") > weight("you are not an idiot") > 0
    assert weight("he said: fine, idiot") > weight("he said idiot")
    assert weight("i will hurt you") > weight("the fall may hurt")
    assert weight("not bad, you idiot") == weight("you idiot")  # a negation ends with its clause
    assert weight("idiot. moron.") == pytest.approx(2 * weight("idiot."))


def test_isotonic_curve_rises_and_keeps_the_mean():
    rng = np.random.default_rng(1)
    raw = rng.normal(size=500).round(1)
    label = (rng.random(500) < 1 / (1 + np.exp(-2 * raw))).astype(int)
    curve = Isotonic(raw, label, prior=0)
    scores = curve(np.sort(raw))
    assert (np.diff(scores) >= 0).all() and 0 <= scores[0] <= scores[-1] <= 1
    assert scores.mean() == pytest.approx(label.mean())


def ranked_right(scores: np.ndarray, label: np.ndarray) -> float:
    """The share of (1, 0) pairs in which the first scores higher; ties count half."""
    gap = scores[label == 1][:, None] - scores[label == 0]
    return float((gap > 0).mean() + (gap == 0).mean() / 2)


@pytest.mark.parametrize("job, name, least", [(queries.toxicity_scores, "toxic", 0.9), (queries.quality_scores, "quality", 0.9)])
def test_held_out_accuracy(spark, data_root, job, name, least):
    folder = os.path.join(data_root, "sf0.1")
    scores = job(spark, folder)
    assert scores.columns == ["doc_id", "held_out", "score", "predicted"]
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col(name).alias("label"))
    rows = scores.where("held_out").join(labels, "doc_id").where("label IS NOT NULL").toPandas()
    assert ranked_right(rows.score.to_numpy(), rows.label.to_numpy()) >= least
    assert (rows.predicted == rows.label).mean() >= 0.9


@pytest.mark.parametrize("kind, name", [(toxicity, "toxic"), (quality, "quality")])
def test_odd_rows(spark, kind, name):
    docs = spark.createDataFrame([(1, None, 0.5), (2, "", 0.5), (3, "x " * 50_000, 0.5), (4, "you idiot", 0.5), (4, "\x00 �", 0.5)],
                                 "doc_id bigint, text string, score double")
    labels = spark.createDataFrame([(1, 0), (3, 0), (4, 1), (None, 1), (9, None)], f"doc_id bigint, {name} int")
    for known in (labels, labels.limit(0)):
        judge = kind.fit(docs, known, F.lit(True))
        rows = docs.select("doc_id", judge("text").alias("own")).collect()
        assert len(rows) == 5 and all(0 <= r.own <= 1 for r in rows)
        assert docs.limit(0).select(judge("text")).count() == 0
