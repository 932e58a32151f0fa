"""Folding accepted donations in two batches equals folding them in one."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from hemoflow.operators import commands as C
from hemoflow.operators import state as S
from hemoflow.sources import feed
from hemoflow.sources.tables import load_tables
from tests.compare import assert_same_rows


@pytest.mark.parametrize("split_at", [0.25, 0.5, 0.9])
def test_two_batches_equal_one(spark, data_root, split_at):
    t = load_tables(spark, os.path.join(data_root, "sf0.001"))
    new = C.new_donation_rows(C.donation_records(feed.calls_with_body(t.api_calls), t)).cache()
    seqs = sorted(r.seq for r in new.select("seq").collect())
    cut = seqs[int(len(seqs) * split_at)]
    first, second = new.where(F.col("seq") < cut), new.where(F.col("seq") >= cut)

    once = S.requests_after_donations(t.blood_requests, new)
    twice = S.requests_after_donations(S.requests_after_donations(t.blood_requests, first), second)
    assert_same_rows(twice.toPandas(), once.toPandas())

    once = S.donors_after_donations(t.donors, new)
    twice = S.donors_after_donations(S.donors_after_donations(t.donors, first), second)
    assert_same_rows(twice.toPandas(), once.toPandas())

    once = S.matches_after_donations(t.request_matches, new)
    twice = S.matches_after_donations(S.matches_after_donations(t.request_matches, first), second)
    assert_same_rows(twice.toPandas(), once.toPandas())
    new.unpersist()
