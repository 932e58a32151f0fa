"""Every query with reference SQL equals it on the small and the odd tables."""

from __future__ import annotations

import os

import pytest

from hemoflow.plans import jobs, oracle
from tests.compare import assert_same_rows
from tests.conftest import duck_views

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(oracle.reference_sql()))
def test_matches_reference_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    actual = getattr(jobs, name)(spark, path).toPandas()
    expected = duck_views(path).sql(oracle.reference_sql()[name]).df()
    assert list(actual.columns) == list(expected.columns)
    assert_same_rows(actual, expected)
