"""Exported tables read back with the same rows, nulls and microseconds included."""

from __future__ import annotations

import os

import pytest

from hemoflow.sources import schemas
from hemoflow.sources.export import export_table, read_export
from hemoflow.sources.tables import load_tables
from tests.compare import assert_same_rows


@pytest.mark.parametrize("fmt", ["parquet", "json"])
@pytest.mark.parametrize("name", ["donors", "blood_requests", "donations", "notifications", "audit_logs"])
def test_round_trip(spark, data_root, tmp_path, fmt, name):
    t = load_tables(spark, os.path.join(data_root, "odd"))
    df = t.table(name)
    path = str(tmp_path / f"{name}.{fmt}")
    export_table(df, path, fmt)
    back = read_export(spark, path, schemas.TABLES[name], fmt)
    assert back.columns == df.columns
    assert_same_rows(back.toPandas(), df.toPandas())
