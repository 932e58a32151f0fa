"""Shared fixtures: one local Spark session, the test tables, DuckDB views over them."""

from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

TABLE_NAMES = [
    "blood_groups", "locations", "hospitals", "donors", "blood_requests", "request_matches",
    "donations", "donor_availability", "notifications", "audit_logs", "api_calls",
]


@pytest.fixture(scope="session")
def spark():
    from hemoflow.session import build_session

    session = build_session(
        "hemoflow-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.ui.showConsoleProgress": "false"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_views(folder: str):
    import duckdb

    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
