"""Audit images parse back to the rows they show: every column but the credential, nulls kept."""

from __future__ import annotations

import datetime as dt
import json
import os

import pandas as pd

from hemoflow.functions.images import IMAGE_COLUMNS
from hemoflow.plans import jobs


def _value(v):
    if v is None or v is pd.NaT or (isinstance(v, float) and v != v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if hasattr(v, "item"):
        return v.item()
    return v


def _parsed(v, like):
    if v is None or like is None:
        return v
    if isinstance(like, dt.datetime):
        return dt.datetime.fromisoformat(v)
    if isinstance(like, dt.date):
        return dt.date.fromisoformat(v)
    return v


def test_full_load_images_round_trip(spark, data_root):
    folder = os.path.join(data_root, "odd")
    audit = jobs.audit_changes(spark, folder).toPandas()
    assert (audit.action == "INSERT").all() and audit.old_data.isna().all()
    for table, columns in IMAGE_COLUMNS.items():
        stored = pd.read_parquet(os.path.join(folder, f"{table}.parquet")).set_index(columns[0], drop=False)
        rows = audit[audit.table_name == table]
        assert len(rows) == len(stored)
        for rec in rows.itertuples():
            image = json.loads(rec.new_data)
            assert sorted(image) == sorted(columns)
            assert "password_hash" not in image
            row = stored.loc[rec.record_id]
            for c in columns:
                want = _value(row[c])
                assert _parsed(image[c], want) == want, (table, rec.record_id, c)
