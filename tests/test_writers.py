"""Writers persist consistent tables: stored columns, fresh log ids, changes applied once."""

from __future__ import annotations

import os

import pytest

from hemoflow.plans import jobs, writers
from hemoflow.sources import schemas


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def _read(spark, path):
    return spark.read.parquet(path)


def test_record_donations_writer(spark, folder, tmp_path):
    out = str(tmp_path / "donations")
    writers.write_record_donations(spark, folder, out)
    stored = _read(spark, os.path.join(folder, "donations.parquet")).count()
    decided = jobs.record_donations(spark, folder).toPandas()
    assert _read(spark, f"{out}/donations").count() == stored + int(decided.accepted.sum())
    requests = _read(spark, f"{out}/blood_requests")
    assert requests.columns == [f.name for f in schemas.BLOOD_REQUESTS.fields]
    touched = jobs.apply_fulfillment(spark, folder).toPandas().set_index("request_id")
    written = requests.toPandas().set_index("request_id").loc[touched.index]
    assert (written.units_fulfilled == touched.units_fulfilled).all()
    assert (written.status == touched.status).all()
    audit = _read(spark, f"{out}/audit_logs_added").toPandas()
    stored_max = _read(spark, os.path.join(folder, "audit_logs.parquet")).agg({"audit_id": "max"}).first()[0]
    assert audit.audit_id.is_unique and audit.audit_id.min() > stored_max
    assert list(audit.columns) == [f.name for f in schemas.AUDIT_LOGS.fields]
    rejected = _read(spark, f"{out}/rejected").toPandas()
    assert rejected.reason.notna().all() and len(rejected) == int((~decided.accepted).sum())


def test_replay_writer(spark, folder, tmp_path):
    out = str(tmp_path / "replay")
    writers.write_replay_call_feed(spark, folder, out)
    for name in ("donors", "hospitals", "blood_requests", "request_matches", "donations"):
        df = _read(spark, f"{out}/{name}")
        key = df.columns[0]
        assert df.count() == df.select(key).distinct().count()
    notes = _read(spark, f"{out}/notifications_added").toPandas()
    assert notes.notification_id.is_unique
    requests = _read(spark, f"{out}/blood_requests").toPandas().set_index("request_id")
    stored = _read(spark, os.path.join(folder, "blood_requests.parquet")).toPandas().set_index("request_id")
    donated = jobs.apply_fulfillment(spark, folder).toPandas().set_index("request_id")
    assert (requests.loc[donated.index].units_fulfilled == donated.units_fulfilled).all()
    untouched = stored.index.difference(donated.index)
    assert (requests.loc[untouched].units_fulfilled == stored.loc[untouched].units_fulfilled).all()
