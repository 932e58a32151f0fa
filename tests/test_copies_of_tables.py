"""Restored and anonymous copies of the tables, and their names in SQL, on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from hemoflow.operators.anonymize import anonymize_tables, anonymous_json, replacement
from hemoflow.operators.restore import restore_tables_as_of
from hemoflow.plans import jobs, writers
from hemoflow.session import work_folder
from hemoflow.sources import schemas
from hemoflow.sources.tables import load_tables
from tests.test_accounts_and_requests import tables

MOMENT = dt.datetime(2025, 7, 1)
BEFORE, AFTER, LATER = MOMENT - dt.timedelta(days=9), MOMENT + dt.timedelta(seconds=1), MOMENT + dt.timedelta(days=9)


def image(**values) -> str:
    return json.dumps({"full_name": "Old", "email": "o@x.test", "phone": "1", "blood_group_id": 1, "location_id": 1, "date_of_birth": None,
                       "is_available": True, "last_donation_date": "2025-01-02", "created_at": "2025-01-01T08:00:00+02:00", **values})


def log(record, action, at, old=None, table="donors"):
    return dict(table_name=table, record_id=record, action=action, old_data=old, new_data="{}", changed_at=at)


@pytest.fixture(scope="module")
def logged(spark):
    donors = [dict(donor_id=i, created_at=at, full_name="Now") for i, at in
              [(1, BEFORE), (2, MOMENT), (3, AFTER), (4, BEFORE), (5, BEFORE), (6, BEFORE), (8, BEFORE)]]
    return tables(spark, donors=donors, audit_logs=[
        log(4, "UPDATE", LATER, image(donor_id=4, full_name="Newer")), log(4, "UPDATE", AFTER, image(donor_id=4, password_hash="p")),
        log(5, "UPDATE", MOMENT, image(donor_id=5)),              # at the moment itself: stays
        log(6, "INSERT", AFTER), log(6, "UPDATE", LATER, image(donor_id=6)),  # not there yet
        log(7, "DELETE", LATER, image(donor_id=7)),               # gone since
        log(8, "UPDATE", LATER, "[1]"), log(9, "DELETE", LATER, image(donor_id=9, blood_group_id="x")),
        log(1, "DELETE", LATER, "{}", table="notifications"),     # not an audited table
    ])


def test_records_are_taken_back_to_the_moment(logged):
    found = {r.record_id: r for r in restore_tables_as_of(logged, MOMENT).where("table_name = 'donors'").collect()}
    assert {i: r.source for i, r in found.items()} == {1: "stored", 2: "stored", 4: "log", 5: "stored", 7: "log", 8: "log", 9: "log"}
    assert found[8].data is None
    assert json.loads(found[4].data) == json.loads(image(donor_id=4))
    assert json.loads(found[1].data)["full_name"] == "Now"


def saved(spark, t, name: str) -> str:
    folder = work_folder(spark, name)
    for table in schemas.TABLES:
        if table not in ("blood_compatibility", "api_calls"):
            t.table(table).write.parquet(f"{folder}/{table}.parquet")
    return folder


def test_restored_tables_have_their_own_types_and_credentials(spark, logged):
    out = work_folder(spark, "restored")
    writers.write_restored_tables(spark, saved(spark, logged, "tables"), out, MOMENT)
    donors = spark.read.parquet(f"{out}/donors")
    assert donors.schema == logged.donors.schema
    rows = {r.donor_id: r for r in donors.collect()}
    assert sorted(rows) == [1, 2, 4, 5, 7]
    assert (rows[4].password_hash, rows[7].password_hash) == ("secret", None)
    assert (rows[7].created_at, rows[7].last_donation_date) == (dt.datetime(2025, 1, 1, 6), dt.date(2025, 1, 2))
    assert sorted(r.record_id for r in spark.read.parquet(f"{out}/quarantine").collect()) == [8, 9]


def test_private_values_are_replaced_at_any_depth():
    text = '{"name": "Ann", "list": [{"email": "a@x.test", "phone": 5, "n": 1.50}], "date_of_birth": "2000-01-01", "full_name": ""}'
    found = json.loads(anonymous_json("s", text))
    assert found == {"name": replacement("s", "name", "Ann"), "date_of_birth": None, "full_name": "",
                     "list": [{"email": replacement("s", "email", "a@x.test"), "phone": None, "n": 1.5}]}
    assert len({replacement(s, f, x) for s in "st" for f in ("name", "email") for x in ("Ann", "ann", "Ann ", "Ánn", "Ánn")}) == 20
    for unusable in (None, "", "[1]", "5", "{} x", '{"a": NaN}', '{"a": 1e999}', '{"a":' * 100_000):
        assert anonymous_json("s", unusable) is None
    assert json.loads(anonymous_json("s", '{"name": "\\ud800", "x": "\\ud800"}'))["x"] == "\ud800"


def test_anonymous_copy_keeps_everything_else(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    t = load_tables(spark, folder)
    rows = {(r.table_name, r.record_id): json.loads(r.data) for r in anonymize_tables(t, "s").collect()}
    assert len(rows) == sum(t.table(n).count() for n in schemas.TABLES if n not in ("api_calls", "blood_compatibility")) + \
        t.api_calls.select("seq").distinct().count()
    for donor in t.donors.collect():
        copy = rows["donors", donor.donor_id]
        assert copy["email"] == replacement("s", "email", donor.email) and copy["date_of_birth"] is None
        assert (copy["donor_id"], copy["location_id"], copy["is_available"]) == (donor.donor_id, donor.location_id, donor.is_available)
    private = {d.email for d in t.donors.collect()} | {d.full_name for d in t.donors.collect()}
    images = " ".join(str(r[c]) for r in rows.values() for c in ("old_data", "new_data", "body") if c in r)
    assert not any(json.dumps(text) in images for text in private)


def test_example_statements_give_the_reports(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = jobs.sql_example_queries(spark, folder).collect()
    reports = {1: jobs.eligible_donors(spark, folder, 1).drop("donor_rank"), 2: jobs.pending_emergency_requests(spark, folder),
               3: jobs.donation_history(spark, folder), 4: jobs.hospital_summary(spark, folder), 5: jobs.request_fulfillment(spark, folder)}
    for number, report in reports.items():
        found = [json.loads(r.data) for r in rows if r.query == number]
        assert len(found) == report.count() and set(found[0]) == set(report.columns)
    assert all(isinstance(json.loads(r.data)["percent_fulfilled"], float) for r in rows if r.query == 5)
    assert all(json.loads(r.data)["recipient_id"] == 1 for r in rows if r.query == 6)
    trail = load_tables(spark, folder).audit_logs.where("table_name = 'donors' AND record_id = 1")
    assert {r.record_id for r in rows if r.query == 7} == {r.audit_id for r in trail.collect()}
