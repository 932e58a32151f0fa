"""The seed walkthrough end to end: stored seed tables, then a feed that matches and records a donation.

All people, hospitals, emails and phones are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest

from hemoflow.operators import logs as L
from hemoflow.operators import reports as R
from hemoflow.plans import writers
from hemoflow.sources import schemas
from hemoflow.sources.tables import load_tables

T = dt.date(2026, 1, 1)
NOW = dt.datetime(2025, 12, 20, 9, 0)
GROUPS = ["A+", "A-", "B+", "B-", "AB+", "AB-", "O+", "O-"]
G = {g: i + 1 for i, g in enumerate(GROUPS)}


@pytest.fixture(scope="module")
def seed(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("seed")
    rows = {
        "blood_groups": [(G[g], g) for g in GROUPS],
        "locations": [(1, "Capital", "Centre"), (2, "Capital", "North"), (3, "Capital", "South"),
                      (4, "Harbour", "Old Town")],
        "hospitals": [(1, "Central Hospital", 1, "0100", "central@hospital.test", "h", NOW),
                      (2, "North Clinic", 2, "0200", "north@hospital.test", "h", NOW)],
        "donors": [
            (1, "Ana One", "ana@donor.test", "h", "1001", G["O+"], 1, None, True, None, NOW),
            (2, "Ben Two", "ben@donor.test", "h", "1002", G["O-"], 1, None, True, T - dt.timedelta(days=120), NOW),
            (3, "Cai Three", "cai@donor.test", "h", "1003", G["A+"], 2, None, True, T - dt.timedelta(days=10), NOW),
            (4, "Dee Four", "dee@donor.test", "h", "1004", G["B+"], 3, None, True, None, NOW),
            (5, "Eli Five", "eli@donor.test", "h", "1005", G["AB+"], 1, None, False, None, NOW),
        ],
        "blood_requests": [
            (1, 1, G["O+"], 3, 0, "emergency", "pending", T + dt.timedelta(days=1), NOW),
            (2, 2, G["A+"], 2, 0, "medium", "pending", T + dt.timedelta(days=7), NOW),
        ],
        "request_matches": [],
        "donations": [],
        "donor_availability": [],
        "notifications": [],
        "audit_logs": [],
        "api_calls": [
            (1, dt.datetime(2026, 1, 1, 9, 0), "POST", "/api/matches", "hospital", 1,
             '{"request_id": 1, "donor_id": 1}'),
            (2, dt.datetime(2026, 1, 1, 10, 0), "POST", "/api/donations", "hospital", 1,
             '{"donor_id": 1, "request_id": 1, "units_donated": 1, "donation_date": "2026-01-01"}'),
        ],
    }
    for name, data in rows.items():
        pq.write_table(spark.createDataFrame(data, schemas.TABLES[name]).toArrow(), root / f"{name}.parquet")
    out = str(root / "after")
    writers.write_replay_call_feed(spark, str(root), out)
    before = load_tables(spark, str(root))
    after = before.replace(**{n: spark.read.parquet(f"{out}/{n}") for n in
                              ("donors", "hospitals", "blood_requests", "request_matches", "donations")})
    added = {n: spark.read.parquet(f"{out}/{n}") for n in
             ("decisions", "notifications_added", "audit_logs_added", "donor_availability_added")}
    return before, after, added


def test_state_after_the_steps(seed):
    _, after, added = seed
    assert all(added["decisions"].toPandas().accepted)
    donor = after.donors.where("donor_id = 1").first()
    assert donor.last_donation_date == T
    req = after.blood_requests.where("request_id = 1").first()
    assert (req.units_fulfilled, req.status) == (1, "partially_fulfilled")
    assert [r.match_status for r in after.request_matches.collect()] == ["completed"]


def test_reports_after_the_steps(seed):
    _, after, _ = seed
    assert [(r.request_id, r.units_remaining) for r in R.pending_emergency_requests(after).collect()] == [(1, 2)]
    history = R.donation_history(after).collect()
    assert [(r.donor_id, r.request_id, r.hospital_name, r.units_donated, r.donation_date) for r in history] == [
        (1, 1, "Central Hospital", 1, T)]
    pct = {r.request_id: float(r.percent_fulfilled) for r in R.request_fulfillment(after).collect()}
    assert pct == {1: 33.3, 2: 0.0}
    summary = {r.hospital_id: tuple(r)[2:] for r in R.hospital_summary(after).collect()}
    assert summary == {1: (1, 0, 0, 1, 3, 1), 2: (1, 0, 1, 0, 2, 0)}
    dash = {r.hospital_id: tuple(r)[1:] for r in R.hospital_dashboard(after).collect()}
    assert dash == {1: (1, 1, 0, 1), 2: (1, 1, 0, 0)}
    donors = {r.donor_id: tuple(r)[1:] for r in R.donor_dashboard(after).collect()}
    assert donors[1] == (1, 1, 0) and all(v == (0, 0, 0) for k, v in donors.items() if k != 1)


def test_logs_of_the_load_and_the_steps(seed):
    before, _, added = seed
    emergency = L.emergency_notifications(before.blood_requests, before.blood_groups).collect()
    assert [(r.recipient_type, r.recipient_id, r.message) for r in emergency] == [
        ("hospital", 1, "Emergency request created for O+ (3 unit(s)).")]
    notes = added["notifications_added"].orderBy("notification_id").collect()
    assert [(r.notification_type, r.recipient_type, r.recipient_id) for r in notes] == [
        ("match_suggested", "donor", 1), ("donation_confirmed", "donor", 1)]
    load = L.audit_changes(before).count()
    steps = added["audit_logs_added"].orderBy("audit_id").collect()
    assert load + len(steps) == 14
    assert [(r.table_name, r.action) for r in steps] == [
        ("request_matches", "INSERT"), ("donors", "UPDATE"), ("blood_requests", "UPDATE"),
        ("request_matches", "UPDATE"), ("donations", "INSERT")]
    donor_update = steps[1]
    assert json.loads(donor_update.old_data)["last_donation_date"] is None
    assert json.loads(donor_update.new_data)["last_donation_date"] == "2026-01-01"
    avail = added["donor_availability_added"].count()
    assert avail == 0
