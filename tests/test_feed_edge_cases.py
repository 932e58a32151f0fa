"""Edge cases of the write routes on a small stored state and feeds built here.

All people, hospitals, emails and phones are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

import pyarrow.parquet as pq

from hemoflow.plans import jobs, writers
from hemoflow.sources import schemas

T = dt.date(2026, 1, 1)
NOW = dt.datetime(2025, 12, 20, 9, 0)
GROUPS = ["A+", "A-", "B+", "B-", "AB+", "AB-", "O+", "O-"]
G = {g: i + 1 for i, g in enumerate(GROUPS)}

STORED = {
    "blood_groups": [(G[g], g) for g in GROUPS],
    "locations": [(1, "Capital", "Centre"), (2, "Capital", "North")],
    "hospitals": [(1, "Central Hospital", 1, "0100", "central@hospital.test", "h", NOW),
                  (2, "North Clinic", 2, "0200", "shared@mail.test", "h", NOW)],
    "donors": [
        (1, "Ana One", "ana@donor.test", "h", "1001", G["O-"], 1, None, True, None, NOW),
        (2, "Ben Two", "shared@mail.test", "h", "1002", G["O+"], 1, None, True, None, NOW),
    ],
    "blood_requests": [(1, 1, G["O+"], 3, 0, "emergency", "pending", None, NOW),
                       (2, 2, G["O+"], 2, 0, "high", "pending", None, NOW)],
    "request_matches": [(1, 1, 2, "suggested", NOW)],
    "donations": [],
    "donor_availability": [],
    "notifications": [],
    "audit_logs": [],
}


def folder_with(spark, root, calls):
    """Write the stored state and a feed of (method, path, role, actor, body) calls under `root`."""
    rows = dict(STORED)
    rows["api_calls"] = [(i + 1, dt.datetime(2026, 1, 1, 8, 0) + dt.timedelta(minutes=i), m, p, role, actor, body)
                         for i, (m, p, role, actor, body) in enumerate(calls)]
    for name, data in rows.items():
        pq.write_table(spark.createDataFrame(data, schemas.TABLES[name]).toArrow(), root / f"{name}.parquet")
    return str(root)


def patch(body):
    return ("PATCH", "/api/donors/me", "donor", 1, body)


def test_patches_flip_twice_and_audit_every_call(spark, tmp_path):
    path = folder_with(spark, tmp_path, [patch('{"is_available": true}'), patch('{"is_available": false}'),
                                         patch('{"is_available": false}'), patch('{"is_available": true}')])
    hist = jobs.availability_history(spark, path).toPandas()
    assert sorted(hist.seq) == [2, 4] and list(hist.sort_values("seq").is_available) == [False, True]
    assert len(jobs.audit_donor_patches(spark, path).toPandas()) == 4


def test_patch_keeps_absent_clears_null_and_rejects_null_phone(spark, tmp_path):
    path = folder_with(spark, tmp_path, [
        patch('{"last_donation_date": "2025-06-01"}'),
        patch('{"phone": "1999"}'),
        patch('{"last_donation_date": null}'),
        patch('{"phone": null}'),
    ])
    state = jobs.patch_donors(spark, path).toPandas().set_index("donor_id").loc[1]
    assert state.last_donation_date is None or state.last_donation_date != state.last_donation_date
    assert state.phone == "1999" and state.accepted_calls == 3


def test_repeated_pair_creates_once_and_a_donor_who_gave_is_rejected(spark, tmp_path):
    match = ("POST", "/api/matches", "hospital", 1, '{"request_id": 1, "donor_id": 1}')
    give = ("POST", "/api/donations", "hospital", 1, '{"donor_id": 1, "units_donated": 1}')
    path = folder_with(spark, tmp_path, [match, match, give, match])
    per_route = jobs.create_matches(spark, path).toPandas().set_index("seq")
    assert list(per_route.created) == [True, False, False]
    assert per_route.match_id.nunique() == 1
    replayed = jobs.replay_call_feed(spark, path).toPandas().set_index("seq").accepted
    assert list(replayed.loc[[1, 2, 4]]) == [True, True, False]


def test_donation_needs_units(spark, tmp_path):
    path = folder_with(spark, tmp_path, [
        ("POST", "/api/donations", "hospital", 1, '{"donor_id": 1, "units_donated": null}'),
        ("POST", "/api/donations", "hospital", 1, '{"donor_id": 1}'),
        ("POST", "/api/donations", "hospital", 1, '{"donor_id": 1, "units_donated": "2", "request_id": 2}'),
        ("POST", "/api/donations", "hospital", 2, '{"donor_id": 1, "units_donated": 1, "request_id": 2}'),
    ])
    assert list(jobs.record_donations(spark, path).toPandas().sort_values("seq").accepted) == [
        False, False, False, True]


def test_emails_compare_exactly_and_per_table(spark, tmp_path):
    def signup(email):
        return ("POST", "/api/auth/signup/donor", None, None, json.dumps({
            "full_name": "New Donor", "email": email, "password_hash": "h", "phone": "2000",
            "blood_group_id": 1, "location_id": 1}))

    hospital = ("POST", "/api/auth/signup/hospital", None, None, json.dumps({
        "name": "New Hospital", "email": "ana@donor.test", "password_hash": "h", "contact_phone": "3000",
        "location_id": 2}))
    path = folder_with(spark, tmp_path, [signup("new@donor.test"), signup("new@donor.test"),
                                         signup("NEW@donor.test"), signup("ana@donor.test"), hospital])
    donors = jobs.register_donors(spark, path).toPandas().sort_values("seq")
    assert list(donors.accepted) == [True, False, True, False]
    assert list(jobs.register_hospitals(spark, path).toPandas().accepted) == [True]
    clashes = jobs.check_unique_emails(spark, path).toPandas().set_index("seq").conflict.to_dict()
    assert clashes == {2: "earlier_call", 4: "stored"}


def test_two_donations_of_one_pair_write_eight_chained_audit_rows(spark, tmp_path):
    give = ("POST", "/api/donations", "hospital", 1, '{"donor_id": 2, "request_id": 1, "units_donated": 1}')
    path = folder_with(spark, tmp_path, [give, give])
    rows = jobs.audit_donations(spark, path).toPandas().sort_values(["seq", "step"])
    assert len(rows) == 8
    assert list(rows.table_name[:4]) == ["donors", "blood_requests", "request_matches", "donations"]
    for table in ("donors", "blood_requests", "request_matches"):
        first, second = rows[rows.table_name == table].itertuples()
        assert json.loads(second.old_data) == json.loads(first.new_data)
    request = rows[rows.table_name == "blood_requests"]
    assert [json.loads(x)["units_fulfilled"] for x in request.new_data] == [1, 2]
    out = str(tmp_path / "applied")
    writers.write_record_donations(spark, path, out)
    match = spark.read.parquet(f"{out}/request_matches").collect()
    assert [(r.match_id, r.match_status) for r in match] == [(1, "completed")]


def test_purge_blocks_donated_requests_and_audits_deletes(spark, tmp_path):
    rows = dict(STORED)
    rows["blood_requests"] = STORED["blood_requests"] + [(3, 1, G["O+"], 2, 0, "low", "cancelled", None, NOW),
                                                        (4, 1, G["O+"], 2, 2, "low", "cancelled", None, NOW)]
    rows["request_matches"] = STORED["request_matches"] + [(5, 3, 1, "suggested", NOW)]
    rows["donations"] = [(1, 1, 4, 2, T, NOW)]
    rows["notifications"] = [(1, "hospital", 1, 3, None, "request_created", "m", False, NOW),
                             (2, "donor", 1, None, 5, "match_suggested", "m", False, NOW),
                             (3, "donor", 2, 1, 1, "match_suggested", "m", False, NOW)]
    rows["api_calls"] = []
    for name, data in rows.items():
        pq.write_table(spark.createDataFrame(data, schemas.TABLES[name]).toArrow(), tmp_path / f"{name}.parquet")
    outcome = {(r.table_name, r.record_id): r.outcome
               for r in jobs.purge_cancelled_requests(spark, str(tmp_path)).collect()}
    assert outcome == {("blood_requests", 3): "deleted", ("blood_requests", 4): "blocked",
                       ("request_matches", 5): "deleted", ("notifications", 1): "deleted",
                       ("notifications", 2): "deleted"}
    out = str(tmp_path / "purged")
    writers.write_purge_cancelled_requests(spark, str(tmp_path), out, "2026-01-02 00:00:00")
    assert sorted(r.request_id for r in spark.read.parquet(f"{out}/blood_requests").collect()) == [1, 2, 4]
    audit = spark.read.parquet(f"{out}/audit_logs_added").collect()
    assert sorted((r.table_name, r.record_id, r.action) for r in audit) == [
        ("blood_requests", 3, "DELETE"), ("request_matches", 5, "DELETE")]
    assert all(r.new_data is None and json.loads(r.old_data) for r in audit)


def test_only_emergency_requests_notify_their_hospital(spark, tmp_path):
    def create(urgency):
        return ("POST", "/api/blood-requests", "hospital", 2,
                json.dumps({"blood_group_id": 7, "units_needed": 3, "urgency": urgency}))

    path = folder_with(spark, tmp_path, [create("high"), create("emergency")])
    out = str(tmp_path / "created")
    writers.write_create_requests(spark, path, out)
    notes = spark.read.parquet(f"{out}/notifications_added").collect()
    assert [(n.recipient_type, n.recipient_id, n.match_id, n.message) for n in notes] == [
        ("hospital", 2, None, "Emergency request created for O+ (3 unit(s)).")]


def test_a_repeated_key_counts_by_its_last_value(spark, tmp_path):
    path = folder_with(spark, tmp_path, [patch('{"is_available": true, "is_available": false}'), patch('{"phone": "1"} {}')])
    calls = {r.seq: r.body_ok for r in jobs.ingest_api_calls(spark, path).collect()}
    assert calls == {1: True, 2: False}
    assert [r.is_available for r in jobs.availability_history(spark, path).collect()] == [False]


def test_summary_lists_routes_without_calls(spark, tmp_path):
    path = folder_with(spark, tmp_path, [patch('{"phone": "1"}')])
    rows = {r.route: (r.calls, r.accepted, r.rejected) for r in jobs.reject_summary(spark, path).collect()}
    assert len(rows) == 7 and rows.pop("PATCH /api/donors/me") == (1, 1, 0) and set(rows.values()) == {(0, 0, 0)}


def test_no_requests_give_no_pool(spark, tmp_path):
    path = folder_with(spark, tmp_path, [])
    pq.write_table(spark.createDataFrame([], schemas.TABLES["blood_requests"]).toArrow(), tmp_path / "blood_requests.parquet")
    assert jobs.eligible_donors(spark, path).count() == 0


def test_audit_stream_follows_matches_through_answers_and_donations(spark, tmp_path):
    """A pair matched and then served in the feed, and an answer that comes after the donation for its match."""
    from hemoflow.sources.tables import load_tables
    from hemoflow.streaming import audit

    give = lambda donor: ("POST", "/api/donations", "hospital", 1, json.dumps({"donor_id": donor, "request_id": 1, "units_donated": 1}))
    path = folder_with(spark, tmp_path, [
        give(1), ("POST", "/api/matches", "hospital", 1, '{"request_id": 1, "donor_id": 1}'), give(1), give(2),
        ("PATCH", "/api/matches/1/respond", "donor", 2, '{"status": "accepted"}')])
    t = load_tables(spark, path)
    source = tmp_path / "feed"
    source.mkdir()
    (tmp_path / "api_calls.parquet").rename(source / "calls.parquet")
    out = str(tmp_path / "audit")
    for query in audit.stream_audit_log(spark, str(source), t, out, str(tmp_path / "checkpoint")):
        query.awaitTermination()
    rows = audit.read_audit_log(spark, t, out).where("table_name = 'request_matches'").orderBy("seq").collect()
    status = lambda image: image and json.loads(image)["match_status"]
    assert [(r.seq, r.action, status(r.old_data), status(r.new_data)) for r in rows] == [
        (2, "INSERT", None, "suggested"), (3, "UPDATE", "suggested", "completed"),
        (4, "UPDATE", "suggested", "completed"), (5, "UPDATE", "completed", "accepted")]
    assert rows[0].record_id == rows[1].record_id
