"""Assignment, duplicate accounts, response times, deletes, reconciliation, account export and bulk loads
on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from hemoflow.functions.blood import compatibility_matrix
from hemoflow.operators import assignment, deletes
from hemoflow.operators import reports as R
from hemoflow.operators.accounts import export_account_data
from hemoflow.operators.assignment import URGENCIES, assign_donors_to_requests
from hemoflow.operators.bulk_load import resolve_names
from hemoflow.operators.duplicates import duplicate_donor_accounts
from hemoflow.sources import schemas
from hemoflow.sources.tables import Tables

T0 = dt.datetime(2025, 12, 1)
DEFAULTS = {
    "donors": dict(full_name="A Donor", email="a@x.test", password_hash="secret", phone="1", blood_group_id=1, location_id=1,
                   date_of_birth=None, is_available=True, last_donation_date=None, created_at=T0),
    "hospitals": dict(name="H", location_id=1, contact_phone="1", email="h@x.test", password_hash="secret", created_at=T0),
    "blood_requests": dict(hospital_id=1, blood_group_id=1, units_needed=1, units_fulfilled=0, urgency="low", status="pending",
                           needed_by=None, created_at=T0),
    "request_matches": dict(request_id=1, donor_id=1, match_status="suggested", matched_at=T0),
    "donations": dict(donor_id=1, request_id=None, units_donated=1, donation_date=dt.date(2025, 12, 1), created_at=T0),
    "donor_availability": dict(donor_id=1, is_available=True, changed_at=T0, note=None),
    "notifications": dict(recipient_type="donor", recipient_id=1, request_id=None, match_id=None, notification_type="x",
                          message="m", is_read=False, created_at=T0),
    "audit_logs": dict(table_name="donors", record_id=1, action="INSERT", old_data=None, new_data=None, changed_at=T0),
}
GROUPS = ["A+", "A-", "B+", "B-", "AB+", "AB-", "O+", "O-"]


def tables(spark, **rows) -> Tables:
    """Tables of rows given as dicts; ids count from 1 and other columns have defaults."""
    frames = {}
    for name, defaults in DEFAULTS.items():
        schema = schemas.TABLES[name]
        data = [{schema.fields[0].name: i, **defaults, **row} for i, row in enumerate(rows.get(name, []), 1)]
        frames[name] = spark.createDataFrame([tuple(d[f.name] for f in schema.fields) for d in data], schema)
    frames["blood_groups"] = spark.createDataFrame(list(enumerate(GROUPS, 1)), schemas.TABLES["blood_groups"])
    frames["locations"] = spark.createDataFrame(
        [(1, "Ulm", "East"), (2, "Ulm", "West"), (3, "Ulm", "West"), (4, "Bonn", "East")], schemas.TABLES["locations"])
    return Tables(spark, None, frames=frames)


def serial_assignment(t: Tables):
    """Requests served one after the other, each taking the first free donors of its own ranking."""
    gives = {(r.donor_blood_group_id, r.recipient_blood_group_id) for r in compatibility_matrix(t.blood_groups).collect()}
    place = {h.hospital_id: h.location_id for h in t.hospitals.collect()}
    donors = [d for d in t.donors.collect() if d.is_available and (d.last_donation_date or dt.date.min) <= dt.date(2025, 10, 3)]
    turn = lambda r: (URGENCIES.index(r.urgency) if r.urgency in URGENCIES else 9, r.created_at, r.request_id)
    taken, out = set(), []
    for r in sorted(t.blood_requests.collect(), key=turn):
        if r.status in ("pending", "partially_fulfilled"):
            free = [d for d in donors if d.donor_id not in taken and (d.blood_group_id, r.blood_group_id) in gives]
            free.sort(key=lambda d: (d.location_id != place[r.hospital_id], d.blood_group_id != r.blood_group_id,
                                     d.last_donation_date or dt.date.min, d.donor_id))
            for d in free[:max(0, r.units_needed - r.units_fulfilled)]:
                taken.add(d.donor_id)
                out.append((d.donor_id, r.request_id, d.location_id == place[r.hospital_id], d.blood_group_id == r.blood_group_id))
    return sorted(out)


@pytest.mark.parametrize("donors,requests", [(60, 15), (40, 60), (0, 3), (3, 0)])
def test_assignment_equals_serving_one_by_one(spark, donors, requests):
    rng = random.Random(donors)
    t = tables(
        spark,
        hospitals=[dict(location_id=i) for i in (1, 2, 4)],
        donors=[dict(blood_group_id=rng.randrange(1, 9), location_id=rng.randrange(1, 5), is_available=rng.random() < 0.9,
                     last_donation_date=rng.choice([None, dt.date(2025, 1, 1), dt.date(2025, 10, 3), dt.date(2025, 12, 1)]))
                for _ in range(donors)],
        blood_requests=[dict(hospital_id=rng.randrange(1, 4), blood_group_id=rng.randrange(1, 9), units_needed=rng.randrange(1, 4),
                             units_fulfilled=rng.randrange(2), urgency=rng.choice([*URGENCIES, "odd"]),
                             status=rng.choice(["pending", "partially_fulfilled", "fulfilled"]),
                             created_at=T0 + dt.timedelta(hours=rng.randrange(40))) for _ in range(requests)])
    assert sorted(tuple(r) for r in assign_donors_to_requests(t).collect()) == serial_assignment(t)


@pytest.mark.parametrize("stretch", [7, 1 << 16])
def test_assignment_needs_no_round_for_each_contested_donor(spark, monkeypatch, stretch):
    """All groups compete for the same donors, in many stretches of places or in one."""
    tables_written = []
    monkeypatch.setattr(assignment, "stored", lambda df, write=assignment.stored: tables_written.append(df) or write(df))
    monkeypatch.setattr(assignment, "STRETCH", stretch, raising=False)
    rng = random.Random(9)
    t = tables(
        spark, hospitals=[dict(location_id=i) for i in (1, 2)],
        donors=[dict(blood_group_id=rng.choice([GROUPS.index("O-") + 1, GROUPS.index("O+") + 1]), location_id=rng.randrange(1, 5),
                     last_donation_date=dt.date(2024, 1, 1) + dt.timedelta(days=rng.randrange(300))) for _ in range(40)],
        blood_requests=[dict(hospital_id=rng.randrange(1, 3), blood_group_id=rng.randrange(1, 9), units_needed=2,
                             created_at=T0 + dt.timedelta(hours=i)) for i in range(30)])
    assert sorted(tuple(r) for r in assign_donors_to_requests(t).collect()) == serial_assignment(t)
    assert len(tables_written) == 2


def test_duplicate_accounts_chain_and_share_names(spark):
    born = dt.date(1980, 5, 5)
    people = [
        dict(full_name="Zo\u00eb M\u00fcller", email="z@x.test", date_of_birth=born),
        dict(full_name="MU\u0308LLER,  Zoe\u0308", email="other@x.test", date_of_birth=born),  # the same letters, decomposed
        dict(full_name="Someone Else", email="  OTHER@x.test "),
        dict(full_name="Zoe Müller", email="n@x.test", date_of_birth=born),  # accents count
        dict(full_name="Ann Ann Lee", email="a1@x.test", date_of_birth=born),
        dict(full_name="Lee Ann", email="a2@x.test", date_of_birth=born),  # a repeated word counts twice
        dict(full_name="No Birthday", email="b1@x.test"), dict(full_name="No Birthday", email="b2@x.test"),
        dict(full_name=" , ", email=" ", date_of_birth=born), dict(full_name=",", email="", date_of_birth=born),
    ]
    crowd = [dict(full_name="Kim Li", email=f"kim{i}@x.test", date_of_birth=born) for i in range(500)]
    chain = [dict(full_name=f"Link {(i + 1) // 2}", email=f"link{i // 2}@x.test", date_of_birth=born) for i in range(100)]
    t = tables(spark, donors=people + crowd + chain)
    groups = {}
    for r in duplicate_donor_accounts(t.donors).collect():
        groups.setdefault((r.group_id, r.accounts), set()).add(r.donor_id)
    assert groups == {(1, 3): {1, 2, 3}, (11, 500): set(range(11, 511)), (511, 100): set(range(511, 611))}


def test_response_times_count_donations_of_one_moment_together(spark):
    at = lambda h: T0 + dt.timedelta(hours=h)
    t = tables(
        spark,
        blood_requests=[dict(units_needed=3, needed_by=dt.date(2025, 12, 2)), dict(units_needed=3, needed_by=dt.date(2025, 12, 1)),
                        dict(needed_by=dt.date(2025, 12, 31)), dict(needed_by=dt.date(2026, 1, 1)), dict()],
        request_matches=[dict(request_id=1, matched_at=at(5)), dict(request_id=1, donor_id=2, matched_at=at(2))],
        donations=[dict(request_id=1, created_at=at(30)), dict(request_id=1, created_at=at(40), units_donated=1),
                   dict(request_id=1, created_at=at(40), units_donated=1), dict(request_id=1, created_at=at(50), units_donated=9),
                   dict(request_id=2, created_at=at(90), units_donated=5), dict(units_donated=50)])
    got = {r.request_id: tuple(r)[4:] for r in R.request_response_times(t).collect()}
    assert got == {1: (at(2), at(30), at(40), True), 2: (None, at(90), at(90), False), 3: (None, None, None, False),
                   4: (None, None, None, None), 5: (None, None, None, None)}


def test_deletes_follow_the_rules_in_order(spark):
    t = tables(
        spark,
        donors=[dict(is_available=False), dict(is_available=False), dict(is_available=False), dict()],
        request_matches=[dict(donor_id=1, match_status="declined"), dict(donor_id=2), dict(donor_id=4, match_status="declined")],
        donations=[dict(donor_id=4)],
        donor_availability=[dict(donor_id=i) for i in (1, 1, 2, 4)],
        notifications=[dict(match_id=1), dict(match_id=2), dict(recipient_id=3)])
    steps = deletes.purge_matches_and_donors(t)
    assert sorted(tuple(r) for r in deletes.outcome(steps).collect()) == [
        ("donor_availability", 1, "deleted"), ("donor_availability", 2, "deleted"), ("donors", 1, "deleted"),
        ("donors", 2, "blocked"), ("donors", 3, "deleted"), ("notifications", 1, "deleted"),
        ("request_matches", 1, "deleted"), ("request_matches", 3, "deleted")]
    after = steps[-1].tables
    assert [r.donor_id for r in after.donors.orderBy("donor_id").collect()] == [2, 4]
    assert [r.match_id for r in after.request_matches.collect()] == [2] and after.notifications.count() == 2
    audit = [r for s in steps for r in s.audit(R.F.lit(T0)).collect()]
    assert sorted((r.table_name, r.record_id, r.action) for r in audit) == [
        ("donors", 1, "DELETE"), ("donors", 3, "DELETE"), ("request_matches", 1, "DELETE"), ("request_matches", 3, "DELETE")]
    assert all("password" not in r.old_data for r in audit)


def test_reconciliation_finds_all_three_differences(spark):
    image = dict(match_id=1, request_id=1, donor_id=1, match_status="suggested", matched_at="2025-12-01T00:00:00")
    log = lambda record, action="UPDATE", hour=1, **new: dict(
        table_name="request_matches", record_id=record, action=action, changed_at=T0 + dt.timedelta(hours=hour),
        new_data=None if action == "DELETE" else json.dumps(new) if new else "no object {}")
    t = tables(
        spark, request_matches=[dict(), dict(match_status="completed"), dict(), dict(), dict()],
        audit_logs=[log(1, **image), log(2, hour=0, match_status="old"), log(2, match_id=2.0, request_id=1, extra=5, **{
            k: image[k] for k in ("match_status", "matched_at")}), log(3, "DELETE"), log(4), log(9, **image), log(10, "DELETE")])
    got = sorted(tuple(r)[1:] for r in R.reconcile_audit_log(t).collect())
    assert got == [(2, "donor_id", "changed", "null", "1"), (2, "match_status", "changed", '"suggested"', '"completed"'),
                   (3, "", "undeleted", None, None), (9, "", "missing", None, None)]


def test_account_export_holds_own_records_only(spark):
    t = tables(
        spark, donors=[dict(), dict()], hospitals=[dict(), dict()], blood_requests=[dict(), dict(hospital_id=2)],
        request_matches=[dict(donor_id=2), dict(request_id=2), dict(request_id=2, donor_id=2)],
        donations=[dict(donor_id=2, request_id=1), dict(), dict(donor_id=2)], donor_availability=[dict(donor_id=2), dict()],
        notifications=[dict(), dict(recipient_type="hospital"), dict(recipient_id=7), dict(recipient_id=2)],
        audit_logs=[dict(new_data='{"a": 1}'), dict(table_name="hospitals"), dict(table_name="donations"), dict(record_id=2)])
    asked = spark.createDataFrame([("donor", 1), ("donor", 1), ("hospital", 1), ("donor", 7)], "role string, account_id int")
    rows = export_account_data(t, asked).collect()
    assert sorted(tuple(r)[:4] for r in rows) == sorted([
        ("donor", 1, "donors", 1), ("donor", 1, "request_matches", 2), ("donor", 1, "donations", 2), ("donor", 1, "donor_availability", 2),
        ("donor", 1, "notifications", 1), ("donor", 1, "audit_logs", 1), ("donor", 7, "notifications", 3),
        ("hospital", 1, "hospitals", 1), ("hospital", 1, "blood_requests", 1), ("hospital", 1, "request_matches", 1),
        ("hospital", 1, "donations", 1), ("hospital", 1, "notifications", 2), ("hospital", 1, "audit_logs", 2)])
    data = {tuple(r)[:4]: json.loads(r.data) for r in rows}
    assert all("password_hash" not in d for d in data.values())
    assert data["donor", 1, "audit_logs", 1]["new_data"] == '{"a": 1}' and data["donor", 1, "donors", 1]["date_of_birth"] is None


def test_names_resolve_only_if_one_row_bears_them(spark):
    t = tables(spark, donors=[dict(full_name="Ann"), dict(full_name="Bo"), dict(full_name="Bo")])
    rows = spark.createDataFrame([(1, "Ulm", "East", "A+", "Ann"), (2, "Ulm", "West", "A+", "Bo"), (3, "ulm", "East", "A+ ", None)],
                                 "row int, city string, area string, group_name string, full_name string")
    got = resolve_names(rows, t, "location_id", "blood_group_id", "donor_id").orderBy("row").collect()
    assert [(r.location_id, r.blood_group_id, r.donor_id, r.resolved) for r in got] == [
        (1, 1, 1, True), (None, 1, None, False), (None, None, None, False)]
