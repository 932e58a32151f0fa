"""Edge cases of the matching, report, log and field rules on small tables built here.

Names, emails and phones below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hemoflow.functions import body as B
from hemoflow.functions.blood import compatibility_matrix
from hemoflow.operators import logs as L
from hemoflow.operators import reports as R
from hemoflow.operators import scans
from hemoflow.operators import state as S
from hemoflow.sources import schemas
from hemoflow.sources.tables import Tables

T = dt.date(2026, 1, 1)
NOW = dt.datetime(2025, 12, 1, 8, 0)
GROUPS = ["A+", "A-", "B+", "B-", "AB+", "AB-", "O+", "O-"]
GID = {g: i + 1 for i, g in enumerate(GROUPS)}


def donor(i, group, loc, ldd=None, available=True):
    return (i, f"Donor {i}", f"d{i}@example.test", "x", "000", GID[group], loc, None, available, ldd, NOW)


def tables(spark, donors=(), hospitals=None, requests=(), matches=(), donations=(), notifications=()):
    hospitals = hospitals or [(1, "Hospital One", 1, "111", "h1@example.test", "x", NOW),
                              (2, "Hospital Two", 2, "222", "h2@example.test", "x", NOW)]
    frames = {
        "blood_groups": spark.createDataFrame([(GID[g], g) for g in GROUPS], schemas.BLOOD_GROUPS),
        "locations": spark.createDataFrame([(1, "Capital", "Centre"), (2, "Capital", "North"),
                                            (3, "Capital", "South"), (4, "Harbour", "Old Town")], schemas.LOCATIONS),
        "donors": spark.createDataFrame(list(donors), schemas.DONORS),
        "hospitals": spark.createDataFrame(hospitals, schemas.HOSPITALS),
        "blood_requests": spark.createDataFrame(list(requests), schemas.BLOOD_REQUESTS),
        "request_matches": spark.createDataFrame(list(matches), schemas.REQUEST_MATCHES),
        "donations": spark.createDataFrame(list(donations), schemas.DONATIONS),
        "notifications": spark.createDataFrame(list(notifications), schemas.NOTIFICATIONS),
    }
    return Tables(spark, None, frames=frames)


def request(i, hospital, group, needed=3, fulfilled=0, urgency="emergency", status="pending"):
    return (i, hospital, GID[group], needed, fulfilled, urgency, status, None, NOW)


def test_compatibility_has_27_pairs(spark):
    t = tables(spark)
    pairs = {(r.donor_group, r.recipient_group) for r in compatibility_matrix(t.blood_groups).collect()}
    assert len(pairs) == 27
    assert {r for d, r in pairs if d == "O-"} == set(GROUPS)
    assert {d for d, r in pairs if r == "AB+"} == set(GROUPS)
    assert {d for d, r in pairs if r == "O-"} == {"O-"}


def test_percent_rounds_half_up_and_is_uncapped(spark):
    t = tables(spark, requests=[request(1, 1, "O+", needed=16, fulfilled=1, status="partially_fulfilled"),
                                request(2, 1, "O+", needed=2, fulfilled=5, status="fulfilled")])
    got = {r.request_id: float(r.percent_fulfilled) for r in R.request_fulfillment(t).collect()}
    assert got == {1: 6.3, 2: 250.0}


def test_summary_zeros_and_pending_excludes_partial(spark):
    hospitals = [(1, "One", 1, "1", "a@example.test", "x", NOW), (2, "Two", 2, "2", "b@example.test", "x", NOW),
                 (3, "Empty", 3, "3", "c@example.test", "x", NOW)]
    reqs = [request(1, 1, "O+", needed=3, fulfilled=1, status="partially_fulfilled")]
    t = tables(spark, hospitals=hospitals, requests=reqs)
    summary = {r.hospital_id: r for r in R.hospital_summary(t).collect()}
    dash = {r.hospital_id: r for r in R.hospital_dashboard(t).collect()}
    assert summary[3].total_requests == 0 and summary[3].total_units_needed == 0
    assert summary[1].pending_requests == 0 and dash[1].in_progress == 1


def test_latest_notifications_keep_highest_ids_on_ties(spark):
    notes = [(i, "donor", 7, None, None, "match_suggested", "m", False, NOW) for i in range(1, 52)]
    t = tables(spark, notifications=notes)
    got = R.latest_notifications(t, 50).collect()
    assert sorted(r.notification_id for r in got) == list(range(2, 52))
    assert {r.notification_id: r.position for r in got}[51] == 1


def test_recipient_must_exist_in_the_table_its_type_names(spark):
    notes = [(1, "hospital", 5, None, None, "request_created", "m", False, NOW),
             (2, "donor", 5, None, None, "match_suggested", "m", False, NOW)]
    t = tables(spark, donors=[donor(5, "O+", 1)], notifications=notes)
    assert [r.notification_id for r in L.check_recipients(t).collect()] == [1]


def test_backdated_donation_moves_last_date_back(spark):
    rows = spark.createDataFrame(
        [(1, 10, 1, T), (2, 10, 1, T - dt.timedelta(days=200))], "seq long, donor_id long, units_donated int, donation_date date")
    got = S.apply_last_donation(rows).collect()
    assert got[0].last_donation_date == T - dt.timedelta(days=200)


def test_donation_completes_even_a_declined_match(spark):
    matches = [(1, 1, 10, "declined", NOW), (2, 1, 11, "suggested", NOW)]
    t = tables(spark, matches=matches)
    new = spark.createDataFrame([(1, 1, 10), (2, None, 11), (3, 2, 12)], "seq long, request_id long, donor_id long")
    assert [(r.match_id, r.match_status) for r in S.complete_matches(new, t.request_matches).collect()] == [
        (1, "completed")]


def test_fulfillment_revives_cancelled_request(spark):
    reqs = spark.createDataFrame([request(1, 1, "O+", needed=2, status="cancelled")], schemas.BLOOD_REQUESTS)
    new = spark.createDataFrame([(1, 1, 5)], "seq long, request_id long, units_donated int")
    assert [(r.units_fulfilled, r.status) for r in S.apply_fulfillment(new, reqs).collect()] == [(5, "fulfilled")]


@pytest.mark.parametrize("body, bad", [
    ('{"donor_id": 5, "request_id": null, "units_donated": "2"}', []),
    ('{"donor_id": "05", "units_donated": 1, "donation_date": ""}', []),
    ('{"donor_id": 0, "units_donated": 1}', ["donor_id"]),
    ('{"donor_id": 5.0, "units_donated": 1}', ["donor_id"]),
    ('{"donor_id": 5, "request_id": "", "units_donated": 1}', ["request_id"]),
    ('{"donor_id": 5, "units_donated": null}', ["units_donated"]),
    ('{"donor_id": 5, "units_donated": 1, "donation_date": "2026-02-30"}', ["donation_date"]),
    ('{"donor_id": 5, "units_donated": 1, "donation_date": "2026-1-05"}', ["donation_date"]),
    ('{"donor_id": " 5", "units_donated": 1, "extra": {"any": 1}}', ["donor_id"]),
])
def test_donation_field_rules(spark, body, bad):
    df = spark.createDataFrame([(body,)], "body string").withColumn("v", B.parse_body(F.col("body")))
    df = B.with_fields(df, B.rule_fields("POST /api/donations"))
    assert df.select(B.bad_fields("POST /api/donations").alias("b")).first().b == bad


@pytest.mark.parametrize("body, bad", [
    ('{"status": "accepted"}', []),
    ('{"status": "Accepted"}', ["status"]),
    ('{"status": ""}', ["status"]),
    ('{}', ["status"]),
])
def test_answer_field_rules(spark, body, bad):
    df = spark.createDataFrame([(body,)], "body string").withColumn("v", B.parse_body(F.col("body")))
    df = B.with_fields(df, ["status"])
    assert df.select(B.bad_fields("PATCH /api/matches/{id}/respond").alias("b")).first().b == bad


def test_patch_rules_keep_absent_and_allow_empty_phone(spark):
    rows = [('{}',), ('{"phone": ""}',), ('{"phone": null}',), ('{"last_donation_date": null}',),
            ('{"is_available": "true"}',), ('{"location_id": null}',)]
    df = spark.createDataFrame(rows, "body string").withColumn("v", B.parse_body(F.col("body")))
    df = B.with_fields(df, B.rule_fields("PATCH /api/donors/me"))
    got = [r.b for r in df.select(B.bad_fields("PATCH /api/donors/me").alias("b")).collect()]
    assert got == [[], [], ["phone"], [], ["is_available"], ["location_id"]]


def test_bucketed_scans_equal_plain_windows(spark):
    rng = random.Random(7)
    rows = [(rng.choice([1, 1, 1, 2, 3]), seq, rng.choice([None, True, False]), rng.randint(1, 5))
            for seq in range(1, 200)]
    df = spark.createDataFrame(rows, "k long, seq long, flag boolean, n int")
    small = {"_b": F.floor(F.col("seq") / 7)}
    numbered = scans.row_number(df, ["k"], [F.col("seq").asc()], small, "rn")
    plain = df.withColumn("rn", F.row_number().over(Window.partitionBy("k").orderBy("seq")))
    assert sorted(map(tuple, numbered.select("seq", "rn").collect())) == sorted(map(tuple, plain.select("seq", "rn").collect()))
    last = scans.running_last(df, ["k"], ["seq"], small, {"f": (F.col("flag").isNotNull(), F.col("flag"))})
    expect = {}
    state = {}
    for k, seq, flag, _ in sorted(rows, key=lambda r: r[1]):
        before = state.get(k)
        if flag is not None:
            state[k] = flag
        expect[seq] = (before, state.get(k))
    got = {r.seq: (r.f_before.v if r.f_before else None, r.f_after.v if r.f_after else None) for r in last.collect()}
    assert got == expect
    summed = scans.running_sum(df, ["k"], ["seq"], small, F.col("n"), "total")
    running = {}
    want = {}
    for k, seq, _, n in sorted(rows, key=lambda r: r[1]):
        running[k] = running.get(k, 0) + n
        want[seq] = running[k]
    assert {r.seq: r.total for r in summed.collect()} == want
