"""The four reports on a few rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from hemoflow.operators import reports as R
from tests.test_rules import donor, request, tables


def small_service(spark):
    requests = [request(1, 1, "O+", needed=3, fulfilled=1), request(2, 1, "A+", needed=2, fulfilled=3, status="fulfilled"),
                request(3, 1, "B-", needed=8, fulfilled=1, urgency="low"),
                request(4, 1, "O+", needed=1, fulfilled=0, status="cancelled")]
    at = dt.datetime(2025, 5, 1)
    donations = [(1, 1, 2, 3, dt.date(2025, 5, 1), at), (2, 1, None, 1, dt.date(2025, 1, 1), at)]
    return tables(spark, [donor(1, "O-", 1)], requests=requests, donations=donations)


def test_only_open_emergencies_are_pending(spark):
    rows = R.pending_emergency_requests(small_service(spark)).collect()
    assert [(r.request_id, r.blood_group, r.units_remaining) for r in rows] == [(1, "O+", 2)]


def test_history_keeps_donations_without_a_request(spark):
    rows = {r.donation_id: (r.donor_id, r.request_id, r.hospital_name is None, r.units_donated)
            for r in R.donation_history(small_service(spark)).collect()}
    assert rows == {1: (1, 2, False, 3), 2: (1, None, True, 1)}


def test_fulfilled_share_of_every_request(spark):
    rows = {r.request_id: float(r.percent_fulfilled) for r in R.request_fulfillment(small_service(spark)).collect()}
    assert rows == {1: 33.3, 2: 150.0, 3: 12.5, 4: 0.0}


def test_summary_counts_by_status_and_urgency(spark):
    row, = [r for r in R.hospital_summary(small_service(spark)).collect() if r.hospital_id == 1]
    assert tuple(row)[2:] == (4, 1, 2, 3, 14, 5)
