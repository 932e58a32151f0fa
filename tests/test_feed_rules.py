"""The set-based feed operators equal the row-by-row model of the rules."""

from __future__ import annotations

import os

import pytest

from hemoflow.plans import jobs
from tests.feed_model import Model

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, data_root):
    path = os.path.join(data_root, request.param)
    return path, Model(path)


def _accepted(df):
    return {int(r.seq): bool(r.accepted) for r in df.itertuples(index=False)}


def test_register_donors(spark, case):
    path, model = case
    got = jobs.register_donors(spark, path).toPandas()
    assert _accepted(got) == model.donor_signups()
    assert got.donor_id.notna().sum() == sum(model.donor_signups().values())


def test_register_hospitals(spark, case):
    path, model = case
    assert _accepted(jobs.register_hospitals(spark, path).toPandas()) == model.hospital_signups()


def test_create_requests(spark, case):
    path, model = case
    assert _accepted(jobs.create_requests(spark, path).toPandas()) == model.request_creations()


def test_respond_to_matches(spark, case):
    path, model = case
    assert _accepted(jobs.respond_to_matches(spark, path).toPandas()) == model.responses()


def test_create_matches(spark, case):
    path, model = case
    got = jobs.create_matches(spark, path).toPandas()
    assert {int(r.seq): (bool(r.accepted), bool(r.created)) for r in got.itertuples()} == model.match_creations()
    # A repeated accepted pair reuses one match id.
    acc = got[got.accepted]
    assert acc.groupby(["request_id", "donor_id"]).match_id.nunique().max() == 1


def test_record_donations(spark, case):
    path, model = case
    got = jobs.record_donations(spark, path).toPandas()
    want = model.donations()
    assert _accepted(got) == {k: v[0] for k, v in want.items()}
    for r in got[got.accepted].itertuples():
        _, donor, req, units, day = want[int(r.seq)]
        assert (r.donor_id, None if r.request_id != r.request_id or r.request_id is None else int(r.request_id),
                r.units_donated, r.donation_date) == (donor, req, units, day)


def test_patch_donors(spark, case):
    path, model = case
    accepted, state = model.patches()
    got = jobs.patch_donors(spark, path).toPandas()
    assert set(got.donor_id) == set(state)
    for r in got.itertuples():
        s = state[r.donor_id]
        ldd = None if r.last_donation_date is None or r.last_donation_date != r.last_donation_date else r.last_donation_date
        assert (r.location_id, r.phone, bool(r.is_available), ldd, r.accepted_calls) == (
            s["location_id"], s["phone"], s["is_available"], s["last_donation_date"], s["accepted_calls"])


def test_availability_history(spark, case):
    path, model = case
    _, state = model.patches()
    got = jobs.availability_history(spark, path).toPandas()
    flips = got[got.note == "status changed"]
    assert sorted(flips.seq) == sorted(s for st in state.values() for s in st["flips"])
    signups = got[got.note == "initial registration"]
    assert sorted(signups.seq) == sorted(k for k, ok in model.donor_signups().items() if ok)


def test_apply_last_donation(spark, case):
    path, model = case
    last = {}
    for seq, (ok, donor, _, _, day) in sorted(model.donations().items()):
        if ok:
            last[donor] = day
    got = jobs.apply_last_donation(spark, path).toPandas()
    assert dict(zip(got.donor_id, got.last_donation_date)) == last


def test_apply_fulfillment(spark, case):
    path, model = case
    units = {}
    for seq, (ok, _, req, n, _) in sorted(model.donations().items()):
        if ok and req is not None:
            units[req] = units.get(req, 0) + n
    got = jobs.apply_fulfillment(spark, path).toPandas()
    want = {}
    for req, n in units.items():
        r = model.requests[req]
        total = r["units_fulfilled"] + n
        want[req] = (total, "fulfilled" if total >= r["units_needed"] else "partially_fulfilled")
    assert {r.request_id: (r.units_fulfilled, r.status) for r in got.itertuples()} == want


def test_reject_summary(spark, case):
    path, model = case
    got = jobs.reject_summary(spark, path).toPandas().set_index("route")
    per_route = {
        "POST /api/auth/signup/donor": model.donor_signups(),
        "POST /api/auth/signup/hospital": model.hospital_signups(),
        "POST /api/blood-requests": model.request_creations(),
        "PATCH /api/donors/me": model.patches()[0],
        "POST /api/matches": {k: v[0] for k, v in model.match_creations().items()},
        "PATCH /api/matches/{id}/respond": model.responses(),
        "POST /api/donations": {k: v[0] for k, v in model.donations().items()},
    }
    for route, decided in per_route.items():
        row = got.loc[route]
        assert (row.calls, row.accepted, row.rejected) == (
            len(decided), sum(decided.values()), len(decided) - sum(decided.values()))


def test_replay_call_feed(spark, case):
    from tests.feed_model import replay_decisions

    path, model = case
    got = jobs.replay_call_feed(spark, path).toPandas()
    assert got.seq.is_unique
    assert _accepted(got) == replay_decisions(model)


def test_serve_eligible_donor_calls(spark, case):
    import datetime as dt

    from tests.feed_model import _none, path_id

    path, model = case
    got = {int(r.seq): (r.request_id, bool(r.allowed), None if r.donor_ids is None else list(r.donor_ids))
           for r in jobs.serve_eligible_donor_calls(spark, path).toPandas().itertuples()}
    want = {}
    for c in model.of("GET /api/blood-requests/{id}/eligible-donors"):
        rid = path_id(c["path"])
        r = model.requests.get(rid)
        allowed = c["actor_role"] == "hospital" and r is not None and r["hospital_id"] == c["actor_id"]
        if not allowed:
            want[c["seq"]] = (rid, False, None)
            continue
        loc = model.hospitals[r["hospital_id"]]["location_id"]
        day = c["received_at"].date()
        pool = []
        for d in model.donors.values():
            ldd = _none(d["last_donation_date"])
            rested = ldd is None or ldd <= day - dt.timedelta(days=90)
            if d["is_available"] and rested and model.can_give(d["blood_group_id"], r["blood_group_id"]):
                pool.append((d["location_id"] != loc, d["blood_group_id"] != r["blood_group_id"],
                             ldd is not None, ldd or dt.date.min, d["donor_id"]))
        want[c["seq"]] = (rid, True, [p[-1] for p in sorted(pool)])
    norm = {k: (None if v[0] is None or v[0] != v[0] else int(v[0]), v[1], v[2]) for k, v in got.items()}
    assert norm == want


def test_check_call_fields(spark, case):
    from tests.feed_model import RULES, breaks, path_id

    path, model = case
    got = {(int(r.seq), r.route, r.field) for r in jobs.check_call_fields(spark, path).toPandas().itertuples()}
    want = set()
    for route in RULES:
        for c in model.of(route):
            if route == "PATCH /api/matches/{id}/respond" and path_id(c["path"]) is None:
                want.add((c["seq"], route, "path"))
            if c["v"] is None:
                want.add((c["seq"], route, "body"))
                continue
            want |= {(c["seq"], route, r[0]) for r in RULES[route] if breaks(c["v"], r)}
    assert got == want


def test_check_call_references(spark, case):
    from tests.feed_model import as_id, path_id

    path, model = case
    got = {(int(r.seq), r.field, int(r.missing_id)) for r in jobs.check_call_references(spark, path).toPandas().itertuples()}
    body_refs = {
        "POST /api/auth/signup/donor": {"blood_group_id": model.group_ids, "location_id": model.locations},
        "POST /api/auth/signup/hospital": {"location_id": model.locations},
        "POST /api/blood-requests": {"blood_group_id": model.group_ids},
        "PATCH /api/donors/me": {"location_id": model.locations},
        "POST /api/matches": {"request_id": model.requests, "donor_id": model.donors},
        "PATCH /api/matches/{id}/respond": {},
        "POST /api/donations": {"donor_id": model.donors, "request_id": model.requests},
        "GET /api/blood-requests/{id}/eligible-donors": {},
    }
    paths = {"PATCH /api/matches/{id}/respond": model.matches,
             "GET /api/blood-requests/{id}/eligible-donors": model.requests}
    want = set()
    for route, fields in body_refs.items():
        for c in model.of(route):
            v = c["v"]
            for name, stored in fields.items():
                x = v.get(name) if v is not None else None
                value = as_id(x)
                well_formed = value is not None and (isinstance(x, str) or value > 0)
                if well_formed and value not in stored:
                    want.add((c["seq"], name, value))
            if route in paths:
                pid = path_id(c["path"])
                if pid is not None and pid not in paths[route]:
                    want.add((c["seq"], "path", pid))
            accounts = {"donor": model.donors, "hospital": model.hospitals}.get(c["actor_role"])
            if accounts is not None and c["actor_id"] is not None and c["actor_id"] > 0 \
                    and c["actor_id"] not in accounts:
                want.add((c["seq"], "actor_id", c["actor_id"]))
    assert got == want


def test_check_ownership(spark, case):
    import re as _re

    from tests.feed_model import as_id, path_id

    path, model = case
    got = {(int(r.seq), int(r.request_id), int(r.owner_hospital_id))
           for r in jobs.check_ownership(spark, path).toPandas().itertuples()}
    want = set()
    for c in model.calls:
        if c["actor_role"] != "hospital":
            continue
        rid = None
        if c["endpoint"] in ("POST /api/matches", "POST /api/donations") and c["v"] is not None:
            x = c["v"].get("request_id")
            value = as_id(x)
            rid = value if value is not None and (isinstance(x, str) or value > 0) else None
        elif c["endpoint"] == "GET /api/blood-requests/{id}/eligible-donors":
            rid = path_id(c["path"])
        elif c["endpoint"] == "GET /api/matches":
            m = _re.search(r"(?:\?|&)request_id=([^&]*)", c["path"])
            rid = int(m.group(1)) if m and m.group(1).isdigit() and m.group(1).isascii() else None
        r = model.requests.get(rid)
        if r is not None and r["hospital_id"] != c["actor_id"]:
            want.add((c["seq"], rid, r["hospital_id"]))
    assert got == want


def test_lookup_accounts(spark, case):
    path, model = case
    got = {int(r.seq): (None if r.account_id != r.account_id or r.account_id is None else int(r.account_id))
           for r in jobs.lookup_accounts(spark, path).toPandas().itertuples()}
    by_email = {"donor": {d["email"]: k for k, d in model.donors.items()},
                "hospital": {h["email"]: k for k, h in model.hospitals.items()}}
    want = {}
    for c in model.of("POST /api/auth/login"):
        v = c["v"] or {}
        role, email = v.get("role"), v.get("email")
        table = by_email.get(role) if isinstance(role, str) else None
        want[c["seq"]] = table.get(email) if table is not None and isinstance(email, str) else None
    assert got == want
