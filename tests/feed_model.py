"""A plain row-by-row model of the feed's acceptance rules, for testing.

It walks the deduplicated calls in seq order with Python dicts and applies
each route's rules one call at a time -- the obvious, sequential reading of
the rules -- so the set-based Spark operators can be checked against it.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from pathlib import Path

import pandas as pd

DIGITS = re.compile(r"[0-9]+")
DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
INT_MAX = 2_147_483_647


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def parse(body):
    if body is None:
        return None
    try:
        v = json.loads(body, object_pairs_hook=_no_duplicates)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def as_id(x):
    if isinstance(x, bool):
        return None
    if isinstance(x, int):
        return x
    if isinstance(x, str) and DIGITS.fullmatch(x):
        return int(x)
    return None


def as_date(x):
    if not isinstance(x, str) or not DATE.fullmatch(x):
        return None
    try:
        return dt.date.fromisoformat(x)
    except ValueError:
        return None


MISSING = object()

RULES = {
    "POST /api/auth/signup/donor": [
        ("full_name", "text", False, False, False, 120), ("email", "text", False, False, False, 150),
        ("password_hash", "text", False, False, False, 255), ("phone", "text", False, False, False, 20),
        ("blood_group_id", "id", False, False, False, None), ("location_id", "id", False, False, False, None),
        ("date_of_birth", "date", True, True, True, None), ("last_donation_date", "date", True, True, True, None),
    ],
    "POST /api/auth/signup/hospital": [
        ("name", "text", False, False, False, 150), ("email", "text", False, False, False, 150),
        ("password_hash", "text", False, False, False, 255), ("contact_phone", "text", False, False, False, 20),
        ("location_id", "id", False, False, False, None),
    ],
    "POST /api/blood-requests": [
        ("blood_group_id", "id", False, False, False, None), ("units_needed", "count", False, False, False, None),
        ("urgency", ("low", "medium", "high", "emergency"), True, True, True, None),
        ("needed_by", "date", True, True, True, None),
    ],
    "PATCH /api/donors/me": [
        ("location_id", "id", True, False, False, None), ("phone", "text", True, False, True, 20),
        ("is_available", "bool", True, False, False, None), ("last_donation_date", "date", True, True, True, None),
    ],
    "POST /api/matches": [("request_id", "id", False, False, False, None), ("donor_id", "id", False, False, False, None)],
    "PATCH /api/matches/{id}/respond": [("status", ("accepted", "declined"), False, False, False, None)],
    "POST /api/donations": [
        ("donor_id", "id", False, False, False, None), ("request_id", "id", True, True, False, None),
        ("units_donated", "count", False, False, False, None), ("donation_date", "date", True, True, True, None),
    ],
}


def breaks(body: dict, rule) -> bool:
    name, kind, absent_ok, null_ok, empty_ok, max_len = rule
    x = body.get(name, MISSING)
    if x is MISSING:
        return not absent_ok
    if x is None:
        return not null_ok
    if x == "":
        return not empty_ok
    if kind == "text":
        return not isinstance(x, str) or len(x) > max_len
    if kind in ("id", "count"):
        v = as_id(x)
        return v is None or v <= 0 or (kind == "count" and v > INT_MAX)
    if kind == "date":
        return as_date(x) is None
    if kind == "bool":
        return not isinstance(x, bool)
    return not isinstance(x, str) or x not in kind


def route_of(method, path):
    p = path.split("?", 1)[0]
    return method + " " + re.sub(r"/[0-9]+(?=/|$)", "/{id}", p)


def endpoint_of(method, path):
    p = path.split("?", 1)[0]
    if method == "PATCH" and re.fullmatch(r"/api/matches/[^/]+/respond", p):
        return "PATCH /api/matches/{id}/respond"
    if method == "GET" and re.fullmatch(r"/api/blood-requests/[^/]+/eligible-donors", p):
        return "GET /api/blood-requests/{id}/eligible-donors"
    return route_of(method, path)


def path_id(path):
    m = re.search(r"/([0-9]+)(?:/|$)", path.split("?", 1)[0])
    return int(m.group(1)) if m else None


def _none(x):
    return None if x is None or (isinstance(x, float) and x != x) or x is pd.NaT else x


class Model:
    def __init__(self, folder: str):
        def read(name):
            return pd.read_parquet(Path(folder) / f"{name}.parquet")

        self.groups = read("blood_groups")
        self.locations = set(read("locations").location_id)
        self.group_ids = set(self.groups.blood_group_id)
        self.group_name = dict(zip(self.groups.blood_group_id, self.groups.group_name))
        self.donors = {r.donor_id: r._asdict() for r in read("donors").itertuples(index=False)}
        self.hospitals = {r.hospital_id: r._asdict() for r in read("hospitals").itertuples(index=False)}
        self.requests = {r.request_id: r._asdict() for r in read("blood_requests").itertuples(index=False)}
        self.matches = {r.match_id: r._asdict() for r in read("request_matches").itertuples(index=False)}
        self.pairs = {(m["request_id"], m["donor_id"]): k for k, m in self.matches.items()}
        self.donations_max = int(read("donations").donation_id.max())
        calls = read("api_calls").drop_duplicates("seq").sort_values("seq")
        self.calls = [
            dict(seq=int(r.seq), received_at=r.received_at, method=r.method, path=r.path,
                 actor_role=_none(r.actor_role), actor_id=None if pd.isna(r.actor_id) else int(r.actor_id),
                 body=_none(r.body), endpoint=endpoint_of(r.method, r.path), v=parse(_none(r.body)))
            for r in calls.itertuples(index=False)
        ]

    def of(self, route):
        return [c for c in self.calls if c["endpoint"] == route]

    def fields_ok(self, c, route):
        return c["v"] is not None and not any(breaks(c["v"], r) for r in RULES[route])

    def can_give(self, d_gid, r_gid):
        d, r = self.group_name[d_gid], self.group_name[r_gid]
        antigens = [("A" in d, "A" in r), ("B" in d, "B" in r), (d.endswith("+"), r.endswith("+"))]
        return all(recipient or not donor for donor, recipient in antigens)

    def donor_signups(self):
        stored = {d["email"] for d in self.donors.values()}
        taken, out = set(), {}
        for c in self.of("POST /api/auth/signup/donor"):
            v = c["v"]
            ok = self.fields_ok(c, "POST /api/auth/signup/donor") and as_id(v["blood_group_id"]) in self.group_ids \
                and as_id(v["location_id"]) in self.locations and v["email"] not in stored and v["email"] not in taken
            if ok:
                taken.add(v["email"])
            out[c["seq"]] = ok
        return out

    def hospital_signups(self):
        stored = {h["email"] for h in self.hospitals.values()}
        taken, out = set(), {}
        for c in self.of("POST /api/auth/signup/hospital"):
            v = c["v"]
            ok = self.fields_ok(c, "POST /api/auth/signup/hospital") and as_id(v["location_id"]) in self.locations \
                and v["email"] not in stored and v["email"] not in taken
            if ok:
                taken.add(v["email"])
            out[c["seq"]] = ok
        return out

    def request_creations(self):
        out = {}
        for c in self.of("POST /api/blood-requests"):
            ok = c["actor_role"] == "hospital" and c["actor_id"] in self.hospitals \
                and self.fields_ok(c, "POST /api/blood-requests") and as_id(c["v"]["blood_group_id"]) in self.group_ids
            out[c["seq"]] = ok
        return out

    def patches(self):
        """seq -> accepted, and per donor the final four fields and accepted count."""
        out, state = {}, {}
        for c in self.of("PATCH /api/donors/me"):
            v = c["v"]
            ok = c["actor_role"] == "donor" and c["actor_id"] in self.donors \
                and self.fields_ok(c, "PATCH /api/donors/me") \
                and ("location_id" not in v or as_id(v["location_id"]) in self.locations)
            out[c["seq"]] = ok
            if ok:
                d = self.donors[c["actor_id"]]
                s = state.setdefault(c["actor_id"], dict(
                    location_id=d["location_id"], phone=d["phone"], is_available=bool(d["is_available"]),
                    last_donation_date=_none(d["last_donation_date"]), accepted_calls=0, flips=[]))
                if "location_id" in v:
                    s["location_id"] = as_id(v["location_id"])
                if "phone" in v:
                    s["phone"] = v["phone"]
                if "is_available" in v:
                    if v["is_available"] != s["is_available"]:
                        s["flips"].append(c["seq"])
                    s["is_available"] = v["is_available"]
                if "last_donation_date" in v:
                    s["last_donation_date"] = as_date(v["last_donation_date"])
                s["accepted_calls"] += 1
        return out, state

    def match_creations(self):
        out, created = {}, {}
        for c in self.of("POST /api/matches"):
            v = c["v"]
            ok = c["actor_role"] == "hospital" and c["actor_id"] in self.hospitals and self.fields_ok(c, "POST /api/matches")
            if ok:
                rid, did = as_id(v["request_id"]), as_id(v["donor_id"])
                r, d = self.requests.get(rid), self.donors.get(did)
                day = c["received_at"].date()
                ok = r is not None and r["hospital_id"] == c["actor_id"] and d is not None \
                    and self.can_give(d["blood_group_id"], r["blood_group_id"]) and bool(d["is_available"]) \
                    and (_none(d["last_donation_date"]) is None
                         or d["last_donation_date"] <= day - dt.timedelta(days=90))
            new = False
            if ok and (rid, did) not in self.pairs and (rid, did) not in created:
                created[(rid, did)] = c["seq"]
                new = True
            out[c["seq"]] = (ok, new)
        return out

    def responses(self):
        out, answered = {}, set()
        for c in self.of("PATCH /api/matches/{id}/respond"):
            mid = path_id(c["path"])
            m = self.matches.get(mid)
            ok = m is not None and c["actor_role"] == "donor" and m["donor_id"] == c["actor_id"] \
                and self.fields_ok(c, "PATCH /api/matches/{id}/respond") and m["match_status"] == "suggested" \
                and mid not in answered
            if ok:
                answered.add(mid)
            out[c["seq"]] = ok
        return out

    def donations(self):
        """seq -> (accepted, donor_id, request_id, units, date)."""
        out = {}
        for c in self.of("POST /api/donations"):
            v = c["v"]
            ok = c["actor_role"] == "hospital" and c["actor_id"] in self.hospitals \
                and self.fields_ok(c, "POST /api/donations") and as_id(v["donor_id"]) in self.donors
            rid = None
            if ok and v.get("request_id") is not None:
                rid = as_id(v["request_id"])
                r = self.requests.get(rid)
                ok = r is not None and r["hospital_id"] == c["actor_id"]
            if ok:
                day = as_date(v.get("donation_date")) or c["received_at"].date()
                out[c["seq"]] = (True, as_id(v["donor_id"]), rid, as_id(v["units_donated"]), day)
            else:
                out[c["seq"]] = (False, None, None, None, None)
        return out


def replay_decisions(model: Model) -> dict[int, bool]:
    """Accept or reject every write call, applying each accepted call before the next."""
    donors = {k: dict(is_available=bool(d["is_available"]), ldd=_none(d["last_donation_date"]))
              for k, d in model.donors.items()}
    status = {k: m["match_status"] for k, m in model.matches.items()}
    pairs = dict(model.pairs)
    donor_emails = {d["email"] for d in model.donors.values()}
    hospital_emails = {h["email"] for h in model.hospitals.values()}
    out = {}
    routes = set(RULES)
    for c in model.calls:
        route, v = c["endpoint"], c["v"]
        if route not in routes:
            continue
        ok = False
        if route == "POST /api/auth/signup/donor":
            ok = model.fields_ok(c, route) and as_id(v["blood_group_id"]) in model.group_ids \
                and as_id(v["location_id"]) in model.locations and v["email"] not in donor_emails
            if ok:
                donor_emails.add(v["email"])
        elif route == "POST /api/auth/signup/hospital":
            ok = model.fields_ok(c, route) and as_id(v["location_id"]) in model.locations \
                and v["email"] not in hospital_emails
            if ok:
                hospital_emails.add(v["email"])
        elif route == "POST /api/blood-requests":
            ok = c["actor_role"] == "hospital" and c["actor_id"] in model.hospitals \
                and model.fields_ok(c, route) and as_id(v["blood_group_id"]) in model.group_ids
        elif route == "PATCH /api/donors/me":
            ok = c["actor_role"] == "donor" and c["actor_id"] in model.donors and model.fields_ok(c, route) \
                and ("location_id" not in v or as_id(v["location_id"]) in model.locations)
            if ok:
                d = donors[c["actor_id"]]
                if "is_available" in v:
                    d["is_available"] = v["is_available"]
                if "last_donation_date" in v:
                    d["ldd"] = as_date(v["last_donation_date"])
        elif route == "POST /api/matches":
            ok = c["actor_role"] == "hospital" and c["actor_id"] in model.hospitals and model.fields_ok(c, route)
            if ok:
                rid, did = as_id(v["request_id"]), as_id(v["donor_id"])
                r, d = model.requests.get(rid), model.donors.get(did)
                day = c["received_at"].date()
                ok = r is not None and r["hospital_id"] == c["actor_id"] and d is not None \
                    and model.can_give(d["blood_group_id"], r["blood_group_id"]) and donors[did]["is_available"] \
                    and (donors[did]["ldd"] is None or donors[did]["ldd"] <= day - dt.timedelta(days=90))
                if ok and (rid, did) not in pairs:
                    pairs[(rid, did)] = ("new", c["seq"])
        elif route == "PATCH /api/matches/{id}/respond":
            mid = path_id(c["path"])
            m = model.matches.get(mid)
            ok = m is not None and c["actor_role"] == "donor" and m["donor_id"] == c["actor_id"] \
                and model.fields_ok(c, route) and status.get(mid) == "suggested"
            if ok:
                status[mid] = v["status"]
        elif route == "POST /api/donations":
            ok = c["actor_role"] == "hospital" and c["actor_id"] in model.hospitals \
                and model.fields_ok(c, route) and as_id(v["donor_id"]) in model.donors
            rid = None
            if ok and v.get("request_id") is not None:
                rid = as_id(v["request_id"])
                r = model.requests.get(rid)
                ok = r is not None and r["hospital_id"] == c["actor_id"]
            if ok:
                did = as_id(v["donor_id"])
                donors[did]["ldd"] = as_date(v.get("donation_date")) or c["received_at"].date()
                key = pairs.get((rid, did))
                if rid is not None and key is not None and not isinstance(key, tuple):
                    status[key] = "completed"
        out[c["seq"]] = bool(ok)
    return out
