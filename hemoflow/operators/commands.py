"""Acceptance of the feed's write calls, one route at a time, for the whole feed.

Every route is decided against the stored tables: field rules on the
parsed body, the caller's account, the rows the ids name, ownership, and
"first accepted call wins" rules (emails, match pairs, answers to a match).
The first-wins rules are a per-key minimum of `seq` -- an aggregation that
combines on the map side -- joined back, rather than a window, so a hot key
never lands whole in one task.

Each decision frame has one row per call with `seq`, `accepted`, `reason`
and the values the accepted call stores; new ids are `highest stored id +
seq`, which is unique, keeps call order and needs no global numbering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemoflow.functions import body as B
from hemoflow.functions import eligibility as E
from hemoflow.functions.blood import compatibility_matrix
from hemoflow.sources import feed
from hemoflow.sources.tables import Tables


def routed(calls: DataFrame, route: str) -> DataFrame:
    """Calls of one route template, with the parsed body in `v`."""
    return calls.where(F.col("endpoint") == route)


def _exists(calls: DataFrame, table: DataFrame, key: str, on: str, flag: str,
            broadcast: bool = False) -> DataFrame:
    """Add `flag`: whether `calls[on]` is a `key` of `table`.

    The lookup side is always the same projection of one column, so within a
    plan that checks the same table several times Spark reuses one exchange
    (or one broadcast) for all of them. Only fixed lookups are broadcast."""
    keys = table.select(F.col(key).alias(f"_key_{key}"))
    keys = F.broadcast(keys) if broadcast else keys
    joined = calls.join(keys, calls[on] == keys[f"_key_{key}"], "left")
    return joined.withColumn(flag, F.col(f"_key_{key}").isNotNull()).drop(f"_key_{key}")


def _true(cond: Column) -> Column:
    """A condition where unknown (null) counts as false."""
    return F.coalesce(cond, F.lit(False))


def _reason(*checks: tuple[Column, str | Column]) -> Column:
    """First failing check's text; each check is (failed, text)."""
    return F.coalesce(*[F.when(failed, text if isinstance(text, Column) else F.lit(text))
                        for failed, text in checks])


def _field_reason(bad: Column) -> Column:
    return F.concat(F.lit("invalid field(s): "), F.array_join(bad, ", "))


def max_id(df: DataFrame, key: str) -> int:
    """Highest stored id (0 for an empty table); new ids are this plus `seq`."""
    value = df.agg(F.max(key)).first()[0]
    return int(value or 0)


def _actor_ok(c: DataFrame, role: str, accounts: DataFrame, key: str) -> DataFrame:
    c = _exists(c, accounts, key, "actor_id", "_actor_known")
    return c.withColumn(
        "_actor_ok", _true(F.col("actor_role") == role) & F.col("_actor_known")
    ).drop("_actor_known")


def _first_wins(c: DataFrame, key: str, candidate: Column, name: str) -> DataFrame:
    """Add `name`: the lowest seq among candidate rows with the same `key` value."""
    firsts = c.where(candidate).groupBy(key).agg(F.min("seq").alias(name))
    return c.join(firsts, key, "left")


# --------------------------------------------------------------------------- signups


def donor_signup_checks(calls: DataFrame, t: Tables) -> DataFrame:
    """Per-call checks of donor signups (all but "first call per email"): `_valid` and the values.

    Row-local apart from lookups of stored rows, so it also runs on a stream."""
    c = B.with_fields(routed(calls, feed.SIGNUP_DONOR), B.rule_fields(feed.SIGNUP_DONOR))
    c = c.select(
        "seq", "received_at", "v",
        "_obj",
        B.bad_fields(feed.SIGNUP_DONOR).alias("_bad"),
        B.text("email").alias("email"),
        B.text("full_name").alias("full_name"),
        B.text("password_hash").alias("password_hash"),
        B.text("phone").alias("phone"),
        B.id_of("blood_group_id").alias("blood_group_id"),
        B.id_of("location_id").alias("location_id"),
        B.date_of("date_of_birth").alias("date_of_birth"),
        B.date_of("last_donation_date").alias("last_donation_date"),
    )
    c = _exists(c, t.blood_groups, "blood_group_id", "blood_group_id", "_group_ok", broadcast=True)
    c = _exists(c, t.locations, "location_id", "location_id", "_loc_ok", broadcast=True)
    c = _exists(c, t.donors, "email", "email", "_stored_email")
    fields_ok = F.col("_obj") & (F.size("_bad") == 0)
    valid = _true(fields_ok & F.col("_group_ok") & F.col("_loc_ok") & ~F.col("_stored_email"))
    return c.withColumn("_valid", valid)


def donor_signups(calls: DataFrame, t: Tables, ids: bool = True) -> DataFrame:
    """Decisions on donor signup calls.

    Columns: seq, accepted, reason, email, donor_id, and for the new donor
    row: full_name, password_hash, phone, blood_group_id, location_id,
    date_of_birth, last_donation_date, received_at, plus `_stored_email`
    and `_first_seq` for the email checks."""
    c = donor_signup_checks(calls, t)
    c = _first_wins(c, "email", F.col("_valid"), "_first_seq")
    accepted = _true(F.col("_valid") & (F.col("seq") == F.col("_first_seq")))
    base = max_id(t.donors, "donor_id") if ids else 0
    return c.select(
        "seq",
        accepted.alias("accepted"),
        _reason(
            (~F.col("_obj"), "body is not a JSON object"),
            (F.size("_bad") > 0, _field_reason(F.col("_bad"))),
            (~F.col("_group_ok"), "unknown blood group"),
            (~F.col("_loc_ok"), "unknown location"),
            (F.col("_stored_email"), "email already registered"),
            (~accepted, "email already registered by an earlier call"),
        ).alias("reason"),
        F.when(F.col("_obj"), F.col("email")).alias("email"),
        F.when(accepted, F.lit(base) + F.col("seq")).alias("donor_id"),
        "full_name", "password_hash", "phone", "blood_group_id", "location_id",
        "date_of_birth", "last_donation_date", "received_at", "_stored_email", "_first_seq",
    )


def hospital_signup_checks(calls: DataFrame, t: Tables) -> DataFrame:
    """Per-call checks of hospital signups (all but "first call per email"), stream-ready."""
    c = B.with_fields(routed(calls, feed.SIGNUP_HOSPITAL), B.rule_fields(feed.SIGNUP_HOSPITAL))
    c = c.select(
        "seq", "received_at", "v",
        "_obj",
        B.bad_fields(feed.SIGNUP_HOSPITAL).alias("_bad"),
        B.text("email").alias("email"),
        B.text("name").alias("name"),
        B.text("password_hash").alias("password_hash"),
        B.text("contact_phone").alias("contact_phone"),
        B.id_of("location_id").alias("location_id"),
    )
    c = _exists(c, t.locations, "location_id", "location_id", "_loc_ok", broadcast=True)
    c = _exists(c, t.hospitals, "email", "email", "_stored_email")
    valid = _true(F.col("_obj") & (F.size("_bad") == 0) & F.col("_loc_ok") & ~F.col("_stored_email"))
    return c.withColumn("_valid", valid)


def hospital_signups(calls: DataFrame, t: Tables, ids: bool = True) -> DataFrame:
    """Decisions on hospital signup calls (columns as donor_signups, for hospitals)."""
    c = hospital_signup_checks(calls, t)
    c = _first_wins(c, "email", F.col("_valid"), "_first_seq")
    accepted = _true(F.col("_valid") & (F.col("seq") == F.col("_first_seq")))
    base = max_id(t.hospitals, "hospital_id") if ids else 0
    return c.select(
        "seq",
        accepted.alias("accepted"),
        _reason(
            (~F.col("_obj"), "body is not a JSON object"),
            (F.size("_bad") > 0, _field_reason(F.col("_bad"))),
            (~F.col("_loc_ok"), "unknown location"),
            (F.col("_stored_email"), "email already registered"),
            (~accepted, "email already registered by an earlier call"),
        ).alias("reason"),
        F.when(F.col("_obj"), F.col("email")).alias("email"),
        F.when(accepted, F.lit(base) + F.col("seq")).alias("hospital_id"),
        "name", "password_hash", "contact_phone", "location_id", "received_at",
        "_stored_email", "_first_seq",
    )


def new_donor_rows(decisions: DataFrame) -> DataFrame:
    """Stored donor rows of the accepted signups (available, created at arrival)."""
    return decisions.where("accepted").select(
        "donor_id", "full_name", "email", "password_hash", "phone", "blood_group_id", "location_id",
        "date_of_birth", F.lit(True).alias("is_available"), "last_donation_date",
        F.col("received_at").alias("created_at"),
    )


def new_hospital_rows(decisions: DataFrame) -> DataFrame:
    return decisions.where("accepted").select(
        "hospital_id", "name", "location_id", "contact_phone", "email", "password_hash",
        F.col("received_at").alias("created_at"),
    )


# --------------------------------------------------------------------------- requests


def request_creations(calls: DataFrame, t: Tables, ids: bool = True) -> DataFrame:
    """Decisions on blood request calls.

    Columns: seq, accepted, reason, request_id, hospital_id, blood_group_id,
    units_needed, urgency, needed_by, received_at."""
    c = B.with_fields(routed(calls, feed.CREATE_REQUEST), B.rule_fields(feed.CREATE_REQUEST))
    c = c.select(
        "seq", "received_at", "actor_role", "actor_id", "v",
        "_obj",
        B.bad_fields(feed.CREATE_REQUEST).alias("_bad"),
        B.id_of("blood_group_id").alias("blood_group_id"),
        B.id_of("units_needed").try_cast("int").alias("units_needed"),
        F.coalesce(B.text("urgency", empty_as_null=True), F.lit("medium")).alias("urgency"),
        B.date_of("needed_by").alias("needed_by"),
    )
    c = _actor_ok(c, "hospital", t.hospitals, "hospital_id")
    c = _exists(c, t.blood_groups, "blood_group_id", "blood_group_id", "_group_ok", broadcast=True)
    accepted = _true(F.col("_actor_ok") & F.col("_obj") & (F.size("_bad") == 0) & F.col("_group_ok"))
    base = max_id(t.blood_requests, "request_id") if ids else 0
    return c.select(
        "seq",
        accepted.alias("accepted"),
        _reason(
            (~F.col("_actor_ok"), "caller is not a stored hospital"),
            (~F.col("_obj"), "body is not a JSON object"),
            (F.size("_bad") > 0, _field_reason(F.col("_bad"))),
            (~F.col("_group_ok"), "unknown blood group"),
        ).alias("reason"),
        F.when(accepted, F.lit(base) + F.col("seq")).alias("request_id"),
        F.when(accepted, F.col("actor_id")).alias("hospital_id"),
        F.when(accepted, F.col("blood_group_id")).alias("blood_group_id"),
        F.when(accepted, F.col("units_needed")).alias("units_needed"),
        F.when(accepted, F.col("urgency")).alias("urgency"),
        F.when(accepted, F.col("needed_by")).alias("needed_by"),
        "received_at",
    )


def new_request_rows(decisions: DataFrame) -> DataFrame:
    """Stored rows of the accepted requests: pending, nothing fulfilled, created at arrival."""
    return decisions.where("accepted").select(
        "request_id", "hospital_id", "blood_group_id", "units_needed",
        F.lit(0).alias("units_fulfilled"), "urgency", F.lit("pending").alias("status"),
        "needed_by", F.col("received_at").alias("created_at"),
    )


# --------------------------------------------------------------------------- donor patches

PATCH_FIELDS = ("location_id", "phone", "is_available", "last_donation_date")


def donor_patches(calls: DataFrame, t: Tables) -> DataFrame:
    """Decisions on profile patch calls.

    Columns: seq, donor_id (the caller), accepted, reason, received_at, and
    per field `set_<f>` (the key is present) and `<f>` (its new value; a
    cleared date is null with `set_last_donation_date` true)."""
    c = B.with_fields(routed(calls, feed.PATCH_DONOR), B.rule_fields(feed.PATCH_DONOR))
    c = c.select(
        "seq", "received_at", "actor_role", "actor_id", "v",
        "_obj",
        B.bad_fields(feed.PATCH_DONOR).alias("_bad"),
        *[B.present(f).alias(f"set_{f}") for f in PATCH_FIELDS],
        B.id_of("location_id").alias("location_id"),
        B.text("phone").alias("phone"),
        B.bool_of("is_available").alias("is_available"),
        B.date_of("last_donation_date").alias("last_donation_date"),
    )
    c = _actor_ok(c, "donor", t.donors, "donor_id")
    c = _exists(c, t.locations, "location_id", "location_id", "_loc_ok", broadcast=True)
    loc_ok = ~F.col("set_location_id") | F.col("_loc_ok")
    accepted = _true(F.col("_actor_ok") & F.col("_obj") & (F.size("_bad") == 0) & loc_ok)
    return c.select(
        "seq",
        F.col("actor_id").alias("donor_id"),
        accepted.alias("accepted"),
        _reason(
            (~F.col("_actor_ok"), "caller is not a stored donor"),
            (~F.col("_obj"), "body is not a JSON object"),
            (F.size("_bad") > 0, _field_reason(F.col("_bad"))),
            (~loc_ok, "unknown location"),
        ).alias("reason"),
        "received_at",
        *[F.coalesce(F.col(f"set_{f}"), F.lit(False)).alias(f"set_{f}") for f in PATCH_FIELDS],
        *PATCH_FIELDS,
    )


def patched_donor_state(decisions: DataFrame, donors: DataFrame) -> DataFrame:
    """Per donor with accepted patches: the four fields after all of them, and their count.

    The last set value per field is a `max_by` over `seq` -- an aggregate
    that combines partially on the map side."""
    acc = decisions.where("accepted")
    last = {
        f: F.max_by(F.struct(F.col(f).alias("v")), F.when(F.col(f"set_{f}"), F.col("seq"))).alias(f"_l_{f}")
        for f in PATCH_FIELDS
    }
    per = acc.groupBy("donor_id").agg(F.count(F.lit(1)).alias("accepted_calls"), *last.values())
    d = donors.select("donor_id", *[F.col(f).alias(f"_s_{f}") for f in PATCH_FIELDS])
    out = per.join(d, "donor_id", "inner")
    return out.select(
        "donor_id",
        *[F.when(F.col(f"_l_{f}").isNotNull(), F.col(f"_l_{f}.v")).otherwise(F.col(f"_s_{f}")).alias(f)
          for f in PATCH_FIELDS],
        F.col("accepted_calls").cast("bigint"),
    )


# --------------------------------------------------------------------------- matches


def _compat(t: Tables) -> DataFrame:
    # 27 rows from the fixed eight-row group table.
    return F.broadcast(compatibility_matrix(t.blood_groups).select(
        F.col("donor_blood_group_id").alias("_d_gid"),
        F.col("recipient_blood_group_id").alias("_r_gid"),
        F.lit(True).alias("_compatible"),
    ))


def match_acceptance(calls: DataFrame, t: Tables, donor_state: DataFrame | None = None) -> DataFrame:
    """Per-call part of the match rules: caller, fields, ownership, eligibility on the call's day.

    Columns: seq, accepted, reason, request_id, donor_id, received_at,
    `_stored_match_id` (the pair's stored match, if any). Row-local apart
    from lookups of stored rows, so it also runs on a stream.

    `donor_state` (seq, is_available, last_donation_date), when given,
    replaces the stored donor's availability and last donation date for
    the call with that seq -- the donor as earlier calls left it."""
    c = B.with_fields(routed(calls, feed.CREATE_MATCH), B.rule_fields(feed.CREATE_MATCH))
    c = c.select(
        "seq", "received_at", "actor_role", "actor_id", "_obj",
        B.bad_fields(feed.CREATE_MATCH).alias("_bad"),
        B.id_of("request_id").alias("request_id"),
        B.id_of("donor_id").alias("donor_id"),
    )
    c = _actor_ok(c, "hospital", t.hospitals, "hospital_id")
    r = t.blood_requests.select("request_id", F.col("hospital_id").alias("_owner"),
                                F.col("blood_group_id").alias("_r_gid"))
    d = t.donors.select("donor_id", F.col("blood_group_id").alias("_d_gid"),
                        F.col("is_available").alias("_avail"), F.col("last_donation_date").alias("_ldd"),
                        F.lit(True).alias("_donor_known"))
    c = c.join(r, "request_id", "left").join(d, "donor_id", "left").join(_compat(t), ["_d_gid", "_r_gid"], "left")
    if donor_state is not None:
        s = donor_state.select("seq", F.col("is_available").alias("_avail_then"),
                               F.col("last_donation_date").alias("_ldd_then"), F.lit(True).alias("_then"))
        c = c.join(s, "seq", "left").withColumns({
            "_avail": F.when(F.col("_then"), F.col("_avail_then")).otherwise(F.col("_avail")),
            "_ldd": F.when(F.col("_then"), F.col("_ldd_then")).otherwise(F.col("_ldd")),
        })
    eligible = _true(F.col("_compatible") & E.is_eligible(F.col("_avail"), F.col("_ldd"), F.to_date("received_at")))
    fields_ok = F.col("_obj") & (F.size("_bad") == 0)
    known_req = F.col("_owner").isNotNull()
    own = _true(F.col("_owner") == F.col("actor_id"))
    known_donor = _true(F.col("_donor_known"))
    accepted = _true(F.col("_actor_ok") & fields_ok & known_req & own & known_donor & eligible)
    c = c.withColumn("accepted", accepted).withColumn(
        "reason",
        _reason(
            (~F.col("_actor_ok"), "caller is not a stored hospital"),
            (~F.col("_obj"), "body is not a JSON object"),
            (F.size("_bad") > 0, _field_reason(F.col("_bad"))),
            (~known_req, "unknown request"),
            (~own, "request belongs to another hospital"),
            (~known_donor, "unknown donor"),
            (~eligible, "donor is not eligible for this request"),
        ),
    )
    stored = t.request_matches.select("request_id", "donor_id", F.col("match_id").alias("_stored_match_id"))
    return c.join(stored, ["request_id", "donor_id"], "left").select(
        "seq", "accepted", "reason", "request_id", "donor_id", "received_at", "_stored_match_id"
    )


def match_creations(calls: DataFrame, t: Tables, ids: bool = True,
                    donor_state: DataFrame | None = None) -> DataFrame:
    """Decisions on match calls: eligibility on the call's day, then insert-if-absent.

    Columns: seq, accepted, created, reason, request_id, donor_id, match_id,
    received_at. A new pair gets `highest stored match id + seq` of the
    first accepted call naming it; later calls naming it get that id."""
    c = match_acceptance(calls, t, donor_state)
    c = c.withColumn("_pair", F.struct("request_id", "donor_id"))
    firsts = c.where(F.col("accepted") & F.col("_stored_match_id").isNull()).groupBy("_pair").agg(
        F.min("seq").alias("_first_seq")
    )
    c = c.join(firsts, "_pair", "left")
    base = max_id(t.request_matches, "match_id") if ids else 0
    created = F.col("accepted") & F.col("_stored_match_id").isNull() & (F.col("seq") == F.col("_first_seq"))
    match_id = F.when(
        F.col("accepted"),
        F.coalesce(F.col("_stored_match_id"), F.lit(base) + F.col("_first_seq")),
    )
    return c.select(
        "seq", "accepted", created.alias("created"), "reason", "request_id", "donor_id",
        match_id.alias("match_id"), "received_at",
    )


def new_match_rows(decisions: DataFrame) -> DataFrame:
    return decisions.where("created").select(
        "match_id", "request_id", "donor_id", F.lit("suggested").alias("match_status"),
        F.col("received_at").alias("matched_at"),
    )


def match_responses_checks(calls: DataFrame, t: Tables) -> DataFrame:
    """Answers that pass every per-call rule (own stored match, body, a valid status), stream-ready.

    Whether the match is still suggested when the answer arrives is left to
    the caller: `_status` is the answer given."""
    c = B.with_fields(routed(calls, feed.RESPOND_MATCH), B.rule_fields(feed.RESPOND_MATCH))
    c = c.select("seq", "received_at", "actor_role", "actor_id", F.col("path_id").alias("match_id"), "_obj",
                 B.bad_fields(feed.RESPOND_MATCH).alias("_bad"), B.text("status").alias("_status"))
    m = t.request_matches.select("match_id", F.col("donor_id").alias("_donor"))
    c = c.join(m, "match_id", "inner")
    own = _true(F.col("actor_role") == "donor") & _true(F.col("_donor") == F.col("actor_id"))
    return c.where(own & F.col("_obj") & (F.size("_bad") == 0))


def match_responses(calls: DataFrame, t: Tables, completed_at: DataFrame | None = None) -> DataFrame:
    """Decisions on donors' answers: own, still suggested, first valid answer wins.

    Columns: seq, match_id, accepted, match_status, reason, received_at.
    `completed_at` (match_id, seq), when given, holds the first call that
    completed each stored match by a donation; answers from then on find
    the match no longer suggested."""
    c = B.with_fields(routed(calls, feed.RESPOND_MATCH), B.rule_fields(feed.RESPOND_MATCH))
    c = c.select(
        "seq", "received_at", "actor_role", "actor_id", "v",
        F.col("path_id").alias("match_id"),
        "_obj",
        B.bad_fields(feed.RESPOND_MATCH).alias("_bad"),
        B.text("status").alias("_status"),
    )
    m = t.request_matches.select("match_id", F.col("donor_id").alias("_donor"),
                                 F.col("match_status").alias("_stored_status"))
    c = c.join(m, "match_id", "left")
    known = F.col("_donor").isNotNull()
    own = _true(F.col("actor_role") == "donor") & _true(F.col("_donor") == F.col("actor_id"))
    fields_ok = F.col("_obj") & (F.size("_bad") == 0)
    open_ = F.coalesce(F.col("_stored_status") == "suggested", F.lit(False))
    if completed_at is not None:
        done = completed_at.groupBy("match_id").agg(F.min("seq").alias("_done_seq"))
        c = c.join(done, "match_id", "left")
        open_ = open_ & (F.col("_done_seq").isNull() | (F.col("seq") < F.col("_done_seq")))
    c = c.withColumn("_valid", _true(known & own & fields_ok & open_))
    c = _first_wins(c, "match_id", F.col("_valid"), "_first_seq")
    accepted = _true(F.col("_valid") & (F.col("seq") == F.col("_first_seq")))
    return c.select(
        "seq", "match_id", accepted.alias("accepted"),
        F.when(accepted, F.col("_status")).alias("match_status"),
        _reason(
            (F.col("match_id").isNull(), "match id is not a number"),
            (~known, "unknown match"),
            (~own, "match belongs to another donor"),
            (~F.col("_obj"), "body is not a JSON object"),
            (F.size("_bad") > 0, _field_reason(F.col("_bad"))),
            (~open_, "match was already answered"),
            (~accepted, "an earlier call answered this match"),
        ).alias("reason"),
        "received_at",
    )


# --------------------------------------------------------------------------- donations


def donation_records(calls: DataFrame, t: Tables, ids: bool = True) -> DataFrame:
    """Decisions on donation calls.

    Columns: seq, accepted, reason, donation_id, donor_id, request_id,
    units_donated, donation_date, received_at."""
    c = B.with_fields(routed(calls, feed.RECORD_DONATION), B.rule_fields(feed.RECORD_DONATION))
    c = c.select(
        "seq", "received_at", "actor_role", "actor_id", "v",
        "_obj",
        B.bad_fields(feed.RECORD_DONATION).alias("_bad"),
        B.id_of("donor_id").alias("donor_id"),
        B.id_of("request_id").alias("request_id"),
        B.id_of("units_donated").try_cast("int").alias("units_donated"),
        F.coalesce(B.date_of("donation_date"), F.to_date("received_at")).alias("donation_date"),
    )
    c = _actor_ok(c, "hospital", t.hospitals, "hospital_id")
    c = _exists(c, t.donors, "donor_id", "donor_id", "_donor_ok")
    r = t.blood_requests.select("request_id", F.col("hospital_id").alias("_owner"))
    c = c.join(r, "request_id", "left")
    no_request = F.col("request_id").isNull()
    known_req = no_request | F.col("_owner").isNotNull()
    own = no_request | F.coalesce(F.col("_owner") == F.col("actor_id"), F.lit(False))
    accepted = _true(F.col("_actor_ok") & F.col("_obj") & (F.size("_bad") == 0) & F.col("_donor_ok")
                     & known_req & own)
    base = max_id(t.donations, "donation_id") if ids else 0
    return c.select(
        "seq",
        accepted.alias("accepted"),
        _reason(
            (~F.col("_actor_ok"), "caller is not a stored hospital"),
            (~F.col("_obj"), "body is not a JSON object"),
            (F.size("_bad") > 0, _field_reason(F.col("_bad"))),
            (~F.col("_donor_ok"), "unknown donor"),
            (~known_req, "unknown request"),
            (~own, "request belongs to another hospital"),
        ).alias("reason"),
        F.when(accepted, F.lit(base) + F.col("seq")).alias("donation_id"),
        *[F.when(accepted, F.col(x)).alias(x)
          for x in ("donor_id", "request_id", "units_donated", "donation_date")],
        "received_at",
    )


def new_donation_rows(decisions: DataFrame) -> DataFrame:
    return decisions.where("accepted").select(
        "donation_id", "donor_id", "request_id", "units_donated", "donation_date",
        F.col("received_at").alias("created_at"), "seq",
    )


def decide_all(calls: DataFrame, t: Tables, ids: bool = True) -> dict[str, DataFrame]:
    """Decision frames of the seven write routes, keyed by route template.

    With `ids=False` the new-id columns are left relative (no lookup of the
    highest stored ids), for callers that only need the decisions."""
    return {
        feed.SIGNUP_DONOR: donor_signups(calls, t, ids),
        feed.SIGNUP_HOSPITAL: hospital_signups(calls, t, ids),
        feed.CREATE_REQUEST: request_creations(calls, t, ids),
        feed.PATCH_DONOR: donor_patches(calls, t),
        feed.CREATE_MATCH: match_creations(calls, t, ids),
        feed.RESPOND_MATCH: match_responses(calls, t),
        feed.RECORD_DONATION: donation_records(calls, t, ids),
    }
