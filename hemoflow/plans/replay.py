"""Apply the whole call feed in seq order, each call seeing earlier calls' effects.

A call can only name rows that are stored (new ids are `highest id + seq`,
chosen here), so the routes interact in two ways only:

- a match call tests the donor as earlier calls left them: availability and
  last donation date after the donor's earlier accepted patches and
  donations. That is an as-of lookup into each donor's timeline of changes
  (an ordered scan, bucketed by `seq` so a busy donor stays parallel);
- an answer to a match finds it no longer suggested once a donation has
  completed its pair.

Everything else is decided by the per-route rules against the stored
tables. The final tables fold all accepted changes in seq order; the logs
(availability, notifications, audit) are appended with ids above the
stored ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemoflow.functions import body as B
from hemoflow.functions import images as I
from hemoflow.operators import commands as C
from hemoflow.operators import logs as L
from hemoflow.operators import scans
from hemoflow.operators import state as S
from hemoflow.sources import feed, schemas
from hemoflow.sources.tables import Tables

DONOR_FIELDS = ("location_id", "phone", "is_available", "last_donation_date")


def donor_events(patches: DataFrame, donations: DataFrame) -> DataFrame:
    """Accepted changes to donors in seq order: patches set any of four fields, donations the last date."""
    p = patches.where("accepted").select(
        "donor_id", "seq", "received_at", F.lit("patch").alias("kind"),
        *[F.col(f"set_{f}") for f in DONOR_FIELDS], *DONOR_FIELDS,
    )
    d = donations.where("accepted").select(
        "donor_id", "seq", "received_at", F.lit("donation").alias("kind"),
        F.lit(False).alias("set_location_id"), F.lit(False).alias("set_phone"),
        F.lit(False).alias("set_is_available"), F.lit(True).alias("set_last_donation_date"),
        F.lit(None).cast("bigint").alias("location_id"), F.lit(None).cast("string").alias("phone"),
        F.lit(None).cast("boolean").alias("is_available"), F.col("donation_date").alias("last_donation_date"),
    )
    return p.unionByName(d)


def donor_timeline(events: DataFrame, probes: DataFrame | None, donors: DataFrame) -> DataFrame:
    """Donor state just before and after every event and probe (rows with kind 'probe').

    Adds `<field>_before` and `<field>_after` (plain values, starting from
    the stored donor) for the four patchable fields."""
    rows = events if probes is None else events.unionByName(probes, allowMissingColumns=True)
    rows = rows.withColumns({
        f"set_{f}": F.coalesce(F.col(f"set_{f}"), F.lit(False)) for f in DONOR_FIELDS
    })
    scanned = scans.running_last(
        rows, ["donor_id"], ["seq"], {"_b": scans.seq_bucket(F.col("seq"))},
        {f: (F.col(f"set_{f}"), F.col(f)) for f in DONOR_FIELDS},
    )
    stored = donors.select("donor_id", *[F.col(f).alias(f"_s_{f}") for f in DONOR_FIELDS])
    scanned = scanned.join(stored, "donor_id", "inner")
    values = {}
    for f in DONOR_FIELDS:
        for side in ("before", "after"):
            st = F.col(f"{f}_{side}")
            values[f"{f}_{side}"] = F.when(st.isNotNull(), st["v"]).otherwise(F.col(f"_s_{f}"))
    return scanned.withColumns(values)


def _match_probes(calls: DataFrame) -> DataFrame:
    """(donor_id, seq, received_at, kind='probe') of the match calls that name a donor."""
    c = B.with_fields(C.routed(calls, feed.CREATE_MATCH), ["donor_id"])
    return c.select(B.id_of("donor_id").alias("donor_id"), "seq", "received_at", F.lit("probe").alias("kind")) \
        .where(F.col("donor_id").isNotNull())


def _completing(new_donations: DataFrame, t: Tables) -> DataFrame:
    """(match_id, seq) of accepted donations that complete a stored match."""
    return new_donations.where(F.col("request_id").isNotNull()).join(
        t.request_matches.select("match_id", "request_id", "donor_id"), ["request_id", "donor_id"], "inner"
    ).select("match_id", "seq")


def replay_decisions(t: Tables, calls: DataFrame, ids: bool = True) -> dict[str, DataFrame]:
    """Decision frames of the seven write routes when the feed is applied in seq order."""
    signups = C.donor_signups(calls, t, ids)
    hsignups = C.hospital_signups(calls, t, ids)
    requests = C.request_creations(calls, t, ids)
    patches = C.donor_patches(calls, t)
    donations = C.donation_records(calls, t, ids)

    # Match calls see the donor as earlier accepted patches and donations left them.
    timeline = donor_timeline(donor_events(patches, donations), _match_probes(calls), t.donors)
    then = timeline.where(F.col("kind") == "probe").select(
        "seq", F.col("is_available_before").alias("is_available"),
        F.col("last_donation_date_before").alias("last_donation_date"),
    )
    matches = C.match_creations(calls, t, ids, donor_state=then)

    # Answers find a stored match closed once a donation completed its pair.
    answers = C.match_responses(calls, t, completed_at=_completing(C.new_donation_rows(donations), t))
    return {
        feed.SIGNUP_DONOR: signups, feed.SIGNUP_HOSPITAL: hsignups, feed.CREATE_REQUEST: requests,
        feed.PATCH_DONOR: patches, feed.CREATE_MATCH: matches, feed.RESPOND_MATCH: answers,
        feed.RECORD_DONATION: donations,
    }


def replay_tables(t: Tables, decisions: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The decision log, the final tables and the added log rows from replayed decisions."""
    patches = decisions[feed.PATCH_DONOR]
    donations = decisions[feed.RECORD_DONATION]
    new_donations = C.new_donation_rows(donations)
    events = donor_events(patches, donations)
    timeline = donor_timeline(events, None, t.donors)
    out = {"decisions": _decision_log(decisions)}
    out.update(_final_tables(t, decisions, events, timeline, new_donations, _completing(new_donations, t)))
    return out


def replay(t: Tables, calls: DataFrame) -> dict[str, DataFrame]:
    """Decisions of every write call and the final tables and added log rows."""
    return replay_tables(t, replay_decisions(t, calls))


def _decision_log(decisions: dict[str, DataFrame]) -> DataFrame:
    log = None
    for route, d in decisions.items():
        rows = d.select("seq", F.lit(route).alias("route"), "accepted", "reason")
        log = rows if log is None else log.unionByName(rows)
    return log


def _final_tables(t: Tables, decisions: dict[str, DataFrame], events: DataFrame, timeline: DataFrame,
                  new_donations: DataFrame, completing: DataFrame) -> dict[str, DataFrame]:
    signups = decisions[feed.SIGNUP_DONOR]
    hsignups = decisions[feed.SIGNUP_HOSPITAL]
    requests = decisions[feed.CREATE_REQUEST]
    patches = decisions[feed.PATCH_DONOR]
    matches = decisions[feed.CREATE_MATCH]
    answers = decisions[feed.RESPOND_MATCH]

    # Donors: stored and new rows, then every accepted change in seq order.
    last = events.groupBy("donor_id").agg(*[
        F.max_by(F.struct(F.col(f).alias("v")), F.when(F.col(f"set_{f}"), F.col("seq"))).alias(f"_l_{f}")
        for f in DONOR_FIELDS
    ])
    base_donors = t.donors.unionByName(C.new_donor_rows(signups))
    donors = base_donors.join(last, "donor_id", "left").withColumns({
        f: F.when(F.col(f"_l_{f}").isNotNull(), F.col(f"_l_{f}.v")).otherwise(F.col(f)) for f in DONOR_FIELDS
    }).select(*base_donors.columns)

    hospitals = t.hospitals.unionByName(C.new_hospital_rows(hsignups))
    new_requests = C.new_request_rows(requests)
    blood_requests = S.requests_after_donations(t.blood_requests, new_donations).unionByName(new_requests)

    # Matches: stored and created; the last status change by seq wins (answer or completing donation).
    created = C.new_match_rows(matches)
    created_seq = matches.where("created").select("match_id", F.col("seq").alias("_created_seq"))
    completes_created = new_donations.where(F.col("request_id").isNotNull()).join(
        created.select("match_id", "request_id", "donor_id"), ["request_id", "donor_id"], "inner"
    ).join(created_seq, "match_id").where(F.col("seq") > F.col("_created_seq")).select("match_id", "seq")
    status_events = answers.where("accepted").select("match_id", "seq", "match_status").unionByName(
        completing.unionByName(completes_created).select("match_id", "seq", F.lit("completed").alias("match_status"))
    )
    final_status = status_events.groupBy("match_id").agg(F.max_by("match_status", "seq").alias("_status"))
    all_matches = t.request_matches.unionByName(created)
    request_matches = all_matches.join(final_status, "match_id", "left").withColumn(
        "match_status", F.coalesce(F.col("_status"), F.col("match_status"))
    ).select(*all_matches.columns)

    donations = t.donations.unionByName(new_donations.drop("seq"))

    availability = S.registration_availability(signups).unionByName(S.availability_flips(patches, t.donors))
    notices = (
        L.emergency_notifications(new_requests.join(requests.select("seq", "request_id"), "request_id"),
                                  t.blood_groups).join(requests.select("seq", "request_id"), "request_id")
        .select("seq", *_NOTICE)
        .unionByName(L.match_notifications(created).join(matches.where("created").select("seq", "match_id"),
                                                          "match_id").select("seq", *_NOTICE))
        .unionByName(L.donation_notifications(new_donations.drop("seq")).join(
            new_donations.select("seq", "donation_id"), "donation_id").select("seq", *_NOTICE))
    )
    audit = _audit_rows(t, signups, hsignups, new_requests, requests, created, matches, answers,
                        new_donations, timeline, completes_created)
    return {
        "donors": donors, "hospitals": hospitals, "blood_requests": blood_requests,
        "request_matches": request_matches, "donations": donations,
        "donor_availability_added": availability, "notifications_added": notices, "audit_logs_added": audit,
    }


_NOTICE = ["recipient_type", "recipient_id", "request_id", "match_id", "notification_type", "message",
           "is_read", "created_at"]


def _donor_image(side: str) -> Column:
    cols = I.IMAGE_COLUMNS["donors"]
    return F.struct(*[(F.col(f"{c}_{side}") if c in DONOR_FIELDS else F.col(f"d_{c}")).alias(c) for c in cols])


def _audit_rows(t, signups, hsignups, new_requests, requests, created, matches, answers, new_donations,
                timeline, completes_created) -> DataFrame:
    """Audit rows of every accepted call, with `seq` and `step` (1 to 4) for ordering and ids."""
    rows = [
        L.insert_audit(C.new_donor_rows(signups).join(signups.select("seq", "donor_id"), "donor_id"),
                       "donors", keep=["seq"]).withColumn("step", F.lit(1)),
        L.insert_audit(C.new_hospital_rows(hsignups).join(hsignups.select("seq", "hospital_id"), "hospital_id"),
                       "hospitals", keep=["seq"]).withColumn("step", F.lit(1)),
        L.insert_audit(new_requests.join(requests.select("seq", "request_id"), "request_id"),
                       "blood_requests", keep=["seq"]).withColumn("step", F.lit(1)),
        L.insert_audit(created.join(matches.where("created").select("seq", "match_id"), "match_id"),
                       "request_matches", keep=["seq"]).withColumn("step", F.lit(1)),
    ]
    # Donor updates: patches (step 1) and donations (step 1 of the donation's four), images from the timeline.
    stored = t.donors.select(*[F.col(c).alias(f"d_{c}") for c in I.IMAGE_COLUMNS["donors"]])
    changes = timeline.where(F.col("kind") != "probe").join(stored, F.col("donor_id") == F.col("d_donor_id"))
    rows.append(changes.select(
        "seq", *L.update_audit(_donor_image("before"), _donor_image("after"), "donors", F.col("donor_id"),
                               F.col("received_at")),
    ).withColumn("step", F.lit(1)))
    # Answers.
    m = t.request_matches.select(*[F.col(c).alias(f"m_{c}") for c in I.IMAGE_COLUMNS["request_matches"]])
    acc = answers.where("accepted").join(m, F.col("match_id") == F.col("m_match_id"))
    mcols = I.IMAGE_COLUMNS["request_matches"]
    before = F.struct(*[F.col(f"m_{c}").alias(c) for c in mcols])
    after = F.struct(*[(F.col("match_status") if c == "match_status" else F.col(f"m_{c}")).alias(c) for c in mcols])
    rows.append(acc.select("seq", *L.update_audit(before, after, "request_matches", F.col("match_id"),
                                                  F.col("received_at"))).withColumn("step", F.lit(1)))
    # Donations: request and match updates and the insert, as a batch of donations writes them.
    donation_rows = S.donation_audit(new_donations, t).where(F.col("table_name") != "donors")
    rows.append(donation_rows)
    # Donations completing a match created earlier in the feed (the stored ones are covered above).
    nth = scans.row_number(
        completes_created.join(new_donations.select("seq", F.col("created_at").alias("received_at")), "seq"),
        ["match_id"],
        [F.col("seq").asc()], {"_b": scans.seq_bucket(F.col("seq"))}, "_nth",
    ).join(created.select(*[F.col(c).alias(f"c_{c}") for c in mcols]), F.col("match_id") == F.col("c_match_id"))
    old = F.when(F.col("_nth") == 1, F.col("c_match_status")).otherwise(F.lit("completed"))
    rows.append(nth.select("seq", F.lit(3).alias("step"), *L.update_audit(
        F.struct(*[(old if c == "match_status" else F.col(f"c_{c}")).alias(c) for c in mcols]),
        F.struct(*[(F.lit("completed") if c == "match_status" else F.col(f"c_{c}")).alias(c) for c in mcols]),
        "request_matches", F.col("match_id"), F.col("received_at"))))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def with_log_ids(t: Tables, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Give the added log rows ids above the stored ones and the stored tables' columns."""
    from hemoflow.operators.commands import max_id

    out = dict(tables)
    a_base = max_id(t.donor_availability, "availability_id")
    n_base = max_id(t.notifications, "notification_id")
    l_base = max_id(t.audit_logs, "audit_id")
    out["donor_availability_added"] = tables["donor_availability_added"].withColumn(
        "availability_id", F.lit(a_base) + F.col("seq")).select(*[f.name for f in schemas.DONOR_AVAILABILITY.fields])
    out["notifications_added"] = tables["notifications_added"].withColumn(
        "notification_id", F.lit(n_base) + F.col("seq")).select(*[f.name for f in schemas.NOTIFICATIONS.fields])
    out["audit_logs_added"] = tables["audit_logs_added"].withColumn(
        "audit_id", F.lit(l_base) + F.col("seq") * 4 + F.col("step")).select(*[f.name for f in schemas.AUDIT_LOGS.fields])
    return out
