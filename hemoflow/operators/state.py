"""Accepted changes folded into stored state, and the logs they write.

A donation sets its donor's last donation date (the last recorded one, so a
backdated donation moves it backwards), adds its units to its request and
sets the request's status from the total, and completes the stored match of
its (request, donor) pair. Units are positive, so a request's final status
depends only on the sum; the last date only on the last call. Both are
aggregates (`sum`, `max_by`) that combine on the map side.

The audit images need every intermediate state, which the bucketed
ordered scans supply without putting a hot key in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemoflow.functions import images as I
from hemoflow.operators import logs, scans
from hemoflow.operators.commands import PATCH_FIELDS, patched_donor_state
from hemoflow.sources.tables import Tables


def fulfilled_status(units_fulfilled: Column, units_needed: Column) -> Column:
    """Status after a donation: fulfilled once the total reaches the need."""
    return F.when(units_fulfilled >= units_needed, F.lit("fulfilled")).otherwise(
        F.lit("partially_fulfilled")
    )


def apply_last_donation(donations: DataFrame) -> DataFrame:
    """(donor_id, last_donation_date) from each donor's highest-seq new donation."""
    return donations.groupBy("donor_id").agg(
        F.max_by("donation_date", "seq").alias("last_donation_date")
    )


def apply_fulfillment(donations: DataFrame, requests: DataFrame) -> DataFrame:
    """(request_id, units_fulfilled, status) of every stored request named by new donations."""
    added = donations.where(F.col("request_id").isNotNull()).groupBy("request_id").agg(
        F.sum("units_donated").alias("_added")
    )
    r = requests.select("request_id", "units_needed", "units_fulfilled")
    units = (F.col("units_fulfilled") + F.col("_added")).cast("int")
    return r.join(added, "request_id", "inner").select(
        "request_id",
        units.alias("units_fulfilled"),
        fulfilled_status(units, F.col("units_needed")).alias("status"),
    )


def complete_matches(donations: DataFrame, matches: DataFrame) -> DataFrame:
    """(match_id, 'completed') for stored matches whose pair gave in a new donation."""
    pairs = donations.where(F.col("request_id").isNotNull()).select("request_id", "donor_id").distinct()
    return matches.join(pairs, ["request_id", "donor_id"], "left_semi").select(
        "match_id", F.lit("completed").alias("match_status")
    )


def donors_after_donations(donors: DataFrame, donations: DataFrame) -> DataFrame:
    upd = apply_last_donation(donations).withColumnRenamed("last_donation_date", "_new_ldd")
    return donors.join(upd, "donor_id", "left").withColumn(
        "last_donation_date", F.coalesce(F.col("_new_ldd"), F.col("last_donation_date"))
    ).select(*donors.columns)


def _replace_from(stored: DataFrame, updates: DataFrame, key: str, cols: list[str]) -> DataFrame:
    u = updates.select(key, *[F.col(c).alias(f"_u_{c}") for c in cols], F.lit(True).alias("_touched"))
    out = stored.join(u, key, "left")
    return out.withColumns({
        c: F.when(F.col("_touched"), F.col(f"_u_{c}")).otherwise(F.col(c)) for c in cols
    }).select(*stored.columns)


def requests_after_donations(requests: DataFrame, donations: DataFrame) -> DataFrame:
    return _replace_from(requests, apply_fulfillment(donations, requests), "request_id",
                         ["units_fulfilled", "status"])


def matches_after_donations(matches: DataFrame, donations: DataFrame) -> DataFrame:
    return _replace_from(matches, complete_matches(donations, matches), "match_id", ["match_status"])


def request_audit(donations: DataFrame, t: Tables) -> DataFrame:
    """UPDATE audit rows of the stored requests that donations name: running units in seq order."""
    rq = donations.where(F.col("request_id").isNotNull())
    rq = scans.running_sum(rq.select("seq", "request_id", "units_donated", "created_at"), ["request_id"], ["seq"],
                           {"_b": scans.seq_bucket(F.col("seq"))}, F.col("units_donated"), "_units_to_here")
    req_rows = t.blood_requests.select(*[F.col(c).alias(f"r_{c}") for c in I.IMAGE_COLUMNS["blood_requests"]])
    rq = rq.join(req_rows, F.col("request_id") == F.col("r_request_id"), "inner")
    rcols = I.IMAGE_COLUMNS["blood_requests"]
    before_units = F.col("r_units_fulfilled") + F.col("_units_to_here") - F.col("units_donated")
    after_units = F.col("r_units_fulfilled") + F.col("_units_to_here")
    first = F.col("_units_to_here") == F.col("units_donated")

    def req_image(units: Column, status: Column) -> Column:
        return F.struct(*[
            (units.cast("int") if c == "units_fulfilled" else status if c == "status" else F.col(f"r_{c}")).alias(c)
            for c in rcols
        ])

    before_status = F.when(first, F.col("r_status")).otherwise(fulfilled_status(before_units, F.col("r_units_needed")))
    return rq.select(
        "seq", F.lit(2).alias("step"),
        *logs.update_audit(req_image(before_units, before_status),
                           req_image(after_units, fulfilled_status(after_units, F.col("r_units_needed"))),
                           "blood_requests", F.col("request_id"), F.col("created_at")),
    )


def donation_audit(donations: DataFrame, t: Tables) -> DataFrame:
    """Audit rows a batch of accepted donations writes, in call order.

    Per donation: the donor's update (last donation date), the request's
    update (units and status, when it names one), the pair's match update
    (to completed, when a stored match exists), then the donation's insert.
    Each image is the record's state just before and after that donation;
    `seq` and `step` order the rows."""
    d = donations.select("seq", "donation_id", "donor_id", "request_id", "units_donated",
                         "donation_date", "created_at")
    at = F.col("created_at")

    # Donor updates: the stored row, with last_donation_date from the previous donation in seq order.
    donor_rows = t.donors.select(*[F.col(c).alias(f"d_{c}") for c in I.IMAGE_COLUMNS["donors"]])
    dd = scans.running_last(
        d.select("seq", "donor_id", "donation_date", "created_at"), ["donor_id"], ["seq"],
        {"_b": scans.seq_bucket(F.col("seq"))},
        {"ldd": (F.lit(True), F.col("donation_date"))},
    ).join(donor_rows, F.col("donor_id") == F.col("d_donor_id"), "inner")
    cols = I.IMAGE_COLUMNS["donors"]

    def donor_image(ldd: Column) -> Column:
        return F.struct(*[(ldd if c == "last_donation_date" else F.col(f"d_{c}")).alias(c) for c in cols])

    old_ldd = F.when(F.col("ldd_before").isNotNull(), F.col("ldd_before.v")).otherwise(F.col("d_last_donation_date"))
    donor_audit = dd.select(
        "seq", F.lit(1).alias("step"),
        *logs.update_audit(donor_image(old_ldd), donor_image(F.col("donation_date")), "donors",
                           F.col("donor_id"), at),
    )

    # Match updates: the pair's stored match goes to completed; a second donation sees it completed.
    m = t.request_matches.select(*[F.col(c).alias(f"m_{c}") for c in I.IMAGE_COLUMNS["request_matches"]])
    mq = d.where(F.col("request_id").isNotNull()).join(
        m, (F.col("request_id") == F.col("m_request_id")) & (F.col("donor_id") == F.col("m_donor_id")), "inner"
    )
    mq = scans.row_number(mq, ["m_match_id"], [F.col("seq").asc()], {"_b": scans.seq_bucket(F.col("seq"))}, "_nth")
    mcols = I.IMAGE_COLUMNS["request_matches"]

    def match_image(status: Column) -> Column:
        return F.struct(*[(status if c == "match_status" else F.col(f"m_{c}")).alias(c) for c in mcols])

    old_status = F.when(F.col("_nth") == 1, F.col("m_match_status")).otherwise(F.lit("completed"))
    match_audit = mq.select(
        "seq", F.lit(3).alias("step"),
        *logs.update_audit(match_image(old_status), match_image(F.lit("completed")),
                           "request_matches", F.col("m_match_id"), at),
    )

    insert = logs.insert_audit(d, "donations", keep=["seq"]).withColumn("step", F.lit(4))
    return donor_audit.unionByName(request_audit(d, t)).unionByName(match_audit).unionByName(insert)


# --------------------------------------------------------------------------- patches


def _patch_scan(decisions: DataFrame) -> DataFrame:
    acc = decisions.where("accepted")
    return scans.running_last(
        acc, ["donor_id"], ["seq"], {"_b": scans.seq_bucket(F.col("seq"))},
        {f: (F.col(f"set_{f}"), F.col(f)) for f in PATCH_FIELDS},
    )


def availability_flips(decisions: DataFrame, donors: DataFrame) -> DataFrame:
    """'status changed' rows: accepted patches whose is_available differs from the value before."""
    scanned = _patch_scan(decisions.where(F.col("set_is_available")))
    d = donors.select("donor_id", F.col("is_available").alias("_stored"))
    s = scanned.join(d, "donor_id", "inner")
    before = F.when(F.col("is_available_before").isNotNull(), F.col("is_available_before.v")).otherwise(F.col("_stored"))
    return s.where(~F.col("is_available").eqNullSafe(before)).select(
        "seq", "donor_id", "is_available", F.col("received_at").alias("changed_at"),
        F.lit("status changed").alias("note"),
    )


def registration_availability(signups: DataFrame) -> DataFrame:
    """'initial registration' rows for accepted donor signups."""
    return signups.where("accepted").select(
        "seq", "donor_id", F.lit(True).alias("is_available"),
        F.col("received_at").alias("changed_at"), F.lit("initial registration").alias("note"),
    )


def patch_audit(decisions: DataFrame, donors: DataFrame) -> DataFrame:
    """One UPDATE audit row per accepted patch, with the donor's image before and after."""
    scanned = _patch_scan(decisions)
    cols = I.IMAGE_COLUMNS["donors"]
    d = donors.select(*[F.col(c).alias(f"s_{c}") for c in cols])
    s = scanned.join(d, F.col("donor_id") == F.col("s_donor_id"), "inner")

    def image(side: str) -> Column:
        parts = []
        for c in cols:
            if c in PATCH_FIELDS:
                st = F.col(f"{c}_{side}")
                parts.append(F.when(st.isNotNull(), st["v"]).otherwise(F.col(f"s_{c}")).alias(c))
            else:
                parts.append(F.col(f"s_{c}").alias(c))
        return F.struct(*parts)

    return s.select(
        "seq",
        *logs.update_audit(image("before"), image("after"), "donors", F.col("donor_id"), F.col("received_at")),
    )


def patched_donors_table(decisions: DataFrame, donors: DataFrame) -> DataFrame:
    """The donors table with every accepted patch applied."""
    state = patched_donor_state(decisions, donors)
    return _replace_from(donors, state, "donor_id", list(PATCH_FIELDS))
