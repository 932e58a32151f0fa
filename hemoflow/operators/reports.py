"""Reports and account views over the stored tables.

Per-account figures are aggregated before they meet the account table:
the aggregation combines partially on the map side, so an account holding a
large share of the rows (a bulk hospital) never reaches one task whole, and
the join that follows is one row per account on both sides.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hemoflow.functions import body as B
from hemoflow.functions import eligibility as E
from hemoflow.operators import logs as L
from hemoflow.operators import scans
from hemoflow.sources.tables import Tables


def _groups(t: Tables, alias: str = "blood_group") -> DataFrame:
    # Fixed lookup of eight rows.
    return F.broadcast(t.blood_groups.select("blood_group_id", F.col("group_name").alias(alias)))


def _locations(t: Tables) -> DataFrame:
    # Fixed lookup of a few hundred rows.
    return F.broadcast(t.locations.select("location_id", "city", "area"))


def percent(part: Column, whole: Column) -> Column:
    """100 * part / whole, rounded half away from zero to one decimal."""
    return F.round(
        part.cast("decimal(20,0)") * F.lit(100) / whole.cast("decimal(20,0)"), 1
    ).cast("decimal(18,1)")


def pending_emergency_requests(t: Tables) -> DataFrame:
    r = t.blood_requests.where(
        (F.col("urgency") == "emergency") & F.col("status").isin("pending", "partially_fulfilled")
    )
    h = t.hospitals.select("hospital_id", F.col("name").alias("hospital_name"), "location_id")
    return (
        r.join(h, "hospital_id", "inner")
        .join(_locations(t), "location_id", "inner")
        .join(_groups(t), "blood_group_id", "inner")
        .select(
            "request_id", "hospital_name", "city", "area", "blood_group", "units_needed",
            "units_fulfilled",
            (F.col("units_needed") - F.col("units_fulfilled")).alias("units_remaining"),
            "needed_by", "created_at",
        )
        .orderBy("created_at", "request_id")
    )


def donation_history(t: Tables) -> DataFrame:
    d = t.donations
    donors = t.donors.select("donor_id", F.col("full_name").alias("donor_name"))
    reqs = t.blood_requests.select("request_id", "hospital_id")
    h = t.hospitals.select("hospital_id", F.col("name").alias("hospital_name"))
    return (
        d.join(donors, "donor_id", "inner")
        .join(reqs, "request_id", "left")
        .join(h, "hospital_id", "left")
        .select("donation_id", "donor_id", "donor_name", "request_id", "hospital_name",
                "units_donated", "donation_date")
        .orderBy(F.col("donation_date").desc(), F.col("donation_id").desc())
    )


def fulfillment_report(requests: DataFrame, t: Tables) -> DataFrame:
    h = t.hospitals.select("hospital_id", F.col("name").alias("hospital_name"))
    return (
        requests.join(h, "hospital_id", "inner")
        .join(_groups(t), "blood_group_id", "inner")
        .select(
            "request_id", "hospital_name", "blood_group", "units_needed", "units_fulfilled",
            percent(F.col("units_fulfilled"), F.col("units_needed")).alias("percent_fulfilled"),
            "status", "urgency", "needed_by", "created_at",
        )
    )


def request_fulfillment(t: Tables) -> DataFrame:
    return fulfillment_report(t.blood_requests, t).orderBy(F.col("created_at").desc(), F.col("request_id").desc())


def summary_report(requests: DataFrame, t: Tables) -> DataFrame:
    per = requests.groupBy("hospital_id").agg(
        F.count(F.lit(1)).alias("total_requests"),
        F.count_if(F.col("status") == "fulfilled").alias("fulfilled_requests"),
        F.count_if(F.col("status") == "pending").alias("pending_requests"),
        F.count_if(F.col("urgency") == "emergency").alias("emergency_requests"),
        F.sum("units_needed").alias("total_units_needed"),
        F.sum("units_fulfilled").alias("total_units_fulfilled"),
    )
    h = t.hospitals.select("hospital_id", F.col("name").alias("hospital_name"))
    zero = F.lit(0).cast("bigint")
    return h.join(per, "hospital_id", "left").select(
        "hospital_id", "hospital_name",
        *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c) for c in (
            "total_requests", "fulfilled_requests", "pending_requests", "emergency_requests",
            "total_units_needed", "total_units_fulfilled")],
    )


def hospital_summary(t: Tables) -> DataFrame:
    return summary_report(t.blood_requests, t)


def hospital_dashboard(t: Tables) -> DataFrame:
    per = t.blood_requests.groupBy("hospital_id").agg(
        F.count(F.lit(1)).alias("total_requests"),
        F.count_if(F.col("status").isin("pending", "partially_fulfilled")).alias("in_progress"),
        F.count_if(F.col("status") == "fulfilled").alias("fulfilled"),
        F.sum("units_fulfilled").alias("units_fulfilled"),
    )
    zero = F.lit(0).cast("bigint")
    return t.hospitals.select("hospital_id").join(per, "hospital_id", "left").select(
        "hospital_id",
        *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c)
          for c in ("total_requests", "in_progress", "fulfilled", "units_fulfilled")],
    )


def donor_dashboard(t: Tables) -> DataFrame:
    per = t.request_matches.groupBy("donor_id").agg(
        F.count(F.lit(1)).alias("total_matches"),
        F.count_if(F.col("match_status") == "completed").alias("completed"),
        F.count_if(F.col("match_status") == "suggested").alias("awaiting_response"),
    )
    zero = F.lit(0).cast("bigint")
    return t.donors.select("donor_id").join(per, "donor_id", "left").select(
        "donor_id",
        *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c)
          for c in ("total_matches", "completed", "awaiting_response")],
    )


def hospital_requests(t: Tables) -> DataFrame:
    return (
        t.blood_requests.join(_groups(t), "blood_group_id", "inner")
        .select("hospital_id", "request_id", "blood_group", "units_needed", "units_fulfilled",
                "urgency", "status", "needed_by", "created_at")
        .orderBy("hospital_id", F.col("request_id").desc())
    )


def hospital_matches(t: Tables) -> DataFrame:
    m = t.request_matches
    r = t.blood_requests.select("request_id", "hospital_id")
    d = t.donors.select("donor_id", F.col("full_name").alias("donor_name"))
    return (
        m.join(r, "request_id", "inner")
        .join(d, "donor_id", "inner")
        .select("match_id", "hospital_id", "request_id", "donor_id", "donor_name",
                "match_status", "matched_at")
        .orderBy("hospital_id", F.col("matched_at").desc(), F.col("match_id").desc())
    )


def donor_matches(t: Tables) -> DataFrame:
    m = t.request_matches
    r = t.blood_requests.select("request_id", "hospital_id", "blood_group_id", "units_needed", "urgency")
    h = t.hospitals.select("hospital_id", F.col("name").alias("hospital_name"))
    return (
        m.join(r, "request_id", "inner")
        .join(h, "hospital_id", "inner")
        .join(_groups(t), "blood_group_id", "inner")
        .select("match_id", "donor_id", "request_id", "match_status", "matched_at",
                "hospital_name", "blood_group", "units_needed", "urgency")
        .orderBy("donor_id", F.col("matched_at").desc(), F.col("match_id").desc())
    )


def accepted_donors(t: Tables) -> DataFrame:
    m = t.request_matches.where(F.col("match_status") == "accepted")
    r = t.blood_requests.select("request_id", "hospital_id")
    d = t.donors.select("donor_id", F.col("full_name").alias("donor_name"))
    return m.join(r, "request_id", "inner").join(d, "donor_id", "inner").select(
        "match_id", "hospital_id", "request_id", "donor_id", "donor_name", "matched_at"
    )


def donor_profiles(t: Tables) -> DataFrame:
    return (
        t.donors.join(_groups(t), "blood_group_id", "left")
        .join(_locations(t), "location_id", "left")
        .select("donor_id", "full_name", "email", "phone", "blood_group_id", "blood_group",
                "location_id", "city", "area", "date_of_birth", "is_available",
                "last_donation_date", "created_at")
    )


def hospital_profiles(t: Tables) -> DataFrame:
    return t.hospitals.join(_locations(t), "location_id", "left").select(
        "hospital_id", "name", "location_id", "city", "area", "contact_phone", "email", "created_at"
    )


def list_blood_groups(t: Tables) -> DataFrame:
    """Groups sorted by name in byte order; the lookup is fixed at eight rows,
    so numbering it in one window is bounded."""
    return t.blood_groups.select(
        "blood_group_id", "group_name",
        F.row_number().over(Window.orderBy("group_name", "blood_group_id")).alias("position"),
    ).orderBy("position")


def list_locations(t: Tables) -> DataFrame:
    """Locations by city, area and id in byte order; a fixed lookup of a few hundred rows."""
    return t.locations.select(
        "location_id", "city", "area",
        F.row_number().over(Window.orderBy("city", "area", "location_id")).alias("position"),
    ).orderBy("position")


NOTIFICATION_COLUMNS = [
    "notification_id", "recipient_type", "recipient_id", "request_id", "match_id",
    "notification_type", "message", "is_read", "created_at",
]


def unread_notifications(t: Tables) -> DataFrame:
    return (
        t.notifications.where(F.col("is_read") == F.lit(False))
        .select(*NOTIFICATION_COLUMNS)
        .orderBy("recipient_type", "recipient_id", F.col("created_at").desc(),
                 F.col("notification_id").desc())
    )


def latest_notifications(t: Tables, n: int = 50) -> DataFrame:
    """The newest n notifications of every recipient, numbered.

    The row_number filter is planned as a per-task partial limit ahead of
    the shuffle, so a recipient with a very long feed ships at most n rows
    from each task."""
    w = Window.partitionBy("recipient_type", "recipient_id").orderBy(
        F.col("created_at").desc(), F.col("notification_id").desc()
    )
    return (
        t.notifications.select(*NOTIFICATION_COLUMNS)
        .withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= n)
    )


def record_audit_trail(t: Tables) -> DataFrame:
    """Every audit row numbered within its record, oldest first."""
    a = t.audit_logs.select("audit_id", "table_name", "record_id", "action", "changed_at")
    return scans.row_number(
        a,
        ["table_name", "record_id"],
        [F.col("changed_at").asc(), F.col("audit_id").asc()],
        {"_day": scans.day_bucket(F.col("changed_at"))},
        "step",
    ).select("audit_id", "table_name", "record_id", "action", "changed_at", "step")


def recent_audit(t: Tables, n: int = 50) -> DataFrame:
    """The n newest audit rows overall (a top-n: each task keeps its own n)."""
    top = t.audit_logs.orderBy(F.col("changed_at").desc(), F.col("audit_id").desc()).limit(n)
    w = Window.orderBy(F.col("changed_at").desc(), F.col("audit_id").desc())
    return top.withColumn("position", F.row_number().over(w))


def availability_as_of(t: Tables) -> DataFrame:
    """Each donation's donor availability at the donation's created_at.

    An as-of join: probes and history rows of a donor are ordered by
    (time, history before probe, id) and each probe takes the last history
    value at or before it. The scan is bucketed by day, so a donor with a
    very long history is still ordered in parallel."""
    hist = t.donor_availability.select(
        "donor_id",
        F.col("changed_at").alias("_at"),
        F.lit(0).alias("_kind"),
        F.col("availability_id").alias("_id"),
        F.col("is_available").alias("_value"),
        F.lit(None).cast("bigint").alias("donation_id"),
    )
    probes = t.donations.select(
        "donor_id",
        F.col("created_at").alias("_at"),
        F.lit(1).alias("_kind"),
        F.col("donation_id").alias("_id"),
        F.lit(None).cast("boolean").alias("_value"),
        "donation_id",
    )
    both = hist.unionByName(probes)
    scanned = scans.running_last(
        both, ["donor_id"], ["_at", "_kind", "_id"],
        {"_day": scans.day_bucket(F.col("_at"))},
        {"avail": (F.col("_kind") == 0, F.col("_value"))},
    )
    return scanned.where(F.col("_kind") == 1).select(
        "donation_id", "donor_id", F.col("_at").alias("probe_at"),
        F.col("avail_after.v").alias("is_available"),
    )


def donation_intervals(t: Tables) -> DataFrame:
    """Days since the same donor's previous donation (by date, then id)."""
    d = t.donations.select("donation_id", "donor_id", "donation_date")
    scanned = scans.running_last(
        d, ["donor_id"], ["donation_date", "donation_id"],
        {"_day": scans.day_bucket(F.col("donation_date"))},
        {"prev": (F.lit(True), F.struct("donation_id", "donation_date"))},
    )
    days = F.datediff(F.col("donation_date"), F.col("prev_before.v.donation_date"))
    return scanned.select(
        "donation_id", "donor_id", "donation_date",
        F.col("prev_before.v.donation_id").alias("previous_donation_id"),
        days.cast("int").alias("days_since_previous"),
        (days < 90).alias("too_soon"),
    )


def implied_status(units_fulfilled: Column, units_needed: Column) -> Column:
    return (
        F.when(units_fulfilled >= units_needed, F.lit("fulfilled"))
        .when(units_fulfilled > 0, F.lit("partially_fulfilled"))
        .otherwise(F.lit("pending"))
    )


def request_status_drift(t: Tables) -> DataFrame:
    r = t.blood_requests.where(F.col("status") != "cancelled").withColumn(
        "implied_status", implied_status(F.col("units_fulfilled"), F.col("units_needed"))
    )
    return r.where(F.col("status") != F.col("implied_status")).select(
        "request_id", "status", "implied_status", "units_needed", "units_fulfilled"
    )


def record_state_from_audit(t: Tables) -> DataFrame:
    """Last known state of every audited record, deleted ones included."""
    a = t.audit_logs
    last = F.max_by(
        F.struct("action", "changed_at", "new_data"), F.struct("changed_at", "audit_id")
    )
    g = a.groupBy("table_name", "record_id").agg(
        F.count(F.lit(1)).alias("changes"), last.alias("_last")
    )
    return g.select(
        "table_name", "record_id", "changes",
        F.col("_last.action").alias("last_action"),
        F.col("_last.changed_at").alias("last_changed_at"),
        (F.col("_last.action") == "DELETE").alias("is_deleted"),
        F.when(F.col("_last.action") != "DELETE", F.col("_last.new_data")).alias("image"),
    )


_NUMERIC = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"


def _json_equal(a: Column, b: Column) -> Column:
    """Equality of two VARIANT values as parsed JSON (missing equals null; 1 equals 1.0)."""
    a_null = a.isNull() | F.is_variant_null(a)
    b_null = b.isNull() | F.is_variant_null(b)
    ta, tb = F.schema_of_variant(a), F.schema_of_variant(b)
    numeric = ta.rlike(_NUMERIC) & tb.rlike(_NUMERIC)
    return (
        F.when(a_null | b_null, a_null & b_null)
        .when(numeric, F.try_variant_get(a, "$", "decimal(38,10)")
              == F.try_variant_get(b, "$", "decimal(38,10)"))
        .otherwise(F.to_json(a) == F.to_json(b))
    )


def _json_text(v: Column) -> Column:
    return F.coalesce(F.to_json(v), F.lit("null"))


def image_fields(image: Column) -> Column:
    """An image's values by key; null unless the text is one JSON object and nothing else."""
    return F.when(B.is_object(B.parse_body(image)), F.from_json(image, "map<string,variant>"))


def audit_field_changes(t: Tables) -> DataFrame:
    """One row per (audited update, changed key), from the stored images."""
    a = t.audit_logs.where(F.col("action") == "UPDATE")
    a = a.withColumns({"_o": image_fields(F.col("old_data")), "_n": image_fields(F.col("new_data"))}).where(F.col("_o").isNotNull() & F.col("_n").isNotNull())
    keys = a.select(
        "audit_id", "table_name", "record_id", "_o", "_n",
        F.explode(F.array_union(F.map_keys("_o"), F.map_keys("_n"))).alias("field"),
    )
    ov = F.col("_o")[F.col("field")]
    nv = F.col("_n")[F.col("field")]
    return keys.where(~_json_equal(ov, nv)).select(
        "audit_id", "table_name", "record_id", "field",
        _json_text(ov).alias("old_value"), _json_text(nv).alias("new_value"),
    )


def _same_instant(a: Column, b: Column) -> Column:
    """Whether two JSON texts are timestamps of one moment, however many digits their fractions have."""
    read = lambda v: F.try_variant_get(v, "$", "string").try_cast("timestamp")
    return F.coalesce(read(a) == read(b), F.lit(False))


def reconcile_audit_log(t: Tables) -> DataFrame:
    """Where the audit log and the stored tables disagree: table_name, record_id, field, kind, logged_value, stored_value.

    A record whose last logged action isn't a deletion but that isn't stored is 'missing'; one logged as deleted
    that is stored is 'undeleted'. For each column that differs from the last image there is a row 'changed' with both
    values. Records never audited give none."""
    stored = L.audit_changes(t).select("table_name", "record_id", F.col("new_data").alias("stored"))
    last = record_state_from_audit(t).where(F.col("table_name").isin(*L.AUDITED_TABLES)).join(
        stored, ["table_name", "record_id"], "left")
    whole = F.when(~F.col("is_deleted") & F.col("stored").isNull(), "missing").when(
        F.col("is_deleted") & F.col("stored").isNotNull(), "undeleted")
    none = F.lit(None).cast("string")
    rows = last.select("table_name", "record_id", F.lit("").alias("field"), whole.alias("kind"),
                       none.alias("logged_value"), none.alias("stored_value")).where("kind IS NOT NULL")
    both = last.where(~F.col("is_deleted") & F.col("stored").isNotNull()).select(
        "table_name", "record_id", image_fields(F.col("image")).alias("_l"), F.from_json("stored", "map<string,variant>").alias("_s"))
    fields = both.where("_l IS NOT NULL").select("table_name", "record_id", "_l", F.explode("_s").alias("field", "_v"))
    logged, now = F.col("_l")[F.col("field")], F.col("_v")
    moment = F.col("field").isin(*set(L.CREATED_AT.values()))
    changed = fields.where(~_json_equal(logged, now) & ~(moment & _same_instant(logged, now)))
    return rows.unionByName(changed.select("table_name", "record_id", "field", F.lit("changed").alias("kind"),
                                           _json_text(logged).alias("logged_value"), _json_text(now).alias("stored_value")))


def request_response_times(t: Tables, as_of: dt.date | str = E.DEFAULT_AS_OF) -> DataFrame:
    """When each request got its first match, its first donation and all its units, and whether in time.

    Donations of one moment count together. A request's donations are summed moment by moment in buckets of days,
    so a request with very many of them isn't one task's work. `in_time` is null without a day by which the blood was
    needed, and as long as an open request may still be filled by then."""
    matched = t.request_matches.groupBy("request_id").agg(F.min("matched_at").alias("first_match_at"))
    moments = t.donations.where("request_id IS NOT NULL").groupBy("request_id", "created_at").agg(
        F.sum("units_donated").alias("units"))
    totals = scans.running_sum(moments, ["request_id"], ["created_at"], {"_day": scans.day_bucket(F.col("created_at"))},
                               F.col("units"), "total").withColumnRenamed("created_at", "donated_at")
    requests = t.blood_requests.select("request_id", "hospital_id", "urgency", "created_at", "units_needed", "needed_by")
    given = totals.join(requests.select("request_id", "units_needed"), "request_id").groupBy("request_id").agg(
        F.min("donated_at").alias("first_donation_at"),
        F.min(F.when(F.col("total") >= F.col("units_needed"), F.col("donated_at"))).alias("filled_at"))
    late = F.when(F.col("needed_by") < E.as_date(as_of), False)
    in_time = F.when(F.col("needed_by").isNotNull(), F.when(
        F.col("filled_at").isNotNull(), F.to_date("filled_at") <= F.col("needed_by")).otherwise(late))
    return requests.join(matched, "request_id", "left").join(given, "request_id", "left").select(
        "request_id", "hospital_id", "urgency", "created_at", "first_match_at", "first_donation_at", "filled_at",
        in_time.alias("in_time"))


# Reference SQL (DuckDB) over the stored tables registered as views under
# their names, for testing the reports above.

HOSPITAL_DASHBOARD_SQL = """
SELECT h.hospital_id,
       count(r.request_id) AS total_requests,
       count(r.request_id) FILTER (WHERE r.status IN ('pending', 'partially_fulfilled')) AS in_progress,
       count(r.request_id) FILTER (WHERE r.status = 'fulfilled') AS fulfilled,
       CAST(coalesce(sum(r.units_fulfilled), 0) AS BIGINT) AS units_fulfilled
FROM hospitals h LEFT JOIN blood_requests r USING (hospital_id)
GROUP BY h.hospital_id
"""

DONOR_DASHBOARD_SQL = """
SELECT d.donor_id,
       count(m.match_id) AS total_matches,
       count(m.match_id) FILTER (WHERE m.match_status = 'completed') AS completed,
       count(m.match_id) FILTER (WHERE m.match_status = 'suggested') AS awaiting_response
FROM donors d LEFT JOIN request_matches m USING (donor_id)
GROUP BY d.donor_id
"""

HOSPITAL_REQUESTS_SQL = """
SELECT r.hospital_id, r.request_id, g.group_name AS blood_group, r.units_needed, r.units_fulfilled,
       r.urgency, r.status, r.needed_by, r.created_at
FROM blood_requests r JOIN blood_groups g USING (blood_group_id)
ORDER BY r.hospital_id, r.request_id DESC
"""

HOSPITAL_MATCHES_SQL = """
SELECT m.match_id, r.hospital_id, m.request_id, m.donor_id, d.full_name AS donor_name,
       m.match_status, m.matched_at
FROM request_matches m
JOIN blood_requests r USING (request_id)
JOIN donors d ON d.donor_id = m.donor_id
ORDER BY r.hospital_id, m.matched_at DESC, m.match_id DESC
"""

DONOR_MATCHES_SQL = """
SELECT m.match_id, m.donor_id, m.request_id, m.match_status, m.matched_at,
       h.name AS hospital_name, g.group_name AS blood_group, r.units_needed, r.urgency
FROM request_matches m
JOIN blood_requests r USING (request_id)
JOIN hospitals h ON h.hospital_id = r.hospital_id
JOIN blood_groups g ON g.blood_group_id = r.blood_group_id
ORDER BY m.donor_id, m.matched_at DESC, m.match_id DESC
"""

ACCEPTED_DONORS_SQL = """
SELECT m.match_id, r.hospital_id, m.request_id, m.donor_id, d.full_name AS donor_name, m.matched_at
FROM request_matches m
JOIN blood_requests r USING (request_id)
JOIN donors d ON d.donor_id = m.donor_id
WHERE m.match_status = 'accepted'
"""

DONOR_PROFILES_SQL = """
SELECT d.donor_id, d.full_name, d.email, d.phone, d.blood_group_id, g.group_name AS blood_group,
       d.location_id, l.city, l.area, d.date_of_birth, d.is_available, d.last_donation_date,
       d.created_at
FROM donors d
LEFT JOIN blood_groups g USING (blood_group_id)
LEFT JOIN locations l ON l.location_id = d.location_id
"""

HOSPITAL_PROFILES_SQL = """
SELECT h.hospital_id, h.name, h.location_id, l.city, l.area, h.contact_phone, h.email, h.created_at
FROM hospitals h LEFT JOIN locations l USING (location_id)
"""

LIST_BLOOD_GROUPS_SQL = """
SELECT blood_group_id, group_name,
       CAST(row_number() OVER (ORDER BY group_name, blood_group_id) AS INTEGER) AS position
FROM blood_groups
"""

LIST_LOCATIONS_SQL = """
SELECT location_id, city, area,
       CAST(row_number() OVER (ORDER BY city, area, location_id) AS INTEGER)
         AS position
FROM locations
"""

UNREAD_NOTIFICATIONS_SQL = """
SELECT notification_id, recipient_type, recipient_id, request_id, match_id, notification_type,
       message, is_read, created_at
FROM notifications WHERE NOT is_read
ORDER BY recipient_type, recipient_id, created_at DESC, notification_id DESC
"""

LATEST_NOTIFICATIONS_SQL = """
SELECT * FROM (
  SELECT notification_id, recipient_type, recipient_id, request_id, match_id, notification_type,
         message, is_read, created_at,
         CAST(row_number() OVER (PARTITION BY recipient_type, recipient_id
                                 ORDER BY created_at DESC, notification_id DESC) AS INTEGER) AS position
  FROM notifications
) WHERE position <= 50
"""

RECORD_AUDIT_TRAIL_SQL = """
SELECT audit_id, table_name, record_id, action, changed_at,
       CAST(row_number() OVER (PARTITION BY table_name, record_id ORDER BY changed_at, audit_id) AS INTEGER)
         AS step
FROM audit_logs
"""

RECENT_AUDIT_SQL = """
SELECT audit_id, table_name, record_id, action, old_data, new_data, changed_at,
       CAST(row_number() OVER (ORDER BY changed_at DESC, audit_id DESC) AS INTEGER) AS position
FROM audit_logs
ORDER BY changed_at DESC, audit_id DESC
LIMIT 50
"""

AVAILABILITY_AS_OF_SQL = """
SELECT d.donation_id, d.donor_id, d.created_at AS probe_at,
       (SELECT a.is_available FROM donor_availability a
        WHERE a.donor_id = d.donor_id AND a.changed_at <= d.created_at
        ORDER BY a.changed_at DESC, a.availability_id DESC LIMIT 1) AS is_available
FROM donations d
"""

DONATION_INTERVALS_SQL = """
SELECT donation_id, donor_id, donation_date, previous_donation_id,
       CAST(donation_date - previous_date AS INTEGER) AS days_since_previous,
       CASE WHEN previous_date IS NULL THEN NULL ELSE donation_date - previous_date < 90 END AS too_soon
FROM (
  SELECT donation_id, donor_id, donation_date,
         lag(donation_id) OVER w AS previous_donation_id,
         lag(donation_date) OVER w AS previous_date
  FROM donations
  WINDOW w AS (PARTITION BY donor_id ORDER BY donation_date, donation_id)
)
"""

REQUEST_STATUS_DRIFT_SQL = """
SELECT request_id, status, implied_status, units_needed, units_fulfilled FROM (
  SELECT *, CASE WHEN units_fulfilled >= units_needed THEN 'fulfilled'
                 WHEN units_fulfilled > 0 THEN 'partially_fulfilled'
                 ELSE 'pending' END AS implied_status
  FROM blood_requests WHERE status <> 'cancelled'
) WHERE status <> implied_status
"""

RECORD_STATE_FROM_AUDIT_SQL = """
SELECT table_name, record_id, changes, action AS last_action, changed_at AS last_changed_at,
       action = 'DELETE' AS is_deleted,
       CASE WHEN action = 'DELETE' THEN NULL ELSE new_data END AS image
FROM (
  SELECT *, count(*) OVER (PARTITION BY table_name, record_id) AS changes,
         row_number() OVER (PARTITION BY table_name, record_id ORDER BY changed_at DESC, audit_id DESC) AS rn
  FROM audit_logs
) WHERE rn = 1
"""

REQUEST_RESPONSE_TIMES_SQL = """
WITH running AS (
  SELECT request_id, created_at,
         sum(units_donated) OVER (PARTITION BY request_id ORDER BY created_at RANGE UNBOUNDED PRECEDING) AS total
  FROM donations WHERE request_id IS NOT NULL
)
SELECT r.request_id, r.hospital_id, r.urgency, r.created_at,
       (SELECT min(matched_at) FROM request_matches m WHERE m.request_id = r.request_id) AS first_match_at,
       (SELECT min(created_at) FROM running d WHERE d.request_id = r.request_id) AS first_donation_at,
       f.filled_at,
       CASE WHEN r.needed_by IS NULL THEN NULL
            WHEN f.filled_at IS NOT NULL THEN CAST(f.filled_at AS DATE) <= r.needed_by
            WHEN r.needed_by < DATE '2026-01-01' THEN false END AS in_time
FROM blood_requests r
LEFT JOIN (
  SELECT d.request_id, min(d.created_at) AS filled_at
  FROM running d JOIN blood_requests q ON q.request_id = d.request_id AND d.total >= q.units_needed
  GROUP BY d.request_id
) f ON f.request_id = r.request_id
"""
