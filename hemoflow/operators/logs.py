"""Logs derived from changes: notifications and redacted audit rows.

Each function maps rows that were inserted or changed to the log rows the
change causes; they are row-local projections (plus one broadcast lookup of
group names), so they scale with the change set and never shuffle it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemoflow.functions import images as I
from hemoflow.functions import messages as MSG
from hemoflow.sources.tables import Tables

AUDITED_TABLES = ("donors", "hospitals", "blood_requests", "request_matches", "donations")

CREATED_AT = {
    "donors": "created_at",
    "hospitals": "created_at",
    "blood_requests": "created_at",
    "request_matches": "matched_at",
    "donations": "created_at",
}


def emergency_notifications(requests: DataFrame, groups: DataFrame) -> DataFrame:
    """The request_created notice each new emergency request sends its own hospital."""
    g = F.broadcast(groups.select("blood_group_id", "group_name"))
    r = requests.where(F.col("urgency") == "emergency")
    return r.join(g, "blood_group_id", "inner").select(
        "request_id",
        F.lit("hospital").alias("recipient_type"),
        F.col("hospital_id").alias("recipient_id"),
        F.lit(None).cast("bigint").alias("match_id"),
        F.lit(MSG.REQUEST_CREATED).alias("notification_type"),
        MSG.emergency_message(F.col("group_name"), F.col("units_needed")).alias("message"),
        F.lit(False).alias("is_read"),
        "created_at",
    )


def match_notifications(matches: DataFrame) -> DataFrame:
    """The match_suggested notice each new match sends its donor."""
    return matches.select(
        "match_id",
        F.lit("donor").alias("recipient_type"),
        F.col("donor_id").alias("recipient_id"),
        "request_id",
        F.lit(MSG.MATCH_SUGGESTED).alias("notification_type"),
        F.lit(MSG.MATCH_MESSAGE).alias("message"),
        F.lit(False).alias("is_read"),
        F.col("matched_at").alias("created_at"),
    )


def donation_notifications(donations: DataFrame) -> DataFrame:
    """The donation_confirmed notice each donation sends its donor, with or without a request."""
    return donations.select(
        "donation_id",
        F.lit("donor").alias("recipient_type"),
        F.col("donor_id").alias("recipient_id"),
        "request_id",
        F.lit(None).cast("bigint").alias("match_id"),
        F.lit(MSG.DONATION_CONFIRMED).alias("notification_type"),
        MSG.donation_message(F.col("units_donated")).alias("message"),
        F.lit(False).alias("is_read"),
        "created_at",
    )


def insert_audit(rows: DataFrame, table: str, changed_at: Column | None = None,
                 keep: list[str] | None = None) -> DataFrame:
    """INSERT audit rows for newly stored rows of `table` (new image only)."""
    key = I.IMAGE_COLUMNS[table][0]
    return rows.select(
        *(keep or []),
        F.lit(table).alias("table_name"),
        F.col(key).alias("record_id"),
        F.lit("INSERT").alias("action"),
        F.lit(None).cast("string").alias("old_data"),
        I.image_json(I.row_struct(table)).alias("new_data"),
        (changed_at if changed_at is not None else F.col(CREATED_AT[table])).alias("changed_at"),
    )


def delete_audit(rows: DataFrame, table: str, changed_at: Column) -> DataFrame:
    """DELETE audit rows for removed rows of `table` (old image only)."""
    key = I.IMAGE_COLUMNS[table][0]
    return rows.select(
        F.lit(table).alias("table_name"),
        F.col(key).alias("record_id"),
        F.lit("DELETE").alias("action"),
        I.image_json(I.row_struct(table)).alias("old_data"),
        F.lit(None).cast("string").alias("new_data"),
        changed_at.alias("changed_at"),
    )


def update_audit(before: Column, after: Column, table: str, record_id: Column,
                 changed_at: Column) -> list[Column]:
    """Columns of an UPDATE audit row from two image structs."""
    return [
        F.lit(table).alias("table_name"),
        record_id.alias("record_id"),
        F.lit("UPDATE").alias("action"),
        I.image_json(before).alias("old_data"),
        I.image_json(after).alias("new_data"),
        changed_at.alias("changed_at"),
    ]


def audit_changes(t: Tables) -> DataFrame:
    """A full load of the five audited tables, as INSERT audit rows."""
    out = None
    for table in AUDITED_TABLES:
        rows = insert_audit(t.table(table), table)
        out = rows if out is None else out.unionByName(rows)
    return out


def check_recipients(t: Tables) -> DataFrame:
    """Stored notifications whose recipient is not a row of the table their type names."""
    accounts = t.donors.select(F.lit("donor").alias("recipient_type"),
                               F.col("donor_id").alias("recipient_id")).unionByName(
        t.hospitals.select(F.lit("hospital").alias("recipient_type"),
                           F.col("hospital_id").alias("recipient_id")))
    return t.notifications.join(accounts, ["recipient_type", "recipient_id"], "left_anti").select(
        "notification_id", "recipient_type", "recipient_id"
    )


# Reference SQL (DuckDB) over the stored tables registered as views under
# their names, for testing the derivations above.

EMERGENCY_NOTIFICATIONS_SQL = """
SELECT r.request_id, 'hospital' AS recipient_type, r.hospital_id AS recipient_id,
       CAST(NULL AS BIGINT) AS match_id, 'request_created' AS notification_type,
       'Emergency request created for ' || g.group_name || ' (' || CAST(r.units_needed AS VARCHAR)
         || ' unit(s)).' AS message,
       false AS is_read, r.created_at
FROM blood_requests r JOIN blood_groups g USING (blood_group_id)
WHERE r.urgency = 'emergency'
"""

MATCH_NOTIFICATIONS_SQL = """
SELECT match_id, 'donor' AS recipient_type, donor_id AS recipient_id, request_id,
       'match_suggested' AS notification_type,
       'You have been matched to a blood request.' AS message,
       false AS is_read, matched_at AS created_at
FROM request_matches
"""

DONATION_NOTIFICATIONS_SQL = """
SELECT donation_id, 'donor' AS recipient_type, donor_id AS recipient_id, request_id,
       CAST(NULL AS BIGINT) AS match_id, 'donation_confirmed' AS notification_type,
       'Thank you for your donation of ' || CAST(units_donated AS VARCHAR) || ' unit(s).' AS message,
       false AS is_read, created_at
FROM donations
"""

CHECK_RECIPIENTS_SQL = """
SELECT n.notification_id, n.recipient_type, n.recipient_id
FROM notifications n
WHERE NOT (
  (n.recipient_type = 'donor' AND EXISTS (SELECT 1 FROM donors d WHERE d.donor_id = n.recipient_id))
  OR (n.recipient_type = 'hospital'
      AND EXISTS (SELECT 1 FROM hospitals h WHERE h.hospital_id = n.recipient_id))
)
"""

def resolve_natural_keys(rows: DataFrame, t: Tables) -> DataFrame:
    """Swap hospital and blood-group names for their ids, by exact byte equality.

    `rows` carries (request_id, hospital_name, group_name). A hospital name
    resolves only when exactly one hospital has it; the counts per name are
    an aggregate, so a name shared by many rows costs no more than any other."""
    names = t.hospitals.groupBy(F.col("name").alias("hospital_name")).agg(
        F.count(F.lit(1)).alias("_hits"), F.min("hospital_id").alias("_hid")
    )
    g = F.broadcast(t.blood_groups.select(F.col("group_name"), F.col("blood_group_id")))
    out = rows.join(names, "hospital_name", "left").join(g, "group_name", "left")
    hospital_id = F.when(F.col("_hits") == 1, F.col("_hid"))
    return out.select(
        "request_id",
        hospital_id.alias("hospital_id"),
        "blood_group_id",
        (hospital_id.isNotNull() & F.col("blood_group_id").isNotNull()).alias("resolved"),
    )

