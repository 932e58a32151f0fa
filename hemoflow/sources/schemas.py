"""Declared schemas of the stored tables and of the raw API call feed.

Reading with a declared schema (never inference) keeps the column types
stable across file formats and lets the Parquet reader prune columns and push
filters down without sampling the data first.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


LONG, INT, STR, BOOL, DATE, TS = (
    LongType(),
    IntegerType(),
    StringType(),
    BooleanType(),
    DateType(),
    TimestampNTZType(),
)

BLOOD_GROUPS = _schema(("blood_group_id", LONG), ("group_name", STR))

LOCATIONS = _schema(("location_id", LONG), ("city", STR), ("area", STR))

BLOOD_COMPATIBILITY = _schema(
    ("donor_blood_group_id", LONG), ("recipient_blood_group_id", LONG)
)

DONORS = _schema(
    ("donor_id", LONG),
    ("full_name", STR),
    ("email", STR),
    ("password_hash", STR),
    ("phone", STR),
    ("blood_group_id", LONG),
    ("location_id", LONG),
    ("date_of_birth", DATE),
    ("is_available", BOOL),
    ("last_donation_date", DATE),
    ("created_at", TS),
)

HOSPITALS = _schema(
    ("hospital_id", LONG),
    ("name", STR),
    ("location_id", LONG),
    ("contact_phone", STR),
    ("email", STR),
    ("password_hash", STR),
    ("created_at", TS),
)

BLOOD_REQUESTS = _schema(
    ("request_id", LONG),
    ("hospital_id", LONG),
    ("blood_group_id", LONG),
    ("units_needed", INT),
    ("units_fulfilled", INT),
    ("urgency", STR),
    ("status", STR),
    ("needed_by", DATE),
    ("created_at", TS),
)

REQUEST_MATCHES = _schema(
    ("match_id", LONG),
    ("request_id", LONG),
    ("donor_id", LONG),
    ("match_status", STR),
    ("matched_at", TS),
)

DONATIONS = _schema(
    ("donation_id", LONG),
    ("donor_id", LONG),
    ("request_id", LONG),
    ("units_donated", INT),
    ("donation_date", DATE),
    ("created_at", TS),
)

DONOR_AVAILABILITY = _schema(
    ("availability_id", LONG),
    ("donor_id", LONG),
    ("is_available", BOOL),
    ("changed_at", TS),
    ("note", STR),
)

NOTIFICATIONS = _schema(
    ("notification_id", LONG),
    ("recipient_type", STR),
    ("recipient_id", LONG),
    ("request_id", LONG),
    ("match_id", LONG),
    ("notification_type", STR),
    ("message", STR),
    ("is_read", BOOL),
    ("created_at", TS),
)

AUDIT_LOGS = _schema(
    ("audit_id", LONG),
    ("table_name", STR),
    ("record_id", LONG),
    ("action", STR),
    ("old_data", STR),
    ("new_data", STR),
    ("changed_at", TS),
)

API_CALLS = _schema(
    ("seq", LONG),
    ("received_at", TS),
    ("method", STR),
    ("path", STR),
    ("actor_role", STR),
    ("actor_id", LONG),
    ("body", STR),
)

TABLES: dict[str, StructType] = {
    "blood_groups": BLOOD_GROUPS,
    "locations": LOCATIONS,
    "blood_compatibility": BLOOD_COMPATIBILITY,
    "donors": DONORS,
    "hospitals": HOSPITALS,
    "blood_requests": BLOOD_REQUESTS,
    "request_matches": REQUEST_MATCHES,
    "donations": DONATIONS,
    "donor_availability": DONOR_AVAILABILITY,
    "notifications": NOTIFICATIONS,
    "audit_logs": AUDIT_LOGS,
    "api_calls": API_CALLS,
}

# Primary key (first column) of every stored table.
PRIMARY_KEYS: dict[str, str] = {
    name: schema.fields[0].name
    for name, schema in TABLES.items()
    if name not in ("blood_compatibility", "api_calls")
}

# Text length limits of the stored columns (characters).
TEXT_LIMITS: dict[str, dict[str, int]] = {
    "blood_groups": {"group_name": 3},
    "locations": {"city": 100, "area": 100},
    "donors": {"full_name": 120, "email": 150, "password_hash": 255, "phone": 20},
    "hospitals": {"name": 150, "email": 150, "password_hash": 255, "contact_phone": 20},
    "blood_requests": {"urgency": 10, "status": 20},
    "request_matches": {"match_status": 20},
    "donor_availability": {"note": 200},
    "notifications": {"recipient_type": 10, "notification_type": 30},
    "audit_logs": {"table_name": 50, "action": 10},
}
