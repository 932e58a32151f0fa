"""JSON images of stored rows, as the audit log keeps them.

An image holds every column except the credential; nulls are written as JSON
null rather than dropped, dates as YYYY-MM-DD and timestamps as ISO text with
the fraction to the microsecond.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Columns of each audited table, in stored order, without the credential.
IMAGE_COLUMNS: dict[str, list[str]] = {
    "donors": [
        "donor_id", "full_name", "email", "phone", "blood_group_id", "location_id",
        "date_of_birth", "is_available", "last_donation_date", "created_at",
    ],
    "hospitals": ["hospital_id", "name", "location_id", "contact_phone", "email", "created_at"],
    "blood_requests": [
        "request_id", "hospital_id", "blood_group_id", "units_needed", "units_fulfilled",
        "urgency", "status", "needed_by", "created_at",
    ],
    "request_matches": ["match_id", "request_id", "donor_id", "match_status", "matched_at"],
    "donations": [
        "donation_id", "donor_id", "request_id", "units_donated", "donation_date", "created_at",
    ],
}


def row_struct(table: str, prefix: str = "") -> Column:
    """Struct of the image columns of `table`, read from `<prefix><column>`."""
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in IMAGE_COLUMNS[table]])


def image_json(image: Column) -> Column:
    """JSON text of a row struct; a null struct gives a null image."""
    return F.when(image.isNotNull(), F.to_json(image, JSON_OPTIONS))
