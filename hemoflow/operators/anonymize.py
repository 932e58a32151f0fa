"""Copies of all tables without personal data, in which joins, repeated values and counts stay as they are.

A private text becomes a keyed hash of its field and itself. The same secret gives the same copy, and nobody without it can
check a guess. The hashing runs in Python workers, on Arrow batches: JSON images and call bodies may hold private
keys at any depth, and as a column function the secret would show in query plans and event logs.
"""

from __future__ import annotations

import hmac
import json
import math
from base64 import urlsafe_b64encode
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemoflow.functions.images import image_json
from hemoflow.sources import schemas
from hemoflow.sources.tables import Tables

PRIVATE_TEXTS = ["full_name", "name", "email", "phone", "contact_phone", "password_hash"]
ALWAYS_EMPTIED = "date_of_birth"
JSON_COLUMNS = ["old_data", "new_data", "body"]
COPIED_TABLES = [name for name in schemas.TABLES if name != "blood_compatibility"]


def replacement(secret: str, field: str, text: str) -> str:
    """20 characters (120 bits) that stand for a field's text; the empty text stays."""
    if not text:
        return text
    digest = hmac.digest(secret.encode(), f"{field}:{text}".encode(errors="surrogatepass"), "sha256")
    return urlsafe_b64encode(digest[:15]).decode()


def _finite(text: str) -> float:
    number = float(text)
    if not math.isfinite(number):
        raise ValueError(text)
    return number


def anonymous_json(secret: str, text: str | None) -> str | None:
    """The JSON object with its private values replaced at any depth.

    Null for what isn't one JSON object, or can't be written again: nested too deeply, or with a number out of range."""
    def cleaned(value):
        if isinstance(value, list):
            return [cleaned(v) for v in value]
        if isinstance(value, dict):
            return {k: private(k, v) if k in PRIVATE_TEXTS or k == ALWAYS_EMPTIED else cleaned(v) for k, v in value.items()}
        return value

    def private(field, value):
        return replacement(secret, field, value) if isinstance(value, str) and field != ALWAYS_EMPTIED else None

    try:
        found = json.loads(text or "", parse_float=_finite, parse_constant=_finite)
        return json.dumps(cleaned(found)) if isinstance(found, dict) else None
    except (ValueError, RecursionError):
        return None


def anonymous_table(t: Tables, name: str, secret: str) -> DataFrame:
    """A table's copy with its own columns and types; of the call feed, one row per seq."""
    @F.pandas_udf("string")
    def hashed(field: pd.Series, texts: pd.Series) -> pd.Series:
        return pd.Series([None if x is None else replacement(secret, f, x) for f, x in zip(field, texts)], dtype=object)

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series) -> pd.Series:
        return pd.Series([anonymous_json(secret, x) for x in texts], dtype=object)

    rows = t.table(name)
    if name == "api_calls":
        rows = rows.dropDuplicates(["seq"])
    changes = {c: hashed(F.lit(c), F.col(c)) for c in rows.columns if c in PRIVATE_TEXTS}
    changes |= {c: cleaned(F.col(c)) for c in rows.columns if c in JSON_COLUMNS}
    if ALWAYS_EMPTIED in rows.columns:
        changes[ALWAYS_EMPTIED] = F.lit(None).cast(rows.schema[ALWAYS_EMPTIED].dataType)
    return rows.withColumns(changes) if changes else rows


def anonymize_tables(t: Tables, secret: str) -> DataFrame:
    """All tables' copies in one: table_name, record_id (the first column) and data, the row as a JSON object."""
    copies = []
    for name in COPIED_TABLES:
        rows = anonymous_table(t, name, secret)
        copies.append(rows.select(F.lit(name).alias("table_name"), F.col(rows.columns[0]).alias("record_id"),
                                  image_json(F.struct(*rows.columns)).alias("data")))
    return reduce(DataFrame.unionByName, copies)
