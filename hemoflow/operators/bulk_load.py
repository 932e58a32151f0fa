"""Load rows that name places, blood groups and donors by text, resolved to ids."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemoflow.sources.tables import Tables

# For each id, the table that gives it and the columns that name its rows.
NAMED_BY: dict[str, tuple[str, list[str]]] = {
    "location_id": ("locations", ["city", "area"]),
    "blood_group_id": ("blood_groups", ["group_name"]),
    "donor_id": ("donors", ["full_name"]),
}


def resolve_names(rows: DataFrame, t: Tables, *ids: str) -> DataFrame:
    """`rows` with the named ids, found by the naming columns, and `resolved`, whether all were.

    Names must be equal to the byte. A name that no row or several rows bear gives a null id. Names are counted
    before they are joined, so one that very many rows share costs no more than any other."""
    for key in ids:
        table, names = NAMED_BY[key]
        known = t.table(table).groupBy(*names).agg(F.count(F.lit(1)).alias("_bearers"), F.min(key).alias(key))
        rows = rows.join(known.where("_bearers = 1").drop("_bearers"), names, "left")
    return rows.withColumn("resolved", reduce(lambda a, b: a & b, [F.col(key).isNotNull() for key in ids]))
