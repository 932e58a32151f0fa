"""The audited tables as they stood at a past moment, from the stored rows and the audit log."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemoflow.functions import body as B
from hemoflow.functions.images import JSON_OPTIONS
from hemoflow.operators import logs as L
from hemoflow.operators.reports import image_fields
from hemoflow.sources import schemas
from hemoflow.sources.tables import Tables


def restore_tables_as_of(t: Tables, moment: dt.datetime) -> DataFrame:
    """Every record that existed right after `moment`: table_name, record_id, source and data, its JSON image.

    The first change after the moment tells what a record was before it ('log'): nothing if it was inserted then, else the old
    image, also when the record is gone by now. Records that didn't change since are as stored ('stored'). Data is
    null where the old image isn't a JSON object."""
    moment = F.lit(moment.isoformat()).cast("timestamp_ntz")
    changed = t.audit_logs.where(F.col("table_name").isin(*L.AUDITED_TABLES) & (F.col("changed_at") > moment))
    first = changed.groupBy("table_name", "record_id").agg(
        F.min_by(F.struct("action", "old_data"), F.struct("changed_at", "audit_id")).alias("undo"))
    stored = L.audit_changes(t).select("table_name", "record_id", "new_data", F.col("changed_at").alias("created_at"))
    both = stored.join(first, ["table_name", "record_id"], "full")
    logged = F.col("undo").isNotNull()
    existed = F.when(logged, F.col("undo.action") != "INSERT").otherwise(F.col("created_at") <= moment)
    image = F.map_filter(image_fields(F.col("undo.old_data")), lambda name, _: name != "password_hash")
    return both.where(existed).select(
        "table_name", "record_id", F.when(logged, "log").otherwise("stored").alias("source"),
        F.when(logged, F.to_json(image, JSON_OPTIONS)).otherwise(F.col("new_data")).alias("data"))


def restored_rows(records: DataFrame, t: Tables, table: str) -> tuple[DataFrame, DataFrame]:
    """The restored records of one table with its own columns and types, and those that can't be read.

    Images hold no credentials: these come from the stored row and stay null where there is none any more. A record can't be
    read if its image isn't a JSON object or a value doesn't fit its column."""
    key, *others = schemas.TABLES[table].fields
    held = [f for f in others if f.name != "password_hash"]

    def read(field) -> Column:
        text = F.col(f"text.{field.name}")
        # A time may name its zone, which a cast to the zoneless type would drop.
        return (text.try_cast("timestamp") if field.dataType.typeName() == "timestamp_ntz" else text).try_cast(field.dataType)

    texts = F.struct(*[F.try_variant_get(F.col("image"), f"$.{f.name}", "string").alias(f.name) for f in held])
    rows = records.where(F.col("table_name") == table).withColumn("image", B.parse_body(F.col("data"))).withColumn("text", texts)
    rows = rows.withColumn("row", F.struct(*[read(f).alias(f.name) for f in held]))
    misfit = reduce(lambda a, b: a | b, [F.col(f"text.{f.name}").isNotNull() & F.col(f"row.{f.name}").isNull() for f in held])
    unusable = F.col("data").isNull() | misfit
    good = rows.where(~unusable).select(F.col("record_id").alias(key.name), "row.*")
    if len(held) < len(others):
        good = good.join(t.table(table).select(key.name, "password_hash"), key.name, "left")
    return good.select(*schemas.TABLES[table].names), rows.where(unusable).select("table_name", "record_id", "source", "data")
