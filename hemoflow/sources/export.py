"""Persisting tables and reports, and reading them back with the same rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hemoflow.functions.images import JSON_OPTIONS

FORMATS = ("parquet", "json")


def export_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write `df` to the folder `path` as Parquet or JSON lines.

    JSON keeps null fields (written as null rather than dropped) and writes
    timestamps to the microsecond, so reading back with the schema gives the
    same rows."""
    if fmt not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}")
    writer = df.write.mode("errorifexists")
    if fmt == "json":
        writer.options(**JSON_OPTIONS).json(path)
    else:
        writer.parquet(path)


def read_export(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    reader = spark.read.schema(schema)
    if fmt == "json":
        return reader.options(**JSON_OPTIONS).json(path)
    return reader.parquet(path)
