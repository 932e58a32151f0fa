"""Typed scans of the stored tables.

`Tables` is the bundle most operators take: it reads each table lazily, once,
with its declared schema, from `<root>/<name>.<format>`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hemoflow.session import accept_repeated_keys
from hemoflow.sources import schemas


def read_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan one table with its declared schema (Parquet, CSV with header, or JSON lines)."""
    schema = schemas.TABLES[name]
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(path)


class Tables:
    """The stored tables under one folder, read on first use.

    Attribute access (`t.donors`) returns the DataFrame; a table can be
    replaced with `t.replace(name, df)`, which yields a new bundle, so that
    operators can be chained over the output of earlier ones.
    """

    def __init__(self, spark: SparkSession, root: str | None, fmt: str = "parquet",
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else root
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.TABLES:
            raise AttributeError(name)
        if name not in self._frames:
            if name == "blood_compatibility":
                from hemoflow.functions.blood import compatibility_matrix

                self._frames[name] = compatibility_matrix(self.blood_groups).select(
                    "donor_blood_group_id", "recipient_blood_group_id"
                )
            else:
                if self.root is None:
                    raise KeyError(f"table {name} was not given")
                path = f"{self.root}/{name}.{self.fmt}"
                self._frames[name] = read_table(self.spark, name, path, self.fmt)
        return self._frames[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.root, self.fmt, merged)


def load_tables(spark: SparkSession, root: str, fmt: str = "parquet") -> Tables:
    """Bundle of the stored tables found under `root`."""
    accept_repeated_keys(spark)
    return Tables(spark, root, fmt)
