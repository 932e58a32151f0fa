"""Ordered scans per key that stay parallel when one key is hot.

A window partitioned by a key sends every row of that key to one task; with
a key holding a large share of the rows (a bulk hospital, a regular donor)
that task becomes the job. These helpers cut each key's ordered rows into
buckets (a coarsening of the sort order, such as a range of `seq` or a day),
run the window within (key, bucket), summarise each bucket, carry the
summaries forward across the buckets of the key -- a small window over one
row per bucket -- and join the carry back. The result equals the plain
window over the key.

Bucket columns must be non-null and ascend with the sort order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of a `seq` bucket: rows of one key within this many `seq` values are
# ordered in one task.
SEQ_BUCKET = 1 << 20


def seq_bucket(seq: Column) -> Column:
    return F.floor(seq / F.lit(SEQ_BUCKET)).cast("bigint")


def day_bucket(ts: Column) -> Column:
    """Days since 1970-01-01 of a date or timestamp."""
    return F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date"))


def _bucketed(df: DataFrame, buckets: dict[str, Column]) -> tuple[DataFrame, list[str]]:
    names = list(buckets)
    return df.withColumns(buckets), names


def row_number(df: DataFrame, keys: list[str], order: list[Column],
               buckets: dict[str, Column], name: str, dtype: str = "int") -> DataFrame:
    """Add `name`, the 1-based position of each row within its key by `order`.

    `buckets` maps new column names to non-null expressions that ascend with
    `order` (listed from most to least significant)."""
    df, bcols = _bucketed(df, buckets)
    inner = Window.partitionBy(*keys, *bcols).orderBy(*order)
    df = df.withColumn("_rn_in_bucket", F.row_number().over(inner))
    counts = df.groupBy(*keys, *bcols).agg(F.count(F.lit(1)).alias("_bucket_rows"))
    carry = Window.partitionBy(*keys).orderBy(*bcols).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn(
        "_offset", F.coalesce(F.sum("_bucket_rows").over(carry), F.lit(0)).cast("bigint")
    ).drop("_bucket_rows")
    out = df.join(counts, on=[*keys, *bcols], how="inner")
    return out.withColumn(name, (F.col("_rn_in_bucket") + F.col("_offset")).cast(dtype)).drop(
        "_rn_in_bucket", "_offset", *bcols
    )


def running_last(df: DataFrame, keys: list[str], order: list[str],
                 buckets: dict[str, Column], fields: dict[str, tuple[Column, Column]]) -> DataFrame:
    """For each field, the value set by the latest row of the key up to this row.

    `fields` maps an output name to (is_set, value). Adds `<name>_before`
    (latest set value strictly before the row) and `<name>_after` (including
    the row), each a struct with one field `v` so that a set null is told
    apart from "never set" (a null struct). `order` are column names whose
    struct orders the rows; it must be unique within a key.
    """
    df, bcols = _bucketed(df, buckets)
    ord_struct = F.struct(*[F.col(c) for c in order])
    inner_excl = (Window.partitionBy(*keys, *bcols).orderBy(*order)
                  .rowsBetween(Window.unboundedPreceding, -1))
    inner_incl = (Window.partitionBy(*keys, *bcols).orderBy(*order)
                  .rowsBetween(Window.unboundedPreceding, 0))
    staged = {}
    for name, (is_set, value) in fields.items():
        staged[f"_set_{name}"] = F.when(is_set, F.struct(value.alias("v")))
    df = df.withColumns(staged)
    within = {}
    for name in fields:
        s = F.col(f"_set_{name}")
        within[f"_in_excl_{name}"] = F.last(s, ignorenulls=True).over(inner_excl)
        within[f"_in_incl_{name}"] = F.last(s, ignorenulls=True).over(inner_incl)
    df = df.withColumns(within)
    summary = df.groupBy(*keys, *bcols).agg(
        *[F.max_by(F.col(f"_set_{n}"), F.when(F.col(f"_set_{n}").isNotNull(), ord_struct)).alias(f"_last_{n}")
          for n in fields]
    )
    carry_w = Window.partitionBy(*keys).orderBy(*bcols).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        *keys, *bcols,
        *[F.last(F.col(f"_last_{n}"), ignorenulls=True).over(carry_w).alias(f"_carry_{n}") for n in fields],
    )
    out = df.join(summary, on=[*keys, *bcols], how="inner")
    result = {}
    for n in fields:
        result[f"{n}_before"] = F.coalesce(F.col(f"_in_excl_{n}"), F.col(f"_carry_{n}"))
        result[f"{n}_after"] = F.coalesce(F.col(f"_in_incl_{n}"), F.col(f"_carry_{n}"))
    out = out.withColumns(result)
    drop = [c for n in fields for c in (f"_set_{n}", f"_in_excl_{n}", f"_in_incl_{n}", f"_carry_{n}")]
    return out.drop(*drop, *bcols)


def running_sum(df: DataFrame, keys: list[str], order: list[str],
                buckets: dict[str, Column], value: Column, name: str) -> DataFrame:
    """Add `name`, the sum of `value` over the key's rows up to and including this row."""
    df, bcols = _bucketed(df, buckets)
    df = df.withColumn("_val", value)
    inner = (Window.partitionBy(*keys, *bcols).orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, 0))
    df = df.withColumn("_sum_in", F.sum("_val").over(inner))
    sums = df.groupBy(*keys, *bcols).agg(F.sum("_val").alias("_bucket_sum"))
    carry = Window.partitionBy(*keys).orderBy(*bcols).rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("_carry", F.coalesce(F.sum("_bucket_sum").over(carry), F.lit(0))).drop("_bucket_sum")
    out = df.join(sums, on=[*keys, *bcols], how="inner")
    return out.withColumn(name, F.col("_sum_in") + F.col("_carry")).drop("_val", "_sum_in", "_carry", *bcols)
