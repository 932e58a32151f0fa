"""Shards chosen by jump consistent hashing.

A document's key alone fixes the sequence of shard counts at which it moves,
so its shard for any count follows without a table of shards, and appending a
shard moves only the documents that go into it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hemoflow.llm.columns import documents

# Jumps looked at: of a million shards, a key passes about 14. A key that had
# more would stay in the shard of its last jump, at this and any larger count.
MAX_JUMPS = 96
# Each shard's rows are numbered in this many independent parts.
SLOT_PARTS = 1024


def jump(key: Column, shards: int) -> Column:
    """A struct of the key's `shard` among `shards` and `next_shard`, the one it jumps to once the
    count exceeds that number."""
    if shards < 1:
        raise ValueError("at least one shard is needed")

    def landing(at: Column, step: Column) -> Column:
        chance = (F.shiftrightunsigned(F.xxhash64(key, step), 11) + 1) / F.lit(float(1 << 53))
        return F.floor((at + 1) / chance).cast("double")

    def move(state: Column, step: Column) -> Column:
        here = state["next_shard"]
        return F.when(here < shards, F.struct(here.alias("shard"), landing(here, step).alias("next_shard"))
                      ).otherwise(state)

    zero = F.lit(0.0)
    start = F.struct(zero.alias("shard"), landing(zero, F.lit(0)).alias("next_shard"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(min(shards, MAX_JUMPS))), start, move)


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Every document's shard (0 to `shards` - 1), its slot there, and its shard with one more.

    Returns doc_id, size (bytes of the text plus one; null counts as empty), text_crc32, law, shard,
    slot (gapless from 0 in each shard) and grown_shard. Rows that share a `doc_id`, or have none,
    share a shard and take a slot each."""
    text = F.coalesce("text", F.lit(""))
    keyed = documents(docs, "doc_id", "text").withColumn("jump", jump(F.col("doc_id"), shards)).select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"), F.col("jump.shard").cast("int").alias("shard"),
        F.when(F.col("jump.next_shard") == shards, shards).otherwise(F.col("jump.shard")).cast("int")
        .alias("grown_shard"),
        F.pmod(F.xxhash64("doc_id", F.lit("slot")), F.lit(SLOT_PARTS)).alias("slot_part"),
    )
    before = Window.partitionBy("shard").orderBy("slot_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per shard and part, however many documents there are.
    offsets = keyed.groupBy("shard", "slot_part").count().select(
        "shard", "slot_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("slots_before"))
    within = Window.partitionBy("shard", "slot_part").orderBy("doc_id", "text_crc32", "size")
    return keyed.withColumn("place", F.row_number().over(within)).join(
        F.broadcast(offsets), ["shard", "slot_part"]).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
        (F.col("slots_before") + F.col("place") - 1).alias("slot"), "grown_shard")


def write_shards(docs: DataFrame, path: str, shards: int, files_per_shard: int = 8) -> None:
    """Write all columns of `docs` into one folder `shard=<n>` per shard, each of a few files."""
    spread = F.pmod(F.xxhash64("doc_id", F.lit("file")), F.lit(files_per_shard))
    docs.withColumn("shard", jump(F.col("doc_id").cast("bigint"), shards)["shard"].cast("int")).repartition(
        shards * files_per_shard, "shard", spread).write.partitionBy("shard").parquet(path)
