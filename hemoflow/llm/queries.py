"""One function per job over a folder of tables: (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemoflow.llm import (
    jaccard_join, mixing, packing, quality, ranked_search, sharding, token_blocks, toxicity, vector_dedup, vector_search,
)
from hemoflow.llm.columns import documents
from hemoflow.llm.training import fold
from hemoflow.session import work_folder


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def token_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids as binary blocks and list the entries read back from them."""
    path = work_folder(spark, "token-blocks")
    token_blocks.write_token_blocks(_table(spark, tables_dir, "documents"), path)
    return token_blocks.read_token_blocks(spark, path)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into as few training sequences of 1024 tokens as possible."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes."""
    return mixing.mix_report(_table(spark, tables_dir, "documents"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 16 shards, and its shard once there are 17."""
    return sharding.assign_shards(_table(spark, tables_dir, "documents"), 16)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return jaccard_join.near_duplicates(_table(spark, tables_dir, "documents"))


def vector_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's links at a cosine of 0.9, its group, and whether it is the one kept of it."""
    return vector_dedup.deduplicate(_table(spark, tables_dir, "embeddings"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return vector_search.search(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def _judged(spark: SparkSession, tables_dir: str, kind: ModuleType, folds: int, held_out: int, least: float) -> DataFrame:
    docs = documents(_table(spark, tables_dir, "documents"), "doc_id", "text")
    part = fold(F.col("doc_id"), folds)
    judge = kind.fit(docs, _table(spark, tables_dir, "labels"), part != held_out)
    return docs.select("doc_id", (part == held_out).alias("held_out"), judge("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= least).cast("int"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic. A fifth of the ids is held out of the fitting."""
    return _judged(spark, tables_dir, toxicity, 5, 0, 0.5)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is of good quality. A quarter of the ids is held out of the fitting."""
    return _judged(spark, tables_dir, quality, 4, 2, 0.7)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents that say most of what each benchmark item says, to look for leaked test questions."""
    items = _table(spark, tables_dir, "benchmark").select(F.col("item_id").alias("query_id"), "text")
    return ranked_search.ranked_documents(_table(spark, tables_dir, "documents"), items).withColumnRenamed("query_id", "item_id")
