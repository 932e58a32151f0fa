"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemoflow.llm.scratch import Scratch


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); a component is named by its smallest node.

    Each round links every node's neighbours to the smallest of them, first the larger neighbours,
    then the smaller ones, until each component is a star around its smallest node. The number of
    rounds grows with the logarithm of the longest path."""
    scratch = Scratch(edges.sparkSession, "components")
    number = 0
    links = scratch.keep(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a <> b").distinct(), "round-0")
    mark = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        upper = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        centre = upper.groupBy("a").agg(F.min("b").alias("low"))
        lower = upper.join(centre, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        number += 1
        links = scratch.keep(lower.unionByName(centre.withColumnRenamed("low", "b")).distinct(), f"round-{number}")
        scratch.drop(f"round-{number - 1}")
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == mark:
            break
        mark = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
