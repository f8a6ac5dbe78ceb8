"""Connected components of a table of links, found by Spark joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabwise.session import ensure_checkpoint_dir


def connected(links: DataFrame) -> DataFrame:
    """``id, component`` of every id in ``links`` (columns ``a, b``); a component is its smallest id.

    Each step links all larger neighbours of an id, and then all smaller ones,
    to the smallest of them.  The links end up as one star for each component
    after few steps, about the logarithm of the longest chain.  Every step is
    checkpointed to the shared folder.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.where("a <> b").select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")).distinct()
    seen = None
    while True:
        both = edges.select(F.explode(F.array(
            F.struct(F.col("low").alias("id"), F.col("high").alias("near")),
            F.struct(F.col("high").alias("id"), F.col("low").alias("near")),
        )).alias("e")).select("e.*")
        least = both.groupBy("id").agg(F.least("id", F.min("near")).alias("root"))
        larger = both.where("near > id").join(least, "id").select(F.col("root").alias("low"), F.col("near").alias("high")).distinct()
        root = larger.groupBy("high").agg(F.min("low").alias("root"))
        smaller = larger.join(root, "high").select(
            F.explode(F.array(
                F.struct(F.col("root").alias("low"), F.col("high").alias("high")),
                F.struct(F.col("root").alias("low"), F.col("low").alias("high")),
            )).alias("e")
        ).select("e.*").where("low < high")
        edges = smaller.distinct().checkpoint()
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("low", "high"))).first()
        if state == seen:
            break
        seen = state
    return edges.select(F.col("high").alias("id"), F.col("low").alias("component")).union(
        edges.select("low", "low").distinct()
    )
