"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwise.session import checkpoint_dir


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _hook(pairs: DataFrame) -> DataFrame:
    """Each pair (u, v) with the smallest number m among u and its partners."""
    least = pairs.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    return pairs.join(least, "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (u, v: long); a component is named by its smallest node.

    Every round ties the larger neighbours of each node, then the smaller ones,
    to the smallest node in reach, until only stars are left.  The number of
    rounds grows with the logarithm of the longest path, and no node's
    neighbours are ever gathered in one place.
    """
    checkpoint_dir(edges.sparkSession)
    edges = edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    state = None
    while True:
        large = _hook(_both_ways(edges)).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        small = _hook(large.where("u != v").distinct())
        edges = (small.select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(small.select("u", F.col("m").alias("v"))).where("u != v").distinct().checkpoint())
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state:
            break
        state = now
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
