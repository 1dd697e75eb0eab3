"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return both.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    return down.join(least, "a").select("b", F.col("least")).toDF("a", "b").unionByName(least.toDF("a", "b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the (a, b) edges, the component being its smallest node.

    Alternates between hanging larger and smaller neighbours on each node's
    smallest one until only stars remain, which takes few rounds also for long
    chains. Each round is checkpointed; nothing but a checksum reaches the driver.
    """
    def tidy(stars: DataFrame) -> DataFrame:
        return stars.where(F.col("a") != F.col("b")).distinct().checkpoint()

    def checksum(stars: DataFrame) -> tuple:
        return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges = tidy(edges.select("a", "b"))
    before, now = None, checksum(edges)
    while now[0] and now != before:
        edges = tidy(_small_star(_large_star(edges)))
        before, now = now, checksum(edges)
    roots = edges.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
