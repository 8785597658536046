"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _to_smallest(sides: DataFrame) -> DataFrame:
    """Each row's u with the smallest of u and its neighbours."""
    return sides.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("m"))


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest reachable node ``component`` of every ``node`` that has an edge (u, v).

    A large step hangs each node's larger neighbours on its smallest one, a
    small step does so with its smaller neighbours.  The edges turn into stars
    within a number of steps that grows with the logarithm of the node count.
    Every step is stored in the shared checkpoint folder.
    """
    edges = edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        state = now
        sides = _both_ways(edges)
        large = sides.where("v > u").join(_to_smallest(sides), "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = _to_smallest(large)
        small = (large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
                 .unionByName(least.select("u", F.col("m").alias("v"))))
        edges = small.distinct().checkpoint()
