"""Connected components of a graph given as links, by Spark joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outcomelab.session import cut_lineage


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % (1 << 31))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (a, b).

    In turns, every node hands its larger and then its smaller neighbours over to its
    smallest neighbour, until each component is a star around its smallest node. The
    number of turns grows with the logarithm of the longest path.
    """
    stars = cut_lineage(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                        .filter("u <> v").distinct())
    before = None
    while before != (now := _state(stars)):
        before = now
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        larger = (both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                  .unionByName(stars.groupBy("u").agg(F.min("v").alias("v"))).distinct())
        larger = cut_lineage(larger)
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        stars = cut_lineage(
            larger.join(least, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(least.select("u", F.col("m").alias("v"))).distinct())
    pairs = stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return pairs.unionByName(pairs.select(F.col("component").alias("node"), "component").distinct())
