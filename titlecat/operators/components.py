"""Connected components by alternating star operations, each written to the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlecat.session import landed


def _to_least(pairs: DataFrame) -> DataFrame:
    """(v, u, the least node next to u, u itself included) for each pair (u, v)."""
    least = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return pairs.join(least, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links`, whose first two columns are the node pairs.

    A component is named by its least node. Each round links every node to the least node near
    it; a node with very many links is reduced before the shuffle and its join can be split. The
    number of rounds grows with the logarithm of the longest path.
    """
    a, b = links.columns[:2]
    edges = landed(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                   .where("u != v").distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (_to_least(both).where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        stars = _to_least(large)
        small = (stars.select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(stars.select("u", F.col("m").alias("v")))
                 .where("u != v").distinct())
        edges = landed(small, "links")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")))
        now = tuple(state.first())
        if now == before:
            break
        before = now
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")))
            .distinct())
