"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormnest.session import Stages


def connected_components(links: DataFrame, stages: Stages) -> DataFrame:
    """``node`` and ``root`` (smallest node reachable) for every node of ``links`` but the roots.

    ``links`` has two columns of one sortable type; direction, repeated rows and links of a node
    to itself don't matter. Rounds of large-star and small-star steps reconnect every node to
    ever smaller ones until only stars are left, which takes a number of rounds that grows with
    the logarithm of the longest chain. Each round is stored, so a lost executor repeats only
    that round, and the round before is deleted.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    current = stages.put(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct())
    before = _signature(current)
    while before[0]:
        following = stages.put(_small_star(_large_star(current)))
        stages.drop(current)
        current, after = following, _signature(following)
        if after == before:
            break
        before = after
    return current


def _large_star(links: DataFrame) -> DataFrame:
    """Every larger neighbour of a node is linked to the smallest node around it."""
    both = links.union(links.select("root", "node"))
    least = both.groupBy("node").agg(F.min("root").alias("_m"))
    hub = F.least("_m", "node")
    return both.join(least, "node").where(F.col("root") > F.col("node")).select(F.col("root").alias("node"), hub.alias("root")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Every smaller neighbour of a node is linked to the smallest of them, and so is the node."""
    least = links.groupBy("node").agg(F.min("root").alias("_m"))
    moved = links.join(least, "node").where(F.col("root") != F.col("_m")).select(F.col("root").alias("node"), F.col("_m").alias("root"))
    return moved.union(least.select("node", F.col("_m").alias("root"))).distinct()


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
