"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregao.llm.common import cut


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Alternates two steps until only stars are left: every node links its larger neighbours, then its
    smaller ones, to the smallest node it knows. Both reduce to a minimum per node, which is
    combined before the shuffle, and a join; no node's neighbours meet in one place.
    """
    def towards_smallest(edges: DataFrame, upwards: bool) -> DataFrame:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if upwards else \
            edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        moved = both.where("b > a") if upwards else both
        out = moved.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        if not upwards:
            out = out.union(least.select("a", F.col("least").alias("b")))
        return out.where("a <> b").distinct()

    def are_stars(edges: DataFrame) -> bool:
        """Whether every node has either one edge to a smaller node or only edges from larger ones."""
        ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(edges.select("b", F.lit(0), F.lit(1)))
        return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").isEmpty()

    edges = links.where("a <> b").select("a", "b")
    while True:
        edges = cut(towards_smallest(towards_smallest(edges, True), False))
        if are_stars(edges):
            break
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(stars.select(F.col("component").alias("node"), "component").distinct())
