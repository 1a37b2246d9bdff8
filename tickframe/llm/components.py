"""Connected components of a link table, without gathering any group in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.session import materialize


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _hook(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie neighbours of each node to the smallest node near it.

    With ``larger`` the neighbours above the node move; without, those below
    it and the node itself. Both keep every component connected.
    """
    near = _both_ways(edges) if larger else edges
    least = near.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    tied = near.join(least, "u")
    if larger:
        moved = tied.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = tied.select(F.col("v").alias("u"), F.col("m").alias("v")).union(
            least.select("u", F.col("m").alias("v")))
    return moved.where("u <> v").distinct()


def components(links: DataFrame) -> DataFrame:
    """Label each linked node with the smallest node it can reach.

    ``links`` has two columns of integer node ids. Returns (node, label), one
    row for each node that has a link to another one; self-links, nulls and
    repeated links are ignored, and an empty table gives an empty result.
    Links are rewired towards the smallest node in alternating passes until
    nothing moves, which takes a number of passes that grows with the
    logarithm of the longest chain. The number of links never grows.
    """
    a, b = links.columns[:2]
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct()
    edges, before = materialize(edges, "links"), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("label")).union(
                edges.select("v", "v").distinct())
        before = now
        edges = materialize(_hook(_hook(edges, larger=True), larger=False), "links")
