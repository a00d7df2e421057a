"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastro.operators.lineage import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for the nodes of ``links(a, b)``: the smallest node each can reach.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows. Links stay
    in tables and never grow in number; rounds grow with the logarithm of the
    longest chain.
    """
    stars = links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    before, stars = None, cut_lineage(stars.distinct())
    while before != (now := _state(stars)):
        before = now
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        stars = _with_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        hubs = _with_smallest(stars.distinct())
        moved = hubs.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a > b")
        stars = cut_lineage(moved.unionByName(hubs.select("a", F.col("least").alias("b"))).distinct())
    roots = stars.select(F.col("b").alias("node")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )


def _with_smallest(links: DataFrame) -> DataFrame:
    """The links with ``least``, the smallest among node ``a`` and its neighbours."""
    smallest = links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    return links.join(smallest, "a")


def _state(links: DataFrame) -> tuple:
    """A digest that changes with the set of links."""
    digest = F.xxhash64("a", "b").cast("decimal(38,0)")
    return tuple(links.agg(F.count("*"), F.sum(digest)).first())
