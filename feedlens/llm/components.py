"""Connected components of a table of links, without bringing links together in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.session import cut_lineage


def stars(links: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each node to the smallest node around it: the larger neighbours, or
    the node itself and the smaller ones."""
    sides = links.select("a", "b") if not larger else links.select("a", "b").union(links.select("b", "a"))
    least = sides.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    joined = sides.join(least, "a")
    moved = joined.where("b > a" if larger else "b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = least.select("a", F.col("least").alias("b"))
    return moved.union(own).where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b); a component is its smallest node.

    Links are moved towards smaller nodes until every node is linked to its component alone,
    which takes a number of rounds that grows with the logarithm of the longest chain.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    state = None
    while True:
        links = cut_lineage(stars(stars(links, larger=True), larger=False))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    found = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found.union(found.select("component", "component").distinct())
