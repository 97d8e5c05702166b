"""Connected components of an edge list, by rounds of joins that halve the depth of every tree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.staging import staged


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (its component's smallest node) for all nodes of ``edges`` (``a``, ``b``) but the roots.

    Every node first hangs under its smallest neighbour. Only the neighbours that a node has in common with others
    are left to connect, so a hub of many leaves costs one row a leaf, once.
    """
    links = edges.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    links = staged(links.distinct(), "links")
    parents = staged(links.groupBy("node").agg(F.min("root").alias("parent")), "parents")
    inner = links.join(parents, "node").select(F.col("root").alias("node"), F.col("parent").alias("root"))
    held = parents.join(links.select(F.col("root").alias("node")).distinct(), "node", "left_semi").toDF("node", "root")
    core = _connected(staged(inner.unionByName(held).where("node != root").distinct(), "links"))
    roots = core.toDF("parent", "root")
    leaves = parents.join(roots, "parent", "left").select("node", F.coalesce("root", "parent").alias("root"))
    return leaves.unionByName(core).groupBy("node").agg(F.min("root").alias("root"))


def _connected(links: DataFrame) -> DataFrame:
    """Each round hangs the larger neighbours of every node under its smallest neighbour, then the smaller ones
    and the node itself."""
    state = None
    while True:
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("least"))
        large = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        low = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(low, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        links = staged(small.unionByName(low.select("node", F.col("least").alias("root"))).where("node != root").distinct(), "links")
        # Links only ever move to smaller roots, so an unchanged sum means that nothing moved.
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == state:
            return links
        state = now
