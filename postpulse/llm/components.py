"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node of ``links`` (columns ``a`` and ``b``, longs).

    Returns ``node`` and ``root``, a value that all nodes of a component share;
    links from a node to itself count for nothing.  Each round, every node
    hooks to its smallest neighbour and the links move to those neighbours.
    Nodes take part under a hashed name (a one-to-one mapping of longs), so
    long chains also shrink by a constant share a round.  A node with very
    many links is summed up before the shuffle, and joins of links with the
    saved hooks are ones whose large keys adaptive execution splits.
    """
    named = links.where("a != b").select(F.xxhash64("a").alias("a"), F.xxhash64("b").alias("b"))
    edges = saved(named.distinct(), "links")
    rounds: list[DataFrame] = []
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        hooks = saved(
            both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("up")),
            "hooks",
        )
        rounds.append(hooks)
        moved = edges.join(hooks, "a").select("up", "b")
        moved = moved.join(hooks.select(F.col("a").alias("b"), F.col("up").alias("other")), "b")
        moved = moved.where("up != other").select(F.least("up", "other").alias("a"), F.greatest("up", "other").alias("b"))
        edges = saved(moved.distinct(), "links")
    if not rounds:
        return links.sparkSession.createDataFrame([], "node long, root long")
    roots = rounds.pop()
    while rounds:
        above = roots.select(F.col("a").alias("up"), F.col("up").alias("top"))
        roots = saved(
            rounds.pop().join(above, "up", "left").select("a", F.coalesce("top", "up").alias("up")), "roots"
        )
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    nodes = saved(nodes.withColumn("a", F.xxhash64("node")), "nodes")
    return nodes.join(roots, "a").select("node", F.col("up").alias("root"))
