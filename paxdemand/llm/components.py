"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from paxdemand.llm.shared import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node it reaches.

    ``links`` has two long columns ``a`` and ``b``; direction, repeats and
    self-links do not matter. Returns ``node`` and ``root`` for every node with
    a link to another; an empty table gives an empty table.

    Alternates large-star and small-star steps, which rewire each node to its
    smallest neighbour until only stars are left. Every step is an aggregate
    and a join on the node, so a node with very many links is pre-aggregated in
    each task and its join partition can be split.
    """
    edges = staged(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    state = _fingerprint(edges)
    while state[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = staged(small.union(lowest.select("a", F.col("low").alias("b"))).distinct(), "links")
        before, state = state, _fingerprint(edges)
        if state == before:
            break
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)


def _fingerprint(edges: DataFrame) -> tuple:
    """Number of links and an order-free checksum: equal when a step changed nothing."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
