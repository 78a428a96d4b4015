"""Graph algorithms over the booked route network, as iterated joins.

The graph is the set of distinct directed routes (edges) between airport
codes (nodes), aggregated from the legs first: routes are few next to legs,
so every iteration joins small tables.  Each iteration is one join and one
aggregation; lineage is cut with reliable checkpoints every few rounds so a
lost executor replays at most those rounds.  The driver only sees one count
per round to decide convergence.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxdemand.operators.lineage import cut_lineage

CHECKPOINT_EVERY = 4


def route_edges(legs: DataFrame, weighted: bool = False) -> DataFrame:
    """Distinct directed edges ``src -> dst`` from leg rows (origin, destination);
    with ``weighted`` the number of legs per edge is kept as ``w``."""
    pairs = legs.select(F.col("origin").alias("src"), F.col("destination").alias("dst"))
    if weighted:
        return pairs.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("w"))
    return pairs.distinct()


def min_hops(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Breadth-first search: fewest edges from any source to each reachable node.

    ``sources`` has a column ``node``.  Returns ``node, hops`` for sources
    (0) and every node reachable from them.
    """
    edges = cut_lineage(edges)
    visited = cut_lineage(sources.select("node").distinct().withColumn("hops", F.lit(0)))
    frontier = visited
    rounds = 0
    while True:
        rounds += 1
        step = (
            frontier.join(edges, frontier["node"] == edges["src"])
            .select(F.col("dst").alias("node"))
            .distinct()
            .join(visited.select("node"), "node", "left_anti")
            .withColumn("hops", F.lit(rounds))
        )
        step = cut_lineage(step)
        if step.isEmpty():
            break
        visited = visited.unionByName(step)
        if rounds % CHECKPOINT_EVERY == 0:
            visited = cut_lineage(visited)
        frontier = step
    return visited.select(F.col("node"), F.col("hops").cast("int").alias("hops"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its undirected component.

    Min-label propagation: each round a node takes the smallest label among
    itself and its neighbours; it stops when no label changes.  Returns
    ``node, component``.
    """
    both = edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    ).distinct()
    both = cut_lineage(both)
    labels = both.select(F.col("src").alias("node")).distinct().withColumn("label", F.col("node"))
    labels = cut_lineage(labels)
    for i in count(1):
        offers = both.join(labels, both["src"] == labels["node"]).select(
            F.col("dst").alias("node"), F.col("label")
        )
        updated = offers.unionByName(labels).groupBy("node").agg(F.min("label").alias("label"))
        updated = cut_lineage(updated) if i % CHECKPOINT_EVERY == 0 else updated.cache()
        changed = updated.join(labels.withColumnRenamed("label", "old"), "node").where(
            F.col("label") != F.col("old")
        )
        moved = not changed.isEmpty()
        labels.unpersist()
        labels = updated
        if not moved:
            break
    return labels.select("node", F.col("label").alias("component"))


def page_rank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-11,
              rounds_per_job: int = 4) -> DataFrame:
    """Weighted PageRank with dangling nodes spread uniformly.

    ``edges`` has ``src, dst, w`` (w > 0, self-loops allowed).  Returns the
    unique ``rank`` with rank(v) = (1-d)/N + d * (sum over u with out-weight
    W(u) > 0 of rank(u) w(u,v) / W(u) + sum over dangling u of rank(u) / N),
    which sums to 1.

    When dangling mass is spread like the teleport vector (uniformly), that
    solution is the normalised solution of the leaky system
    x = (1-d)/N + d * P^T x, in which dangling nodes simply lose their mass.
    The leaky system needs no per-round scalar, so ``rounds_per_job`` rounds
    (one join and one aggregation each) chain into one plan; each job ends
    with a reliable checkpoint and one aggregate of the largest change.  The
    final normalisation is one more scalar.
    """
    nodes = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_weight"))
    trans = cut_lineage(
        edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_weight")).alias("p"))
    )
    nodes = cut_lineage(nodes)
    n = nodes.count()
    if not n:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    base = (1.0 - damping) / n
    zero = nodes.select("node", F.lit(0.0).alias("c"))
    x = cut_lineage(nodes.select("node", F.lit(1.0 / n).alias("x")))
    while True:
        start = x
        for _ in range(rounds_per_job):
            sent = trans.join(x.select(F.col("node").alias("src"), "x"), "src").select(
                F.col("dst").alias("node"), (F.col("x") * F.col("p")).alias("c")
            )
            # Every node appears (with 0 when nothing flows in); one shuffle
            # per round.
            x = sent.unionByName(zero).groupBy("node").agg(
                (F.lit(base) + F.lit(damping) * F.sum("c")).alias("x")
            )
        x = cut_lineage(x)
        delta = x.join(start.withColumnRenamed("x", "x0"), "node").agg(
            F.max(F.abs(F.col("x") - F.col("x0")))
        ).first()[0]
        if delta is None or delta < tol:
            break
    total = x.agg(F.sum("x")).first()[0]
    return x.select("node", (F.col("x") / F.lit(total)).alias("rank"))
