"""Nearest neighbours by cosine, with a vantage-point tree in each shard."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window as W, functions as F

LEAF = 128


@dataclass
class Node:
    """``members`` in a leaf; else a vantage point, the median distance from it and both sides."""

    members: np.ndarray
    vantage: np.ndarray | None = None
    radius: float = 0.0
    inner: Node | None = None
    outer: Node | None = None


def build_tree(points: np.ndarray, members: np.ndarray) -> Node:
    """Split unit vectors by their distance from one of them until ``LEAF`` are left."""
    if len(members) <= LEAF:
        return Node(members)
    vantage = points[members[len(members) // 2]]
    distance = np.linalg.norm(points[members] - vantage, axis=1)
    order = np.argsort(distance, kind="stable")
    half = len(members) // 2
    inner, outer = build_tree(points, members[order[:half]]), build_tree(points, members[order[half:]])
    return Node(members[:0], vantage, float(distance[order[half]]), inner, outer)


class Search:
    """The ``k`` nearest points of one shard for a block of queries, all unit vectors.

    A subtree is left out when its triangle-inequality bound times ``factor``
    exceeds the distance of the k-th nearest point so far. Factor 1 is exact; a
    larger one skips more.
    """

    def __init__(self, points: np.ndarray, queries: np.ndarray, k: int, factor: float):
        self.points, self.queries, self.k, self.factor = points, queries, k, factor
        self.best = np.full((len(queries), k), np.inf)
        self.found: list[tuple[np.ndarray, np.ndarray]] = []

    def visit(self, node: Node, at: np.ndarray) -> None:
        if not len(at):
            return
        if node.vantage is None:
            product = self.queries[at] @ self.points[node.members].T
            distance = np.sqrt(np.maximum(0, 2 - 2 * product))
            merged = np.hstack([self.best[at], distance])
            merged.partition(self.k - 1, axis=1)
            self.best[at] = merged[:, : self.k]
            rows, columns = np.nonzero(distance <= self.best[at].max(axis=1)[:, None] + 1e-6)
            self.found.append((at[rows], node.members[columns]))
            return
        gap = np.linalg.norm(self.queries[at] - node.vantage, axis=1) - node.radius
        for near, far, side in ((node.inner, node.outer, gap <= 0), (node.outer, node.inner, gap > 0)):
            mine, bound = at[side], np.abs(gap[side])
            self.visit(near, mine)
            self.visit(far, mine[bound * self.factor <= self.best[mine].max(axis=1) + 1e-6])

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Query and point numbers of all points that may be among the nearest."""
        self.visit(build_tree(self.points, np.arange(len(self.points))), np.arange(len(self.queries)))
        rows, members = (np.concatenate(x) for x in zip(*self.found))
        distance = np.sqrt(np.maximum(0, 2 - 2 * np.einsum("ij,ij->i", self.queries[rows], self.points[members])))
        keep = distance <= self.best[rows].max(axis=1) + 1e-6
        return rows[keep], members[keep]


def usable(vector: Column) -> Column:
    """A vector with a direction: not null, all components finite, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(
    vectors: DataFrame, queries: Column, k: int = 5, factor: float = 1.0, shard_rows: int = 8192, block_rows: int = 16384
) -> DataFrame:
    """The ``k`` nearest other vectors by cosine for each row that ``queries`` selects.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    the smaller vec_id, and a query with fewer candidates has fewer rows. Rows
    without a usable vector take no part; vectors of different lengths don't
    meet. An empty table gives an empty result.

    Every vector is in one shard of about ``shard_rows``; a task searches one
    shard for one block of queries. Of equal vectors only the k + 1 smallest ids
    can be among k nearest, so the rest needn't go to a shard.
    """
    rows = vectors.where(usable(F.col("embedding"))).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("embedding"), queries.alias("asks"), F.size("embedding").alias("width")
    )
    first = F.row_number().over(W.partitionBy("embedding").orderBy("vec_id"))
    points = rows.select("vec_id", "embedding", "width").withColumn("n", first).where(F.col("n") <= k + 1).drop("n")
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = -(-total // shard_rows) or 1, -(-asking // block_rows) or 1
    number = F.xxhash64("vec_id")
    left = points.select(
        "width", F.pmod(number, F.lit(shards)).alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "vec_id", "embedding"
    )
    right = rows.where("asks").select(
        "width", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"),
        F.pmod(number, F.lit(blocks)).cast("int").alias("block"), "vec_id", "embedding",
    )

    def search(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if shard.empty or block.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        shard = shard.sort_values("vec_id")
        points, asked = (np.stack(x["embedding"].to_numpy()) for x in (shard, block))
        scaled = [x / np.abs(x).max(axis=1, keepdims=True) for x in (points, asked)]
        units = [x / np.linalg.norm(x, axis=1, keepdims=True) for x in scaled]
        rows, members = Search(*units, k + 1, factor).pairs()  # one more, as a query finds itself
        a, b = scaled[1][rows], scaled[0][members]
        score = (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))
        pairs = pd.DataFrame({"query_id": block["vec_id"].to_numpy()[rows], "vec_id": shard["vec_id"].to_numpy()[members], "score": score})
        pairs = pairs[pairs.query_id != pairs.vec_id].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        return pairs.groupby("query_id").head(k)

    keys = ["width", "shard", "block"]
    found = left.groupBy(keys).cogroup(right.groupBy(keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest vectors of every fiftieth row of ``embeddings``, among all rows."""
    return nearest_neighbours(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
