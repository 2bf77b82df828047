"""Exact search for the vectors with the highest inner products.

Candidates are dealt into shards, each with a ball tree: every node knows the
centre and radius of its vectors, which bound the inner product of a query with
any of them. Nodes with the highest bound are visited first, and a branch is cut once its
bound lies below the query's k-th best score so far. Queries start with the
k-th score that they reach among a few long vectors, which all shards share.

Queries come in blocks, and each block meets each shard once, so memory does
not depend on the number of queries or candidates.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARD = 50_000
BLOCK = 20_000
LEAF = 512
PILOTS = 512


class Best:
    """The k best candidates of each query so far, ties to the smaller id."""

    def __init__(self, queries: int, k: int, least: np.ndarray):
        self.scores = np.full((queries, k), -np.inf)
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)
        self.least = least

    def bound(self) -> np.ndarray:
        """Scores below this can't be among the k best."""
        return np.maximum(self.least, self.scores[:, -1])

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        k = self.scores.shape[1]
        some = min(4 * k, scores.shape[1])
        kth = np.partition(scores, -min(k, scores.shape[1]), axis=1)[:, -min(k, scores.shape[1])]
        crowded = (scores >= kth[:, None]).sum(axis=1).max() > some
        at = np.argsort(-scores, axis=1)[:, :] if crowded else np.argpartition(-scores, some - 1, axis=1)[:, :some]
        scores = np.hstack([self.scores[rows], np.take_along_axis(scores, at, axis=1)])
        found = np.hstack([self.ids[rows], ids[at]])
        order = np.lexsort((found, -scores), axis=1)[:, :k]
        self.scores[rows] = np.take_along_axis(scores, order, axis=1)
        self.ids[rows] = np.take_along_axis(found, order, axis=1)


def visit(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, rows: np.ndarray, best: Best) -> None:
    """Search a ball tree node for the queries in ``rows``, building it on the way."""
    if len(vectors) <= LEAF or not vectors.shape[1]:  # nothing tells empty vectors apart
        scores = queries[rows] @ vectors.T
        scores[own[rows][:, None] == ids[None, :]] = -np.inf
        best.add(rows, scores, ids)
        return
    spread = vectors[:, np.argmax(vectors.var(axis=0))]
    order = np.argpartition(spread, len(spread) // 2)
    nodes = []
    for part in (order[: len(order) // 2], order[len(order) // 2 :]):
        centre = vectors[part].mean(axis=0)
        radius = np.sqrt(((vectors[part] - centre) ** 2).sum(axis=1).max())
        reach = queries[rows] @ centre + np.linalg.norm(queries[rows], axis=1) * radius
        nodes.append((part, reach + 1e-6 * np.abs(reach) + 1e-6))
    left_first = nodes[0][1] >= nodes[1][1]
    for first in (left_first, ~left_first):  # each query goes to its better side first
        for side, (part, reach) in zip((first, ~first), nodes, strict=True):
            hopeful = rows[side & (reach >= best.bound()[rows])]
            if len(hopeful):
                visit(vectors[part], ids[part], queries, own, hopeful, best)


def top_inner_products(vectors: DataFrame, key: str, vector: str, is_query: str, k: int) -> DataFrame:
    """Rows ``query_id, rank, <key>, score``: the k candidates with the highest inner product.

    ``is_query`` is a condition that tells which rows are queries; a row is no
    candidate for itself. Only vectors of the same length are compared, and
    vectors that are null or have null or non-finite parts take no part. Ties
    go to the smaller key. Scores are exact for whole numbers below 2^53.

    Rows that share a key are one item with several vectors: it is found once
    for a query, with the highest product of any of its vectors and the query's.
    It asks with the vectors of those of its rows that are queries.
    """
    whole = vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull()).select(
        F.col(key).cast("long").alias("id"),
        F.col(vector).cast("array<double>").alias("v"),
        F.coalesce(F.expr(is_query), F.lit(False)).alias("asks"),
    )
    sound = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = whole.where(sound).withColumn("size", F.size("v"))

    def amounts():
        """Rows, queries, and the most rows that share a key."""
        items = whole.groupBy("id").agg(F.count("*").alias("rows"), F.count_if("asks").alias("asking"))
        return [n or 0 for n in items.agg(F.sum("rows"), F.sum("asking"), F.max("rows")).first()]

    rows, asking, most = amounts()
    if most > 1:
        whole = whole.distinct()
        rows, asking, most = amounts()
    # So many best rows are sure to hold the k best items.
    depth = k * max(most, 1)
    shards, blocks = -(-rows // SHARD) or 1, -(-asking // BLOCK) or 1

    def numbers(count):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    shard, block = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    candidates = whole.select("size", shard.alias("shard"), numbers(blocks).alias("block"), "id", "v")
    queries = whole.where("asks").select("size", block.alias("block"), numbers(shards).alias("shard"), "id", "v")
    length = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    pilots = [np.array(r["v"]) for r in whole.orderBy(length.desc(), "id").select("v").limit(PILOTS).collect()]

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        own, ids = asked["id"].to_numpy(), held["id"].to_numpy()
        ask, hold = np.stack(asked["v"].to_list()), np.stack(held["v"].to_list())
        # Some pilots may be the query itself, but k other items are sure to reach this score.
        reached = depth + max(most, 1)
        known = [p for p in pilots if len(p) == ask.shape[1]]
        least = np.full(len(ask), -np.inf)
        if len(known) >= reached:
            least = np.partition(ask @ np.stack(known).T, -reached, axis=1)[:, -reached]
        best = Best(len(ask), depth, least)
        for start in range(0, len(ask), 2_000):
            visit(hold, ids, ask, own, np.arange(start, min(start + 2_000, len(ask))), best)
        found = best.scores > -np.inf
        return pd.DataFrame(
            {"query_id": np.repeat(own, found.sum(axis=1)), "id": best.ids[found], "score": best.scores[found]}
        )

    place = ["size", "shard", "block"]
    found = queries.groupBy(place).cogroup(candidates.groupBy(place)).applyInPandas(
        search, "query_id long, id long, score double"
    )
    if most > 1:
        found = found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(key), "score")


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The 5 best matches of every 50th embedding among all others.

    Components are scaled to whole numbers, floor(256 x), so scores are exact.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").where(finite).select("vec_id", whole.alias("whole"))
    best = top_inner_products(vectors, "vec_id", "whole", "vec_id % 50 = 0", k)
    return best.withColumn("score", F.col("score").cast("long"))
