"""Approximate nearest neighbours by a forest of random-projection trees.

Vectors are dealt into shards that one task can hold.  Each shard grows a few trees whose
nodes halve their rows along a random direction.  One priority queue over all trees of a
shard hands a query the most promising leaves first, until enough rows are collected; their
scores are then computed exactly.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FOUND = "query_id long, vec_id long, score double"
# A query meets most leaves and keeps k rows of each until the best are picked.
QUERIES_AT_ONCE = 500


class Forest:
    """Trees over the rows of one matrix; nodes are numbered across all trees."""

    def __init__(self, rows: np.ndarray, trees: int, leaf_rows: int, rng: np.random.Generator):
        self.directions: list[np.ndarray] = []
        self.nodes: list[tuple[int, float, int, int] | np.ndarray] = []
        self.rows, self.leaf_rows, self.rng = rows, leaf_rows, rng
        self.roots = [self._grow(np.arange(len(rows))) for _ in range(trees)]

    def _grow(self, members: np.ndarray) -> int:
        number = len(self.nodes)
        self.nodes.append(members)
        if len(members) > self.leaf_rows:
            direction = self.rng.standard_normal(self.rows.shape[1])
            places = self.rows[members] @ direction
            # Halving by rank also splits rows that are all alike.
            order, half = np.argsort(places, kind="stable"), len(members) // 2
            middle = (places[order[half - 1]] + places[order[half]]) / 2
            self.directions.append(direction)
            split = len(self.directions) - 1
            below, above = self._grow(np.sort(members[order[:half]])), self._grow(np.sort(members[order[half:]]))
            self.nodes[number] = (split, middle, below, above)
        return number

    def leaves(self, places: list[float], wanted: int) -> list[int]:
        """Leaves for a query, given its places along all directions, nearest first.

        A node's priority is the largest distance by which the query lies on the wrong
        side of a split above it.
        """
        queue, found = [(0.0, root) for root in self.roots], []
        while queue and wanted > 0:
            wrong, number = heapq.heappop(queue)
            node = self.nodes[number]
            if isinstance(node, tuple):
                split, middle, below, above = node
                side = places[split] - middle
                heapq.heappush(queue, (max(wrong, side), below))
                heapq.heappush(queue, (max(wrong, -side), above))
            else:
                found.append(number)
                wanted -= len(node)
        return found


def _largest(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers of the ``k`` largest values of each row; ties to the left."""
    if scores.shape[1] <= k:
        return tuple(x.ravel() for x in np.indices(scores.shape))
    least = np.partition(scores, -k, axis=1)[:, -k, None]
    above, level = scores > least, scores == least
    return np.nonzero(above | (level & (np.cumsum(level, axis=1) <= k - above.sum(1, keepdims=True))))


def search(
    rows: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int, forest: Forest, wanted: int
) -> pd.DataFrame:
    """The ``k`` rows of largest inner product with each query among its leaves' rows.

    ``ids`` must be in ascending order.  Memory beyond the result is bounded, whatever the number of queries.
    """
    steps = [slice(i, i + QUERIES_AT_ONCE) for i in range(0, len(queries), QUERIES_AT_ONCE)]
    return pd.concat([_search_few(rows, ids, queries[s], query_ids[s], k, forest, wanted) for s in steps])


def _search_few(
    rows: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int, forest: Forest, wanted: int
) -> pd.DataFrame:
    places = queries @ np.array(forest.directions or [np.zeros(rows.shape[1])]).T
    visitors: dict[int, list[int]] = {}
    for i, place in enumerate(places.tolist()):
        for leaf in forest.leaves(place, wanted):
            visitors.setdefault(leaf, []).append(i)
    parts = []
    for leaf, visiting in visitors.items():
        members, visiting = forest.nodes[leaf], np.array(visiting)
        scores = queries[visiting] @ rows[members].T
        scores[query_ids[visiting][:, None] == ids[members]] = -np.inf
        i, j = _largest(scores, k)
        parts.append(np.column_stack([visiting[i], members[j], scores[i, j]]))
    found = np.concatenate(parts)
    found = found[np.lexsort((found[:, 1], -found[:, 2], found[:, 0]))]
    query, row = found[:, 0].astype(int), found[:, 1].astype(int)
    new = np.append(True, (query[1:] != query[:-1]) | (row[1:] != row[:-1])) & np.isfinite(found[:, 2])
    query, row = query[new], row[new]
    first = np.searchsorted(query, query)
    best = np.arange(len(query)) - first < k
    query, row = query[best], row[best]
    exact = (queries[query] * rows[row]).sum(1)
    return pd.DataFrame({"query_id": query_ids[query], "vec_id": ids[row], "score": exact})


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, one at least not zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    trees: int = 4,
    leaf_rows: int = 512,
    search_share: float = 1.25,
    shard_rows: int = 50_000,
    query_rows: int = 20_000,
    seed: int = 5,
) -> DataFrame:
    """The ``k`` vectors of largest inner product with each query, except itself.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, ties to the smaller
    ``vec_id``; a query with fewer candidates gets all it has.  Vectors that are null, zero
    or hold null or non-finite components take no part, nor do null ids.  Vectors of
    different lengths never meet.  Ids that repeat count once, with their best score.

    A query collects leaves that hold ``search_share`` times its shard's rows over all trees.
    Data without clusters need a large share for a high recall; where neighbours are close, a
    few hundredths do.  A task holds ``shard_rows`` vectors and ``query_rows`` queries.
    """

    def prepared(df: DataFrame) -> DataFrame:
        good = df.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
        return good.where(F.col("id").isNotNull() & usable(F.col("v"))).withColumn("dims", F.size("v"))

    rows, asked = prepared(vectors), prepared(queries)
    shards = max(1, math.ceil(rows.count() / shard_rows))
    blocks = max(1, math.ceil(asked.count() / query_rows))
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    key = ["dims", "shard", "block"]
    stored = rows.withColumn("shard", deal(shards)).withColumn("block", every(blocks))
    wanted = asked.withColumn("block", deal(blocks)).withColumn("shard", every(shards))

    def search_shard(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        left = left.sort_values("id", kind="stable")
        data = np.stack(left["v"].to_numpy())
        forest = Forest(data, trees, leaf_rows, np.random.default_rng(seed))
        share = math.ceil(search_share * len(data))
        return search(
            data, left["id"].to_numpy(), np.stack(right["v"].to_numpy()), right["id"].to_numpy(), k, forest, share
        )

    found = stored.groupBy(key).cogroup(wanted.groupBy(key)).applyInPandas(search_shard, FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (
        found.groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
