"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .corpus import stage


def _towards_least(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours to the least node among a node and its neighbours.

    With ``larger`` the neighbours above the node move, else those below it and itself.
    """
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    if not larger:
        both = both.where("v < u")
    least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("least"))
    moved = both.join(least, "u")
    if larger:
        moved = moved.where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    else:
        kept = least.select("u", F.col("least").alias("v"))
        moved = moved.select(F.col("v").alias("u"), F.col("least").alias("v")).unionByName(kept)
    return moved.where("u != v").distinct()


def connected_components(edges: DataFrame, u: str = "u", v: str = "v") -> DataFrame:
    """(node, root) for every node with an edge to another; the root is the least node.

    Each turn replaces edges by edges to smaller nodes, first for larger and then for
    smaller neighbours, until only stars are left.  No task ever holds a component.
    """
    now = stage(edges.select(F.col(u).alias("u"), F.col(v).alias("v")).where("u != v").distinct(), "edges")
    mark = F.struct(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")))
    before = None
    while True:
        now = stage(_towards_least(_towards_least(now, larger=True), larger=False), "edges")
        seen = now.agg(mark).first()[0]
        if seen == before:
            break
        before = seen
    leaves = now.select(F.greatest("u", "v").alias("node"), F.least("u", "v").alias("root"))
    return leaves.unionByName(leaves.select(F.col("root").alias("node"), "root")).distinct()
