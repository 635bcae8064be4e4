"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleet_health.sources.storage import cut_lineage


def _settled(edges: DataFrame) -> bool:
    """True when every node is either a root or hangs on one root."""
    ends = F.array(
        F.struct(F.col("a").alias("node"), F.lit(1).alias("hangs"), F.lit(0).alias("holds")),
        F.struct(F.col("b").alias("node"), F.lit(0).alias("hangs"), F.lit(1).alias("holds")),
    )
    nodes = edges.select(F.inline(ends)).groupBy("node").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds"))
    return nodes.filter("hangs + holds > 1").count() == 0


def connect(links: DataFrame, rounds: int = 50) -> DataFrame:
    """Smallest reachable node of every linked node: (node, root).

    ``links`` holds pairs (a, b) of long ids in any order.  Each round hangs
    every node's larger neighbours, and then the node itself with its smaller
    ones, on the smallest node it knows, until all point to their root.  The
    number of rounds grows with the logarithm of the longest chain.
    """
    edges = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    for _ in range(rounds):
        edges = cut_lineage(edges)
        if _settled(edges):
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        both = edges.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        # Of a node's links, those to larger nodes move to its root; the one to the root itself stays.
        hung = both.join(least, "a").filter("b > a or b = root").select(F.greatest("a", "b").alias("a"), F.col("root").alias("b"))
        smallest = hung.groupBy("a").agg(F.min("b").alias("root"))
        moved = F.when(F.col("b") == F.col("root"), F.col("a")).otherwise(F.col("b"))
        edges = hung.join(smallest, "a").select(moved.alias("a"), F.col("root").alias("b")).distinct()
    raise RuntimeError(f"components did not settle within {rounds} rounds")
