"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burnscape.session import materialize


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("root"))
    return both.where("b > a").join(smallest, "a").select(F.col("root").alias("a"), "b").where("a < b").distinct()


def _through_smaller(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("b").agg(F.min("a").alias("root"))
    linked = edges.join(smallest, "b").select("root", F.explode(F.array("a", "b")).alias("b"))
    return linked.select(F.col("root").alias("a"), "b").where("a < b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node that has an edge.

    ``edges`` has the columns ``a`` and ``b``; direction, repeats and loops don't matter.
    Returns ``node`` and ``root``.  Nodes without an edge to another node are absent.

    Alternates two star operations until the edges no longer change, which takes a number
    of passes logarithmic in the graph's size even for long chains.  Each pass is written
    to the checkpoint folder, so a lost executor costs one pass at most.
    """
    ordered = edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()
    current, before = materialize(ordered, "edges"), None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return current.select(F.col("b").alias("node"), F.col("a").alias("root")).union(
                current.select("a", "a").distinct()
            )
        before = state
        current = materialize(_through_smaller(_to_smallest(current)), "edges")
