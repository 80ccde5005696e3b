"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.common import stored


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node in its neighbourhood."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.first("a"), F.min("b")).alias("root"))
    return (both.join(least, "a").where("b > a")
            .select(F.col("b").alias("a"), F.col("root").alias("b")).where("a > b").distinct())


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of these."""
    least = edges.groupBy("a").agg(F.min("b").alias("root"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.unionByName(least.select("a", F.col("root").alias("b"))).where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of the undirected edges (a, b) to the smallest node it can reach.

    Returns (node, root) for every node that is not the smallest of its component.
    Nodes may be of any type that Spark can order. Both steps of a pass work on
    neighbourhoods through aggregates and joins, so a node with very many neighbours
    is spread over tasks; the number of passes grows with the logarithm of the
    longest path.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a > b").distinct(), "components")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        edges = stored(_hang_smaller(_hang_larger(edges)), "components")
