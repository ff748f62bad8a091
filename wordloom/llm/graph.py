"""Connected components of an undirected graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm.lineage import cut, stored


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node with an edge to another node.

    ``component`` is the smallest node reachable.  Edges with a null end and
    edges from a node to itself are ignored; repeated edges count once.

    The graph is rewritten into stars: first every larger neighbour of a node is
    attached to the node's smallest neighbour, then every smaller one.  The two
    steps keep components whole and settle after a number of turns logarithmic in
    the longest path.  A step is one aggregate and one join on the edges.  The
    aggregate is stored before it is joined: Spark then knows its size and ships it
    if it is small, or else shuffles both sides anew, so that it can split the edges
    of a node with very many neighbours.
    """
    a, b = F.col(left), F.col(right)
    stars = cut(edges.where(a != b)
                .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    before = None
    while (now := _digest(stars)) != before:
        before = now
        stars = cut(_attach_smaller(_attach_larger(stars)))
    return (stars.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .union(stars.select("low", "low")).distinct())


def _digest(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
    return tuple(row)


def _attach_larger(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("high").alias("at"), F.col("low").alias("other")).union(
        edges.select("low", "high"))
    least = stored(both.groupBy("at").agg(F.least(F.col("at"), F.min("other")).alias("root")))
    return (edges.join(least, edges["low"] == least["at"])
            .select("high", F.col("root").alias("low")).distinct())


def _attach_smaller(edges: DataFrame) -> DataFrame:
    least = stored(edges.groupBy(F.col("high").alias("at")).agg(F.min("low").alias("root")))
    moved = (edges.join(least, edges["high"] == least["at"]).where(F.col("low") != F.col("root"))
             .select(F.col("low").alias("high"), F.col("root").alias("low")))
    return moved.union(least.select("at", "root")).distinct()
