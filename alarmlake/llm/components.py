"""Connected components of a graph given as an edge table, as repeated joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alarmlake.session import materialize


def _least(edges: DataFrame) -> DataFrame:
    """Each node ``a`` with the smallest node it is linked to."""
    return edges.groupBy("a").agg(F.min("b").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    centre = _least(both).select("a", F.least("a", "least").alias("least"))
    return both.where("b > a").join(centre, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them."""
    centre = _least(edges)
    moved = edges.join(centre, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(centre.select("a", F.col("least").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of the edges ``a``, ``b``; the component is its smallest node.

    The alternating star method: the edges of each round are written to the checkpoint folder, and
    rounds end when a round changes nothing, after about the logarithm of the longest path. Edges
    with a null end and loops are ignored; nodes without edges do not appear.
    """
    edges = materialize(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if found == state or not found[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = found
        edges = materialize(_small_star(_large_star(edges)))
