"""Connected components of a graph whose edges are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """Return node and component, its smallest reachable node, for every node of the edges (columns a and b).

    Each round hangs the larger neighbours of every node on its smallest neighbour, then the smaller ones, until the
    edges are stars around the smallest nodes. The number of rounds grows with the logarithm of the longest path.
    Edges are stored between rounds, so a lost executor costs one round at most. Loops and repeated edges are fine.
    """
    edges, last = _oriented(edges.select("a", "b")), None
    while True:
        edges = _small_star(_large_star(edges)).checkpoint()
        hashed = F.xxhash64("a", "b").cast("decimal(38,0)")
        now = edges.agg(F.count("*"), F.sum(hashed)).first()
        if now == last:
            break
        last = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _oriented(edges: DataFrame) -> DataFrame:
    """Each edge once, from the larger to the smaller node."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    nearest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    return _oriented(both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    nearest = edges.groupBy("a").agg(F.min("b").alias("root"))
    moved = edges.join(nearest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return _oriented(moved.union(nearest))
