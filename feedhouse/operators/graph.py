"""Connected components of an undirected graph held as an edge DataFrame.

Alternating large-star and small-star rounds (Kiveris et al., "Connected Components in
MapReduce and Beyond", SoCC 2014): each round is a grouped ``min`` and a join, the edge set
shrinks towards one star per component centred on its smallest vertex, and the number of
rounds grows with the logarithm of the component size rather than its diameter. Each round's
edges are checkpointed to the shared checkpoint folder, which cuts the lineage and survives
the loss of an executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.session import shared_root


def _canonical(df: DataFrame, x: str, y: str) -> DataFrame:
    return (df.select(F.least(x, y).alias("a"), F.greatest(x, y).alias("b"))
            .where(F.col("a") != F.col("b")).distinct())


def _both_ways(e: DataFrame) -> DataFrame:
    return e.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        e.select(F.col("b").alias("u"), F.col("a").alias("v")))


def _large_star(e: DataFrame) -> DataFrame:
    """Link every larger neighbour of each vertex to the smallest vertex of its neighbourhood.

    A component's centre has an edge to each of its vertices. The minima are checkpointed because Spark
    splits such a hot key only if both sides of the join are exchanged just for it.
    """
    sym = _both_ways(e)
    mins = sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")).checkpoint()
    linked = sym.where(F.col("v") > F.col("u")).join(mins, "u")
    return _canonical(linked, "v", "m")


def _small_star(e: DataFrame) -> DataFrame:
    """Link each vertex and its smaller neighbours to the smallest of them."""
    mins = e.groupBy("b").agg(F.min("a").alias("m"))
    spokes = e.join(mins, "b").select(F.col("a").alias("x"), "m").unionByName(
        mins.select(F.col("b").alias("x"), "m"))
    return _canonical(spokes, "x", "m")


def connected_components(edges: DataFrame, src: str, dst: str, max_rounds: int = 200) -> DataFrame:
    """(vertex, component) for every vertex on an edge; a component is named by its smallest
    vertex in the ids' natural (binary string) order."""
    shared_root(edges.sparkSession)
    e = _canonical(edges, src, dst).checkpoint()
    n = e.count()
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(e)).checkpoint()
        m = nxt.count()
        if m == n and nxt.join(e, ["a", "b"], "left_anti").isEmpty():
            e = nxt
            break
        e, n = nxt, m
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    sym = _both_ways(e)
    return sym.groupBy(F.col("u").alias("vertex")).agg(
        F.least(F.min("v"), F.col("u")).alias("component"))


def undirected_degree(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Distinct neighbours of every vertex, an edge listed from both sides counting once."""
    sym = _both_ways(_canonical(edges, src, dst))
    return sym.groupBy(F.col("u").alias("vertex")).agg(F.count("*").alias("degree"))
