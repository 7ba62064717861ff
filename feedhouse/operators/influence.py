"""PageRank over lists of links.

With damping d and n vertices, the rank r(v) = (1 - d) / n + d * (S(v) + D / n) has the mass D of vertices without links
only in a factor common to all. So s = 1 + d * S(s) is solved instead, and r = s / sum(s). This needs no sum over all vertices
in each step, and the ranks add up to 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.session import shared_root


def page_rank(lists: DataFrame, vertex: str, links: str, damping: float = 0.85, tolerance: float = 2e-4,
              steps_at_once: int = 8, max_steps: int = 400) -> DataFrame:
    """(vertex, rank) for every vertex that links or is linked.

    ``lists`` has one row for each linking vertex with the array of the distinct vertices it links to. Ranks are joined to
    whole lists, so both sides of that join have unique keys, and shares are summed before they are exchanged: a vertex that
    a third of all others link to is no hot key. The steps end when no rank changed by more than ``tolerance``, relative to
    itself, in the last one; with a damping of 0.85 that leaves an error of about six times as much.
    """
    shared_root(lists.sparkSession)
    lists = (lists.where(F.size(links) > 0).select(F.col(vertex).alias("u"), F.col(links).alias("links"))
             .repartition("u").checkpoint())
    linked = lists.select(F.explode("links").alias("u")).distinct().withColumn("s", F.lit(1.0)).checkpoint()

    def step(known: DataFrame) -> DataFrame:
        # A vertex that nobody links to keeps its 1 and needs no row.
        share = damping * F.coalesce("s", F.lit(1.0)) / F.size("links")
        return (lists.join(known, "u", "left").select(F.explode("links").alias("v"), share.alias("share"))
                .groupBy(F.col("v").alias("u")).agg((F.sum("share") + 1).alias("s")))

    for _ in range(0, max_steps, steps_at_once):
        for _ in range(steps_at_once - 1):
            linked = step(linked)
        before = linked.checkpoint()
        linked = step(before).checkpoint()
        change = linked.join(before.withColumnRenamed("s", "old"), "u").agg(F.max(F.abs(F.col("s") / F.col("old") - 1))).first()[0]
        if (change or 0.0) <= tolerance:
            break
    else:
        raise RuntimeError(f"ranks still change by {change} after {max_steps} steps")
    ranks = linked.unionByName(lists.select("u").join(linked, "u", "left_anti").withColumn("s", F.lit(1.0)))
    total = ranks.agg(F.sum("s")).first()[0]
    return ranks.select(F.col("u").alias(vertex), (F.col("s") / F.lit(total)).alias("rank"))
