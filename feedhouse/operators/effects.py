"""Additive effects of raters and items on ratings: a ridge regression with one value for each.

With mean m, the effects a(u) and q(i) minimise the sum of (value - m - a(u) - q(i))^2 over all ratings plus
``penalty`` times the sum of all squared effects. Given q, every a(u) is a plain fraction, which leaves linear equations S q = c
in the items alone. These are solved by conjugate gradients. As S is at least ``penalty`` times the identity, no q is further
from the solution than the length of the residual c - S q over ``penalty``, so the steps can end at a known error.
"""

from __future__ import annotations

from math import sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.session import shared_root


def item_effects(ratings: DataFrame, rater: str, item: str, value: str, penalty: float = 5.0, tolerance: float = 1e-4,
                 max_steps: int = 300) -> DataFrame:
    """(item, n, mean, adjusted) of every item, where ``adjusted`` is m + q(i), off by at most ``tolerance``.

    Rows without a rater, an item or a value don't count. Every other row does, also several by one rater for one item. An item
    with a large share of all rows is no hot key: sums are taken before rows are exchanged, and the joined tables are
    checkpointed, so that Spark may split them.
    """
    shared_root(ratings.sparkSession)
    pairs = (ratings.select(F.col(rater).alias("u"), F.col(item).alias("i"), F.col(value).cast("double").alias("v")).dropna()
             .groupBy("u", "i").agg(F.count("*").alias("n"), F.sum("v").alias("v")).checkpoint())
    total = pairs.agg(F.sum("v") / F.sum("n")).first()[0] or 0.0
    off = F.sum(F.col("v") - F.col("n") * total)
    raters = pairs.groupBy("u").agg((F.sum("n") + penalty).alias("weight"), off.alias("off")).checkpoint()
    items = pairs.groupBy("i").agg(F.sum("n").alias("n"), F.sum("v").alias("v"), off.alias("off")).checkpoint()
    links = pairs.select("u", "i", "n")

    def through_raters(by_rater: DataFrame) -> DataFrame:
        """(i, back): what the sums ``off`` of the raters take from each item."""
        return (links.join(by_rater.select("u", (F.col("off") / F.col("weight")).alias("a")), "u")
                .groupBy("i").agg(F.sum(F.col("n") * F.col("a")).alias("back")))

    weight = F.col("n") + penalty
    first = items.join(through_raters(raters), "i").select("i", "n", (F.col("off") - F.col("back")).alias("r"))
    state = first.select("i", "n", F.lit(0.0).alias("q"), "r", (F.col("r") / weight).alias("p")).checkpoint()
    left, fit = state.agg(F.sum(F.col("r") * F.col("r")), F.sum(F.col("r") * F.col("r") / weight)).first()
    for _ in range(max_steps):
        if sqrt(left or 0.0) <= penalty * tolerance:
            break
        sums = links.join(state.select("i", "p"), "i").groupBy("u").agg(F.sum(F.col("n") * F.col("p")).alias("off"))
        back = through_raters(sums.join(raters.select("u", "weight"), "u"))
        moved = state.join(back, "i").withColumn("s", weight * F.col("p") - F.col("back")).drop("back").checkpoint()
        step = fit / moved.agg(F.sum(F.col("p") * F.col("s"))).first()[0]
        r = F.col("r") - step * F.col("s")
        left, better = moved.agg(F.sum(r * r), F.sum(r * r / weight)).first()
        state = moved.select("i", "n", (F.col("q") + step * F.col("p")).alias("q"), r.alias("r"),
                             (r / weight + (better / fit) * F.col("p")).alias("p"))
        fit = better
    else:
        raise RuntimeError(f"effects may still be off by {sqrt(left) / penalty} after {max_steps} steps")
    return items.join(state.select("i", "q"), "i").select(
        F.col("i").alias(item), "n", (F.col("v") / F.col("n")).alias("mean"), (F.col("q") + total).alias("adjusted"))
