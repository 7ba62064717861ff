"""Sketches and samples: approximate distinct counts and quantiles, heavy hitters, and a
deterministic stratified sample."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCALE = 1_000_000


def hash_sample(df: DataFrame, id_col: str, fraction: float, seed: int) -> DataFrame:
    """Keep each row with probability ``fraction``, decided by a hash of its id and the seed.

    The decision depends only on (id, seed), never on partitioning or task order, so the same
    seed gives the same sample in every run. Applied within strata it samples each stratum at
    the same rate independently.
    """
    u = F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(_SCALE))
    return df.where(u < F.lit(int(round(fraction * _SCALE))))


def heavy_hitters(df: DataFrame, key: str, min_share: float, report_share: float) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows (none below ``report_share``).

    Counts are combined map-side before the shuffle, so the shuffle carries one partial count
    per key and map task; the total is a scalar subquery over the same counts.
    """
    counts = df.groupBy(key).agg(F.count("*").alias("n"))
    total = counts.select(F.sum("n")).scalar()
    threshold = (min_share + report_share) / 2
    return counts.where(F.col("n") >= total * F.lit(threshold))


def approx_distinct(df: DataFrame, keys: Sequence[str], col: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog distinct count of ``col`` per key (relative standard deviation ``rsd``).

    The sketch of a key with few values is a short list, so rare keys cost little in the shuffle.
    """
    registers = max(4, math.ceil(2 * math.log2(1.04 / rsd)))
    return df.groupBy(*keys).agg(F.hll_sketch_estimate(F.hll_sketch_agg(col, registers)).alias("estimate"))


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: Column,
                     probs: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna quantile sketches per key; the rank error is at most 1/accuracy."""
    return df.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.percentile_approx(value, list(probs), accuracy).alias("q"))
