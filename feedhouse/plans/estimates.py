"""Approximate and sampled reports over the published tables and the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.operators.sampling import (approx_distinct, approx_quantiles, hash_sample,
                                          heavy_hitters)
from feedhouse.plans.serving import Published
from feedhouse.sources.feeds import Feeds


def approx_distinct_reviewers_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    rows = Feeds(spark, feed_dir).review.where(
        F.col("business_id").isNotNull() & F.col("user_id").isNotNull())
    est = approx_distinct(rows, ["business_id"], "user_id", rsd=0.01)
    return est.select("business_id", F.col("estimate").cast("bigint").alias("estimated_reviewers"))


def approx_review_length_quantiles_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    rows = Published(spark, feed_dir).reviews_fact().where(F.col("review_text").isNotNull())
    q = approx_quantiles(rows, ["stars"], F.char_length("review_text"), [0.5, 0.9])
    return q.select("stars", F.col("n").alias("reviews"),
                    F.col("q")[0].cast("int").alias("median_chars"),
                    F.col("q")[1].cast("int").alias("p90_chars"))


def approx_checkin_heavy_hitters_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    rows = Published(spark, feed_dir).checkin()
    hh = heavy_hitters(rows, "business_table_pk", 0.01, 0.005)
    return hh.select(F.col("business_table_pk").alias("business_id"),
                     F.col("n").alias("estimated_checkins"))


def sample_reviews_by_stars_job(spark: SparkSession, feed_dir: str, fraction: float = 0.01,
                                seed: int = 7) -> DataFrame:
    """About ``fraction`` of the published reviews of every star rating, reproducible by seed."""
    reviews = Published(spark, feed_dir).reviews_fact()
    return hash_sample(reviews, "review_table_pk", fraction, seed).select(
        "review_table_pk", "stars")
