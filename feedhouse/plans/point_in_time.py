"""Facts joined to what the warehouse knew when they arrived, for reports and models that must not see the future."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.functions.time import DEFAULT_CLOCK, LoadClock
from feedhouse.operators.asof import asof_join
from feedhouse.operators.dedup import keep_max
from feedhouse.plans.serving import Published


def review_facts_point_in_time(reviews: DataFrame, user_stage: DataFrame, business_feed: DataFrame,
                               clock: LoadClock = DEFAULT_CLOCK) -> DataFrame:
    """Each published review with its author and business as of the load in which the review first came.

    What the same load brought counts as known. A user's version is the stage row of the latest load so far, which is
    the one that the type-2 dimension held then; a business is its latest raw record so far.
    """
    arrived = reviews.select("review_table_pk", "user_table_pk", "business_table_pk", "stars", "created_ts",
                             clock.load_of(F.col("created_ts")).cast("long").alias("batch_id"))
    users = user_stage.select(F.col("user_id").alias("user_table_pk"), "batch_id", clock.load_time("batch_id").alias("user_version_start"),
                              F.col("review_count").alias("user_review_count"), F.col("fans_count").alias("user_fans"),
                              F.col("average_stars_rating").alias("user_average_stars"))
    best = keep_max(business_feed.where(F.col("business_id").isNotNull()), ["business_id", "batch_id"], ["review_count"],
                    ignore=["attributes"])
    businesses = best.select(F.col("business_id").alias("business_table_pk"), "batch_id", F.col("name").alias("business_name"),
                             F.col("stars").alias("business_stars"), F.col("review_count").alias("business_review_count"),
                             F.col("is_open").alias("business_is_open"))
    with_users = asof_join(arrived, users, ["user_table_pk"], "batch_id")
    return asof_join(with_users, businesses, ["business_table_pk"], "batch_id").drop("batch_id")


def review_facts_point_in_time_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    published = Published(spark, feed_dir)
    return review_facts_point_in_time(published.reviews_fact(), published.stage("user"), published.feeds.business)
