"""Declared-schema access to the landed feed tables.

A feed folder holds one Parquet table per feed (``business_feed``, ``user_feed``,
``review_feed``, ``tip_feed``, ``checkin_feed``) and the undecoded queue (``feed_messages``).
Every read names its schema, so a drifted file fails loudly instead of changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse import schemas


def feed_path(feed_dir: str, table: str) -> str:
    return f"{feed_dir.rstrip('/')}/{table}.parquet"


def read_feed(spark: SparkSession, feed_dir: str, feed: str, load: int | None = None) -> DataFrame:
    """One feed with its declared raw schema plus ``batch_id``; optionally a single load.

    The load filter is pushed into the Parquet scan.
    """
    df = spark.read.schema(schemas.feed_ddl(feed)).parquet(feed_path(feed_dir, f"{feed}_feed"))
    if load is not None:
        df = df.where(F.col("batch_id") == load)
    return df


def read_messages(spark: SparkSession, feed_dir: str) -> DataFrame:
    return spark.read.schema(schemas.FEED_MESSAGES).parquet(feed_path(feed_dir, "feed_messages"))


class Feeds:
    """The five feeds of one folder, read lazily with their declared schemas."""

    def __init__(self, spark: SparkSession, feed_dir: str):
        self.spark = spark
        self.feed_dir = feed_dir

    def raw(self, feed: str) -> DataFrame:
        return read_feed(self.spark, self.feed_dir, feed)

    @property
    def business(self) -> DataFrame:
        return self.raw("business")

    @property
    def user(self) -> DataFrame:
        return self.raw("user")

    @property
    def review(self) -> DataFrame:
        return self.raw("review")

    @property
    def tip(self) -> DataFrame:
        return self.raw("tip")

    @property
    def checkin(self) -> DataFrame:
        return self.raw("checkin")

    @property
    def messages(self) -> DataFrame:
        return read_messages(self.spark, self.feed_dir)
