"""Jobs over the message queue table: validation, quarantine and typed per-topic tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedhouse.session import run_folder
from feedhouse.sources.feeds import Feeds
from feedhouse.sources.messages import TOPIC_IDS, decode_messages, field_inventory, quarantined, validate_messages


def publish_validated(validated: DataFrame, root: str) -> DataFrame:
    """Write valid records per topic as typed tables and invalid messages, with their reason and
    raw value, to a quarantine table. The validation is stored once and read back, so the
    per-topic decodes do not parse the queue again."""
    spark = validated.sparkSession
    validated.write.mode("errorifexists").parquet(f"{root}/validated")
    stored = spark.read.schema(validated.schema).parquet(f"{root}/validated")
    for topic in TOPIC_IDS:
        decode_messages(stored, topic).write.mode("errorifexists").parquet(f"{root}/valid/{topic}")
    quarantined(stored).write.mode("errorifexists").parquet(f"{root}/quarantine")
    return stored


def validate_feed_messages_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    stored = publish_validated(validate_messages(Feeds(spark, feed_dir).messages),
                               run_folder(spark, "messages"))
    return stored.select("topic", "kafka_partition", "kafka_offset", "valid", "reason")


def decode_review_messages_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return decode_messages(validate_messages(Feeds(spark, feed_dir).messages), "review")


def decode_business_messages_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return decode_messages(validate_messages(Feeds(spark, feed_dir).messages), "business")


def feed_field_inventory_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return field_inventory(Feeds(spark, feed_dir).messages)
