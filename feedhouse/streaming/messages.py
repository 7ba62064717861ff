"""Streams over the message queue: landing raw messages per topic, and dropping redeliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedhouse import schemas
from feedhouse.streaming.loads import updates_to_table

LANDED = "kafka_partition int, kafka_offset bigint, value string, topic string"


def read_queue(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.FEED_MESSAGES)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def land_messages(stream: DataFrame, folder: str, checkpoint: str) -> StreamingQuery:
    """Write each message's value, unchanged, into a landing folder per topic (``topic=<t>``),
    as JSON Lines records that keep the message's partition and offset. A replayed copy of a
    message (same topic, partition, offset) lands once; the file sink and checkpoint make a
    restart resume without loss or duplicates."""
    rows = stream.dropDuplicates(["topic", "kafka_partition", "kafka_offset"]).select(
        "kafka_partition", "kafka_offset", "value", "topic")
    return (rows.writeStream.format("json").option("ignoreNullFields", False)
            .partitionBy("topic").option("path", folder)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_landed(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(LANDED).json(folder).select(
        "topic", "kafka_partition", "kafka_offset", "value")


DELIVERIES = ("topic string, value string, delivery struct<landed_at: timestamp_ntz, kafka_partition: int, "
              "kafka_offset: bigint, message_key: string>")


def first_deliveries(stream: DataFrame) -> DataFrame:
    """The first delivery of each distinct (topic, value), as an aggregation with updates.

    First means the smallest (landed_at, partition, offset). Empty or white-space-only values are
    dropped. The state holds each payload once; set the RocksDB state store to keep it on disk.
    """
    rows = stream.where(F.trim(F.regexp_replace("value", r"\s", " ")) != "")
    return rows.groupBy("topic", "value").agg(
        F.min(F.struct("landed_at", "kafka_partition", "kafka_offset", "message_key")).alias("delivery"))


def dedup_to_table(stream: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Append first deliveries to a change log, which ``read_first_deliveries`` reads."""
    return updates_to_table(first_deliveries(stream), path, checkpoint)


def read_first_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """One row per payload from the change log, which repeats a payload that came again."""
    log = spark.read.schema(DELIVERIES).parquet(path)
    first = log.groupBy("topic", "value").agg(F.min("delivery").alias("d"))
    return first.select("topic", "d.kafka_partition", "d.kafka_offset", "d.message_key", "value", "d.landed_at")
