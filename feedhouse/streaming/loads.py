"""Feeds as they arrive, load by load.

A load may lie in any number of files. Its sender writes them to a folder of their own and then
announces the load with one small manifest file. The streams read the manifest, one entry per
trigger, and take the whole folder that it names, so a load is always applied at once.

Every query keeps its own checkpoint. Writes are keyed by load id (a fact partition, a table
version), so a micro-batch replayed after a restart rewrites the same data or is skipped:
no load is lost and none is written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedhouse import schemas
from feedhouse.functions.time import parse_time
from feedhouse.plans.ratings import StarRatings
from feedhouse.plans.staging import STAGERS
from feedhouse.plans.warehouse import Warehouse
from feedhouse.sources import storage


MANIFEST = "batch_id bigint, folder string"


def announce_load(spark: SparkSession, landing: str, load: int, folder: str) -> None:
    """Tell the streams over ``landing`` that all files of a load are in ``folder``."""
    entry = spark.createDataFrame([(load, folder)], MANIFEST).coalesce(1)
    entry.write.mode("errorifexists").json(f"{landing}/manifest/{load:05d}")


def read_arrivals(spark: SparkSession, landing: str) -> DataFrame:
    """The manifest of a landing folder as a stream, one load per trigger."""
    return (spark.readStream.schema(MANIFEST).option("maxFilesPerTrigger", 1)
            .json(f"{landing}/manifest/*"))


def _announced(batch: DataFrame, feed: str) -> list[tuple[int, DataFrame]]:
    """Load id and raw records of each load in one micro-batch of the manifest, in order."""
    reader = batch.sparkSession.read.schema(schemas.feed_ddl(feed))
    entries = batch.orderBy("batch_id").collect()
    return [(e.batch_id, reader.parquet(e.folder)) for e in entries]


def append_facts_stream(stream: DataFrame, wh: Warehouse, feed: str,
                        checkpoint: str) -> StreamingQuery:
    """Stage each arriving load and write it into its own partition of the fact table."""
    clock = wh.clock

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        for load, raw in _announced(batch, feed):
            storage.replace_partition(STAGERS[feed](raw, clock), wh.fact_path(feed), {"batch_id": load})

    return (stream.writeStream.foreachBatch(each_batch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def merge_business_stream(stream: DataFrame, wh: Warehouse, checkpoint: str) -> StreamingQuery:
    """Upsert each arriving load of business records into the versioned snapshot."""

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        for load, raw in _announced(batch, "business"):
            wh.merge_business_batch(raw, load)

    return (stream.writeStream.foreachBatch(each_batch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def merge_user_stream(stream: DataFrame, wh: Warehouse, checkpoint: str) -> StreamingQuery:
    """Merge each arriving load of user records into the type-2 dimension; a load at or below
    the dimension's stored load id is recognised as a replay and skipped."""

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        for load, raw in _announced(batch, "user"):
            wh.merge_user_batch(raw, load)

    return (stream.writeStream.foreachBatch(each_batch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def star_ratings_stream(stream: DataFrame, ratings: StarRatings, checkpoint: str) -> StreamingQuery:
    """Bring the shown star ratings up to date with each arriving load of reviews and log what changed."""

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        for load, raw in _announced(batch, "review"):
            ratings.apply_load(raw, load)

    return (stream.writeStream.foreachBatch(each_batch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_records(spark: SparkSession, landing: str, feed: str) -> DataFrame:
    """The records themselves as a stream; a run takes all files that have arrived since the last."""
    return spark.readStream.schema(schemas.feed_ddl(feed)).parquet(f"{landing}/load/*")


def daily_review_counts(stream: DataFrame, lateness: str = "3 days") -> DataFrame:
    """Per business and calendar day: distinct reviews and rows, over an event-time watermark.

    Rows whose day ended before the watermark (latest time seen minus ``lateness``) are
    dropped; state is kept only for days still open. ``version`` is the highest load counted
    into a key, so the last update of each key is its final value.
    """
    ts = parse_time("date")
    rows = (stream.withColumn("ts", ts)
            .where(F.col("business_id").isNotNull() & F.col("ts").isNotNull())
            .withWatermark("ts", lateness))
    agg = rows.groupBy("business_id", F.window("ts", "1 day").alias("day")).agg(
        F.size(F.collect_set("review_id")).cast("bigint").alias("reviews"),
        F.count("*").alias("rows"), F.max("batch_id").alias("version"))
    return agg.select("business_id", F.to_date(F.col("day.start")).alias("review_date"),
                      "reviews", "rows", "version")


def updates_to_table(updates: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Append every emitted update (update mode) to a Parquet change log."""

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("append").parquet(path)

    return (updates.writeStream.outputMode("update").foreachBatch(each_batch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def latest_counts(spark: SparkSession, path: str) -> DataFrame:
    """Final value of each (business, day) from the change log."""
    from feedhouse.operators.dedup import keep_max

    log = spark.read.schema("business_id string, review_date date, reviews bigint, rows bigint, "
                            "version bigint").parquet(path)
    return keep_max(log, ["business_id", "review_date"], ["version"]).drop("version")
