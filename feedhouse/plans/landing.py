"""Landing the message queue as raw JSON text per topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedhouse.streaming.messages import land_messages, read_landed, read_queue


def land_queue(spark: SparkSession, queue_path: str, folder: str, checkpoint: str,
               max_files: int | None = None) -> DataFrame:
    """Stream queued message files into per-topic landing folders until no file is left, and
    return what the folders hold. Rerunning with the same checkpoint resumes where it stopped."""
    q = land_messages(read_queue(spark, queue_path, max_files), folder, checkpoint)
    q.awaitTermination()
    return read_landed(spark, folder)
