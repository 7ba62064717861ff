"""File round trips of the feeds: JSON array dumps per load and bounded JSON Lines chunks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedhouse import schemas
from feedhouse.session import run_folder
from feedhouse.sources.feeds import Feeds
from feedhouse.sources.json_files import (chunk_sizes, read_json_array, write_json_arrays,
                                          write_json_chunks)


def json_array_roundtrip_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Dump each load's business records as one JSON array file and read them back with the
    declared raw schema; the load comes back from the folder name."""
    folder = f"{run_folder(spark, 'business-arrays')}/business"
    write_json_arrays(Feeds(spark, feed_dir).business, folder, "batch_id")
    back = read_json_array(spark, folder, schemas.feed_ddl("business"))
    return back.select(*schemas.names(schemas.feed_ddl("business")))


def rechunk_user_dump_job(spark: SparkSession, feed_dir: str, max_records: int = 1800) -> DataFrame:
    """Rewrite the user feed as JSON Lines files of at most ``max_records`` records; one row per
    written file with its record count."""
    folder = f"{run_folder(spark, 'user-chunks')}/users"
    write_json_chunks(Feeds(spark, feed_dir).user, folder, max_records)
    return chunk_sizes(spark, folder, schemas.feed_ddl("user"))
