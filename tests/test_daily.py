import duckdb
import pytest
from pyspark.sql import functions as F

from feedhouse.functions.time import DEFAULT_CLOCK
from feedhouse.plans import serving
from feedhouse.session import run_folder
from feedhouse.sources import storage

LOADS = 3
# Counts after load {b}, straight from the raw feeds.
COUNTS_SQL = {
    "user_stage": "SELECT count(*) FROM (SELECT DISTINCT user_id FROM user_feed WHERE batch_id = {b})",
    "tip_stage": "SELECT count(*) FROM tip_feed WHERE batch_id = {b}",
    "user_dim_final": "SELECT count(*) FROM (SELECT DISTINCT batch_id, user_id FROM user_feed WHERE batch_id <= {b})",
    "user_dim": "SELECT count(*) FROM (SELECT DISTINCT user_id FROM user_feed WHERE batch_id <= {b})",
    "tips_final": "SELECT count(*) FROM tip_feed WHERE batch_id <= {b}",
    "reviews_fact": "SELECT count(*) FROM (SELECT DISTINCT review_id FROM review_feed WHERE batch_id <= {b})",
    "business_dim": """SELECT count(*) FROM (SELECT DISTINCT business_id, trim(c) FROM
        (SELECT business_id, unnest(string_split(categories, ',')) AS c FROM business_feed WHERE batch_id <= {b})
        WHERE business_id IS NOT NULL AND trim(c) <> '')""",
}


def test_first_load_time_survives_republication(spark):
    """A key published before keeps its time; a new key gets the first of its loads, not the last."""
    def at(b):
        return DEFAULT_CLOCK.load_time(F.lit(b))

    keys = spark.createDataFrame([("old", 5), ("new", 4), ("new", 5)], "business_id string, b int")
    stage = keys.select("business_id", F.lit("Cafes").alias("category"), at(F.col("b")).alias("upd_ts"))
    previous = spark.range(1).select(F.lit("old").alias("business_table_pk"), F.lit("Cafes").alias("category"),
                                     at(1).alias("created_ts"))
    created = serving.first_business_load(stage, previous)
    days = {r.business_id: r.created_ts.day for r in created.collect()}
    assert days == {"old": 2, "new": 5}


def test_replay_of_an_empty_load_clears_its_partition(spark):
    path = run_folder(spark, "t-partition")
    rows = spark.createDataFrame([(1,), (2,)], "x int")
    storage.replace_partition(rows, path, {"batch_id": 1})
    storage.replace_partition(rows, path, {"batch_id": 2})
    storage.replace_partition(rows.where("false"), path, {"batch_id": 2})
    stored = spark.read.schema("x int, batch_id bigint").parquet(path)
    assert sorted(map(tuple, stored.collect())) == [(1, 1), (2, 1)]
