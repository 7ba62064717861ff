"""Other ways to stage, load and publish businesses, against folds over the raw records in plain Python."""

from collections import Counter

from pyspark.sql import functions as F

from feedhouse.plans.serving import republish_business_dim_job, serve_business_dim_job
from feedhouse.plans.staging import business_stage_migration_diff_job
from feedhouse.plans.warehouse import load_business_replacing_categories_job
from tests.helpers import as_multiset, duckdb_rows, spark_rows

RECORDS = "SELECT batch_id, business_id, categories, review_count FROM business_feed ORDER BY batch_id"


def tokens(categories):
    return {t.strip(" ") for t in (categories or "").split(",")} - {""}


def test_dropped_categories_vanish(spark, small):
    snapshot, last = {}, {}
    for load, business, categories, _ in duckdb_rows(RECORDS, small, ["business_feed"]):
        key = business or (load, "no id")
        if last.get(key) != load:
            snapshot[key], last[key] = set(), load
        snapshot[key] |= tokens(categories) or {None}
    found = load_business_replacing_categories_job(spark, small).collect()
    expected = Counter((key if isinstance(key, str) else None, c) for key, cs in snapshot.items() for c in cs)
    assert Counter((r.business_id, r.category) for r in found) == expected


def test_where_an_uncleaned_stage_differs(spark, small):
    old, new = {}, {}
    for load, business, categories, count in duckdb_rows(RECORDS, small, ["business_feed"]):
        for t in [] if categories is None else categories.split(","):
            old[load, business, t] = min(count, old.get((load, business, t), count))
        for t in tokens(categories):
            new[load, business, t] = max(count, new.get((load, business, t), count))
    expected = {(*k, old.get(k), new.get(k)) for k in old.keys() | new.keys() if old.get(k) != new.get(k)}
    found = spark_rows(business_stage_migration_diff_job(spark, small))
    assert set(found) == expected and len(found) == len(expected)


def test_first_load_times_survive_publications(spark, small):
    found = republish_business_dim_job(spark, small).cache()
    last = found.where("published_after = 30").drop("published_after")
    assert as_multiset(spark_rows(last)) == as_multiset(spark_rows(serve_business_dim_job(spark, small)))
    keys = found.groupBy("business_table_pk", "category").agg(
        F.count_distinct("created_ts").alias("times"), F.count("*").alias("publications"), F.min("published_after").alias("first"))
    assert keys.where("times > 1 OR publications != (40 - first) / 10").isEmpty()
