"""Taking a bad load back out of the warehouse, as if it had brought no rows.

Everything is corrected from the stored tables; no feed is read again. Rows carry the time of the load that
wrote them, and the dated history holds every row that the bad load replaced. Each step gives the same
result when it is repeated, so a withdrawal that broke off is simply run again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.plans import serving
from feedhouse.plans.daily import FEEDS, SERVED, DailyRun
from feedhouse.plans.warehouse import BUSINESS_KEYS, HISTORY_PARTITION, SNAPSHOT_COLUMNS, feed_loads
from feedhouse.session import run_folder
from feedhouse.sources import storage
from feedhouse.sources.feeds import Feeds


def without_versions_of(dim: DataFrame, at: Column) -> DataFrame:
    """A type-2 user dimension without the versions opened ``at`` a load's time.

    The version that such a one closed runs on to where it ended, or is the active one again.
    """
    opened = dim.where(F.col("scd_start_date") == at).select("user_id", F.col("scd_end_date").alias("_end"), F.lit(True).alias("_reopened"))
    rows = dim.where(F.col("scd_start_date") != at).join(opened, "user_id", "left")
    reopened = F.col("_reopened") & (F.col("scd_end_date") == at)
    return rows.withColumns({
        "upd_ts": F.when(reopened, F.coalesce("_end", "scd_start_date")).otherwise(F.col("upd_ts")),
        "scd_active": F.when(reopened, F.col("_end").isNull().cast("int")).otherwise(F.col("scd_active")),
        "scd_end_date": F.when(reopened, F.col("_end")).otherwise(F.col("scd_end_date")),
    }).select(*dim.columns)


def without_rows_of(history: DataFrame, before: DataFrame, at: Column) -> DataFrame:
    """Dated snapshots in which rows written ``at`` a load's time give way to those of ``before``, the snapshot that the load found."""
    bad = history.where(F.col("upd_ts") == at)
    restored = bad.select(*BUSINESS_KEYS, *HISTORY_PARTITION).join(before.select(*SNAPSHOT_COLUMNS), BUSINESS_KEYS)
    return history.where(F.col("upd_ts") != at).unionByName(restored)


def _on(load_date: Column, how: str) -> Column:
    day = F.make_date(*HISTORY_PARTITION)
    return {"before": day == F.date_sub(load_date, 1), "since": day >= load_date}[how]


def withdraw_load(run: DailyRun, load: int) -> None:
    """Correct every final and serving table of ``run`` as if ``load`` had held no rows in any feed."""
    wh, spark = run.warehouse, run.spark
    at, day = wh.clock.load_time(load), wh.clock.load_date(load)
    history = wh.read_history()
    since = history.where(_on(day, "since"))
    # Stored first, as the partitions that it replaces are those that it reads.
    interim = run_folder(spark, "corrected-history")
    without_rows_of(since, history.where(_on(day, "before")), at).write.parquet(interim)
    corrected = spark.read.schema(since.schema).parquet(interim)
    days = [x.select(*HISTORY_PARTITION).distinct() for x in (since, corrected)]
    emptied = days[0].join(days[1], HISTORY_PARTITION, "left_anti").collect()  # at most one row a day
    storage.write_partition(corrected, wh.history_path, HISTORY_PARTITION)
    storage.finish_step(spark, interim)
    for only_bad in emptied:
        storage.replace_partition(since.limit(0), wh.history_path, only_bad.asDict())
    latest = wh.business_snapshot.current_version()
    last_day = wh.clock.load_date(latest)
    history = wh.read_history()
    wh.business_snapshot.commit(history.where(F.make_date(*HISTORY_PARTITION) == last_day).select(*SNAPSHOT_COLUMNS), latest)
    wh.user_dim.commit(without_versions_of(wh.user_dim.read(), at), wh.user_dim.current_version())
    for feed in FEEDS[2:]:
        storage.replace_partition(wh.read_fact(feed).limit(0), wh.fact_path(feed), {"batch_id": load})
    # A business that the load brought first counts from the next load that brought it.
    published = run.served["business_dim"].read().withColumnRenamed("business_table_pk", "business_id")
    first = published.select(*BUSINESS_KEYS, "created_ts")
    again = (history.where(_on(day, "since")).join(first.where(F.col("created_ts") == at), BUSINESS_KEYS, "left_semi")
             .groupBy(*BUSINESS_KEYS).agg(F.min("upd_ts").alias("created_ts")))
    created = first.where(F.col("created_ts") != at).unionByName(again)
    for name in SERVED:
        table = run.served[name]
        table.commit(serving.serve_business_dim(wh.business_snapshot.read(), created) if name == "business_dim"
                     else run.serve(name), table.current_version())


def withdraw_load_job(spark: SparkSession, feed_dir: str, load: int = 12) -> DataFrame:
    """Apply all loads, withdraw one, and return the type-2 user dimension that is left."""
    feeds = Feeds(spark, feed_dir)
    run = DailyRun(spark, feeds, run_folder(spark, "withdrawal"))
    run.catch_up(max(feed_loads(feeds, feed)[-1] for feed in FEEDS))
    withdraw_load(run, load)
    return run.warehouse.user_dim.read()
