from pyspark.sql import functions as F

from feedhouse.plans import warehouse
from feedhouse.plans.serving import Published
from feedhouse.plans.warehouse import Warehouse, feed_loads
from feedhouse.session import run_folder
from feedhouse.sources.feeds import Feeds
from tests.helpers import as_multiset, spark_rows


def test_daily_loads_equal_single_catch_up(spark, small):
    """Loading day by day, in two catch-ups and in one plan give the same tables."""
    feeds = Feeds(spark, small)
    loads = feed_loads(feeds, "business")[:6]
    daily = Warehouse(spark, run_folder(spark, "t-daily"))
    for b in loads:
        daily.load_business_through(feeds, b)
        daily.load_users_through(feeds, b)
    once = Warehouse(spark, run_folder(spark, "t-once"))
    once.load_business_through(feeds, loads[2])
    once.load_business_through(feeds, loads[-1])
    once.load_users_through(feeds, loads[-1])
    assert as_multiset(spark_rows(daily.business_snapshot.read())) == \
        as_multiset(spark_rows(once.business_snapshot.read()))
    assert as_multiset(spark_rows(daily.read_history())) == as_multiset(spark_rows(once.read_history()))
    assert as_multiset(spark_rows(daily.user_dim.read())) == as_multiset(spark_rows(once.user_dim.read()))
    stage = Published(spark, small).stage("business").where(F.col("batch_id") <= loads[-1])
    replayed = warehouse.business_snapshot_replayed(stage)
    assert as_multiset(spark_rows(replayed)) == as_multiset(spark_rows(daily.business_snapshot.read()))


def test_replay_changes_nothing(spark, small):
    feeds = Feeds(spark, small)
    wh = Warehouse(spark, run_folder(spark, "t-replay"))
    wh.load_users_through(feeds, 3)
    before = as_multiset(spark_rows(wh.user_dim.read()))
    wh.load_users_through(feeds, 3)
    wh.load_users_through(feeds, 2)
    assert as_multiset(spark_rows(wh.user_dim.read())) == before


def test_scd2_laws(spark, small):
    dim = Published(spark, small).user_dimension()
    active = dim.where("scd_active = 1").groupBy("user_id").count()
    assert active.where("count <> 1").count() == 0
    users = dim.select("user_id").distinct().count()
    assert active.count() == users
    from pyspark.sql.window import Window

    w = Window.partitionBy("user_id").orderBy("scd_start_date")
    gaps = dim.withColumn("nxt", F.lead("scd_start_date").over(w)).where(
        F.col("nxt").isNotNull() & ~F.col("nxt").eqNullSafe(F.col("scd_end_date")))
    assert gaps.count() == 0


def test_tracked_merge_opens_fewer_versions(spark, small):
    p = Published(spark, small)
    assert p.user_dimension(tracked=True).count() <= p.user_dimension().count()


def test_recovered_partitions_hold_the_snapshots_of_their_days(spark, small):
    found = {tuple(r) for r in warehouse.recover_history_partitions_job(spark, small).collect()}
    feeds = Feeds(spark, small)
    stage, last = Published(spark, small).stage("business"), feed_loads(feeds, "business")[-1]
    history = warehouse.business_history_replayed(stage, last)
    assert len(found) == last
    assert found == {tuple(r) for r in warehouse.partition_counts(history).collect()}
