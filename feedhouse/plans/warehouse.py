"""Stage to final: business snapshot and history, type-2 user dimension, fact tables.

Two ways to build the same tables:

* :class:`Warehouse` runs daily loads the way production does: stage the load, write the stage
  table, merge it into the current version, write the new version, then switch. Restarting
  after a crash finds the last committed version and skips loads already applied.
* ``*_replayed`` functions rebuild the result of loads 1..n in one plan (see
  ``operators.history``); reports that only need the final tables use them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse import schemas
from feedhouse.functions.time import DEFAULT_CLOCK, LoadClock
from feedhouse.operators.history import replay_history, replay_scd2, replay_snapshot, stretches
from feedhouse.operators.merge import scd2_merge_loads, upsert_snapshot
from feedhouse.plans.staging import STAGERS, stage_business
from feedhouse.session import run_folder
from feedhouse.sources import storage
from feedhouse.sources.feeds import Feeds, read_feed

BUSINESS_KEYS = ["business_id", "category"]
USER_KEYS = ["user_id"]
SNAPSHOT_COLUMNS = schemas.names(schemas.STAGE_BUSINESS)
USER_DIM_COLUMNS = schemas.names(schemas.USER_DIM_FINAL)
# Attributes compared by the change-tracking type-2 merge: every stage column but the audit time.
USER_TRACKED = [c for c in schemas.names(schemas.STAGE_USER) if c not in ("user_id", "upd_ts")]
HISTORY_PARTITION = ["year", "month", "day"]
FACT_PARTITION = ["batch_id"]


# ---------------------------------------------------------------- closed-form replays

def business_snapshot_replayed(business_stage: DataFrame) -> DataFrame:
    return replay_snapshot(business_stage, BUSINESS_KEYS).select(*SNAPSHOT_COLUMNS)


def business_history_replayed(business_stage: DataFrame, through: F.Column | int,
                              clock: LoadClock = DEFAULT_CLOCK) -> DataFrame:
    hist = replay_history(business_stage, BUSINESS_KEYS, through, clock)
    return hist.select(*SNAPSHOT_COLUMNS, *HISTORY_PARTITION)


def user_dimension_replayed(user_stage: DataFrame, clock: LoadClock = DEFAULT_CLOCK,
                            tracked: bool = False) -> DataFrame:
    dim = replay_scd2(user_stage, USER_KEYS, clock, USER_TRACKED if tracked else None)
    return dim.select(*USER_DIM_COLUMNS)


# ---------------------------------------------------------------- daily loads

class Warehouse:
    """Stage, final and history tables of one warehouse under ``root``.

    ``load_*_through(n)`` brings a table up to load ``n``: it stages the loads not yet applied,
    replaces the stage table with them, merges them in one plan and writes the result as a new
    version before switching to it. A daily run calls it with one new load; a backfill or a
    restart after a crash calls it with many, with the same result as one call per load.
    Everything is keyed by load id, so repeating a call changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str, clock: LoadClock = DEFAULT_CLOCK):
        self.spark = spark
        self.root = root.rstrip("/")
        self.clock = clock
        snapshot_schema = schemas.struct_of(schemas.STAGE_BUSINESS)
        dim_schema = schemas.struct_of(schemas.USER_DIM_FINAL)
        self.business_snapshot = storage.VersionedTable(
            spark, f"{self.root}/business_snapshot", snapshot_schema, keep_all=False)
        self.user_dim = storage.VersionedTable(spark, f"{self.root}/user_dim_final", dim_schema, keep_all=False)
        self.user_dim_tracked = storage.VersionedTable(
            spark, f"{self.root}/user_dim_tracked", dim_schema, keep_all=False)
        self.history_path = f"{self.root}/business_history"

    def stage_path(self, feed: str) -> str:
        return f"{self.root}/stage/{feed}"

    def fact_path(self, feed: str) -> str:
        return f"{self.root}/final/{feed}"

    def stage(self, feeds: Feeds, feed: str, after: int, through: int) -> DataFrame:
        """Stage loads ``after < b <= through`` and replace the feed's stage table with them."""
        raw = read_feed(self.spark, feeds.feed_dir, feed).where(
            (F.col("batch_id") > after) & (F.col("batch_id") <= through))
        staged = STAGERS[feed](raw, self.clock)
        return storage.replace_table(staged, self.stage_path(feed), staged.schema)

    def read_stage(self, feed: str) -> DataFrame:
        """The stage table as the feed's latest load left it."""
        return self.spark.read.schema(f"batch_id bigint, {schemas.STAGE_TABLES[feed]}").parquet(self.stage_path(feed))

    # -- business snapshot and its dated history

    def history_loads(self) -> list[int]:
        """Loads whose history partition is stored, from the partition folders."""
        loads = []
        for y in storage.list_folders(self.spark, self.history_path):
            for m in storage.list_folders(self.spark, f"{self.history_path}/{y}"):
                for d in storage.list_folders(self.spark, f"{self.history_path}/{y}/{m}"):
                    try:
                        day = (int(y.split("=")[1]), int(m.split("=")[1]), int(d.split("=")[1]))
                    except (IndexError, ValueError):
                        continue
                    loads.append(self.clock.load_number(*day))
        return sorted(loads)

    def read_history(self) -> DataFrame:
        return (self.spark.read.schema(f"{schemas.STAGE_BUSINESS}, year int, month int, day int")
                .parquet(self.history_path))

    def replace_businesses_through(self, feeds: Feeds, through: int) -> DataFrame:
        """A snapshot in which a business's newest records replace all its rows, for each load up to ``through``.

        So a category that a business no longer lists is gone, and a business without categories stays, with a null
        one. Records without a business id replace nothing. Use one of the two ways to load a snapshot for each root.
        """
        current = self.business_snapshot.current_version() or 0
        if current >= through:
            return self.business_snapshot.read()
        raw = feeds.business.where((F.col("batch_id") > current) & (F.col("batch_id") <= through))
        staged = storage.replace_table(stage_business(raw, self.clock, keep_empty=True), self.stage_path("business"))
        last = staged.where(F.col("business_id").isNotNull()).groupBy("business_id").agg(F.max("batch_id").alias("batch_id"))
        newest = staged.join(last, ["business_id", "batch_id"], "left_semi").unionByName(staged.where(F.col("business_id").isNull()))
        delta, target = newest.select(*SNAPSHOT_COLUMNS), self.business_snapshot.read()
        merged = delta if target is None else upsert_snapshot(target, delta, BUSINESS_KEYS, replace_by=["business_id"])
        return self.business_snapshot.commit(merged, through)

    def load_business_through(self, feeds: Feeds, through: int, archive: bool = True) -> DataFrame:
        current = self.business_snapshot.current_version() or 0
        hist_base = 0
        if archive:
            stored = [b for b in self.history_loads() if b <= current]
            hist_base = stored[-1] if stored else 0
        first_needed = min(current, hist_base) if archive else current
        if first_needed >= through:
            return self.business_snapshot.read()
        stages = self.stage(feeds, "business", first_needed, through)
        if archive:
            self._archive(stages, hist_base, through)
        if current >= through:
            return self.business_snapshot.read()
        new = stages.where(F.col("batch_id") > current)
        delta = replay_snapshot(new, BUSINESS_KEYS).select(*SNAPSHOT_COLUMNS)
        target = self.business_snapshot.read()
        merged = delta if target is None else upsert_snapshot(target, delta, BUSINESS_KEYS)
        return self.business_snapshot.commit(merged, through)

    def _archive(self, stages: DataFrame, base_load: int, through: int) -> None:
        """Write history partitions of loads ``base_load < b <= through``: the snapshot after
        each, rebuilt from the stored partition of ``base_load`` plus the staged loads."""
        rows = stages.where(F.col("batch_id") > base_load)
        if base_load > 0:
            day = self.clock.load_date(base_load)
            base = (self.read_history()
                    .where((F.col("year") == F.year(day)) & (F.col("month") == F.month(day))
                           & (F.col("day") == F.dayofmonth(day)))
                    .select(*SNAPSHOT_COLUMNS)
                    .withColumn("batch_id", F.lit(base_load).cast("bigint")))
            rows = base.unionByName(rows.select(*SNAPSHOT_COLUMNS, "batch_id"))
        hist = replay_history(rows, BUSINESS_KEYS, through, self.clock).where(
            F.col("batch_id") > base_load)
        storage.write_partition(hist.select(*SNAPSHOT_COLUMNS, *HISTORY_PARTITION),
                                self.history_path, HISTORY_PARTITION)

    def merge_business_batch(self, raw: DataFrame, load: int) -> DataFrame:
        """Apply one load that arrived as a DataFrame of raw records (a micro-batch): stage it,
        replace the stage table, upsert it unless the snapshot already holds the load."""
        current = self.business_snapshot.current_version() or 0
        if current >= load:
            return self.business_snapshot.read()
        staged = STAGERS["business"](raw.where(F.col("batch_id") == load), self.clock)
        delta = storage.replace_table(staged, self.stage_path("business"), staged.schema)
        target = self.business_snapshot.read()
        rows = delta.select(*SNAPSHOT_COLUMNS)
        merged = rows if target is None else upsert_snapshot(target, rows, BUSINESS_KEYS)
        return self.business_snapshot.commit(merged, load)

    def merge_user_batch(self, raw: DataFrame, load: int) -> DataFrame:
        """Apply one load of raw user records to the type-2 dimension unless already applied."""
        current = self.user_dim.current_version() or 0
        if current >= load:
            return self.user_dim.read()
        staged = STAGERS["user"](raw.where(F.col("batch_id") == load), self.clock)
        delta = storage.replace_table(staged, self.stage_path("user"), staged.schema)
        target = self.user_dim.read()
        if target is None:
            target = self.spark.createDataFrame([], schemas.struct_of(schemas.USER_DIM_FINAL))
        rows = delta.select("batch_id", *schemas.names(schemas.STAGE_USER))
        merged = scd2_merge_loads(target, rows, USER_KEYS, self.clock)
        return self.user_dim.commit(merged.select(*USER_DIM_COLUMNS), load)

    # -- type-2 user dimension

    def load_users_through(self, feeds: Feeds, through: int, tracked: bool = False) -> DataFrame:
        table = self.user_dim_tracked if tracked else self.user_dim
        current = table.current_version() or 0
        if current >= through:
            return table.read()
        stages = self.stage(feeds, "user", current, through)
        target = table.read()
        if target is None:
            target = self.spark.createDataFrame([], schemas.struct_of(schemas.USER_DIM_FINAL))
        rows = stages.select("batch_id", *schemas.names(schemas.STAGE_USER))
        merged = scd2_merge_loads(target, rows, USER_KEYS, self.clock,
                                  USER_TRACKED if tracked else None)
        return table.commit(merged.select(*USER_DIM_COLUMNS), through)

    # -- fact tables

    def append_facts(self, feeds: Feeds, feed: str, after: int, through: int) -> DataFrame:
        """Write each staged load ``after < b <= through`` into partition ``batch_id = b``,
        replacing only those partitions."""
        staged = self.stage(feeds, feed, after, through)
        storage.write_partition(staged, self.fact_path(feed), FACT_PARTITION)
        return self.read_fact(feed)

    def append_load(self, feeds: Feeds, feed: str, load: int) -> None:
        """Stage one load and make it the fact table's partition of that load."""
        storage.replace_partition(self.stage(feeds, feed, load - 1, load), self.fact_path(feed), {"batch_id": load})

    def read_fact(self, feed: str) -> DataFrame:
        return (self.spark.read.schema(f"{schemas.STAGE_TABLES[feed]}, batch_id bigint").parquet(self.fact_path(feed))
                .select(*_fact_columns(feed)))


def feed_loads(feeds: Feeds, feed: str) -> list[int]:
    """The load ids present in a feed, in order (one per day, a bounded list)."""
    rows = feeds.raw(feed).select("batch_id").distinct().orderBy("batch_id").collect()
    return [r[0] for r in rows]


# ---------------------------------------------------------------- jobs over a feed folder

def _fact_columns(feed: str) -> list[str]:
    return ["batch_id", *schemas.names(schemas.STAGE_TABLES[feed])]


def load_business_snapshot_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Upsert every load, in load order, into a versioned snapshot; the last version."""
    feeds = Feeds(spark, feed_dir)
    wh = Warehouse(spark, run_folder(spark, "business-snapshot"))
    last = feed_loads(feeds, "business")[-1]
    return wh.load_business_through(feeds, last, archive=False).select(*SNAPSHOT_COLUMNS)


def load_business_replacing_categories_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    feeds = Feeds(spark, feed_dir)
    wh = Warehouse(spark, run_folder(spark, "business-replacing"))
    return wh.replace_businesses_through(feeds, feed_loads(feeds, "business")[-1]).select(*SNAPSHOT_COLUMNS)


def archive_business_history_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Upsert every load and copy each load's snapshot into its dated history partition."""
    feeds = Feeds(spark, feed_dir)
    wh = Warehouse(spark, run_folder(spark, "business-history"))
    wh.load_business_through(feeds, feed_loads(feeds, "business")[-1])
    return wh.read_history().select(*SNAPSHOT_COLUMNS, *HISTORY_PARTITION)


def compact_business_history(history: DataFrame) -> DataFrame:
    """The dated snapshots as one row per business, category and stretch of days without change.

    A resend that changes nothing but the load time starts no new stretch. Rows without a business id are left out.
    """
    dated = history.where(F.col("business_id").isNotNull()).withColumn("day_of_copy", F.make_date(*HISTORY_PARTITION))
    return (stretches(dated.drop("upd_ts", *HISTORY_PARTITION), BUSINESS_KEYS, "day_of_copy")
            .select(*[c for c in SNAPSHOT_COLUMNS if c != "upd_ts"], "valid_from", "valid_to"))


def compact_business_history_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return compact_business_history(archive_business_history_job(spark, feed_dir))


def restart_business_snapshot_job(spark: SparkSession, feed_dir: str,
                                  stop_after: int = 15) -> DataFrame:
    """Run loads up to ``stop_after`` but die after its snapshot write and before its history
    write; then resume in a fresh session from the stored tables alone, replaying that load."""
    feeds = Feeds(spark, feed_dir)
    last = feed_loads(feeds, "business")[-1]
    root = run_folder(spark, "business-restart")
    first = Warehouse(spark, root)
    first.load_business_through(feeds, stop_after - 1)
    first.load_business_through(feeds, stop_after, archive=False)
    fresh = spark.newSession()
    second = Warehouse(fresh, root)
    second.load_business_through(Feeds(fresh, feed_dir), stop_after)
    return second.load_business_through(Feeds(fresh, feed_dir), last).select(*SNAPSHOT_COLUMNS)


def load_user_scd2_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    feeds = Feeds(spark, feed_dir)
    wh = Warehouse(spark, run_folder(spark, "user-scd2"))
    return wh.load_users_through(feeds, feed_loads(feeds, "user")[-1]).select(*USER_DIM_COLUMNS)


def load_user_scd2_tracked_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    feeds = Feeds(spark, feed_dir)
    wh = Warehouse(spark, run_folder(spark, "user-scd2-tracked"))
    return wh.load_users_through(feeds, feed_loads(feeds, "user")[-1], tracked=True).select(
        *USER_DIM_COLUMNS)


def restart_user_scd2_job(spark: SparkSession, feed_dir: str, stop_after: int = 15) -> DataFrame:
    """Merge loads through ``stop_after``, then resubmit ``stop_after``..last from a fresh
    session; the replayed load is recognised by its stored id and skipped."""
    feeds = Feeds(spark, feed_dir)
    last = feed_loads(feeds, "user")[-1]
    root = run_folder(spark, "user-restart")
    Warehouse(spark, root).load_users_through(feeds, stop_after)
    fresh = spark.newSession()
    resumed = Warehouse(fresh, root)
    resumed.load_users_through(Feeds(fresh, feed_dir), stop_after)
    return resumed.load_users_through(Feeds(fresh, feed_dir), last).select(*USER_DIM_COLUMNS)


def _append_facts_job(spark: SparkSession, feed_dir: str, feed: str) -> DataFrame:
    feeds = Feeds(spark, feed_dir)
    wh = Warehouse(spark, run_folder(spark, f"{feed}-facts"))
    return wh.append_facts(feeds, feed, 0, feed_loads(feeds, feed)[-1])


def append_review_facts_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _append_facts_job(spark, feed_dir, "review")


def append_tip_facts_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _append_facts_job(spark, feed_dir, "tip")


def append_checkin_facts_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _append_facts_job(spark, feed_dir, "checkin")


def history_table(spark: SparkSession, table: str, location: str) -> DataFrame:
    """Declare a partitioned history table over ``location`` and register every partition
    folder found there (folders copied in as plain files are invisible until then)."""
    spark.sql(f"CREATE TABLE {table} ({schemas.STAGE_BUSINESS}, year int, month int, day int) "
              f"USING parquet PARTITIONED BY (year, month, day) LOCATION '{location}'")
    storage.recover_partitions(spark, table)
    return spark.table(table)


def partition_counts(history: DataFrame) -> DataFrame:
    return history.groupBy(*HISTORY_PARTITION).agg(F.count("*").alias("rows"))


def recover_history_partitions_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Archive the history into a folder no catalog knows, declare a table over it, recover
    its partitions and count the rows of each."""
    feeds = Feeds(spark, feed_dir)
    wh = Warehouse(spark, run_folder(spark, "history-recover"))
    wh.load_business_through(feeds, feed_loads(feeds, "business")[-1])
    table = "business_history_" + wh.root.rsplit("-", 1)[-1]
    return partition_counts(history_table(spark, table, wh.history_path))
