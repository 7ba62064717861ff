"""Final tables to consumer-facing serving tables.

Each publisher takes final-table rows and returns the serving table. ``created_ts`` is the
first time a row's key was loaded: for the business dimension it is carried over from the
previous publication, so republishing after more loads keeps it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse import schemas
from feedhouse.functions.rows import row_key
from feedhouse.functions.time import DEFAULT_CLOCK, LoadClock
from feedhouse.operators.dedup import keep_max
from feedhouse.plans import warehouse
from feedhouse.plans.staging import STAGERS, stage_review
from feedhouse.session import run_folder
from feedhouse.sources.feeds import Feeds
from feedhouse.sources.storage import VersionedTable


def clock_timestamp(col: F.Column) -> F.Column:
    """``HH:mm:ss`` text to a timestamp on 1970-01-01 (null stays null)."""
    return F.to_timestamp(F.concat(F.lit("1970-01-01 "), col), "yyyy-MM-dd HH:mm:ss")


BUSINESS_DIM_COLUMNS = (
    ["business_table_pk", "business_name", "category", "address", "city", "zip_code",
     "latitude", "longitude", "star_rating", "review_count", "open_ind"]
    + [f"{d.lower()}_start_time" for d in schemas.WEEKDAYS]
    + [f"{d.lower()}_end_time" for d in schemas.WEEKDAYS]
    + ["created_ts", "upd_ts"])


def serve_business_dim(snapshot: DataFrame, first_loaded: DataFrame) -> DataFrame:
    """Business dimension from the snapshot; ``first_loaded`` maps (business_id, category) to
    its ``created_ts`` (the previous publication, or the first stage time of each key)."""
    rows = snapshot.where(F.col("business_id").isNotNull()).join(
        first_loaded, warehouse.BUSINESS_KEYS, "left")
    days = [d.lower() for d in schemas.WEEKDAYS]
    return rows.select(
        F.col("business_id").alias("business_table_pk"), "business_name", "category", "address",
        "city", "zip_code", "latitude", "longitude", "star_rating", "review_count", "open_ind",
        *[clock_timestamp(F.col(f"{d}_open_time")).alias(f"{d}_start_time") for d in days],
        *[clock_timestamp(F.col(f"{d}_close_time")).alias(f"{d}_end_time") for d in days],
        F.coalesce(F.col("created_ts"), F.col("upd_ts")).alias("created_ts"), "upd_ts")


def first_business_load(business_stage: DataFrame, published: DataFrame | None = None) -> DataFrame:
    """``created_ts`` of each key: its first load in ``business_stage``, or the time it already has
    in ``published``, the previous publication of the dimension."""
    times = business_stage.where(F.col("business_id").isNotNull()).select(
        *warehouse.BUSINESS_KEYS, F.col("upd_ts").alias("created_ts"))
    if published is not None:
        times = times.unionByName(published.select(
            F.col("business_table_pk").alias("business_id"), "category", "created_ts"))
    return times.groupBy(*warehouse.BUSINESS_KEYS).agg(F.min("created_ts").alias("created_ts"))


USER_DIM_RENAMES = {
    "user_id": "user_table_pk", "name": "user_name", "review_count": "reviews_count",
    "writer_compliment_count": "write_compliment_count",
    "photos_compliment_count": "photo_compliment_count",
}


def serve_user_dim(dim: DataFrame) -> DataFrame:
    """Each user's active version; ``created_ts`` is the user's first version start."""
    versions = keep_max(dim, ["user_id"], ["scd_start_date"], tie_break_rest=False,
                        extra={"created_ts": F.min("scd_start_date")})
    active = versions.where(F.col("scd_active") == 1)
    cols = []
    for c in schemas.names(schemas.STAGE_USER):
        if c in ("elite", "upd_ts"):
            continue
        if c == "joined_date":
            cols.append(F.to_date("joined_date").alias("joined_date"))
        else:
            cols.append(F.col(c).alias(USER_DIM_RENAMES.get(c, c)))
    return active.select(*cols, "created_ts", "upd_ts")


def serve_reviews_fact(review_facts: DataFrame, keep_order: bool = False) -> DataFrame:
    """Latest version of each review over all loads, with its first-load time.

    Latest means the latest ``review_timestamp`` (null smallest), then the highest load, then
    the larger values of the other columns. With ``keep_order`` the first two are added as ``version_order``.
    """
    latest = keep_max(review_facts, ["review_id"], ["review_timestamp", "batch_id"],
                      extra={"created_ts": F.min("upd_ts")})
    return latest.select(
        F.col("review_id").alias("review_table_pk"),
        F.col("user_id").alias("user_table_pk"),
        F.col("business_id").alias("business_table_pk"),
        F.col("stars").cast("smallint").alias("stars"),
        F.to_date("review_timestamp").alias("review_date"),
        "review_text", "useful_votes_count", "funny_votes_count", "cool_votes_count",
        "created_ts", "upd_ts",
        *([F.struct("review_timestamp", "batch_id").alias("version_order")] if keep_order else []))


TIP_IDENTITY = ["user_id", "business_id", "tip_timestamp", "text"]


def serve_tip_fact(tip_facts: DataFrame) -> DataFrame:
    """One row per distinct tip (user, business, time, text), nulls equal; exact repeats and
    reloads collapse. The key is a SHA-256 of those four values."""
    grouped = tip_facts.groupBy(*TIP_IDENTITY).agg(
        F.max_by("compliment_count", F.struct("batch_id", "compliment_count"))
        .alias("compliment_count"),
        F.min("upd_ts").alias("created_ts"),
        F.max("upd_ts").alias("upd_ts"))
    key = row_key([F.col("user_id").alias("u"), F.col("business_id").alias("b"),
                   F.date_format("tip_timestamp", "yyyy-MM-dd HH:mm:ss").alias("t"),
                   F.col("text").alias("x")])
    return grouped.select(
        key.alias("tip_table_pk"),
        F.col("user_id").alias("user_table_pk"),
        F.col("business_id").alias("business_table_pk"),
        F.to_date("tip_timestamp").alias("tip_date"),
        F.col("text").alias("tip_text"),
        "compliment_count", "created_ts", "upd_ts")


def serve_checkin(checkin_facts: DataFrame) -> DataFrame:
    """Distinct business check-in times with their dates."""
    return (checkin_facts
            .where(F.col("business_id").isNotNull() & F.col("checkin_time_stamp").isNotNull())
            .select(F.col("business_id").alias("business_table_pk"),
                    F.col("checkin_time_stamp").alias("checkin_time"))
            .distinct()
            .select("business_table_pk", F.to_date("checkin_time").alias("checkin_date"),
                    "checkin_time"))


FACT_KEYS = {"reviews_fact": ["review_table_pk"], "tip_fact": ["tip_table_pk"],
             "checkin": ["business_table_pk", "checkin_time"]}


def merge_publication(published: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """The previous publication of a fact, brought up to date with what later loads alone would publish.

    A row whose key is published takes the new values but keeps its ``created_ts``; if it carries a ``version_order``,
    only when that is higher. New keys are added. Keys are unique on both sides, and Spark sends the
    changes of a usual day to the published rows instead of moving those.
    """
    values = [c for c in published.columns if c not in keys]
    new = changes.select(*keys, F.struct(*values).alias("_new"))
    newer = F.col("_new").isNotNull()
    if "version_order" in values:
        newer &= F.col("_new.version_order") > F.col("version_order")
    merged = published.join(new, keys, "left").select(*keys, *[
        F.col(c) if c == "created_ts" else F.when(newer, F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) for c in values])
    return merged.unionByName(changes.join(published.select(*keys), keys, "left_anti").select(*merged.columns))


# ---------------------------------------------------------------- published after every load

class Published:
    """Serving tables as published after all loads of a feed folder, built in one plan each."""

    def __init__(self, spark: SparkSession, feed_dir: str, clock: LoadClock = DEFAULT_CLOCK):
        self.feeds = Feeds(spark, feed_dir)
        self.clock = clock

    def stage(self, feed: str) -> DataFrame:
        if feed == "review":
            return stage_review(self.feeds.review, self.clock, every_edit=True)
        return STAGERS[feed](self.feeds.raw(feed), self.clock)

    def business_snapshot(self) -> DataFrame:
        return warehouse.business_snapshot_replayed(self.stage("business"))

    def user_dimension(self, tracked: bool = False) -> DataFrame:
        return warehouse.user_dimension_replayed(self.stage("user"), self.clock, tracked)

    def business_dim(self) -> DataFrame:
        stage = self.stage("business")
        return serve_business_dim(warehouse.business_snapshot_replayed(stage),
                                  first_business_load(stage))

    def user_dim(self) -> DataFrame:
        return serve_user_dim(self.user_dimension())

    def reviews_fact(self) -> DataFrame:
        return serve_reviews_fact(self.stage("review"))

    def tip_fact(self) -> DataFrame:
        return serve_tip_fact(self.stage("tip"))

    def checkin(self) -> DataFrame:
        return serve_checkin(self.stage("checkin"))


def serve_business_dim_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return Published(spark, feed_dir).business_dim()


def republish_business_dim_job(spark: SparkSession, feed_dir: str, after: tuple[int, ...] = (10, 20, 30)) -> DataFrame:
    """Publish the business dimension after each of the loads ``after``, each time from the tables' state by then.

    A publication takes ``created_ts`` of known keys from the one before it and reads only the loads since. All are
    returned, tagged ``published_after``.
    """
    feeds = Feeds(spark, feed_dir)
    wh = warehouse.Warehouse(spark, run_folder(spark, "republication"))
    table = VersionedTable(spark, f"{wh.root}/serving/business_dim")
    for load in after:
        snapshot = wh.load_business_through(feeds, load, archive=False)
        created = first_business_load(wh.read_stage("business"), table.read())
        table.commit(serve_business_dim(snapshot, created), load)
    return reduce(DataFrame.unionByName, [table.read(load).select(F.lit(load).cast("long").alias("published_after"), "*") for load in after])


def serve_user_dim_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return Published(spark, feed_dir).user_dim()


def serve_reviews_fact_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return Published(spark, feed_dir).reviews_fact()


def serve_tip_fact_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return Published(spark, feed_dir).tip_fact()


def serve_checkin_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return Published(spark, feed_dir).checkin()
