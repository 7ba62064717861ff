"""Reports over the published star schema and the warehouse's history.

Aggregations pre-aggregate before any join, so a business drawing a tenth of all reviews sends
one partial row per map task through the shuffle, never its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedhouse import schemas
from feedhouse.functions.rows import changed_columns
from feedhouse.functions.time import DEFAULT_CLOCK, LoadClock, parse_time
from feedhouse.operators.dedup import top_n
from feedhouse.operators.history import replay_snapshot
from feedhouse.plans import warehouse
from feedhouse.plans.records import latest_business_records, latest_user_records, user_elite_years
from feedhouse.plans.serving import Published
from feedhouse.sources.feeds import Feeds


# ---------------------------------------------------------------- star-schema reports

def business_rating_by_month(reviews_fact: DataFrame) -> DataFrame:
    rows = reviews_fact.where(F.col("business_table_pk").isNotNull()
                              & F.col("review_date").isNotNull())
    return (rows.groupBy(F.col("business_table_pk").alias("business_id"),
                         F.year("review_date").alias("year"), F.month("review_date").alias("month"))
            .agg(F.count("*").alias("reviews"), F.avg("stars").alias("avg_stars")))


def category_rating_summary(business_dim: DataFrame, reviews_fact: DataFrame) -> DataFrame:
    """Per category: businesses, open businesses, reviews and mean stars. Reviews are summed per
    business first, then joined to the (business, category) rows."""
    per_business = (reviews_fact.where(F.col("business_table_pk").isNotNull())
                    .groupBy("business_table_pk")
                    .agg(F.count("*").alias("n"), F.sum("stars").alias("s")))
    rows = business_dim.select("business_table_pk", "category", "open_ind").join(
        per_business, "business_table_pk", "left")
    # The dimension holds one row per (business, category), so row counts are distinct counts.
    agg = rows.groupBy("category").agg(
        F.count("*").alias("businesses"),
        F.count(F.when(F.col("open_ind") == 1, True)).alias("open_businesses"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("reviews"),
        F.sum("s").alias("_s"))
    return agg.select("category", "businesses", "open_businesses", "reviews",
                      F.when(F.col("reviews") > 0, F.col("_s") / F.col("reviews"))
                      .cast("double").alias("avg_stars"))


def city_category_counts(snapshot: DataFrame) -> DataFrame:
    rows = snapshot.where(F.col("business_id").isNotNull() & F.col("city").isNotNull()
                          & (F.col("open_ind") == 1))
    return (rows.groupBy(F.lower(F.trim("city")).alias("city"), "category")
            .agg(F.countDistinct("business_id").alias("businesses")))


def review_count_drift(latest_business: DataFrame, reviews_fact: DataFrame) -> DataFrame:
    counted = (reviews_fact.where(F.col("business_table_pk").isNotNull())
               .groupBy(F.col("business_table_pk").alias("business_id"))
               .agg(F.count("*").alias("counted")))
    rows = latest_business.select("business_id", F.col("review_count").alias("reported")).join(
        counted, "business_id", "left")
    return rows.select("business_id", "reported",
                       F.coalesce("counted", F.lit(0)).alias("counted"),
                       (F.col("reported") - F.coalesce("counted", F.lit(0))).alias("drift"))


def top_businesses_per_category(snapshot: DataFrame, n: int = 5,
                                min_reviews: int = 20) -> DataFrame:
    rows = snapshot.where(F.col("business_id").isNotNull() & (F.col("open_ind") == 1)
                          & (F.col("review_count") >= min_reviews))
    ranked = top_n(rows, ["category"], [F.desc("star_rating"), F.desc("review_count"),
                                        F.asc("business_id")], n)
    return ranked.select("category", F.col("rank").cast("int").alias("rank"), "business_id",
                         "star_rating", "review_count")


def user_activity_summary(reviews_fact: DataFrame, tip_fact: DataFrame,
                          user_dim: DataFrame) -> DataFrame:
    reviews = (reviews_fact.where(F.col("user_table_pk").isNotNull())
               .groupBy(F.col("user_table_pk").alias("user_id"))
               .agg(F.count("*").alias("reviews"), F.avg("stars").alias("avg_stars_given"),
                    F.min("review_date").alias("first_review"),
                    F.max("review_date").alias("last_review")))
    tips = (tip_fact.where(F.col("user_table_pk").isNotNull())
            .groupBy(F.col("user_table_pk").alias("user_id")).agg(F.count("*").alias("tips")))
    reported = user_dim.select(F.col("user_table_pk").alias("user_id"),
                               F.col("reviews_count").alias("reported_reviews"))
    rows = reviews.join(tips, "user_id", "full").join(reported, "user_id", "left")
    return rows.select("user_id", F.coalesce("reviews", F.lit(0)).alias("reviews"),
                       F.coalesce("tips", F.lit(0)).alias("tips"), "avg_stars_given",
                       "first_review", "last_review", "reported_reviews")


def elite_share_by_year(elite_years: DataFrame, user_dim: DataFrame) -> DataFrame:
    """Elite users per year over users who had joined by the end of that year.

    Eligibility is a running count over join years; both sides are keyed by calendar year, so
    the single ordered window holds at most one row per distinct year.
    """
    elite = elite_years.groupBy("year").agg(F.countDistinct("user_id").alias("elite_users"))
    joined = (user_dim.where(F.col("joined_date").isNotNull())
              .groupBy(F.year("joined_date").alias("year")).agg(F.count("*").alias("joins")))
    years = (elite.select("year", "elite_users", F.lit(0).cast("bigint").alias("joins"),
                          F.lit(1).alias("_elite"))
             .unionByName(joined.select("year", F.lit(None).cast("bigint").alias("elite_users"),
                                        "joins", F.lit(0).alias("_elite"))))
    running = Window.orderBy("year", "_elite").rowsBetween(Window.unboundedPreceding,
                                                             Window.currentRow)
    cum = years.withColumn("eligible", F.sum("joins").over(running))
    return (cum.where(F.col("_elite") == 1)
            .select("year", "elite_users", F.col("eligible").cast("bigint").alias("eligible"),
                    F.when(F.col("eligible") > 0, F.col("elite_users") / F.col("eligible"))
                    .cast("double").alias("share")))


def checkin_hour_of_week(checkin: DataFrame) -> DataFrame:
    return (checkin.groupBy(F.col("business_table_pk").alias("business_id"),
                            (F.weekday("checkin_time") + 1).alias("weekday"),
                            F.hour("checkin_time").alias("hour"))
            .agg(F.count("*").alias("checkins")))


def tip_compliments_by_business(tip_fact: DataFrame) -> DataFrame:
    return (tip_fact.where(F.col("business_table_pk").isNotNull())
            .groupBy(F.col("business_table_pk").alias("business_id"))
            .agg(F.count("*").alias("tips"), F.countDistinct("user_table_pk").alias("tippers"),
                 F.sum("compliment_count").cast("bigint").alias("compliments")))


def monthly_active_reviewers(reviews_fact: DataFrame) -> DataFrame:
    rows = (reviews_fact.where(F.col("user_table_pk").isNotNull()
                               & F.col("review_date").isNotNull())
            .select("user_table_pk", F.year("review_date").alias("year"),
                    F.month("review_date").alias("month")))
    per_user_month = rows.groupBy("user_table_pk", "year", "month").agg(F.count("*").alias("n"))
    monthly = per_user_month.groupBy("year", "month").agg(
        F.count("*").alias("active"), F.sum("n").alias("reviews"))
    first = (per_user_month.groupBy("user_table_pk")
             .agg(F.min(F.struct("year", "month")).alias("f"))
             .groupBy(F.col("f.year").alias("year"), F.col("f.month").alias("month"))
             .agg(F.count("*").alias("new")))
    out = monthly.join(first, ["year", "month"], "left")
    return out.select("year", "month", "active", F.coalesce("new", F.lit(0)).alias("new"),
                      F.col("reviews").cast("bigint").alias("reviews"))


def review_edit_stats(review_feed: DataFrame) -> DataFrame:
    """Reviews sent in two or more distinct versions (parseable times only)."""
    raw_cols = schemas.names(schemas.RAW_REVIEW)
    versions = (review_feed.select(*raw_cols).distinct()
                .withColumn("ts", parse_time("date")).where(F.col("ts").isNotNull()))
    agg = versions.groupBy("review_id").agg(
        F.count("*").alias("versions"),
        F.min_by("stars", F.struct("ts", (-F.col("stars")).alias("neg"))).alias("first_stars"),
        F.max_by("stars", F.struct("ts", "stars")).alias("last_stars"),
        F.min("ts").alias("t0"), F.max("ts").alias("t1"))
    return agg.where(F.col("versions") >= 2).select(
        "review_id", "versions", "first_stars", "last_stars",
        F.floor((F.unix_seconds("t1") - F.unix_seconds("t0")) / 60).cast("bigint").alias("minutes"),
        (F.to_date("t0") != F.to_date("t1")).alias("crosses_midnight"))


# ---------------------------------------------------------------- history and dimension reports

def business_upsert_branches(business_stage: DataFrame, last_load: int) -> DataFrame:
    """Classify the snapshot after ``last_load`` against the snapshot before it."""
    keyed = business_stage.where(F.col("business_id").isNotNull())
    flags = keyed.where(F.col("batch_id") <= last_load).groupBy(*warehouse.BUSINESS_KEYS).agg(
        F.max((F.col("batch_id") == last_load).cast("int")).alias("in_delta"),
        F.max((F.col("batch_id") < last_load).cast("int")).alias("in_before"))
    branch = (F.when(F.col("in_delta") == 0, "untouched")
              .when(F.col("in_before") == 1, "replaced").otherwise("new"))
    return flags.select(*warehouse.BUSINESS_KEYS, branch.alias("branch"))


def load_on(day: str, clock: LoadClock = DEFAULT_CLOCK) -> int:
    """The load that runs on a date given as ``yyyy-MM-dd``."""
    return clock.load_number(*map(int, day.split("-")))


def snapshot_as_of(business_stage: DataFrame, as_of: str, last_load: int,
                   clock: LoadClock = DEFAULT_CLOCK) -> DataFrame:
    """The snapshot as its history has it for the latest load date on or before ``as_of``; empty
    if that is before the first load. Only the loads up to that date are read."""
    load = min(load_on(as_of, clock), last_load)
    rows = replay_snapshot(business_stage, warehouse.BUSINESS_KEYS, through=load)
    return rows.select(*warehouse.SNAPSHOT_COLUMNS, clock.load_date(load).alias("snapshot_date"))


def snapshot_diff(business_stage: DataFrame, date_from: str, date_to: str,
                  clock: LoadClock = DEFAULT_CLOCK) -> DataFrame:
    """Keys that are new or different in the snapshot of ``date_to`` against that of ``date_from``.

    Both snapshots come from one aggregation by key. A date without a load has the snapshot of the
    load before it.
    """
    compared = [c for c in warehouse.SNAPSHOT_COLUMNS
                if c not in warehouse.BUSINESS_KEYS and c != "upd_ts"]
    load = F.col("batch_id")

    def state_after(last: int) -> F.Column:
        return F.max_by(F.when(load <= last, F.struct(*compared)), F.when(load <= last, load))

    both = (business_stage.where(F.col("business_id").isNotNull() & (load <= load_on(date_to, clock)))
            .groupBy(*warehouse.BUSINESS_KEYS)
            .agg(state_after(load_on(date_from, clock)).alias("o"), state_after(load_on(date_to, clock)).alias("n")))
    diff = changed_columns([(c, F.col(f"n.{c}"), F.col(f"o.{c}")) for c in compared])
    added = F.col("o").isNull()
    out = both.select(*warehouse.BUSINESS_KEYS, F.when(added, "added").otherwise("changed").alias("change"),
                      F.when(added, F.array().cast("array<string>")).otherwise(diff).alias("changed_columns"))
    return out.where((F.col("change") == "added") | (F.size("changed_columns") > 0))


def star_changes(business_stage: DataFrame, clock: LoadClock = DEFAULT_CLOCK) -> DataFrame:
    """Dates on which a key's star rating differs from that of the day before. The rating can change
    only with a load that carries the key, so each load's row is compared with the key's previous one."""
    w = Window.partitionBy(*warehouse.BUSINESS_KEYS).orderBy("batch_id")
    rows = (business_stage.where(F.col("business_id").isNotNull())
            .select(*warehouse.BUSINESS_KEYS, "batch_id", F.col("star_rating").alias("new_rating"),
                    F.lag("star_rating").over(w).alias("old_rating"), F.lag("batch_id").over(w).alias("_before")))
    changed = rows.where(F.col("_before").isNotNull() & ~F.col("old_rating").eqNullSafe(F.col("new_rating")))
    return changed.select(*warehouse.BUSINESS_KEYS, clock.load_date("batch_id").alias("snapshot_date"),
                          "old_rating", "new_rating")


def closed_versions(dim: DataFrame, clock: LoadClock = DEFAULT_CLOCK) -> DataFrame:
    return dim.where(F.col("scd_active") == 0).select(
        "user_id", "scd_start_date", "scd_end_date",
        clock.load_of(F.col("scd_end_date")).cast("bigint").alias("closed_by_batch"))


def current_users(dim: DataFrame) -> DataFrame:
    return dim.where(F.col("scd_active") == 1).select(*schemas.names(schemas.STAGE_USER))


def dimension_as_of(dim: DataFrame, at: str) -> DataFrame:
    t = F.to_timestamp(F.lit(at))
    valid = (F.col("scd_start_date") <= t) & (F.col("scd_end_date").isNull()
                                              | (t < F.col("scd_end_date")))
    return dim.where(valid).select(*schemas.names(schemas.STAGE_USER))


def rating_trajectory(dim: DataFrame) -> DataFrame:
    return dim.groupBy("user_id").agg(
        F.count("*").alias("versions"),
        F.min_by("average_stars_rating", "scd_start_date").alias("first_rating"),
        F.max_by("average_stars_rating", "scd_start_date").alias("last_rating"),
        F.min("average_stars_rating").alias("min_rating"),
        F.max("average_stars_rating").alias("max_rating"))


def version_changes(dim: DataFrame) -> DataFrame:
    compared = [c for c in schemas.names(schemas.STAGE_USER) if c not in ("user_id", "upd_ts")]
    w = Window.partitionBy("user_id").orderBy("scd_start_date")
    prev = dim.select("user_id", "scd_start_date", *compared,
                      *[F.lag(c).over(w).alias(f"_p_{c}") for c in compared],
                      F.lag("scd_start_date").over(w).alias("_p_start"))
    diff = changed_columns([(c, F.col(c), F.col(f"_p_{c}")) for c in compared])
    return prev.where(F.col("_p_start").isNotNull()).select(
        "user_id", "scd_start_date", diff.alias("changed_columns"))


# ---------------------------------------------------------------- jobs

def business_rating_by_month_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return business_rating_by_month(Published(spark, feed_dir).reviews_fact())


def category_rating_summary_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    p = Published(spark, feed_dir)
    return category_rating_summary(p.business_dim(), p.reviews_fact())


def city_category_counts_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return city_category_counts(Published(spark, feed_dir).business_snapshot())


def review_count_drift_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    p = Published(spark, feed_dir)
    return review_count_drift(latest_business_records(p.feeds.business), p.reviews_fact())


def top_businesses_per_category_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return top_businesses_per_category(Published(spark, feed_dir).business_snapshot())


def user_activity_summary_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    p = Published(spark, feed_dir)
    return user_activity_summary(p.reviews_fact(), p.tip_fact(), p.user_dim())


def elite_share_by_year_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    p = Published(spark, feed_dir)
    return elite_share_by_year(user_elite_years(latest_user_records(p.feeds.user)), p.user_dim())


def checkin_hour_of_week_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return checkin_hour_of_week(Published(spark, feed_dir).checkin())


def tip_compliments_by_business_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return tip_compliments_by_business(Published(spark, feed_dir).tip_fact())


def monthly_active_reviewers_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return monthly_active_reviewers(Published(spark, feed_dir).reviews_fact())


def review_edit_stats_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return review_edit_stats(Feeds(spark, feed_dir).review)


def business_upsert_branches_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    p = Published(spark, feed_dir)
    last = warehouse.feed_loads(p.feeds, "business")[-1]
    return business_upsert_branches(p.stage("business"), last)


def business_history_as_of_job(spark: SparkSession, feed_dir: str,
                               as_of: str = "2026-03-15") -> DataFrame:
    p = Published(spark, feed_dir)
    return snapshot_as_of(p.stage("business"), as_of, warehouse.feed_loads(p.feeds, "business")[-1])


def business_snapshot_diff_job(spark: SparkSession, feed_dir: str, date_from: str = "2026-03-10",
                               date_to: str = "2026-03-20") -> DataFrame:
    return snapshot_diff(Published(spark, feed_dir).stage("business"), date_from, date_to)


def business_star_changes_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return star_changes(Published(spark, feed_dir).stage("business"))


def user_closed_versions_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return closed_versions(Published(spark, feed_dir).user_dimension())


def user_current_snapshot_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return current_users(Published(spark, feed_dir).user_dimension())


def user_dim_as_of_job(spark: SparkSession, feed_dir: str,
                       at: str = "2026-03-15 12:00:00") -> DataFrame:
    return dimension_as_of(Published(spark, feed_dir).user_dimension(), at)


def user_rating_trajectory_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return rating_trajectory(Published(spark, feed_dir).user_dimension())


def user_version_changes_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return version_changes(Published(spark, feed_dir).user_dimension())
