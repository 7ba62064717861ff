"""Current raw records and the lists they carry (categories, hours, elite years, check-ins)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse import schemas
from feedhouse.functions.text import clean_tokens, clock_text, split_range
from feedhouse.functions.time import parse_time
from feedhouse.operators.dedup import keep_max
from feedhouse.sources.feeds import Feeds


def latest_business_records(business_feed: DataFrame) -> DataFrame:
    """Each business's latest raw record: highest load, then highest ``review_count``, then the
    larger other values (the attribute map takes no part in the order)."""
    return keep_max(business_feed.where(F.col("business_id").isNotNull()), ["business_id"],
                    ["batch_id", "review_count"], ignore=["attributes"])


def latest_user_records(user_feed: DataFrame) -> DataFrame:
    return keep_max(user_feed, ["user_id"], ["batch_id", "review_count"])


def business_categories(business_feed: DataFrame) -> DataFrame:
    """Every clean category token ever listed per business, with the first load listing it."""
    tokens = (business_feed
              .where(F.col("business_id").isNotNull() & F.col("categories").isNotNull())
              .select("business_id", "batch_id",
                      F.explode(clean_tokens("categories", distinct=True)).alias("category")))
    return tokens.groupBy("business_id", "category").agg(F.min("batch_id").alias("first_batch_id"))


def weekly_hours(records: DataFrame) -> DataFrame:
    """One row per business and weekday with a non-null hours field, as clock text."""
    days = [F.struct(F.lit(d.lower()).alias("weekday"), F.col("hours").getField(d).alias("range"))
            for d in schemas.WEEKDAYS]
    per_day = (records.where(F.col("hours").isNotNull())
               .select("business_id", F.explode(F.array(*days)).alias("d"))
               .where(F.col("d.range").isNotNull()))
    open_side, close_side = split_range(F.col("d.range"))
    return per_day.select("business_id", F.col("d.weekday").alias("weekday"),
                          clock_text(open_side).alias("open_time"),
                          clock_text(close_side).alias("close_time"))


def open_at(hours: DataFrame, weekday: str, clock: str) -> DataFrame:
    """Businesses open at ``weekday`` ``clock`` (``HH:mm:ss``).

    A range covers [open, close) on its day when close > open; otherwise it runs from open to
    midnight and spills from midnight to close into the next day. The day's own range wins
    over the previous day's spill.
    """
    days = [d.lower() for d in schemas.WEEKDAYS]
    today = weekday.lower()
    yesterday = days[(days.index(today) - 1) % 7]
    t = F.lit(clock)
    both = F.col("open_time").isNotNull() & F.col("close_time").isNotNull()
    same_day = F.col("close_time") > F.col("open_time")
    covers_today = both & (F.col("weekday") == today) & (
        (same_day & (F.col("open_time") <= t) & (t < F.col("close_time")))
        | (~same_day & (F.col("open_time") <= t)))
    covers_spill = both & (F.col("weekday") == yesterday) & ~same_day & (t < F.col("close_time"))
    hits = hours.where(covers_today | covers_spill).withColumn(
        "_own", (F.col("weekday") == today).cast("int"))
    return keep_max(hits.select("business_id", "_own", "open_time", "close_time"),
                    ["business_id"], ["_own"]).select("business_id", "open_time", "close_time")


def review_daily_last_edit(review_feed: DataFrame) -> DataFrame:
    """Each review's last edit per calendar day across all loads (unparseable times dropped)."""
    rows = (review_feed.withColumn("review_timestamp", parse_time("date"))
            .where(F.col("review_timestamp").isNotNull())
            .withColumn("review_date", F.to_date("review_timestamp"))
            .select("review_id", "review_date", "review_timestamp", "batch_id", "user_id",
                    "business_id", "stars", "useful", "funny", "cool", "text", "date"))
    kept = keep_max(rows, ["review_id", "review_date"], ["review_timestamp", "batch_id"])
    return kept.select("review_id", "review_date", "review_timestamp", "user_id", "business_id",
                       "stars", "text", "batch_id")


def checkin_times(checkin_feed: DataFrame) -> DataFrame:
    """Distinct parsed check-in times per business with how often they were listed."""
    tokens = (checkin_feed.select("business_id", F.explode(clean_tokens("date")).alias("_t"))
              .select("business_id", parse_time("_t").alias("checkin_time")))
    return (tokens.where(F.col("checkin_time").isNotNull())
            .groupBy("business_id", "checkin_time").agg(F.count("*").alias("listings")))


def user_elite_years(latest_users: DataFrame) -> DataFrame:
    years = latest_users.select("user_id", F.explode(clean_tokens("elite")).alias("y"))
    return (years.where(F.col("y").rlike("^[0-9]{4}$"))
            .select("user_id", F.col("y").cast("int").alias("year")).distinct())


def user_friend_edges(latest_users: DataFrame) -> DataFrame:
    """Friend list of each user's latest record, one row per (user, friend), as listed."""
    edges = latest_users.select("user_id", F.explode(clean_tokens("friends")).alias("friend_id"))
    return edges.where(F.col("friend_id") != F.col("user_id")).distinct()


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

# Distinct parsed check-in times per business with their listing counts.
CHECKIN_TIMES_SQL = """
WITH tokens AS (
  SELECT business_id, trim(tok) AS tok
  FROM (SELECT business_id, unnest(string_split(date, ',')) AS tok
        FROM checkin_feed WHERE date IS NOT NULL)
), parsed AS (
  SELECT business_id, try_strptime(tok, '%Y-%m-%d %H:%M:%S') AS checkin_time
  FROM tokens
  WHERE regexp_full_match(tok, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
)
SELECT business_id, checkin_time, count(*) AS listings
FROM parsed WHERE checkin_time IS NOT NULL GROUP BY business_id, checkin_time
"""

# Every clean category token per business with the first load listing it.
BUSINESS_CATEGORIES_SQL = """
SELECT business_id, category, min(batch_id) AS first_batch_id
FROM (SELECT business_id, batch_id, trim(unnest(string_split(categories, ','))) AS category
      FROM business_feed WHERE business_id IS NOT NULL AND categories IS NOT NULL)
WHERE category <> ''
GROUP BY business_id, category
"""


# ---------------------------------------------------------------- jobs

def latest_business_records_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return latest_business_records(Feeds(spark, feed_dir).business)


def latest_user_records_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return latest_user_records(Feeds(spark, feed_dir).user)


def business_categories_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return business_categories(Feeds(spark, feed_dir).business)


def business_weekly_hours_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return weekly_hours(latest_business_records(Feeds(spark, feed_dir).business))


def business_open_at_job(spark: SparkSession, feed_dir: str, weekday: str = "Saturday",
                         clock: str = "22:30:00") -> DataFrame:
    hours = weekly_hours(latest_business_records(Feeds(spark, feed_dir).business))
    return open_at(hours, weekday, clock)


def review_daily_last_edit_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return review_daily_last_edit(Feeds(spark, feed_dir).review)


def checkin_times_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return checkin_times(Feeds(spark, feed_dir).checkin)


def user_elite_years_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return user_elite_years(latest_user_records(Feeds(spark, feed_dir).user))


def user_friend_edges_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return user_friend_edges(latest_user_records(Feeds(spark, feed_dir).user))
