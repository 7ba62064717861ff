"""Feed health reports: duplicates, missing keys, unparseable times, late rows, orphans."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.functions.text import clean_tokens
from feedhouse.functions.time import DEFAULT_CLOCK, LoadClock, parse_time
from feedhouse.sources.feeds import Feeds

FEED_KEYS = {
    "business": ["business_id"],
    "user": ["user_id"],
    "review": ["review_id"],
    "tip": ["user_id", "business_id"],
    "checkin": ["business_id"],
}


def _comparable(df: DataFrame) -> DataFrame:
    """Maps become sorted key-value arrays so whole rows can be grouped and compared."""
    cols = []
    for f in df.schema.fields:
        if f.dataType.typeName() == "map":
            cols.append(F.array_sort(F.map_entries(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def feed_quality(feed: str, df: DataFrame) -> DataFrame:
    """Rows, exact duplicate rows and rows missing their key, per load of one feed."""
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in FEED_KEYS[feed]])
    copies = (_comparable(df).withColumn("_null_key", null_key.cast("long"))
              .groupBy(*df.columns, "_null_key").agg(F.count("*").alias("n")))
    return copies.groupBy("batch_id").agg(
        F.sum("n").alias("rows"), (F.sum("n") - F.count("*")).alias("duplicate_rows"),
        F.sum(F.col("n") * F.col("_null_key")).alias("null_keys")
    ).select(F.lit(feed).alias("feed"), "batch_id", "rows", "duplicate_rows", "null_keys")


def feed_quality_report(feeds: Feeds) -> DataFrame:
    parts = [feed_quality(f, feeds.raw(f)) for f in FEED_KEYS]
    return reduce(DataFrame.unionByName, parts)


def _time_values(feeds: Feeds) -> DataFrame:
    """(feed, batch_id, text) of every time value the feeds carry."""
    user = feeds.user.select(F.lit("user").alias("feed"), "batch_id",
                             F.col("member_since").alias("t"))
    review = feeds.review.select(F.lit("review").alias("feed"), "batch_id", F.col("date").alias("t"))
    tip = feeds.tip.select(F.lit("tip").alias("feed"), "batch_id", F.col("date").alias("t"))
    checkin = feeds.checkin.select(F.lit("checkin").alias("feed"), "batch_id",
                                   F.explode(clean_tokens("date")).alias("t"))
    return user.unionByName(review).unionByName(tip).unionByName(checkin)


def time_parse_errors(feeds: Feeds) -> DataFrame:
    values = _time_values(feeds)
    rows = values.groupBy("feed", "batch_id").agg(
        F.count("*").alias("time_values"),
        F.count(F.when(F.col("t").isNull(), True)).alias("nulls"),
        F.count(F.when(F.col("t").isNotNull() & parse_time("t").isNull(), True)).alias("unparsed"))
    # A load whose check-in lists are all empty still reports its rows, with zero values.
    present = reduce(DataFrame.unionByName, [
        feeds.raw(f).select(F.lit(f).alias("feed"), "batch_id").distinct()
        for f in ("user", "review", "tip", "checkin")])
    out = present.join(rows, ["feed", "batch_id"], "left")
    return out.select("feed", "batch_id",
                      *[F.coalesce(c, F.lit(0)).alias(c) for c in ("time_values", "nulls",
                                                                    "unparsed")])


def late_arrivals(feeds: Feeds, clock: LoadClock = DEFAULT_CLOCK) -> DataFrame:
    def lag(feed: str, df: DataFrame) -> DataFrame:
        ts = parse_time("date")
        return (df.where(F.col("batch_id") >= 2).withColumn("_ts", ts)
                .where(F.col("_ts").isNotNull())
                .select(F.lit(feed).alias("feed"), "batch_id",
                        F.datediff(clock.load_date(F.col("batch_id")), F.to_date("_ts"))
                        .alias("lag_days")))

    rows = lag("review", feeds.review).unionByName(lag("tip", feeds.tip))
    return rows.groupBy("feed", "batch_id").agg(
        F.count("*").alias("rows"), F.count(F.when(F.col("lag_days") > 1, True)).alias("late_rows"),
        F.max("lag_days").cast("int").alias("max_lag_days"))


def orphan_facts(feeds: Feeds) -> DataFrame:
    """Fact rows naming a business or user no record describes, counted per id.

    Facts are counted per id first, so a hot id reaches the anti join as one row.
    """
    known_b = feeds.business.where(F.col("business_id").isNotNull()).select(
        F.col("business_id").alias("id")).distinct()
    known_u = feeds.user.select(F.col("user_id").alias("id")).distinct()
    parts = []
    for fact, df in (("review", feeds.review), ("tip", feeds.tip)):
        for kind, col, known in (("business", "business_id", known_b), ("user", "user_id", known_u)):
            counts = (df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("id"))
                      .agg(F.count("*").alias("rows")))
            parts.append(counts.join(known, "id", "left_anti").select(
                F.lit(fact).alias("fact"), F.lit(kind).alias("id_kind"), "id", "rows"))
    return reduce(DataFrame.unionByName, parts)


def count_chunks(df: DataFrame, max_records: int = 1800) -> DataFrame:
    """Record count and the fewest chunks of at most ``max_records`` that hold them."""
    return df.agg(F.count("*").alias("records")).select(
        "records", F.ceil(F.col("records") / F.lit(max_records)).cast("bigint").alias("chunks"))


# Reference SQL (DuckDB dialect): records of the user feed and the 1,800-record chunks they need.
COUNT_USER_CHUNKS_SQL = """
SELECT count(*) AS records, CAST(ceil(count(*) / 1800.0) AS BIGINT) AS chunks FROM user_feed
"""

# Reference SQL (DuckDB dialect): fact rows naming ids that no business or user record describes.
ORPHAN_FACTS_SQL = """
WITH kb AS (SELECT DISTINCT business_id AS id FROM business_feed WHERE business_id IS NOT NULL),
     ku AS (SELECT DISTINCT user_id AS id FROM user_feed)
SELECT 'review' AS fact, 'business' AS id_kind, business_id AS id, count(*) AS rows
  FROM review_feed WHERE business_id IS NOT NULL AND business_id NOT IN (SELECT id FROM kb) GROUP BY 3
UNION ALL
SELECT 'review', 'user', user_id, count(*)
  FROM review_feed WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM ku) GROUP BY 3
UNION ALL
SELECT 'tip', 'business', business_id, count(*)
  FROM tip_feed WHERE business_id IS NOT NULL AND business_id NOT IN (SELECT id FROM kb) GROUP BY 3
UNION ALL
SELECT 'tip', 'user', user_id, count(*)
  FROM tip_feed WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM ku) GROUP BY 3
"""


def feed_quality_report_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return feed_quality_report(Feeds(spark, feed_dir))


def feed_time_parse_errors_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return time_parse_errors(Feeds(spark, feed_dir))


def late_arrival_report_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return late_arrivals(Feeds(spark, feed_dir))


def orphan_facts_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return orphan_facts(Feeds(spark, feed_dir))


def count_user_chunks_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return count_chunks(Feeds(spark, feed_dir).user)
