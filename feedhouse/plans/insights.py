"""What reviews say about a business beyond its average: fair ratings, word of mouth and telling words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.operators.dedup import top_n
from feedhouse.operators.effects import item_effects
from feedhouse.plans.friends import friend_edges
from feedhouse.plans.serving import Published
from feedhouse.session import shared_root


def adjusted_business_ratings(reviews: DataFrame) -> DataFrame:
    """Each business's rating, allowing for how strict or generous its reviewers are elsewhere.

    ``reviews`` is the published review fact. Businesses and users with few reviews are drawn towards the overall mean.
    """
    return item_effects(reviews, "user_table_pk", "business_table_pk", "stars").select(
        F.col("business_table_pk").alias("business_id"), F.col("n").alias("reviews"), F.col("mean").alias("avg_stars"),
        F.col("adjusted").alias("adjusted_stars"))


def friend_led_reviews(reviews: DataFrame, edges: DataFrame) -> DataFrame:
    """For each business: reviews that came after one by a friend of the author, and how many friends led the way.

    ``edges`` has a row (user_id, friend_id) for each friend that a user lists. Only an earlier date counts, and only
    friends whom the author lists. Reviews without author, business or date take no part.
    """
    shared_root(reviews.sparkSession)
    rows = reviews.select(F.col("business_table_pk").alias("business_id"), F.col("user_table_pk").alias("user_id"),
                          "review_date").dropna()
    # Checkpointed, so that Spark may split the rows of a busy business's best-known reviewer in the joins below.
    visits = rows.groupBy("business_id", "user_id").agg(
        F.min("review_date").alias("first"), F.max("review_date").alias("last"), F.collect_list("review_date").alias("dates")).checkpoint()
    known = edges.join(visits.select(F.col("user_id").alias("friend_id")).distinct(), "friend_id", "left_semi")
    friends = visits.select("business_id", F.col("user_id").alias("friend_id"), F.col("first").alias("led"))
    led = (visits.select("business_id", "user_id", "last").join(known, "user_id")
           .join(friends, ["business_id", "friend_id"]).where("led < last")
           .select("business_id", "user_id", "friend_id", "led").checkpoint())
    movers = led.select("business_id", "friend_id").distinct().groupBy("business_id").agg(F.count("*").alias("first_movers"))
    earliest = led.groupBy("business_id", "user_id").agg(F.min("led").alias("led"))
    after = F.size(F.filter("dates", lambda d: d > F.col("led")))
    counts = visits.join(earliest, ["business_id", "user_id"], "left").groupBy("business_id").agg(
        F.sum(F.size("dates")).alias("reviews"), F.sum(F.when(F.col("led").isNotNull(), after).otherwise(0)).alias("friend_led"))
    return counts.join(movers, "business_id", "left").select(
        "business_id", "reviews", "friend_led", (F.col("friend_led") / F.col("reviews")).alias("share"),
        F.coalesce("first_movers", F.lit(0)).cast("long").alias("first_movers"))


def business_key_terms(reviews: DataFrame, n: int = 10, least_mentions: int = 2) -> DataFrame:
    """The ``n`` words that set a business's reviews apart: said in many of them, and about few other businesses.

    A word is a run of letters and combining marks, in lower case. Its score is the number of the business's reviews
    that have it times the logarithm of all businesses over those where it occurs; equal scores go by the word.
    """
    shared_root(reviews.sparkSession)
    words = F.array_distinct(F.regexp_extract_all(F.lower("review_text"), F.lit(r"([\p{L}\p{M}]+)"), F.lit(1)))
    # Checkpointed, so that Spark may split the rows of a word that nearly all businesses have in the join below.
    mentions = (reviews.where(F.col("business_table_pk").isNotNull())
                .select(F.col("business_table_pk").alias("business_id"), F.explode(words).alias("term"))
                .groupBy("business_id", "term").agg(F.count("*").alias("mentions")).checkpoint())
    businesses = mentions.select("business_id").distinct().count()
    spread = mentions.groupBy("term").agg(F.count("*").alias("spread")).where(F.col("spread") < businesses).checkpoint()
    scored = mentions.where(F.col("mentions") >= least_mentions).join(spread, "term").withColumn(
        "score", F.round(F.col("mentions") * F.log(F.lit(businesses) / F.col("spread")), 6)).where("score > 0")
    return top_n(scored, ["business_id"], [F.desc("score"), F.asc("term")], n).select(
        "business_id", F.col("rank").cast("int").alias("rank"), "term", "mentions", "score")


def adjusted_business_ratings_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return adjusted_business_ratings(Published(spark, feed_dir).reviews_fact())


def friend_led_reviews_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return friend_led_reviews(Published(spark, feed_dir).reviews_fact(), friend_edges(spark, feed_dir))


def business_key_terms_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return business_key_terms(Published(spark, feed_dir).reviews_fact())
