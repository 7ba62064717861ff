"""Taking in the reviews of another site: repeats of our own are kept apart, campaigns are found first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse import schemas
from feedhouse.functions.time import DEFAULT_CLOCK
from feedhouse.operators.set_join import candidates, commonness, named_sets, rarest, similar_groups, verified
from feedhouse.operators.similarity import shingle_sets
from feedhouse.plans.serving import Published, serve_reviews_fact
from feedhouse.plans.staging import stage_review
from feedhouse.session import run_folder
from feedhouse.sources.feeds import feed_path


def partner_reviews(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The other site's reviews, staged and published like our own."""
    raw = spark.read.schema(schemas.feed_ddl("review")).parquet(feed_path(feed_dir, "partner_review_feed"))
    return serve_reviews_fact(stage_review(raw, DEFAULT_CLOCK, every_edit=True))


def repeated_reviews(own: DataFrame, partner: DataFrame, percent: int = 80) -> DataFrame:
    """(review_table_pk, matched_review, similarity) of each partner review that says what an own one of its business says.

    Both are published review facts. Texts are compared by their sets of five-word shingles; case and white space don't
    matter. The match is the most similar own review, the smallest id among equals.
    """
    spark = own.sparkSession
    folder = run_folder(spark, "repeated-reviews")

    def sets(reviews: DataFrame) -> DataFrame:
        known = reviews.where(F.col("business_table_pk").isNotNull() & F.col("review_text").isNotNull()).select(
            F.struct("business_table_pk", "review_table_pk").alias("key"), "review_text")
        return named_sets(shingle_sets(known, "key", "review_text", k=5), F.col("id.business_table_pk")).select(
            F.col("id.review_table_pk").alias("review_table_pk"), "set", "tokens")

    theirs = sets(partner).checkpoint()
    first = rarest(percent, commonness(theirs)).alias("first")
    names = {side: known.select("review_table_pk", "set", F.size("tokens").alias("size"), first).checkpoint()
             for side, known in (("a", sets(own)), ("b", theirs))}
    pairs = candidates(names["a"], names["b"], percent).checkpoint()
    for side, named in names.items():
        # The smallest id of each set in question. Stored as a table, as Spark knows the size of one: the join with it then
        # exchanges the texts only if there are too many ids to send around.
        named.join(pairs.select(F.col(side).alias("set")).distinct(), "set").groupBy("set").agg(
            F.min("review_table_pk").alias("review_table_pk")).select("review_table_pk").write.parquet(f"{folder}/{side}")
    chosen = {side: spark.read.parquet(f"{folder}/{side}") for side in names}
    known = sets(own.join(chosen["a"], "review_table_pk")).checkpoint()
    similar = verified(pairs, known, percent, theirs.join(chosen["b"], "review_table_pk"))
    best = similar.join(known.select(F.col("set").alias("a"), F.col("review_table_pk").alias("matched_review")), "a").groupBy(
        F.col("b").alias("set")).agg(F.min(F.struct((-F.col("similarity")).alias("s"), "matched_review")).alias("best"))
    return names["b"].join(best, "set").select("review_table_pk", "best.matched_review", (-F.col("best.s")).alias("similarity"))


def import_partner_reviews(own: DataFrame, partner: DataFrame, folder: str) -> DataFrame:
    """Write the merged review fact and the repeats that it leaves out; returns the verdict on each partner review.

    ``folder``/reviews_fact has all own reviews and the partner's new ones, partitioned by ``source``, as ids of the two sites
    may be equal. ``folder``/repeated_reviews has the others, each with the own review that it matches.
    """
    spark = own.sparkSession
    own.write.parquet(f"{folder}/reviews_fact/source=own")
    own = spark.read.parquet(f"{folder}/reviews_fact/source=own")
    partner = partner.checkpoint()
    judged = partner.join(repeated_reviews(own, partner), "review_table_pk", "left").withColumn(
        "is_repeat", F.col("matched_review").isNotNull()).checkpoint()
    judged.where("not is_repeat").select(*own.columns).write.parquet(f"{folder}/reviews_fact/source=partner")
    judged.where("is_repeat").drop("is_repeat").write.parquet(f"{folder}/repeated_reviews")
    return judged.select("review_table_pk", "business_table_pk", "is_repeat", "matched_review", "similarity")


def find_review_campaigns(reviews: DataFrame, percent: int = 80, min_words: int = 20, min_businesses: int = 3) -> DataFrame:
    """Texts that were posted, with small changes, as reviews of at least ``min_businesses`` businesses.

    A campaign holds all reviews that similar texts connect, also through others; texts of fewer than ``min_words`` words take no
    part. It is named by its smallest review id.
    """
    texts = reviews.where(F.col("review_text").isNotNull())
    sets = named_sets(shingle_sets(texts, "review_table_pk", "review_text", k=5, min_words=min_words)).checkpoint()
    groups = similar_groups(sets.select("set", "tokens"), percent)
    member = sets.select(F.col("id").alias("review_table_pk"), "set").join(groups, "set", "left").select(
        "review_table_pk", F.coalesce("component", "set").alias("campaign"))
    known = reviews.select("review_table_pk", "user_table_pk", "business_table_pk", "review_date")
    return (member.join(known, "review_table_pk").groupBy("campaign").agg(
        F.min("review_table_pk").alias("campaign_id"), F.count("*").alias("reviews"),
        F.countDistinct("user_table_pk").alias("accounts"), F.countDistinct("business_table_pk").alias("businesses"),
        F.min("review_date").alias("first_date"), F.max("review_date").alias("last_date"))
        .where(F.col("businesses") >= min_businesses).drop("campaign"))


def import_partner_reviews_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    own = Published(spark, feed_dir).reviews_fact()
    return import_partner_reviews(own, partner_reviews(spark, feed_dir), run_folder(spark, "partner-import"))


def find_review_campaigns_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return find_review_campaigns(partner_reviews(spark, feed_dir).checkpoint())
