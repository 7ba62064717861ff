"""The star rating shown for each business, kept current load by load, with a log of every change.

Each load is held against the known version of its reviews only: what a review gave before is taken from the sum of the
business it named then, what it gives now is added to that of the business it names now.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.functions.time import DEFAULT_CLOCK, LoadClock
from feedhouse.plans.serving import serve_reviews_fact
from feedhouse.plans.staging import stage_review
from feedhouse.sources import storage

RATINGS = "business_id string, total long, reviews long, shown double"
CHANGES = "business_id string, batch_id bigint, old_stars double, new_stars double, reviews bigint"


def newer_versions(known: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """The reviews in ``changes`` that are new or newer than the ``known`` version, with what that one gave to which business."""
    old = known.select(*keys, F.struct("business_id", "stars", "version_order").alias("old"))
    newer = F.col("old").isNull() | (F.col("version_order") > F.col("old.version_order"))
    return changes.join(old, keys, "left").where(newer).withColumns(
        {"was_business": F.col("old.business_id"), "was_stars": F.col("old.stars")}).drop("old")


class StarRatings:
    """Three tables under ``root``: the latest version of every review, the current ratings, and the log of changes.

    The ratings are committed last. A load that broke off is therefore applied again from the state before it, and
    one that was applied, or is older than the last one, changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str, clock: LoadClock = DEFAULT_CLOCK):
        self.spark, self.clock = spark, clock
        self.reviews = storage.ChangedTable(spark, f"{root}/rated_reviews", ["review_id"])
        self.ratings = storage.VersionedTable(spark, f"{root}/ratings", keep_all=False)
        self.log = f"{root}/rating_changes"

    def apply_load(self, raw: DataFrame, load: int) -> None:
        """Bring all tables up to date with the review records of one load."""
        last = self.ratings.current_version()
        if last is not None and last >= load:
            return
        new = serve_reviews_fact(stage_review(raw, self.clock, every_edit=True), keep_order=True).select(
            F.col("review_table_pk").alias("review_id"), F.col("business_table_pk").alias("business_id"), F.col("stars").cast("long").alias("stars"),
            "version_order", F.lit(None).cast("string").alias("was_business"), F.lit(None).cast("long").alias("was_stars"))
        if last is None:
            self.reviews.commit(new, load)
        else:
            self.reviews.commit_changes(new, load, newer_versions, ["business_id", "stars", "version_order"], after=last)
        ratings = self._rated(self.reviews.read_written(load), last).checkpoint()
        changes = ratings.where(~F.col("shown").eqNullSafe(F.col("was_shown"))).select(
            "business_id", F.col("was_shown").alias("old_stars"), F.col("shown").alias("new_stars"), "reviews")
        storage.replace_partition(changes, self.log, {"batch_id": load})
        self.ratings.commit(ratings.where("reviews > 0").drop("was_shown"), load)

    def _rated(self, changed: DataFrame, last: int | None) -> DataFrame:
        """The current ratings after the reviews in ``changed``, with what each business showed before."""
        moves = F.array(F.struct(F.col("was_business").alias("business_id"), (-F.col("was_stars")).alias("stars"), F.lit(-1).alias("n")),
                        F.struct("business_id", "stars", F.lit(1).alias("n")))
        moved = (changed.select(F.explode(moves).alias("m")).select("m.*").where(F.col("business_id").isNotNull())
                 .groupBy("business_id").agg(F.sum("stars").alias("more_stars"), F.sum("n").alias("more")))
        before = self.spark.createDataFrame([], RATINGS) if last is None else self.ratings.read(last)
        zero = F.lit(0).cast("long")
        sums = before.withColumnRenamed("shown", "was_shown").join(moved, "business_id", "full").select(
            "business_id", (F.coalesce("total", zero) + F.coalesce("more_stars", zero)).alias("total"),
            (F.coalesce("reviews", zero) + F.coalesce("more", zero)).alias("reviews"), "was_shown")
        # The mean to the nearest half, up when exactly between, in whole numbers.
        halves = F.expr("(4 * total + reviews) div (2 * reviews)")
        return sums.withColumn("shown", F.when(F.col("reviews") > 0, halves / 2)).select("business_id", "total", "reviews", "shown", "was_shown")

    def changes(self) -> DataFrame:
        """(business_id, batch_id, old_stars, new_stars, reviews): every change of a shown rating so far."""
        if not storage.exists(self.spark, self.log):
            return self.spark.createDataFrame([], CHANGES)
        return self.spark.read.schema(CHANGES).parquet(self.log).select("business_id", "batch_id", "old_stars", "new_stars", "reviews")
