"""Text jobs over published reviews: near-copies and a star-rating model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.operators.similarity import near_duplicates, shingle_sets
from feedhouse.plans.serving import Published
from feedhouse.session import run_folder


def review_near_duplicates_job(spark: SparkSession, feed_dir: str, threshold: float = 0.8
                               ) -> DataFrame:
    """Pairs of different reviews (20+ words) whose 5-word shingle sets overlap by Jaccard
    similarity ``threshold`` or more."""
    reviews = Published(spark, feed_dir).reviews_fact().where(F.col("review_text").isNotNull())
    sets = shingle_sets(reviews, "review_table_pk", "review_text", k=5, min_words=20)
    pairs = near_duplicates(sets, threshold)
    return pairs.select(F.col("a").alias("review_a"), F.col("b").alias("review_b"),
                        F.col("similarity").cast("double"))


def train_star_model(train: DataFrame, text_col: str = "review_text", label_col: str = "stars"):
    """Bag-of-words (hashed term counts, IDF) multinomial logistic regression from text alone."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer

    data = train.withColumn("label", (F.col(label_col) - 1).cast("double"))
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol=text_col, outputCol="tokens", pattern=r"\W+", toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1 << 16),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=30,
                           regParam=0.02, elasticNetParam=0.0, family="multinomial"),
    ])
    return pipeline.fit(data)


def review_star_model_job(spark: SparkSession, feed_dir: str, split_date: str = "2026-03-16"
                          ) -> DataFrame:
    """Fit on reviews dated before ``split_date`` and predict the stars of the later ones."""
    reviews = Published(spark, feed_dir).reviews_fact().where(
        F.col("review_text").isNotNull() & (F.col("review_text") != "")
        & F.col("review_date").isNotNull()).select("review_table_pk", "review_date", "stars", "review_text")
    # Stored once, as each step of the fit reads the texts again.
    folder = run_folder(spark, "star-model")
    reviews.write.parquet(folder)
    reviews = spark.read.parquet(folder)
    cut = F.lit(split_date).cast("date")
    model = train_star_model(reviews.where(F.col("review_date") < cut))
    scored = model.transform(reviews.where(F.col("review_date") >= cut))
    return scored.select("review_table_pk",
                         (F.col("prediction") + 1).cast("smallint").alias("predicted_stars"))
