"""From raw documents to training shards: identify languages, deduplicate, decontaminate, mix, shard.

Each stage takes (spark, docs, folder), where ``folder`` holds the corpus tables, and returns the
documents that go on, with the columns of ``docs``; the last one adds the shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.llm import contamination, language, mixing, sharding, shingle_join
from feedhouse.session import run_folder

LEAST_CERTAINTY = 0.5
SHARDS = 8


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those whose words fit no language.

    A text in several languages stays. A missing ``lang`` is filled with the language of most words.
    """
    model = language.fit_languages(docs.select(F.col("doc_id").alias("key"), "text", "lang"))
    found = language.identify_languages(docs, model)
    kept = found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("certainty") >= LEAST_CERTAINTY))
    return kept.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose five-word shingles have a similarity of 0.8 or more."""
    return shingle_join.drop_near_duplicates(docs)


def drop_test_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table, also with a few edits."""
    return contamination.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take from each source what its weight asks for, repeating small sources up to three times."""
    return mixing.mixed_documents(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add ``shard``, by rendezvous hashing of doc_id."""
    return sharding.shard_documents(docs, [1.0] * SHARDS)


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_test_items),
    ("source mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read again."""
    out = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/stage={number}")
        docs = spark.read.parquet(f"{out}/stage={number}")
    return docs
