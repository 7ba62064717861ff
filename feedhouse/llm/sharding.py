"""Weighted rendezvous hashing of record keys over output shards.

Every shard bids for every key with a hash of (key, shard) and the lowest bid wins, so a
record's shard depends on its key and the shard list alone. A new shard can only win records
for itself: going from n to n + 1 equal shards moves about one record in n + 1 and never moves
a record between two old shards. The choice is one expression, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.llm.common import read, running_start


def rendezvous_shard(key: Column, weights: list[float]) -> Column:
    """The shard, 0 to ``len(weights) - 1``, that ``key`` belongs to.

    A shard of twice the weight gets about twice the keys; a shard of weight 0 gets none. All
    null keys share one shard, and so do all rows of one key.
    """
    if not any(w > 0 for w in weights) or min(weights) < 0:
        raise ValueError("weights must not be negative and at least one must be positive")
    bids = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            bits = F.shiftrightunsigned(F.xxhash64(key.cast("string"), F.lit(shard)), 11)
            uniform = (bits + F.lit(0.5)) / F.lit(float(2 ** 53))
            bids.append(F.struct((-F.ln(uniform) / F.lit(float(weight))).alias("bid"),
                                 F.lit(shard).alias("shard")))
    return F.array_min(F.array(*bids))["shard"]


def shard_documents(docs: DataFrame, weights: list[float]) -> DataFrame:
    """``docs`` with the column ``shard``, moved so that each shard's rows lie in its own tasks.

    A large shard is split over several tasks by the platform's rebalancing, never truncated.
    """
    return docs.withColumn("shard", rendezvous_shard(F.col("doc_id"), weights)).hint(
        "rebalance", "shard")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document over eight equal shards, and its shard if there were nine.

    Slots count from 0 without gaps inside a shard; equal texts of a shard have neighbouring
    slots. A null text has no bytes.
    """
    raw = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    placed = read(spark, folder, "documents").select(
        "doc_id", (F.octet_length(raw) + 1).cast("long").alias("size"),
        F.crc32(raw).alias("text_crc32"), F.xxhash64(raw).alias("text_hash"),
        rendezvous_shard(F.col("doc_id"), [1.0] * 8).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [1.0] * 9).alias("grown_shard"),
        F.lit(1).alias("one"))
    slots = running_start(placed, ["shard"], ["text_hash", "doc_id"], "one", "slot")
    return slots.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                        F.col("slot").cast("long").alias("slot"), "grown_shard")
