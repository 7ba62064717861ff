"""SimHash fingerprints of texts and the search for all fingerprints within a Hamming radius.

Each term of a text votes on 64 bits with its hash and its weight. Two vote counters share one
long, so a fingerprint needs 32 sums that Spark combines before any shuffle. The search follows
Manku, Jain and Das Sarma ("Detecting Near-Duplicates for Web Crawling", WWW 2007): the bits are
cut into ``radius + 2`` blocks, and one table for each pair of blocks finds every fingerprint
that keeps these two blocks unchanged. Only built-in expressions are used.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.llm.common import words

LANES = (1 << 32) + 1
MOST_WEIGHT = 15


def _terms(text: Column) -> Column:
    """(hash, weight) of every two neighbouring words; a text of one word has that word.

    Long words weigh more than short ones, which are mostly function words.
    """
    w = words(text)
    after = F.when(F.size(w) < 2, F.transform(w, lambda x: F.lit(""))).otherwise(F.slice(w, F.lit(2), F.size(w)))
    ahead = F.when(F.size(w) < 2, w).otherwise(F.slice(w, F.lit(1), F.size(w) - 1))
    return F.zip_with(ahead, after, lambda a, b: F.struct(
        F.xxhash64(a, b).alias("hash"),
        F.least(F.length(a) + F.length(b), F.lit(MOST_WEIGHT)).cast("long").alias("weight")))


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text",
                 name: str = "fingerprint") -> DataFrame:
    """``keys`` and the 64-bit fingerprint of the text of each row, as a long.

    ``keys`` name the row: rows with equal keys are taken as one longer text. Null and wordless
    texts have fingerprint 0. If the rows are already partitioned by a key, nothing is shuffled.
    """
    terms = texts.select(*keys, F.explode_outer(_terms(F.col(text))).alias("_t")).select(
        *keys, F.coalesce("_t.hash", F.lit(0)).alias("_hash"), F.coalesce("_t.weight", F.lit(0)).alias("_weight"))
    votes = [F.sum(F.col("_weight") * F.shiftrightunsigned("_hash", i).bitwiseAND(LANES)).alias(f"_v{i}")
             for i in range(32)]
    counted = terms.groupBy(*keys).agg(F.sum("_weight").alias("_all"), *votes)
    bits = F.lit(0).cast("long")
    for i in range(32):
        low = F.col(f"_v{i}").bitwiseAND((1 << 32) - 1)
        high = F.shiftrightunsigned(f"_v{i}", 32)
        for votes_for, at in ((low, i), (high, i + 32)):
            one = (1 << at) - (1 << 64 if at == 63 else 0)
            bits = bits.bitwiseOR(F.when(votes_for * 2 > F.col("_all"), F.lit(one).cast("long")).otherwise(F.lit(0).cast("long")))
    return counted.select(*keys, bits.alias(name))


def distance(a: Column, b: Column) -> Column:
    """In how many bits two fingerprints differ."""
    return F.bit_count(a.bitwiseXOR(b))


def likeness(a: Column, b: Column) -> Column:
    """The share of bits that agree, 0 to 1: about 0.5 for unrelated texts, 1 for equal ones."""
    return 1 - distance(a, b) / 64


def _tables(fingerprint: Column, radius: int) -> Column:
    """(table, key) for each pair of blocks: the bits of both blocks, all others masked out."""
    blocks = radius + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum(1 << bit for bit in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    signed = [m - (1 << 64 if m >> 63 else 0) for m in (masks[i] | masks[j] for i, j in combinations(range(blocks), 2))]
    return F.array(*[F.struct(F.lit(n).alias("table"), fingerprint.bitwiseAND(F.lit(m).cast("long")).alias("key"))
                     for n, m in enumerate(signed)])


def within_radius(queries: DataFrame, index: DataFrame, radius: int = 3) -> DataFrame:
    """(query, found, distance): every distinct fingerprint of ``index`` near one of ``queries``.

    Both have a column ``fingerprint``. No pair within ``radius`` bits is missed: that many
    changes leave at least two of the blocks whole. Null fingerprints are ignored.
    """
    def spread(df, name):
        distinct = df.select(F.col("fingerprint").alias(name)).dropna().distinct()
        return distinct.select(name, F.inline(_tables(F.col(name), radius)))

    pairs = spread(queries, "query").join(spread(index, "found"), ["table", "key"])
    gap = distance(F.col("query"), F.col("found"))
    return pairs.select("query", "found", gap.alias("distance")).where(F.col("distance") <= radius).distinct()
