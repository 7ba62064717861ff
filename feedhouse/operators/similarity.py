"""Near-duplicate text search: word shingles, MinHash signatures and banded LSH.

Everything is a built-in expression: shingles come from higher-order array functions,
signatures from minima of ``xxhash64`` values, candidate pairs from an equi-join on (band, band hash), and every
candidate is verified with its exact Jaccard similarity before it is reported. With ``rows``
hashes per band and ``bands`` bands a pair of similarity ``s`` becomes a candidate with
probability about ``1 - (1 - s**rows)**bands``: 0.9996 at s = 0.8 for the defaults (5 x 20).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.operators.set_join import named_sets
from feedhouse.session import shared_root


def shingle_sets(docs: DataFrame, id_col: str, text_col: str, k: int = 5,
                 min_words: int = 1) -> DataFrame:
    """(id, distinct k-word shingles) of each text with at least ``min_words`` words; words are
    the lower-cased text split on white space of any kind."""
    words = F.filter(F.split(F.lower(F.col(text_col)), r"(?U)\s+"), lambda w: w != "")
    with_words = docs.select(F.col(id_col).alias("id"), words.alias("w")).where(
        F.size("w") >= max(min_words, k))
    shingles = F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("w") - k + 1, F.lit(1))),
        lambda i: F.array_join(F.slice(F.col("w"), i, k), " ")))
    return with_words.select("id", shingles.alias("shingles"))


def minhash_bands(sets: DataFrame, bands: int = 20, rows: int = 5) -> DataFrame:
    """(id, band, band hash) for every band of every set's MinHash signature.

    One-permutation hashing (Li, Owen and Zhang, NIPS 2012): each shingle is hashed once, the
    hash picks one of ``bands * rows`` bins and a second hash orders the shingles inside it; a
    bin's minimum is one signature entry. A short text leaves bins empty. Each of those takes the entry of the next
    filled bin, hashed with the distance to it (Shrivastava and Li, ICML 2014). A band takes bins that lie far apart,
    so that it agrees only if several shingles do. Each signature is made within its row, in one pass over the bins.
    """
    n = bands * rows
    hashed = sets.select("id", F.transform("shingles", lambda s: F.xxhash64(s)).alias("h"))
    entries = hashed.select("id", F.sort_array(F.transform("h", lambda h: F.struct(
        F.pmod(h, F.lit(n)).cast("int").alias("bin"), F.xxhash64(h, F.lit(n)).alias("m")))).alias("e")).where(F.size("e") > 0)
    bins = entries.select("id", F.filter("e", lambda x, i: (i == 0) | (F.get("e", i - 1)["bin"] != x["bin"])).alias("bins"))
    # The first filled bin again, one round later, fills those after the last.
    first = F.col("bins")[0]
    ring = bins.select("id", F.concat("bins", F.array(F.struct((first["bin"] + n).alias("bin"), first["m"].alias("m")))).alias("bins"))

    def run(x: Column, i: Column) -> Column:
        """The entries of the empty bins before a filled one, and its own."""
        start = F.when(i == 0, F.lit(0)).otherwise(F.get("bins", i - 1)["bin"] + 1)
        return F.transform(F.sequence(start, x["bin"]), lambda b: F.when(b == x["bin"], x["m"]).otherwise(F.xxhash64(x["m"], x["bin"] - b)))

    signature = F.flatten(F.transform("bins", run))
    return ring.select("id", signature.alias("sig")).select("id", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda b: F.xxhash64(*[F.get("sig", b + bands * k) for k in range(rows)]))).alias("band", "h"))


def candidate_pairs(sets: DataFrame, bands: int = 20, rows: int = 5) -> DataFrame:
    """Distinct pairs (a < b) of sets that agree on at least one band."""
    b = minhash_bands(sets, bands, rows).checkpoint()
    return (b.alias("x").join(b.alias("y"), ["band", "h"])
            .where(F.col("x.id") < F.col("y.id"))
            .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct())


def near_duplicates(sets: DataFrame, threshold: float, bands: int = 20,
                    rows: int = 5) -> DataFrame:
    """Pairs (a < b) whose exact Jaccard similarity is at least ``threshold``.

    Texts with equal shingle sets are searched for once, under a hash of the set, and listed as
    pairs only at the end. Shingles are 64-bit hashes from here on. The sets are checkpointed to the shared checkpoint folder so the text is
    split and hashed once, not once per use.
    """
    shared_root(sets.sparkSession)
    sets = named_sets(sets).select("id", "set", F.col("tokens").alias("shingles")).checkpoint()
    distinct = sets.select(F.col("set").alias("id"), "shingles").dropDuplicates(["id"])
    left, right = (distinct.select(F.col("id").alias(x), F.col("shingles").alias(f"s{x}")) for x in "ab")
    scored = candidate_pairs(distinct, bands, rows).join(left, "a").join(right, "b").select(
        "a", "b", (F.size(F.array_intersect("sa", "sb"))
                   / F.size(F.array_union("sa", "sb"))).alias("similarity"))
    near = scored.where(F.col("similarity") >= threshold)
    x, y = (sets.select(F.col("set").alias(s), F.col("id").alias(i)) for s, i in (("a", "x"), ("b", "y")))
    copies = x.join(y, F.col("a") == F.col("b")).where(F.col("x") < F.col("y")).withColumn("similarity", F.lit(1.0))
    return near.join(x, "a").join(y, "b").unionByName(copies).select(
        F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"), "similarity")
