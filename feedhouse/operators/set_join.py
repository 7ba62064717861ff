"""Exact similarity join of word-shingle sets: every pair at or above a Jaccard similarity is found.

Two sets of similarity ``percent`` / 100 share at least that part of each one. Sorted in one order, they therefore have a token
in common among the first few of each (prefix filtering: Chaudhuri et al., "A Primitive Operator for Similarity Joins", ICDE
2006). Any order finds all pairs. This one puts tokens last that many sets have, so that common phrases bring hardly any sets
together. It needs only a count for each bucket of token hashes, so a set finds its first tokens by itself and no others are
exchanged. Sets with equal tokens have one name and are compared once. Tokens and names are 64-bit hashes, as each token is
exchanged with the name of its set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.operators.graph import connected_components
from feedhouse.session import shared_root

BUCKETS = 1 << 18  # counts that the order of tokens is made from; they pass through the driver


def named_sets(shingles: DataFrame, *scope: Column) -> DataFrame:
    """(id, set, tokens) from (id, shingles); ``set`` names the tokens.

    Sets whose ``scope`` columns differ have no token in common.
    """
    tokens = F.sort_array(F.transform("shingles", lambda s: F.xxhash64(*scope, s)))
    return shingles.select("id", tokens.alias("tokens")).withColumn("set", F.xxhash64("tokens"))


def bucket_of(token: Column) -> Column:
    return F.pmod(token, F.lit(BUCKETS)).cast("int")


def commonness(sets: DataFrame) -> Column:
    """How common the tokens of each bucket are in ``sets`` (tokens): one byte for each, on a scale of logarithms."""
    counts = sets.select(F.explode("tokens").alias("token")).groupBy(bucket_of(F.col("token")).alias("bucket")).agg(F.count("*").alias("n"))
    scale = bytearray(BUCKETS)
    for bucket, level in counts.select("bucket", F.least(F.lit(255), (8 * F.log2(F.col("n") + 1)).cast("int"))).collect():
        scale[bucket] = level
    return F.lit(bytes(scale))


def rarest(percent: int, common: Column) -> Column:
    """The rarest of a set's ``tokens`` by ``common``, enough that similar sets share one of them."""
    ordered = F.sort_array(F.transform("tokens", lambda t: F.struct(
        F.substring(common, bucket_of(t) + 1, F.lit(1)).alias("level"), t.alias("token"))))
    need = F.expr(f"cast(({percent} * size(tokens) + 99) div 100 as int)")
    return F.slice(ordered, F.lit(1), F.size("tokens") - need + 1)["token"]


def rare_tokens(sets: DataFrame, percent: int) -> DataFrame:
    """(token, set, size): the rarest tokens of each set (set, tokens), as far as another set has them among its rarest, too."""
    shared_root(sets.sparkSession)
    rows = sets.select(F.explode(rarest(percent, commonness(sets))).alias("token"), "set", F.size("tokens").alias("size")).checkpoint()
    # Checkpointed, so that Spark may split the rows of a common token in the join.
    shared = rows.groupBy("token").agg(F.count("*").alias("n")).where("n > 1").select("token").checkpoint()
    return rows.join(shared, "token").checkpoint()


def like_size(percent: int) -> Column:
    """Whether ``size_a`` and ``size_b`` leave room for the similarity."""
    return (100 * F.col("size_a") >= percent * F.col("size_b")) & (100 * F.col("size_b") >= percent * F.col("size_a"))


def verified(pairs: DataFrame, sets: DataFrame, percent: int, others: DataFrame | None = None) -> DataFrame:
    """(a, b, similarity) of the distinct ``pairs`` (a, b) that are similar enough, counted on the full sets.

    ``sets`` (set, tokens) has both sides, or only ``a`` if ``others`` has ``b``.
    """
    pairs = pairs.select("a", "b").distinct()
    for side, known in (("a", sets), ("b", sets if others is None else others)):
        pairs = pairs.join(known.select(F.col("set").alias(side), F.col("tokens").alias(f"in_{side}")), side)
    shared = F.size(F.array_intersect("in_a", "in_b"))
    either = F.size("in_a") + F.size("in_b") - F.col("shared")
    return pairs.withColumn("shared", shared).where(100 * F.col("shared") >= percent * either).select(
        "a", "b", (F.col("shared") / either).alias("similarity"))


def candidates(left: DataFrame, right: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs (a, b) of a set in ``left`` and one in ``right`` that may be similar; no similar pair is missing.

    Both are (set, size, first), where ``first`` are the set's rarest tokens by the same counts. ``left`` may be much
    larger: most of its tokens are in no set of ``right`` and go no further than the first join.
    """
    a, b = (side.select(F.explode("first").alias("token"), F.col("set").alias(x), F.col("size").alias(f"size_{x}"))
            for side, x in ((left, "a"), (right.dropDuplicates(["set"]), "b")))
    found = a.join(b.select("token"), "token", "left_semi").distinct().checkpoint()
    return found.join(b, "token").where(like_size(percent)).select("a", "b").distinct()


def similar_groups(sets: DataFrame, percent: int) -> DataFrame:
    """(set, component) of every set that is similar to another one of ``sets`` (set, tokens), directly or through others.

    The links inside a group of near copies are too many to list. The sets of each token are first compared with one of
    them; only tokens whose sets are then still in different groups have all such pairs compared.
    """
    sets = sets.dropDuplicates(["set"]).checkpoint()
    cells = rare_tokens(sets, percent)
    pivots = cells.groupBy("token").agg(F.min(F.struct("set", "size")).alias("p")).checkpoint()
    first = cells.join(pivots, "token").select(
        F.col("p.set").alias("a"), F.col("p.size").alias("size_a"), F.col("set").alias("b"), F.col("size").alias("size_b"))
    links = verified(first.where((F.col("a") != F.col("b")) & like_size(percent)), sets, percent).checkpoint()
    labels = connected_components(links, "a", "b").select(F.col("vertex").alias("set"), "component").checkpoint()
    known = cells.join(labels, "set", "left").withColumn("label", F.coalesce("component", "set")).checkpoint()
    mixed = known.groupBy("token").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("token")
    open_cells = known.join(mixed.checkpoint(), "token")
    a, b = (open_cells.select("token", F.col("set").alias(x), F.col("size").alias(f"size_{x}"), F.col("label").alias(f"label_{x}")) for x in "ab")
    rest = a.join(b, "token").where((F.col("a") < F.col("b")) & (F.col("label_a") != F.col("label_b")) & like_size(percent))
    links = links.unionByName(verified(rest, sets, percent)).checkpoint()
    return connected_components(links, "a", "b").select(F.col("vertex").alias("set"), "component")
