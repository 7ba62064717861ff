"""Mixing of text sources to target weights, in blocks of a fixed number of words.

The documents of a source, in a fixed pseudorandom order, form one long run of words that is cut
into blocks. Each output shard draws how many blocks it takes of each source from a multinomial
distribution whose draws add up to the targets. A source's slots are numbered over all shards
and mapped through a pseudorandom permutation of its blocks, a new one for each pass over the
source, and the chosen blocks are joined with the documents by block number. Only per-source
totals and counts per shard pass through the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.llm.common import SPACE, read, running_start, words

WEIGHTS = (1.0, 2.0, 3.0)


@dataclass(frozen=True)
class MixPlan:
    """What the mix takes of each source; arrays run over the sources."""

    sources: list[str | None]
    words: np.ndarray
    targets: np.ndarray
    blocks: np.ndarray
    slots: np.ndarray
    last_words: np.ndarray
    by_shard: np.ndarray  # slots taken by (source, shard)


def source_targets(sizes: list[int], weights: list[float], most: float = 3.0) -> list[float]:
    """Words to take of each source: the total of all sizes shared by weight.

    No source gives more than ``most`` times its size; what it can't give is shared among the
    others by weight, again and again until every source keeps to its limit.
    """
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        share = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if share * weights[i] > most * sizes[i]}
        for i in full or open_:
            targets[i] = most * sizes[i] if full else share * weights[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def draw_by_shard(slots: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Multinomial counts of each source for each shard, given the slots each source has in all.

    Every shard draws the sources in proportion to what they still have to give, which keeps the
    totals exact; shard sizes differ by one at most.
    """
    rng, left = np.random.default_rng(seed), slots.astype(np.int64).copy()
    drawn = np.zeros((len(slots), shards), np.int64)
    for shard in range(shards):
        need = -(-int(left.sum()) // (shards - shard))
        while need:
            more = np.minimum(rng.multinomial(need, left / left.sum()), left)
            drawn[:, shard] += more
            left -= more
            need -= int(more.sum())
    return drawn


def plan_mix(sizes: dict[str | None, int], weights: tuple[float, ...], block_words: int,
             shards: int, seed: int) -> MixPlan:
    """The plan for sources of the given sizes; sources in code point order, null last."""
    sources = sorted(sizes, key=lambda s: (s is None, s or ""))
    total = np.array([sizes[s] for s in sources], np.int64)
    targets = np.array(source_targets(total.tolist(), [weights[i % len(weights)] for i in range(len(sources))]))
    blocks = -(-total // block_words)
    wanted = np.rint(targets).astype(np.int64)
    passes, rest = np.divmod(wanted, np.maximum(total, 1))
    slots = passes * blocks + -(-rest // block_words)
    last = np.where(rest % block_words, rest % block_words, block_words)
    return MixPlan(sources, total, targets, blocks, slots, last, draw_by_shard(slots, shards, seed))


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """A pseudorandom permutation of 0 to ``size - 1`` for each ``key``, applied to ``index``.

    Four Feistel rounds permute the next power of four; results outside the range go through
    again until they fall inside.
    """
    half = np.ones(len(size), np.uint64)
    while (short := (np.uint64(1) << (half + half)) < size.astype(np.uint64)).any():
        half[short] += np.uint64(1)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        left, right = out[todo] >> half[todo], out[todo] & mask[todo]
        for r in range(1, 5):
            mixed = (right + key[todo].astype(np.uint64) * np.uint64(8) + np.uint64(r)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask[todo])
        out[todo] = (left << half[todo]) | right
        todo = todo[out[todo] >= size[todo].astype(np.uint64)]
    return out.astype(np.int64)


def _slots(spark: SparkSession, plan: MixPlan, seed: int) -> DataFrame:
    """One row for each slot of the mix: which block of which source it takes."""
    firsts = np.concatenate([[0], np.cumsum(plan.slots)])
    shard_ends = np.cumsum(plan.by_shard, axis=1)

    def fill(batches):
        for batch in batches:
            n = batch["id"].to_numpy()
            source = np.searchsorted(firsts, n, side="right") - 1
            slot = n - firsts[source]
            blocks = plan.blocks[source]
            turn = slot // blocks
            shard = np.empty(len(n), np.int64)
            for s in np.unique(source):
                at = source == s
                shard[at] = np.searchsorted(shard_ends[s], slot[at], side="right")
            last = slot == plan.slots[source] - 1
            yield pd.DataFrame({
                "source_no": source, "block": permuted(slot % blocks, blocks, (seed * 4099 + source) * 64 + turn),
                "shard": shard, "slot": slot, "pass": turn,
                "limit": np.where(last, plan.last_words[source], np.iinfo(np.int64).max)})

    return spark.range(int(firsts[-1])).mapInPandas(
        fill, "source_no long, block long, shard long, slot long, pass long, limit long")


def mix_spans(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, block_words: int = 256,
              shards: int = 64, seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """(placed, spans) of a mix over all ``docs`` (doc_id, source, size and row, a hash of the row).

    ``placed`` is ``docs`` with source_no, source_size, target and ``start``, the document's first
    word in its source. ``spans`` has the pieces of documents that the mix takes: source_no,
    start, shard, slot, pass, first and last (words of the document, the last one excluded).
    Sizes are in words. Documents without words are placed but never taken. Equal input and seed
    give an equal mix, whatever the partitioning.
    """
    spark = docs.sparkSession
    sizes = {r["source"]: r["n"] for r in docs.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    plan = plan_mix(sizes, weights, block_words, shards, seed)
    table = spark.createDataFrame(
        [(s, i, int(plan.words[i]), float(plan.targets[i])) for i, s in enumerate(plan.sources)],
        "_source string, source_no long, source_size long, target double")
    known = docs.join(table, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    placed = running_start(known.withColumn("order", F.xxhash64("row", F.lit(seed))),
                           ["source_no"], ["order", "doc_id"], "size").drop("order")
    full = placed.where(F.col("size") > 0)
    pieces = full.select("source_no", "start", "size", F.explode(F.sequence(
        F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words))).alias("block"))
    at = F.col("block") * block_words
    spans = (pieces.join(_slots(spark, plan, seed), ["source_no", "block"])
             .select("source_no", "start", "shard", "slot", "pass",
                     F.greatest(at - F.col("start"), F.lit(0)).alias("first"),
                     F.least(at + F.least("limit", F.lit(block_words)) - F.col("start"), F.col("size")).alias("last"))
             .where(F.col("last") > F.col("first")))
    return placed, spans


def _sized(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"),
                       F.xxhash64("doc_id", "source", "text").alias("row"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix as documents: what each pass over a source takes of a document is one row.

    Columns are those of ``docs``; ``text`` holds the words taken, with their spacing, and
    ``n_chars`` its length. Parts of a document that aren't neighbours are joined by a line
    break. Rows that repeat both doc_id and text are mixed as often as they occur, and
    documents without words go.
    """
    placed, spans = mix_spans(_sized(docs), **options)
    parts = spans.groupBy("source_no", "start", "pass").agg(
        F.array_sort(F.collect_list(F.struct("first", "last"))).alias("parts"))
    chosen = placed.join(parts, ["source_no", "start"]).where(F.col("size") > 0).select("row", "parts")
    # Whole rows travel as one column, so that no name in ``docs`` can clash.
    texts = docs.select(F.xxhash64("doc_id", "source", "text").alias("row"), F.struct(*docs.columns).alias("doc")).dropDuplicates(["row"])
    pieces = F.regexp_extract_all(F.col("doc.text"), F.lit(f"(?s){SPACE}*{SPACE.replace('[', '[^', 1)}+"), F.lit(0))
    joined = F.aggregate("parts", F.struct(F.lit("").alias("text"), F.lit(-1).cast("long").alias("end")), lambda a, p: F.struct(
        F.concat(a["text"], F.when((a["end"] >= 0) & (a["end"] != p["first"]), "\n").otherwise(""),
                 F.array_join(F.slice("words", (p["first"] + 1).cast("int"), (p["last"] - p["first"]).cast("int")), "")).alias("text"),
        p["last"].alias("end")))["text"]
    mixed = texts.join(chosen, "row").withColumn("words", pieces).select("doc", F.btrim(joined).alias("mixed"))
    new = {"text": F.col("mixed"), "n_chars": F.length("mixed").cast("long")}
    return mixed.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def mixed_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, with its source's size and target."""
    placed, spans = mix_spans(_sized(read(spark, folder, "documents")))
    taken = spans.groupBy("source_no", "start").agg(F.sum(F.col("last") - F.col("first")).alias("taken"))
    key = F.when(F.col("size") > 0, F.col("start"))
    return (placed.withColumn("start", key).join(taken, ["source_no", "start"], "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source"))
