import numpy as np
import pytest
from pyspark.sql import functions as F

from feedhouse.llm.common import running_start
from feedhouse.llm.mixing import draw_by_shard, mix_spans, mixed_documents, permuted, source_targets
from feedhouse.llm.shingle_join import drop_near_duplicates
from feedhouse.llm.sharding import rendezvous_shard, shard_documents


def test_running_start_numbers_a_dominant_group_without_gaps(spark):
    rows = spark.range(3000).select(F.when(F.col("id") % 3 > 0, "big").otherwise(F.when(F.col("id") % 2 == 0, "small")).alias("g"),
                                    (F.col("id") % 7).alias("k"), F.lit(2).alias("w"))
    found = running_start(rows, ["g"], ["k"], "w").toPandas()
    for _, part in found.groupby("g", dropna=False):
        assert sorted(part["start"]) == list(range(0, 2 * len(part), 2))
        assert part.sort_values("start")["k"].is_monotonic_increasing


def test_one_more_shard_only_takes_rows_for_itself(spark):
    rows = spark.range(4000).select(rendezvous_shard(F.col("id"), [1.0] * 5).alias("a"), rendezvous_shard(F.col("id"), [1.0] * 6).alias("b"),
                                    rendezvous_shard(F.col("id"), [1.0, 0.0, 3.0]).alias("c")).toPandas()
    moved = rows[rows.a != rows.b]
    assert set(moved.b) == {5} and abs(len(moved) / 4000 - 1 / 6) < 0.03
    assert set(rows.c) == {0, 2} and abs((rows.c == 2).mean() - 0.75) < 0.03


def test_shards_of_null_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "a", 9), (None, "b", 9), (1, None, 9), (1, "", 9)], "doc_id long, text string, shard int")
    found = shard_documents(docs, [1.0] * 4).collect()
    assert len(found) == 4 and len({r.shard for r in found if r.doc_id is None}) == 1
    with pytest.raises(ValueError, match="positive"):
        rendezvous_shard(F.col("doc_id"), [0.0])


def test_targets_keep_to_three_times_the_source():
    targets = source_targets([1000, 10, 90], [1, 2, 3])
    assert targets[1:] == [30, 270] and sum(targets) == pytest.approx(1100)
    assert source_targets([0, 0], [1, 2]) == [0, 0]


def test_draws_add_up_and_permutations_are_complete():
    slots = np.array([0, 5, 1000, 77])
    assert (draw_by_shard(slots, 8, 1).sum(axis=1) == slots).all()
    for size in (1, 2, 5, 64, 1000):
        index = np.arange(size)
        found = permuted(index, np.full(size, size), np.full(size, 3))
        assert sorted(found) == list(index)


def test_mix_takes_the_targets_and_repeats(spark):
    rows = [(i, "a" if i % 3 else "b", 40 + i % 50, i) for i in range(300)] + [(999, None, 0, 1), (None, None, 2000, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, row long")
    placed, spans = mix_spans(docs, block_words=16)
    taken = spans.groupBy("source_no").agg(F.sum(F.col("last") - F.col("first")).alias("n")).toPandas().set_index("source_no")["n"]
    targets = placed.select("source_no", "target").distinct().toPandas().set_index("source_no")["target"]
    assert (abs(taken - targets) <= 48).all()
    again = mix_spans(docs.repartition(7), block_words=16)[1]
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, spans.collect()))


def test_mixed_documents_hold_words_of_the_original(spark):
    texts = {i: " ".join(f"w{i}.{k}" for k in range(30 + i)) for i in range(20)}
    rows = [(i, t, f"s{i % 2}", 0, "x") for i, t in texts.items()] + [(50, None, "s0", 0, "x"), (51, "  ", None, 0, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, size string")
    mixed = mixed_documents(docs, block_words=8)
    assert mixed.columns == docs.columns
    found = mixed.collect()
    assert found and all(set(r.text.split()) <= set(texts[r.doc_id].split()) and r.n_chars == len(r.text) for r in found)
    assert abs(sum(len(r.text.split()) for r in found) - sum(len(t.split()) for t in texts.values())) <= 48
    assert mixed_documents(docs.limit(0)).count() == 0


def test_columns_named_like_those_of_the_stages_stay(spark):
    names = ["row", "_row", "parts", "words", "size", "start", "doc", "set", "component", "shard"]
    rows = [(i, f"document number {i} has some words of its own", "web", 5, *[f"{n} {i}" for n in names]) for i in range(30)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", "n_chars", *names])
    for stage in (drop_near_duplicates, mixed_documents):
        found = stage(docs)
        assert found.columns == docs.columns
        assert all(tuple(r[n] for n in names) == tuple(f"{n} {r.doc_id}" for n in names) for r in found.collect())
