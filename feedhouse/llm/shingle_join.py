"""Groups of near-duplicate texts: a Jaccard join on word shingles over count vectors.

The shingles of a text are hashed into groups and the group counts are a point. Two texts share
at most the sum, over the groups, of the smaller count, so most pairs are ruled out by their
points alone; the others are verified on the full sets. The points are indexed in two steps.

*Cells.* Two linked sets share most of their shingles, so they also share one of the rarest few of
each. Every set joins the cells named by its rarest shingles; common passages, which would gather
unrelated texts, name hardly any. Which shingles are rare is estimated from counts in hash buckets.
Linked sets are also of like size, so a set leaves each cell where no other comes near its size.

*R-tree.* Inside a cell, points are packed into leaves, each with the largest counts of its points as
the bounding box. Leaves are compared by their boxes first, then point by point.

Links inside a group of copies are too many to list. Each set is first verified against the central
members of its cells; the R-tree then compares only sets that are still in different groups, and only in
cells whose shingle can be the first that they share. The groups are those that all links together would give.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.llm.common import read
from feedhouse.llm.tokens import bounds, mix, slices, split_words
from feedhouse.operators.graph import connected_components
from feedhouse.session import freed_exchanges, run_folder
from feedhouse.sources.storage import finish_step

GROUPS = 128
MANY = 255  # this count or more
BOX = 16  # sides of a leaf's bounding box, each for the sum of neighbouring groups
LEAF = 128
BUCKETS = 1 << 18
PIVOTS = 4
SIEVE_WORDS = 1 << 18


def shingles(texts: list[str | None], n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """(text number, hash) of the distinct shingles of each text, sorted.

    A text with fewer than ``n_words`` words has one shingle of all its words, if it has any.
    """
    w = split_words(texts)
    size = np.bincount(w.text, minlength=len(texts))
    first = np.cumsum(size) - size
    count = np.where(size >= n_words, size - n_words + 1, np.minimum(size, 1))
    text = np.repeat(np.arange(len(texts)), count)
    start = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count) + first[text]
    code = np.minimum(size, n_words)[text].astype(np.uint64)
    for i in range(n_words):
        used = i < size[text]
        code[used] = mix(code[used] * np.uint64(31) + w.hash[start[used] + i])
    order = np.lexsort((code, text))
    text, code = text[order], code[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (code[1:] != code[:-1])
    return text[new], code[new]


def rare_part(text: np.ndarray, code: np.ndarray, size: np.ndarray, counts: np.ndarray,
              percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, shingle, place) of the rarest shingles of each text, just enough that any two linked
    sets have one of them in common.

    Linked sets share at least ``percent`` of each one's shingles. With both sorted in one order,
    the first shared shingle comes before the last ``percent`` of either. Shingles are sorted by how
    common their bucket in ``counts`` is, then by hash. ``place`` is the number of shingles before it.
    """
    common = counts[(code % np.uint64(len(counts))).astype(np.int64)]
    order = np.lexsort((common, text))
    text, code = text[order], code[order]
    place = np.arange(len(text)) - (np.cumsum(size) - size)[text]
    early = place <= (size * (100 - percent) // 100)[text]
    return text[early], code[early].view(np.int64), place[early]


def reach(percent: int) -> Column:
    """The size of the largest set that can be linked to one of ``size`` if the first shingle that both have is at ``place``.

    Only that shingle and later ones are shared then.
    """
    return F.expr(f"{100 + percent} * (size - place) div {percent} - size")


def _lists(owner: np.ndarray, values: np.ndarray, n: int) -> pa.Array:
    return pa.ListArray.from_arrays(bounds(owner, n).astype(np.int32), values)


def _described(texts: list[str | None], n_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text number, shingle) of all texts, each set's size, and a hash that names each set."""
    text, code = shingles(texts, n_words)
    size = np.bincount(text, minlength=len(texts))
    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(code + np.uint64(1)), dtype=np.uint64)])
    cut = bounds(text, len(texts))
    return text, code, size, mix(total[cut[1:]] - total[cut[:-1]] + size.astype(np.uint64)).view(np.int64)


def _bucket_counts(docs: DataFrame, n_words: int) -> np.ndarray:
    """How many shingles of all texts fall into each of a fixed number of hash buckets."""
    def run(batches):
        seen = np.zeros(BUCKETS, np.int64)
        for part in slices(batches):
            _, code = shingles(part.column("text").to_pylist(), n_words)
            seen += np.bincount((code % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"bucket": used.astype(np.int32), "n": seen[used]})

    rows = docs.select("text").mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(BUCKETS, np.int64)
    counts[rows["bucket"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return counts


def _points(docs: DataFrame, n_words: int, percent: int) -> DataFrame:
    common = _bucket_counts(docs, n_words)

    def run(batches):
        for part in slices(batches):
            text, code, size, name = _described(part.column("text").to_pylist(), n_words)
            group = text * GROUPS + (code >> np.uint64(57)).astype(np.int64)
            counts = np.minimum(np.bincount(group, minlength=len(part) * GROUPS), MANY).astype(np.uint8).reshape(-1, GROUPS)
            owner, cell, place = rare_part(text, code, size, common, percent)
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"), "row": part.column("row"), "set": name, "size": size,
                "counts": pa.array([r.tobytes() for r in counts], pa.binary()),
                "cells": _lists(owner, cell, len(part)), "places": _lists(owner, place, len(part))})

    return docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row")).mapInArrow(
        run, "doc_id long, row long, set long, size long, counts binary, cells array<long>, places array<long>")


def _sieve(wanted: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that has the bit of every wanted row, and few others."""
    word = F.pmod(F.shiftright("row", 6), F.lit(SIEVE_WORDS)).alias("word")
    bit = F.expr("shiftleft(1L, cast(row & 63 as int))")
    rows = wanted.groupBy(word).agg(F.bit_or(bit).alias("bits")).toPandas()
    sieve = np.zeros(SIEVE_WORDS, np.int64)
    sieve[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return sieve.view(np.uint64)


def _shingle_lists(docs: DataFrame, wanted: DataFrame, n_words: int) -> DataFrame:
    """(set, shingles) of each wanted (set, row), where ``row`` is one of the rows that have the set.

    Copies of that row's text stay where they are. The sieve only spares the join most other rows.
    """
    sieve = _sieve(wanted)

    def run(batches):
        for part in slices(batches):
            row = part.column("row").to_numpy()
            ok = (sieve[(row >> 6) % SIEVE_WORDS] >> (row & 63).astype(np.uint64)) & np.uint64(1) == 1
            part = part.filter(pa.array(ok))
            text, code, _, name = _described(part.column("text").to_pylist(), n_words)
            yield pa.RecordBatch.from_pydict({
                "set": name, "row": part.column("row"), "shingles": _lists(text, code.view(np.int64), len(part))})

    found = docs.select(F.xxhash64("doc_id", "text").alias("row"), "text").mapInArrow(
        run, "set long, row long, shingles array<long>")
    return found.join(wanted.withColumnRenamed("row", "owner"), "set").where("row = owner").select(
        "set", "shingles").dropDuplicates(["set"])


def _vectors(column: pa.Array) -> np.ndarray:
    """The counts of the points in ``column``; one that didn't fit is taken as very large."""
    counts = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, GROUPS).astype(np.int64)
    return np.where(counts == MANY, 1 << 40, counts)


def _packed(points: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sets, labels, sizes, reaches and counts of a leaf's points."""
    n = len(points) // (32 + GROUPS)
    name, label, size, reach = np.frombuffer(points, "<i8", 4 * n).reshape(4, n)
    return name, label, size, reach, _vectors(pa.array([points[32 * n:]]))


def may_link(counts_a, counts_b, size_a, size_b, percent: int) -> np.ndarray:
    """Whether the summed minima of two points leave room for a link."""
    return (100 + percent) * np.minimum(counts_a, counts_b).sum(axis=-1) >= percent * (size_a + size_b)


def _possible(pairs: DataFrame, points: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b, cells) that the bound on their points doesn't rule out."""
    def run(batches):
        for part in batches:
            if len(part):
                size_a, size_b = (part.column(c).to_numpy() for c in ("size_a", "size_b"))
                ok = may_link(_vectors(part.column("counts_a")), _vectors(part.column("counts_b")), size_a, size_b, percent)
                yield part.select(["a", "b", "cells"]).filter(pa.array(ok))

    for side in "ab":
        pairs = pairs.join(points.select(F.col("set").alias(side), F.col("size").alias(f"size_{side}"),
                                         F.col("counts").alias(f"counts_{side}")), side)
    return pairs.mapInArrow(run, "a long, b long, cells long")


def _linked(pairs: DataFrame, docs: DataFrame, sets: DataFrame, n_words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough, counted on the full sets."""
    ends = pairs.select(F.col("a").alias("set")).union(pairs.select("b")).distinct()
    lists = _shingle_lists(docs, sets.select("set", "row").join(ends, "set").checkpoint(), n_words)
    for side in "ab":
        pairs = pairs.join(lists.select(F.col("set").alias(side), F.col("shingles").alias(f"in_{side}")), side)
    shared = F.size(F.array_intersect("in_a", "in_b"))
    return pairs.where((100 + percent) * shared >= percent * (F.size("in_a") + F.size("in_b"))).select("a", "b")


def _members(sets: DataFrame, percent: int) -> DataFrame:
    """(cell, size, set, place): each set in those of its cells where another one comes near its size.

    The rows are sorted over the whole cluster, so a large cell is spread over many tasks. The first
    and last row of a batch stay in any case, as their neighbours are elsewhere.
    """
    def run(batches):
        for part in batches:
            if len(part):
                cell, size = (part.column(c).to_numpy() for c in ("cell", "size"))
                near = (cell[1:] == cell[:-1]) & (100 * size[:-1] >= percent * size[1:])
                yield part.filter(pa.array(np.append(near, True) | np.append(True, near)))

    keys = ["cell", "size", "set"]
    return (sets.select(F.explode(F.arrays_zip("cells", "places")).alias("c"), "size", "set")
            .select(F.col("c.cells").alias("cell"), "size", "set", F.col("c.places").alias("place")).repartitionByRange(*keys)
            .sortWithinPartitions(*keys).mapInArrow(run, "cell long, size long, set long, place long"))


def _leaves(rows: DataFrame) -> DataFrame:
    """Pack the points of each cell into leaves; rows of one group and of like size lie together."""
    def run(batches):
        for part in batches:
            if not len(part):
                continue
            cell, label, size, name, reach = (part.column(c).to_numpy() for c in ("cell", "label", "size", "set", "reach"))
            raw = part.column("counts").to_pylist()
            counts = _vectors(part.column("counts"))
            new = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]]))
            length = np.diff(np.append(new, len(cell)))
            place = np.arange(len(cell)) - np.repeat(new, length)
            first = np.flatnonzero(place % LEAF == 0)
            ends = np.append(first, len(cell))
            held = list(zip(ends, ends[1:]))
            yield pa.RecordBatch.from_pydict({
                "cell": cell[first], "top": pa.array(np.maximum.reduceat(counts.reshape(len(counts), BOX, -1).sum(axis=2), first).tolist(),
                                              pa.list_(pa.int64())),
                "smallest": np.minimum.reduceat(size, first), "reach": np.maximum.reduceat(reach, first),
                "low_label": np.minimum.reduceat(label, first), "high_label": np.maximum.reduceat(label, first),
                "points": pa.array([np.stack([name[a:b], label[a:b], size[a:b], reach[a:b]]).astype("<i8").tobytes()
                                    + b"".join(raw[a:b]) for a, b in held], pa.binary())})

    keys = ["cell", "label", "size", "set"]
    return (rows.repartitionByRange(*keys).sortWithinPartitions(*keys).mapInArrow(
        run, "cell long, top array<long>, smallest long, reach long, low_label long, high_label long, points binary")
        .withColumn("leaf", F.monotonically_increasing_id()).checkpoint())


def _tree_pairs(rows: DataFrame, percent: int) -> DataFrame:
    """The pairs of points (a, b) of one cell, of different labels, that the bounds don't rule out."""
    leaves = _leaves(rows)
    box = ["cell", "leaf", "top", "smallest", "reach", "low_label", "high_label"]
    a, b = leaves.select(*box).alias("a"), leaves.select(*box).alias("b")
    shared = F.aggregate(F.zip_with("a.top", "b.top", lambda x, y: F.least(x, y)), F.lit(0).cast("long"), lambda s, x: s + x)
    one_label = ((F.col("a.low_label") == F.col("a.high_label")) & (F.col("b.low_label") == F.col("b.high_label"))
                 & (F.col("a.low_label") == F.col("b.low_label")))
    near = a.join(b, F.col("a.cell") == F.col("b.cell")).where(
        (F.col("a.leaf") <= F.col("b.leaf")) & ~one_label
        & (F.col("a.reach") >= F.col("b.smallest")) & (F.col("b.reach") >= F.col("a.smallest"))
        & ((100 + percent) * shared >= percent * (F.col("a.smallest") + F.col("b.smallest")))
    ).select(F.col("a.leaf").alias("leaf_a"), F.col("b.leaf").alias("leaf_b"))
    for side in "ab":
        near = near.join(leaves.select(F.col("leaf").alias(f"leaf_{side}"), F.col("points").alias(f"points_{side}")), f"leaf_{side}")

    def run(batches):
        for part in batches:
            for x, y in zip(part.column("points_a").to_pylist(), part.column("points_b").to_pylist()):
                (set_x, label_x, size_x, reach_x, counts_x), (set_y, label_y, size_y, reach_y, counts_y) = _packed(x), _packed(y)
                i, j = np.nonzero((label_x[:, None] != label_y) & (reach_x[:, None] >= size_y) & (size_x[:, None] <= reach_y))
                ok = may_link(counts_x[i], counts_y[j], size_x[i], size_y[j], percent)
                i, j = i[ok], j[ok]
                if len(i):
                    yield pa.RecordBatch.from_pydict({
                        "a": np.minimum(set_x[i], set_y[j]), "b": np.maximum(set_x[i], set_y[j])})

    return near.select("points_a", "points_b").mapInArrow(run, "a long, b long").distinct()


def _labels(docs: DataFrame, sets: DataFrame, folder: str, n_words: int, percent: int) -> DataFrame:
    """(vertex, component) of every set that has a link; the members of the cells are written to ``folder``."""
    _members(sets, percent).write.parquet(folder)
    members = docs.sparkSession.read.parquet(folder).withColumn("reach", reach(percent))
    # The pivot of a cell has the fewest shingles that are rarer than the cell's. Among edited copies of a text it is the one
    # with the fewest edits, and thus linked to nearly all that have any link.
    cells = members.groupBy("cell").agg(
        F.count("*").alias("n"), F.min(F.struct("place", "set", "size", "reach")).alias("p")).where("n > 1").select(
        "cell", "n", F.col("p.set").alias("a"), F.col("p.size").alias("pivot_size"), F.col("p.reach").alias("pivot_reach")).checkpoint()
    pairs = members.withColumnRenamed("set", "b").join(cells, "cell").where(
        (F.col("a") != F.col("b")) & (F.col("reach") >= F.col("pivot_size")) & (F.col("pivot_reach") >= F.col("size"))
    ).groupBy("a", "b").agg(F.count("*").alias("cells"))
    possible = _possible(pairs, sets, percent).checkpoint()
    tries = F.slice(F.transform(F.sort_array(F.collect_list(F.struct("cells", "a")), asc=False), lambda p: p.a), 1, PIVOTS)
    in_order = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    first = (possible.groupBy("b").agg(tries.alias("a")).select(F.explode("a").alias("a"), "b")
             .select(*in_order).distinct().checkpoint())
    links = _linked(first, docs, sets, n_words, percent).checkpoint()
    labels = connected_components(links, "a", "b").checkpoint()
    # A cell of two sets has no pair but that with its pivot; larger ones go through the tree.
    known = members.join(cells.where("n > 2").select("cell"), "cell").join(
        labels.withColumnsRenamed({"vertex": "set", "component": "label"}), "set", "left").withColumn(
        "label", F.coalesce("label", "set"))
    mixed = known.groupBy("cell").agg(F.min("label").alias("_low"), F.max("label").alias("_high")).where("_low < _high")
    rows = known.join(mixed.select("cell"), "cell", "left_semi").join(sets.select("set", "counts"), "set")
    untried = possible.select(*in_order)
    for side in "ab":
        untried = untried.join(labels.select(F.col("vertex").alias(side), F.col("component").alias(f"label_{side}")), side, "left")
    apart = ~F.coalesce("label_a", "a").eqNullSafe(F.coalesce("label_b", "b"))
    rest = (_tree_pairs(rows, percent).unionByName(untried.where(apart).select("a", "b")).distinct()
            .join(first, ["a", "b"], "left_anti").checkpoint())
    if rest.isEmpty():
        return labels
    links = links.unionByName(_linked(rest, docs, sets, n_words, percent)).checkpoint()
    return connected_components(links, "a", "b").checkpoint()


def near_duplicate_groups(docs: DataFrame, n_words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, row, component) of every row of ``docs`` (doc_id, text).

    Texts are linked if their sets of ``n_words``-word shingles have a Jaccard similarity of at
    least ``percent`` / 100; component_id is the smallest doc_id that links lead to. White space
    and the case of A-Z don't matter. Null and blank texts have no shingles and no links. A row
    without doc_id gets the smallest doc_id of its group, or null if the group has none. ``row`` is a
    hash of doc_id and text, ``component`` names the group (null for a text without shingles). Sets
    are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "shingle-join")
    with freed_exchanges(spark):
        _points(docs, n_words, percent).write.parquet(f"{folder}/points")
        points = spark.read.parquet(f"{folder}/points")
        points.where(F.col("size") > 0).drop("doc_id").dropDuplicates(["set"]).write.parquet(f"{folder}/sets")
        labels = _labels(docs, spark.read.parquet(f"{folder}/sets"), f"{folder}/members", n_words, percent)
        finish_step(spark, f"{folder}/sets", f"{folder}/members")
    found = points.select("doc_id", "row", "set", "size").join(
        labels.select(F.col("vertex").alias("set"), "component"), "set", "left").withColumn(
        "component", F.coalesce("component", "set"))
    smallest = found.where(F.col("size") > 0).groupBy("component").agg(F.min("doc_id").alias("_smallest"))
    return found.withColumn("component", F.when(F.col("size") > 0, F.col("component"))).join(
        smallest, "component", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("_smallest", "doc_id").alias("component_id"),
        "row", "component")


def drop_near_duplicates(docs: DataFrame, n_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: that with the smallest doc_id.

    A document without an id stays only if its group has none with one. Texts without words stay,
    and rows that repeat both doc_id and text stay once.
    """
    groups = near_duplicate_groups(docs, n_words, percent).where(F.col("component").isNotNull())
    kept = groups.groupBy("component").agg(F.min(F.struct(
        F.col("doc_id").isNull().alias("last"), "doc_id", "row")).alias("_first")).select(F.col("_first.row").alias("_row"))
    # Whole rows travel as one column, so that no name in ``docs`` can clash.
    rows = docs.select(F.xxhash64("doc_id", "text").alias("_row"), F.struct(*docs.columns).alias("_doc"))
    blank = ~F.coalesce("_doc.text", F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    return rows.where(~blank).join(kept, "_row", "left_semi").unionByName(rows.where(blank)).dropDuplicates(
        ["_row"]).select("_doc.*")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document: three-word shingles, similarity 0.9 or more."""
    return near_duplicate_groups(read(spark, folder, "documents"), n_words=3, percent=90).select(
        "doc_id", "n_shingles", "component_id")
