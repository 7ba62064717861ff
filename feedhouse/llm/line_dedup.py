"""Removal of lines that many documents share, with an index of line hashes.

The index is a set of sorted runs of (line hash, number of documents). Each batch of documents is
anti-joined with the lines that the runs already know to be common, and adds the others as a run of its own;
once a level holds ``fanout`` runs they are merged into one run of the next level,
so a batch costs in proportion to its own size and the number of runs grows with the logarithm
of the corpus. Documents are cleaned by a join of their line hashes against the runs. Runs are
Parquet tables in the shared folder. Only built-in expressions touch the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.llm.common import ascii_lower, read
from feedhouse.session import run_folder, shared_root

SPACES = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """What two lines have in common if they count as equal: case and outer spaces don't matter."""
    return ascii_lower(F.btrim(line, F.lit(SPACES)))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _hashes(text: Column) -> Column:
    """A 128-bit hash for each line; null for lines without visible characters."""
    return F.transform(F.transform(_lines(text), line_key), lambda key: F.when(key != "", F.unhex(F.md5(key))))


class LineIndex:
    """Levelled runs of line hashes under one new folder."""

    def __init__(self, spark: SparkSession, fanout: int = 4):
        self.spark, self.fanout = spark, fanout
        self.root, self.written = run_folder(spark, "line-runs"), 0
        self.levels: list[list[str]] = []

    def _write(self, run: DataFrame, level: int) -> None:
        path = f"{self.root}/level={level}-run={self.written}"
        self.written += 1
        run.repartition("line").sortWithinPartitions("line").write.parquet(path)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)

    def runs(self, paths: list[str]) -> DataFrame:
        """The runs at ``paths`` merged into one count for each line."""
        tables = [self.spark.read.parquet(p) for p in paths]
        return reduce(DataFrame.unionByName, tables).groupBy("line").agg(F.sum("docs").alias("docs"))

    def settled(self, min_docs: int) -> list[DataFrame]:
        """From each run, the lines that it alone knows from at least ``min_docs`` documents."""
        return [self.spark.read.parquet(p).where(F.col("docs") >= min_docs).select("line") for level in self.levels for p in level]

    def add(self, lines: DataFrame, min_docs: int | None = None) -> None:
        """Add a batch: ``line`` and ``docs``, the number of the batch's documents that hold it.

        With ``min_docs``, lines already settled as common are left out, so the runs don't grow with their repeats;
        their counts then stay at what they were, which is ``min_docs`` or more.
        """
        settled = self.settled(min_docs) if min_docs else []
        if settled:
            lines = lines.join(reduce(DataFrame.unionByName, settled), "line", "left_anti")
        self._write(lines, 0)
        level = 0
        while len(self.levels[level]) >= self.fanout:
            merged = self.runs(self.levels[level])
            self.levels[level] = []
            level += 1
            self._write(merged, level)

    def common(self, min_docs: int) -> DataFrame:
        """The lines found in at least ``min_docs`` documents of all batches so far."""
        paths = [p for level in self.levels for p in level]
        return self.runs(paths).where(F.col("docs") >= min_docs).select("line")


def count_lines(docs: DataFrame, *keys: str) -> DataFrame:
    """``line`` and ``docs``: in how many rows of ``docs`` each distinct line hash occurs."""
    line = F.explode(F.array_distinct(F.array_compact(_hashes(F.col("text"))))).alias("line")
    return docs.select(*keys, line).groupBy(*keys, "line").agg(F.count("*").alias("docs"))


def drop_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """``docs`` plus ``kept`` (the text without ``lines``), ``n_lines`` and ``n_dropped``, which replace columns of these names.

    A null or empty text is one empty line, which always stays. The positions to drop are found
    once for each distinct text, so copies of a document cost one lookup. ``lines`` should be a stored table. Like the
    checkpointed places, it lets Spark split the rows of a line or text that a large part of all documents have.
    """
    shared_root(docs.sparkSession)
    text_hash = F.unhex(F.md5(F.coalesce("text", F.lit(""))))
    places = (docs.select(text_hash.alias("_text"), F.posexplode(_hashes(F.col("text"))).alias("at", "line"))
              .where(F.col("line").isNotNull()).distinct())
    drops = (places.join(lines, "line", "left_semi").groupBy("_text")
             .agg(F.sort_array(F.collect_list(F.col("at") + 1)).alias("_drop")).checkpoint())
    found = docs.withColumn("_text", text_hash).join(drops, "_text", "left").withColumn("_lines", _lines(F.col("text")))
    ends = F.concat(F.array(F.lit(0)), F.coalesce("_drop", F.array().cast("array<int>")),
                    F.array(F.size("_lines") + 1))
    gaps = F.transform(F.sequence(F.lit(1), F.size("_ends") - 1), lambda i: F.slice(
        F.col("_lines"), F.get("_ends", i - 1) + 1, F.get("_ends", i) - F.get("_ends", i - 1) - 1))
    return found.withColumn("_ends", ends).select(
        *[c for c in docs.columns if c not in ("kept", "n_lines", "n_dropped")], F.array_join(F.flatten(gaps), "\n").alias("kept"),
        F.size("_lines").cast("long").alias("n_lines"), (F.size("_ends") - 2).cast("long").alias("n_dropped"))


def remove_common_lines(docs: DataFrame, min_docs: int = 10, batches: int = 4) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents share.

    The lines reach the index in ``batches`` runs, as they would from successive crawls; the
    result doesn't depend on their number. Every line of every document takes part.
    """
    spark = docs.sparkSession
    counted = run_folder(spark, "line-counts")
    batch = F.pmod(F.xxhash64("text"), F.lit(batches)).alias("batch")
    count_lines(docs.select(batch, "text"), "batch").write.partitionBy("batch").parquet(counted)
    index = LineIndex(spark)
    lines = spark.read.schema("line binary, docs long, batch int").parquet(counted)
    for b in range(batches):
        index.add(lines.where(F.col("batch") == b).drop("batch"), min_docs)
    return drop_lines(docs, index.common(min_docs).checkpoint())


def cleaned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts of every document and the digest of its text without widely shared lines."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return remove_common_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
