"""Rearranges texts so that a language model learns to fill gaps.

After Bavarian et al. ("Efficient Training of Language Models to Fill in the Middle", 2022): a text is cut
into prefix, middle and suffix, which are written behind marks with the middle last: prefix, suffix, middle
(``psm``) or suffix, prefix, middle (``spm``). A share of the texts stays ``plain``.

Cuts lie between units: runs of letters, and every other character by itself. ``regexp_count`` gives their
number; a pattern made for each row then takes the units before the first cut and those between the cuts by
counted groups, and so puts the whole text in its new order in one match. The groups are possessive: they
never give units back, so a long text needs no deep stack. All choices come from a hash of the document's
id, so reruns agree.

Null texts count as empty. Empty texts and those that hold a mark stay plain, so every result can be turned back.
Repeated rows and null ids are kept; rows with the same id draw the same numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.llm.common import read

UNIT = "(?:[A-Za-z]+|[^A-Za-z])"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


def _draw(number: int, seed: str) -> Column:
    """The ``number``-th 32-bit number of the document's hash, from 0."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, plain: int = 10, spm: int = 20, seed: str = "1") -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) for every row of ``docs``.

    ``plain`` percent of the texts keep their order; ``spm`` percent of the others begin with the suffix. ``n`` counts
    the units. Other columns of ``docs`` are left out.
    """
    text = F.col("text")
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked |= text.contains(mark)
    cuts = [_draw(i, seed) % (F.col("n") + 1) for i in (0, 1)]
    counted = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
               .withColumn("n", F.regexp_count("text", F.lit(UNIT)).cast("long"))
               .select("*", F.least(*cuts).alias("first"), F.greatest(*cuts).alias("second"),
                       F.when((text == "") | marked | (_draw(2, seed) % 100 >= 100 - plain), "plain")
                       .when(_draw(3, seed) % 100 < spm, "spm").otherwise("psm").alias("form")))
    pattern = F.format_string(rf"(?s)\A({UNIT}{{%d}}+)({UNIT}{{%d}}+)(.*)\z", F.col("first"), F.col("second") - F.col("first"))
    order = F.when(F.col("form") == "spm", f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2").otherwise(f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2")
    arranged = counted.select("doc_id", "n", "form", F.when(F.col("form") == "plain", text)
                              .otherwise(F.regexp_replace(text, pattern, order)).alias("output"))
    prefix, middle, _ = parts(F.col("output"), F.col("form"))
    return arranged.select("doc_id", "n", "form", F.length(prefix).alias("prefix_chars"),
                           F.length(middle).alias("middle_chars"), "output")


def parts(output: Column, form: Column) -> tuple[Column, Column, Column]:
    """Prefix, middle and suffix of a rearranged text; null if it is plain."""
    before, middle = (F.split_part(output, F.lit(MIDDLE), F.lit(i)) for i in (1, 2))
    psm = [F.split_part(before, F.lit(SUFFIX), F.lit(i)) for i in (1, 2)]
    spm = [F.split_part(before, F.lit(PREFIX), F.lit(i)) for i in (1, 2)]
    prefix = F.when(form == "psm", F.substr(psm[0], F.lit(len(PREFIX) + 1))).when(form == "spm", spm[1])
    suffix = F.when(form == "psm", psm[1]).when(form == "spm", F.substr(spm[0], F.lit(len(SUFFIX) + 1)))
    return prefix, F.when(form != "plain", middle), suffix


def restore(output: Column, form: Column) -> Column:
    """The text as it was before it was rearranged."""
    prefix, middle, suffix = parts(output, form)
    return F.when(form == "plain", output).otherwise(F.concat(prefix, middle, suffix))


def document_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Form, cuts and digests of every document's rearranged text and of the text rebuilt from it."""
    return fill_in_middle(read(spark, folder, "documents")).select(
        "doc_id", "n", "form", F.col("prefix_chars").cast("long"), F.col("middle_chars").cast("long"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
