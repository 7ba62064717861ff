"""Column helpers and the distributed running total that several corpus operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedhouse.session import shared_root

SPACE = r"[\x20\x09-\x0D]"


def read(spark, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def ascii_lower(text: Column) -> Column:
    """``text`` with only A-Z lower-cased."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column) -> Column:
    """The runs of non-space characters of ``text``; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), "")


def running_start(df: DataFrame, group: list[str], order: list[str], weight: str,
                  start: str = "start") -> DataFrame:
    """Add ``start``: the sum of ``weight`` over the rows that come earlier in the same group.

    Rows are range-sorted over the whole cluster, so a group that holds most of the table is
    spread over many tasks; each task sums its own slice and a table of one row per slice and
    group shifts the slices into place. Equal rows may trade places. The sorted rows are
    checkpointed, so both passes see the same slices even after an executor is lost. Pass only
    the columns that are needed.
    """
    shared_root(df.sparkSession)
    keys = [*group, *order, "_tie"]
    cut = (df.withColumn("_tie", F.monotonically_increasing_id())
           .repartitionByRange(*keys).sortWithinPartitions(*keys)
           .withColumn("_slice", F.spark_partition_id()).checkpoint())
    totals = cut.groupBy("_slice", *group).agg(F.sum(weight).alias("_sum"))
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    shifts = totals.select(F.col("_slice").alias("_s"), *[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)],
                           F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_shift"))
    same = F.col("_slice") == F.col("_s")
    for i, g in enumerate(group):
        same &= F.col(g).eqNullSafe(F.col(f"_g{i}"))
    inside = (Window.partitionBy("_slice", *group).orderBy(*order, "_tie")
              .rowsBetween(Window.unboundedPreceding, -1))
    local = cut.withColumn("_local", F.coalesce(F.sum(weight).over(inside), F.lit(0)))
    return local.join(shifts, same).select(
        *df.columns, (F.col("_local") + F.col("_shift")).alias(start))
