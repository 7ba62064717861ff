"""As-of join: each row with what was known of its key at its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedhouse.session import shared_root


def asof_join(left: DataFrame, versions: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    """Every row of ``left`` with the columns of its key's last version whose ``time`` isn't after its own.

    ``versions`` has at most one row for each key and time; its other columns are added, null where the key is
    null or not known yet. Rows of ``left`` are neither lost nor multiplied.

    Only the distinct keys and times of ``left`` are sorted among the versions, so a key that holds a large
    part of ``left`` is no large group. What they find is checkpointed, which lets Spark split such a key in
    the join that brings it back.
    """
    shared_root(left.sparkSession)
    keys, added = list(keys), [c for c in versions.columns if c not in (*keys, time)]
    moments = left.select(*keys, time).dropna().distinct()
    timeline = (versions.dropna(subset=[*keys, time]).select(*keys, time, F.struct(*added).alias("_version"))
                .unionByName(moments, allowMissingColumns=True))
    before = Window.partitionBy(*keys).orderBy(time, F.col("_version").isNull())
    known = (timeline.withColumn("_known", F.last("_version", ignorenulls=True).over(before))
             .where(F.col("_version").isNull() & F.col("_known").isNotNull()).select(*keys, time, "_known").checkpoint())
    return left.join(known, [*keys, time], "left").select(*left.columns, *[F.col(f"_known.{c}").alias(c) for c in added])
