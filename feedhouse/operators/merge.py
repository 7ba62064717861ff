"""Warehouse merges: current-state upsert and type-2 slowly changing dimension.

Both are one join plus one union. A merge of a small delta into a large table never forces a
broadcast: the first load's delta is the whole dump, so the join strategy is left to Spark's
size estimates and adaptive execution.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.functions.rows import null_safe_equal


def untouched_rows(target: DataFrame, delta: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key the delta does not carry. Null keys never match, so they stay."""
    return target.join(delta.select(*keys), list(keys), "left_anti")


def new_rows(target: DataFrame, delta: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Delta rows whose key the target does not hold."""
    return delta.join(target.select(*keys), list(keys), "left_anti")


def matched_rows(target: DataFrame, delta: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Delta rows whose key the target holds."""
    return delta.join(target.select(*keys), list(keys), "left_semi")


def upsert_snapshot(target: DataFrame, delta: DataFrame, keys: Sequence[str],
                    replace_by: Sequence[str] | None = None) -> DataFrame:
    """Current-state upsert: untouched target rows plus every delta row, whole.

    Matched rows are replaced (nulls overwrite values), new rows are inserted and nothing is
    deleted. ``replace_by`` anti-joins on a coarser key (for example the parent id), so a
    child row the delta no longer lists is dropped with its parent's replacement.
    """
    anti_keys = list(replace_by) if replace_by else list(keys)
    kept = target.join(delta.select(*anti_keys).distinct() if replace_by else
                       delta.select(*anti_keys), anti_keys, "left_anti")
    return kept.unionByName(delta.select(*target.columns))


def scd2_versions(dim: DataFrame, active: bool = True) -> DataFrame:
    return dim.where(F.col("scd_active") == (1 if active else 0))


def scd2_initial(delta: DataFrame, run_ts: Column) -> DataFrame:
    """Every delta row opens an active version starting now."""
    return delta.withColumns({
        "scd_start_date": run_ts.cast("timestamp"),
        "scd_end_date": F.lit(None).cast("timestamp"),
        "scd_active": F.lit(1).cast("int"),
    })


def unchanged_rows(dim: DataFrame, delta: DataFrame, keys: Sequence[str],
                   tracked: Sequence[str]) -> DataFrame:
    """Delta rows equal, null-safely, to their key's active version on every tracked column."""
    current = scd2_versions(dim, True).alias("d")
    cond = null_safe_equal("n", "d", list(keys)) & null_safe_equal("n", "d", list(tracked))
    return delta.alias("n").join(current, cond, "left_semi")


def scd2_merge(dim: DataFrame, delta: DataFrame, keys: Sequence[str], run_ts: Column,
               tracked: Sequence[str] | None = None) -> DataFrame:
    """Type-2 merge of a delta with unique keys into a dimension.

    Versions of keys outside the delta and inactive versions stay as they are. The active
    version of each delta key closes at ``run_ts`` (end and ``upd_ts`` set to it), and each delta
    row opens a new active version from ``run_ts``. With ``tracked``, a delta row equal to its
    key's active version on those columns is dropped first, so a resend opens nothing.
    """
    keys = list(keys)
    if tracked:
        delta = delta.join(unchanged_rows(dim, delta, keys, tracked).select(*keys), keys,
                           "left_anti")
    hits = delta.select(*keys).withColumn("_hit", F.lit(True))
    joined = dim.join(hits, keys, "left")
    closing = F.col("_hit").isNotNull() & (F.col("scd_active") == 1)
    closed = joined.withColumns({
        "upd_ts": F.when(closing, run_ts).otherwise(F.col("upd_ts")),
        "scd_end_date": F.when(closing, run_ts).otherwise(F.col("scd_end_date")),
        "scd_active": F.when(closing, F.lit(0)).otherwise(F.col("scd_active")),
    }).select(*dim.columns)
    return closed.unionByName(scd2_initial(delta, run_ts).select(*dim.columns))


def scd2_merge_loads(dim: DataFrame, stages: DataFrame, keys: Sequence[str], clock,
                     tracked: Sequence[str] | None = None, load_col: str = "batch_id") -> DataFrame:
    """Type-2 merge of several consecutive loads at once, equal to merging them one by one.

    ``stages`` holds one row per (key, load) for loads after the dimension's version. Each key's
    rows become a chain of versions (see ``operators.history.replay_scd2``); the key's active
    version in ``dim`` closes at the time of the key's first new version. With ``tracked``, the
    active version takes part in the no-change check as the chain's predecessor.
    """
    from feedhouse.operators.history import replay_scd2

    keys = list(keys)
    stage_cols = [c for c in stages.columns if c != load_col]
    rows = stages
    if tracked:
        current = (scd2_versions(dim, True).join(stages.select(*keys).distinct(), keys, "left_semi")
                   .select(*stage_cols).withColumn(load_col, F.lit(-1).cast("bigint")))
        from pyspark.sql.window import Window

        w = Window.partitionBy(*keys).orderBy(load_col)
        same = F.lag(load_col).over(w).isNotNull()
        for c in tracked:
            same = same & F.col(c).eqNullSafe(F.lag(c).over(w))
        rows = (current.unionByName(stages).withColumn("_same", same)
                .where(~F.col("_same") & (F.col(load_col) >= 0)).drop("_same"))
    opened = replay_scd2(rows, keys, clock, None, load_col)
    first = opened.groupBy(*keys).agg(F.min("scd_start_date").alias("_first"))
    closing = F.col("_first").isNotNull() & (F.col("scd_active") == 1)
    closed = dim.join(first, keys, "left").withColumns({
        "upd_ts": F.when(closing, F.col("_first")).otherwise(F.col("upd_ts")),
        "scd_end_date": F.when(closing, F.col("_first")).otherwise(F.col("scd_end_date")),
        "scd_active": F.when(closing, F.lit(0)).otherwise(F.col("scd_active")),
    }).select(*dim.columns)
    return closed.unionByName(opened.select(*dim.columns))
