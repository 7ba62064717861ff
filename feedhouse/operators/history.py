"""Replays of many loads in one plan.

Applying loads 1..n one after another to a snapshot or a type-2 dimension is a fold; because
each load's delta has unique keys and replaces whole rows, the fold has a closed form over the
union of all stage rows:

* snapshot after load n  = per key, the stage row of the latest load carrying the key
  (rows with a null key never match, so all of them stay);
* history partition of load b = per key, the stage row of the latest load <= b;
* type-2 dimension = per key, each stage row is a version from its load's time to the next
  load carrying the key.

One shuffle on the key replaces n joins; the daily jobs in ``plans.warehouse`` use the
incremental operators, and the tests check that both give the same tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedhouse.functions.time import LoadClock, DEFAULT_CLOCK


def _non_null(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def replay_snapshot(stages: DataFrame, keys: Sequence[str], load_col: str = "batch_id",
                    through: int | Column | None = None) -> DataFrame:
    """The upsert snapshot after applying every load (or loads up to ``through``) in order.

    Returns the stage columns without ``load_col``.
    """
    if through is not None:
        stages = stages.where(F.col(load_col) <= through)
    cols = [c for c in stages.columns if c != load_col]
    keyed = stages.where(_non_null(keys))
    latest = (keyed.groupBy(*keys)
              .agg(F.max_by(F.struct(*[c for c in cols if c not in keys]), F.col(load_col))
                   .alias("_r"))
              .select(*keys, "_r.*"))
    orphans = stages.where(~_non_null(keys)).select(*cols)
    return latest.select(*cols).unionByName(orphans)


def replay_history(stages: DataFrame, keys: Sequence[str], last_load: Column | int,
                   clock: LoadClock = DEFAULT_CLOCK, load_col: str = "batch_id") -> DataFrame:
    """Every dated snapshot partition of loads 1..``last_load`` in one plan.

    Each stage row is valid from its load until the load before the next one carrying its key;
    it is copied into the partitions of those loads. Adds ``year``, ``month``, ``day`` of the
    load's date and keeps ``load_col`` as the partition's load.
    """
    cols = [c for c in stages.columns if c != load_col]
    last = F.lit(last_load) if isinstance(last_load, int) else last_load
    w = Window.partitionBy(*keys).orderBy(load_col)
    keyed = stages.where(_non_null(keys)).withColumn(
        "_until", F.coalesce(F.lead(load_col).over(w) - 1, last))
    orphans = stages.where(~_non_null(keys)).withColumn("_until", last)
    spans = keyed.unionByName(orphans).where(F.col(load_col) <= F.col("_until"))
    exploded = spans.select(*cols, F.explode(F.sequence(F.col(load_col), F.col("_until")))
                            .alias(load_col))
    day = clock.load_date(F.col(load_col))
    return exploded.select(*cols, F.year(day).alias("year"), F.month(day).alias("month"),
                           F.dayofmonth(day).alias("day"), load_col)


def stretches(history: DataFrame, keys: Sequence[str], day: str) -> DataFrame:
    """Daily full copies as one row per stretch of days in which a key's row stayed the same.

    ``history`` has one row per key and date ``day``. A stretch ends where any other column changes, nulls being
    equal, or where the key is missing for a day. ``valid_from`` and ``valid_to`` are its first and last day.
    """
    values = [c for c in history.columns if c not in (*keys, day)]
    w = Window.partitionBy(*keys).orderBy(day)
    row = F.struct(*values)
    marked = history.withColumns({
        "_before": F.lag(day).over(w), "_last": F.max(day).over(Window.partitionBy(*keys)),
        "_same": row.eqNullSafe(F.lag(row).over(w)) & (F.lag(day).over(w) == F.date_sub(day, 1))})
    starts = marked.where(~F.coalesce("_same", F.lit(False)))
    return starts.select(*keys, *values, F.col(day).alias("valid_from"),
                         F.coalesce(F.lead("_before").over(w), "_last").alias("valid_to"))


def expand_stretches(rows: DataFrame, day: str) -> DataFrame:
    """Each stretch written out once per day: the history that ``stretches`` was made from."""
    return rows.withColumn(day, F.explode(F.sequence("valid_from", "valid_to"))).drop("valid_from", "valid_to")


def replay_scd2(stages: DataFrame, keys: Sequence[str], clock: LoadClock = DEFAULT_CLOCK,
                tracked: Sequence[str] | None = None, load_col: str = "batch_id") -> DataFrame:
    """The type-2 dimension after applying every load in order.

    Each stage row opens a version at its load's time; the key's next stage row closes it at
    that load's time, which also becomes the closed version's ``upd_ts``. With ``tracked``, a
    row equal to the key's previous row on those columns is no change and opens nothing
    (equal to the previous row means equal to the then active version).
    """
    cols = [c for c in stages.columns if c != load_col]
    w = Window.partitionBy(*keys).orderBy(load_col)
    rows = stages
    if tracked:
        same = F.lag(load_col).over(w).isNotNull()
        for c in tracked:
            same = same & F.col(c).eqNullSafe(F.lag(c).over(w))
        rows = rows.withColumn("_same", same).where(~F.col("_same")).drop("_same")
    nxt = F.lead(load_col).over(w)
    versions = rows.withColumn("_next", nxt)
    closing = F.col("_next").isNotNull()
    close_ts = clock.load_time(F.col("_next"))
    return versions.select(
        *[F.when(closing, close_ts).otherwise(F.col("upd_ts")).alias("upd_ts") if c == "upd_ts"
          else F.col(c) for c in cols],
        clock.load_time(F.col(load_col)).alias("scd_start_date"),
        F.when(closing, close_ts).cast("timestamp").alias("scd_end_date"),
        F.when(closing, F.lit(0)).otherwise(F.lit(1)).cast("int").alias("scd_active"))
