"""Keep one row per key.

The feeds carry no change time, so "latest" is an ordering the caller names. The operator is a
grouped maximum over a struct: Spark aggregates partially on the map side before the
shuffle, so a key that holds a third of all rows is reduced inside each input partition and
never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_max(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column] = (),
             tie_break_rest: bool = True, ignore: Sequence[str] = (),
             extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the largest ``order`` values, compared left to right.

    With ``tie_break_rest`` the remaining columns, in schema order, break ties (nulls are the
    smallest values), so the result does not depend on input order or partitioning. Columns in
    ``ignore`` (for example maps, which cannot be ordered) ride along but take no part in the
    ordering. Null keys form their own group. ``extra`` adds aggregates over each key's rows
    (computed in the same aggregation) as further columns.
    """
    keys = list(keys)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    named = {c for c in order if isinstance(c, str)}
    if tie_break_rest:
        order_cols += [F.col(c) for c in df.columns
                       if c not in keys and c not in named and c not in ignore]
    payload = [c for c in df.columns if c not in keys]
    if not payload:
        return df.select(*keys).distinct()
    extra = extra or {}
    if tie_break_rest and not ignore:  # the ordering holds every column, so each is sent once
        first = [c if isinstance(c, str) else c.alias(f"_o{i}") for i, c in enumerate(order)]
        row = F.max(F.struct(*first, *[c for c in payload if c not in named]))
    else:
        row = F.max_by(F.struct(*payload), F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols)]))
    picked = df.groupBy(*keys).agg(row.alias("_row"), *[agg.alias(name) for name, agg in extra.items()])
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in payload],
                         *extra.keys()).select(*df.columns, *extra.keys())


def top_n(df: DataFrame, partition: Sequence[str], order: Sequence[Column], n: int,
          rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each partition by ``order``, numbered from 1.

    ``row_number() <= n`` lets Spark insert a partial per-partition limit before the shuffle,
    so a huge group sends at most ``n`` rows per map task.
    """
    from pyspark.sql.window import Window

    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
