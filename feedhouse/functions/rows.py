"""Row-level comparisons: null-safe equality, changed-column lists and content keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_safe_equal(left: str, right: str, columns: Sequence[str]) -> Column:
    """True when every column is equal between two aliased sides, nulls equal to nulls and
    arrays compared element by element."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def changed_columns(pairs: Sequence[tuple[str, Column, Column]]) -> Column:
    """Names (in the given order) of the columns whose two values differ, null-safely."""
    flags = [F.when(~a.eqNullSafe(b), F.lit(name)) for name, a, b in pairs]
    if not flags:
        return F.array().cast("array<string>")
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def row_key(columns: Sequence[Column]) -> Column:
    """A 64-hex-character key determined only by the values (nulls included): SHA-256 of the
    values as JSON with nulls written out, so that no two different tuples share a key."""
    body = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    return F.sha2(body, 256)
