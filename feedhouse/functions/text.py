"""Text helpers: delimited lists and opening-hours ranges."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_tokens(col: Column | str, sep: str = ",", distinct: bool = False) -> Column:
    """Split delimited text into trimmed, non-empty tokens, keeping their order.

    ``"a, b,,c "`` gives ``["a", "b", "c"]``; ``""`` gives ``[]``; null stays null.
    With ``distinct`` a token listed twice (same case) is kept once.
    """
    c = F.col(col) if isinstance(col, str) else col
    tokens = F.filter(F.transform(F.split(c, sep), lambda t: F.trim(t)), lambda t: t != "")
    return F.array_distinct(tokens) if distinct else tokens


_CLOCK = r"^([0-9]{1,2}):([0-9]{1,2})$"


def clock_text(col: Column) -> Column:
    """Unpadded ``H:m`` (hour 0-23, minute 0-59) to ``HH:mm:ss``; anything else to null."""
    t = F.trim(col)
    hour = F.regexp_extract(t, _CLOCK, 1).try_cast("int")
    minute = F.regexp_extract(t, _CLOCK, 2).try_cast("int")
    valid = t.rlike(_CLOCK) & hour.between(0, 23) & minute.between(0, 59)
    return F.when(valid, F.format_string("%02d:%02d:00", hour, minute))


def split_range(col: Column) -> tuple[Column, Column]:
    """Split an ``open-close`` range at its first dash. Without a dash the close side is null."""
    dash = F.instr(col, "-")
    open_side = F.when(dash > 0, F.substring_index(col, "-", 1)).otherwise(col)
    close_side = F.when(dash > 0, F.substr(col, dash + 1))
    return open_side, close_side
