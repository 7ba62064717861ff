"""Column expressions shared by the jobs. All are built-in Spark expressions (no Python UDFs)."""

from feedhouse.functions.text import clean_tokens, clock_text, split_range
from feedhouse.functions.time import LoadClock, parse_time, DEFAULT_CLOCK
from feedhouse.functions.rows import changed_columns, null_safe_equal, row_key

__all__ = ["clean_tokens", "clock_text", "split_range", "LoadClock", "parse_time",
           "DEFAULT_CLOCK", "changed_columns", "null_safe_equal", "row_key"]
