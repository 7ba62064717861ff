"""Strict parsing of feed times and the clock of the daily loads."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

FEED_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
_FEED_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def parse_time(col: Column | str) -> Column:
    """Parse feed time text; null unless the trimmed text is exactly ``yyyy-MM-dd HH:mm:ss``
    naming a real calendar date and clock time (no ``T``, zone, short fields or month 13)."""
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    return F.when(c.rlike(_FEED_TIME_SHAPE), F.try_to_timestamp(c, F.lit(FEED_TIME_FORMAT)))


def is_valid_time(col: Column | str) -> Column:
    return parse_time(col).isNotNull()


@dataclass(frozen=True)
class LoadClock:
    """When each daily load runs: load ``b`` runs at ``origin`` plus ``b`` days.

    Every stage row is stamped with its load's time, and type-2 validity intervals use it,
    so a replayed load reproduces exactly the same values.
    """

    origin: str = "2026-03-01 02:00:00"

    def load_time(self, batch_id: Column | str | int) -> Column:
        b = F.lit(batch_id) if isinstance(batch_id, int) else (
            F.col(batch_id) if isinstance(batch_id, str) else batch_id)
        return F.timestamp_add("DAY", b, F.to_timestamp(F.lit(self.origin)))

    def load_date(self, batch_id: Column | str | int) -> Column:
        return F.to_date(self.load_time(batch_id))

    def load_number(self, year: int, month: int, day: int) -> int:
        """The load that runs on a calendar date."""
        import datetime as dt

        origin = dt.datetime.strptime(self.origin, "%Y-%m-%d %H:%M:%S").date()
        return (dt.date(year, month, day) - origin).days

    def next_load(self, ts: Column) -> Column:
        """The first load that runs at ``ts`` or later; load 1 also takes all that came before."""
        day = 86_400_000_000
        since = F.timestamp_diff("MICROSECOND", F.to_timestamp(F.lit(self.origin)), ts)
        return F.greatest(F.ceil(since / day), F.lit(1)).cast("long")

    def load_of(self, ts: Column) -> Column:
        """Inverse of :meth:`load_time`: the load whose time equals ``ts``."""
        origin = F.to_timestamp(F.lit(self.origin))
        return F.timestamp_diff("DAY", origin, ts)


DEFAULT_CLOCK = LoadClock()
