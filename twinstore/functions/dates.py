"""Calendar dates and instants, independent of the session time zone.

A document store has no date-only type, so a day is stored as the instant of
its UTC midnight and read back as the UTC calendar date of the instant.  All
conversions here use integer arithmetic on epoch microseconds, so the result
never depends on spark.sql.session.timeZone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400 * 1_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_days(micros: Column) -> Column:
    """Whole days since 1970-01-01 that contain the given epoch microsecond."""
    day = F.lit(_MICROS_PER_DAY)
    return F.call_function("div", micros - F.pmod(micros, day), day).cast("int")


def utc_date(instant: str | Column) -> Column:
    """UTC calendar date of an instant (null stays null)."""
    return F.date_from_unix_date(_floor_days(F.unix_micros(_col(instant))))


def local_date(instant: str | Column, zone: str) -> Column:
    """Calendar date of an instant on the wall clock of a named time zone."""
    wall = F.unix_micros(F.from_utc_timestamp(_col(instant), zone))
    return F.date_from_unix_date(_floor_days(wall))


def date_to_utc_instant(day: str | Column) -> Column:
    """The instant of UTC midnight starting the given calendar day."""
    return F.timestamp_micros(F.unix_date(_col(day)).cast("long") * F.lit(_MICROS_PER_DAY))


def shift_date(day: str | Column, days: int) -> Column:
    """The day a fixed number of calendar days later (earlier when negative)."""
    return F.date_add(_col(day), days) if days else _col(day)


def parse_date(value: str | Column, fmt: str = "yyyy-MM-dd", strict: bool = False) -> Column:
    """Text to a calendar date; invalid text gives null, or fails the job when strict."""
    v = _col(value)
    return F.to_date(v, fmt) if strict else F.try_to_date(v, fmt)
