"""Time helpers that never depend on the session time zone."""

from __future__ import annotations

import calendar

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_year_bounds(min_year: int, max_year: int) -> tuple[int, int]:
    """Epoch seconds of [min_year-01-01T00:00Z, (max_year+1)-01-01T00:00Z)."""
    lo = calendar.timegm((min_year, 1, 1, 0, 0, 0, 0, 0, 0))
    hi = calendar.timegm((max_year + 1, 1, 1, 0, 0, 0, 0, 0, 0))
    return lo, hi


def instant(seconds: int) -> Column:
    """A timestamp literal for epoch seconds; constant-folded, so it reaches the Parquet scan."""
    return F.timestamp_seconds(F.lit(seconds))


def utc_wall_clock(ts) -> Column:
    """An instant as its UTC wall-clock time (TIMESTAMP_NTZ), whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), c.cast("timestamp_ntz"))


def utc_year(ts) -> Column:
    """Calendar year of an instant in UTC, whatever the session time zone."""
    return F.year(utc_wall_clock(ts))


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.to_date(utc_wall_clock(ts))


# Seconds after the epoch of 0001-01-01 and 9999-12-31, the range that Spark, Parquet and Python share.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def instant_of(seconds) -> Column:
    """Epoch seconds in a column as a timestamp; null where no calendar date between the years 1 and
    9999 belongs to them, as for times that were written in microseconds."""
    c = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.timestamp_seconds(F.when(c.between(FIRST_SECOND, LAST_SECOND), c))
