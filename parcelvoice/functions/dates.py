"""Date arithmetic on UTC ``timestamp_ntz`` values, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 24 * 60 * 60


def utc(text: str) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return F.lit(text).cast("timestamp_ntz")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed difference in calendar days (23:50 to 00:10 is one day), or null if either input is null."""
    return F.datediff(end, start).cast("long")


def seconds_between(start: str, end: str) -> Column:
    return (F.col(end) - F.col(start)).cast("long")


def truncate_to_period(timestamp: Column | str, period: str) -> Column:
    """Truncate ``timestamp`` to the first date of its ``week`` (Monday), ``month``, ``quarter`` or ``year``."""
    return F.trunc(timestamp, period)


def late_flag(actual: str, deadline: str) -> Column:
    """Return 1 if ``actual`` is non-null and strictly after ``deadline``, otherwise 0."""
    return F.when(F.col(actual) > F.col(deadline), 1).otherwise(0)
