"""Strict parsers from exported strings to core types. Each returns null for unparseable input.

Spark's casts are lenient: they trim whitespace and accept strings such as ``202203``, ``NaN`` or ``1d``. Every cast is
therefore guarded by a regex that must match the entire string. Results are independent of the session time zone and
ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelvoice.functions.dates import utc
from parcelvoice.schema import DECIMAL, TEXT, TIME, ColumnType

# Supported timestamp and number formats.
_TIME = r"\d\d:\d\d:\d\d"
_ISO_DATE = r"\d{4}-\d\d-\d\d"
_ISO_TIME = rf"[ T]{_TIME}(?:\.\d+)?"
_ISO_UTC = rf"{_ISO_DATE}(?:{_ISO_TIME}Z?)?"
_ISO_WITH_OFFSET = rf"{_ISO_DATE}{_ISO_TIME}[+-](?:[01]\d|2[0-3]):[0-5]\d"
_DAY_FIRST = rf"\d\d/\d\d/\d{{4}}(?: {_TIME})?"
_COMPACT = r"\d{8}(?:\d{6})?"
_EPOCH_SECONDS = r"\d{9,10}"
_DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null. Whitespace is not trimmed."""
    return F.when(text != "", text)


def is_digits(text: Column) -> Column:
    return _full_match(text, r"\d+")


def parse_time(text: Column) -> Column:
    """Parse a string as a UTC timestamp with second precision.

    Accepts ISO dates and timestamps (fractional seconds are dropped and offsets applied), ``dd/MM/yyyy[ HH:mm:ss]``,
    ``yyyyMMdd[HHmmss]`` and epoch seconds of 9 or 10 digits.
    """
    local_timestamp = F.substring(text, 1, len("yyyy-MM-dd HH:mm:ss")).try_cast(
        "timestamp_ntz"
    )
    utc_offset = F.substring(text, -6, 6).try_cast("interval hour to minute")
    day_first_as_iso = F.regexp_replace(text, r"\A(..)/(..)/(....)", "$3-$2-$1")
    compact_as_iso = F.regexp_replace(
        F.rpad(text, 14, "0"), "(....)(..)(..)(..)(..)(..)", "$1-$2-$3 $4:$5:$6"
    )
    epoch_interval = text.try_cast("long").try_cast("interval second")
    return (
        F.when(_full_match(text, _ISO_UTC), local_timestamp)
        .when(_full_match(text, _ISO_WITH_OFFSET), local_timestamp - utc_offset)
        .when(_full_match(text, _DAY_FIRST), day_first_as_iso.try_cast("timestamp_ntz"))
        .when(_full_match(text, _COMPACT), compact_as_iso.try_cast("timestamp_ntz"))
        .when(_full_match(text, _EPOCH_SECONDS), utc("1970-01-01") + epoch_interval)
    )


def parse_value(text: Column, column_type: ColumnType) -> Column:
    """Parse ``text`` as ``column_type`` without a range check. Integers must contain only ASCII digits."""
    if column_type == TEXT:
        return text
    if column_type == TIME:
        return parse_time(text)
    if column_type == DECIMAL:
        return F.when(_full_match(text, _DECIMAL), text.try_cast("double"))
    return F.when(is_digits(text), text.try_cast("long"))


def cast_within_range(parsed: Column, column_type: ColumnType) -> Column:
    """Cast a parsed value to the target type, or to null if out of range. ``parsed`` should be a precomputed column."""
    lower, upper = (
        F.lit(bound).cast(column_type.data_type)
        for bound in (column_type.least, column_type.greatest)
    )
    return F.when((parsed >= lower) & (parsed <= upper), parsed).cast(
        column_type.data_type
    )
