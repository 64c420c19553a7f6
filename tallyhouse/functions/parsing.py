"""String parsers. Malformed input becomes null and never fails a job, with ANSI mode on or off.

Spark's casts alone are too lenient for exports: they accept ``2025`` as a date and ``12:30`` as a
timestamp on the current day, and they parse naive timestamps in the session time zone. The format is
therefore validated first, and the cast only checks that the date or number itself is valid.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    current_timezone,
    lit,
    regexp_replace,
    trim,
    try_to_date,
    try_to_timestamp,
    when,
)

from tallyhouse.functions.columns import ColumnOrName, as_column

# An integer with an optional sign and surrounding spaces.
INTEGER = r" *[+-]?\d+ *"
# A floating-point literal, including scientific notation, NaN and Infinity.
DECIMAL_PATTERN = (
    r" *(?:[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN|[+-]?Infinity) *"
)

# The components of an ISO 8601 date-time.
_DATE_PATTERN = r"\d\d\d\d-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"[ T]\d\d:\d\d"
_SECOND_PATTERN = r":\d\d(?:\.\d+)?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def matches_pattern(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches a regular expression."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO date or date-time (space or ``T`` separator), keeping fractional seconds and defaulting to UTC."""
    text = trim(as_column(text))
    date_time_pattern = _DATE_PATTERN + _HOUR_MINUTE_PATTERN
    with_seconds_and_zone = (
        when(
            matches_pattern(text, date_time_pattern + _SECOND_PATTERN),
            _with_utc_zone(text),
        )
        .when(
            matches_pattern(
                text, date_time_pattern + _SECOND_PATTERN + _UTC_OFFSET_PATTERN
            ),
            text,
        )
        .when(matches_pattern(text, _DATE_PATTERN), concat(text, lit("T00:00:00Z")))
        .when(matches_pattern(text, date_time_pattern), concat(text, lit(":00Z")))
        .when(
            matches_pattern(text, date_time_pattern + _UTC_OFFSET_PATTERN),
            regexp_replace(text, date_time_pattern, "$0:00"),
        )
    )
    return try_to_timestamp(with_seconds_and_zone)


def parse_exact_timestamp(text: ColumnOrName) -> Column:
    """Parse a UTC timestamp in the exact format ``yyyy-MM-dd HH:mm:ss``."""
    text = as_column(text)
    return try_to_timestamp(
        when(
            matches_pattern(text, _DATE_PATTERN + r" \d\d:\d\d:\d\d"),
            _with_utc_zone(text),
        )
    )


def _with_utc_zone(naive_text: Column) -> Column:
    """Append ``Z`` unless the session is in UTC. The check runs once per query and avoids a per-row zone lookup."""
    return when(current_timezone().isin("UTC", "Etc/UTC"), naive_text).otherwise(
        concat(naive_text, lit("Z"))
    )


def parse_date(text: ColumnOrName) -> Column:
    """Parse a ``yyyy-MM-dd`` date, ignoring surrounding spaces."""
    return try_to_date(
        when(matches_pattern(text, f" *{_DATE_PATTERN} *"), as_column(text))
    )


def parse_day(text: ColumnOrName) -> Column:
    """Parse the date part of an ISO date or date-time without time zone conversion, ignoring surrounding spaces."""
    pattern = f" *{_DATE_PATTERN}(?:{_HOUR_MINUTE_PATTERN}(?:{_SECOND_PATTERN})?{_UTC_OFFSET_PATTERN}?)? *"
    return try_to_date(when(matches_pattern(text, pattern), as_column(text)))


def parse_integer(text: ColumnOrName, integer_type: str = "int") -> Column:
    """Parse an optionally signed integer, ignoring surrounding spaces. Return null for ``98.0`` or on overflow."""
    return when(matches_pattern(text, INTEGER), as_column(text)).try_cast(integer_type)
