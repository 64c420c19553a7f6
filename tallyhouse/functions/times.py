"""Duration and date part expressions. Days and hours are in UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    greatest,
    lit,
    pmod,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_seconds,
)

from tallyhouse.functions.columns import ColumnOrName

# Units of time, in seconds.
MINUTE = 60
HOUR = 3_600
DAY = 86_400


def elapsed(
    start: ColumnOrName, end: ColumnOrName, unit: int, *, null_as_zero: bool = False
) -> Column:
    """Return the duration from ``start`` to ``end`` (both truncated to seconds) in the given unit, clamped at 0.

    If either timestamp is null, the result is null, or 0 with ``null_as_zero``.
    """
    seconds = unix_seconds(end) - unix_seconds(start)
    if null_as_zero:
        return greatest(seconds, lit(0)) / unit
    # Unlike `greatest`, this propagates nulls. Unlike `when`, it lets Spark parse string timestamps only once.
    return (seconds + F.abs(seconds)) / (2 * unit)


def utc_date(time: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(time) / DAY).cast("int"))


def midnight(day: ColumnOrName) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return timestamp_seconds(unix_date(day).cast("bigint") * DAY)


def month_start(day: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def hour_start(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(floor(unix_seconds(time) / HOUR) * HOUR)


def hour_of_day(time: ColumnOrName) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return (pmod(unix_seconds(time), lit(DAY)) / HOUR).cast("int")
