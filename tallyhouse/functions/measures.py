"""Ratio, bucketing and label expressions with explicit null and zero handling."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, lit, try_divide, when

from tallyhouse.functions.columns import ColumnOrName, as_column

# Location formatting in reports.
UNKNOWN_LOCATION = "Unknown"
LABEL_SEPARATOR = " - "


def first_match(cases: Mapping[Any, Column], default: Any) -> Column:
    """Return the first key whose condition is true, otherwise the default. Null conditions count as false."""
    (value, condition), *remaining_cases = cases.items()
    result = when(condition, value)
    for value, condition in remaining_cases:
        result = result.when(condition, value)
    return result.otherwise(default)


def bucketize(
    value: ColumnOrName, lower_bounds: Mapping[str, float], default: str
) -> Column:
    """Return the value's bucket name using inclusive lower bounds, or the default if null or below all bounds."""
    buckets_desc = sorted(lower_bounds, key=lower_bounds.get, reverse=True)
    return first_match(
        {name: as_column(value) >= lower_bounds[name] for name in buckets_desc}, default
    )


def percent_of(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part / total * 100``, or null if either input is null or the total is 0."""
    return try_divide(part, total) * 100


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio, or 0 if the denominator is zero, negative or null."""
    return when(
        as_column(denominator) > 0, try_divide(numerator, denominator)
    ).otherwise(0.0)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), as_column(value))


def round_to_cents(amount: ColumnOrName) -> Column:
    """Round an amount to two decimals, which also removes order-dependent floating-point error from sums."""
    return F.round(amount, 2)


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def location_or_unknown(location: ColumnOrName) -> Column:
    """Replace a null location with ``Unknown``. Empty strings are preserved."""
    return coalesce(location, lit(UNKNOWN_LOCATION))


def format_location_label(name: ColumnOrName, location: ColumnOrName) -> Column:
    """Build a display label such as ``Corner Shop - Unknown``, or just the location if the name is null."""
    return concat_ws(LABEL_SEPARATOR, name, location_or_unknown(location))
