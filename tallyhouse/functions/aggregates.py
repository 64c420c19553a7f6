"""Aggregate expressions. All use partial aggregation before the shuffle, so skewed keys add no extra cost."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    percentile_approx,
    rint,
    struct,
    when,
)

from tallyhouse.functions.columns import ColumnOrName, as_column
from tallyhouse.functions.times import HOUR

# 2^13 HyperLogLog registers: a standard error of about 1.2% in at most 8 KB per group.
_HLL_PRECISION_BITS = 13


def leader(
    name: ColumnOrName, value: ColumnOrName, among: Column | None = None
) -> Column:
    """Return the row with the highest value as a struct with ``name`` and ``value`` fields.

    Null values rank last. Ties are broken by name, ascending with nulls first. Only rows matching
    ``among`` are considered, and the result is null if none match. Because this is an aggregate, it
    can be computed in the same pass as totals over the same rows.
    """
    value = as_column(value)
    sort_key = struct(
        value.isNull().alias("is_missing"),
        (-value).alias("negated"),
        as_column(name).alias("name"),
        value.alias("value"),
    )
    return F.min(sort_key if among is None else when(among, sort_key))


def total_hours(hours: ColumnOrName) -> Column:
    """Return the total duration in hours, summing in seconds so that equal totals compare exactly equal."""
    return F.sum(_hours_to_seconds(hours)) / HOUR


def mean_hours(hours: ColumnOrName) -> Column:
    """Return the mean duration in hours, summing in seconds so that equal means compare exactly equal."""
    return avg(_hours_to_seconds(hours)) / HOUR


def _hours_to_seconds(hours: ColumnOrName) -> Column:
    """Convert hours to seconds, rounding to microseconds so that whole seconds sum without floating-point error."""
    return rint(as_column(hours) * (HOUR * 1e6)) / 1e6


def estimate_distinct_count(column: ColumnOrName) -> Column:
    """Estimate the number of distinct non-null values. Nearly exact for cardinalities up to several hundred."""
    return hll_sketch_estimate(hll_sketch_agg(column, _HLL_PRECISION_BITS))


def estimate_quantiles(
    column: ColumnOrName, probabilities: Iterable[float], error: float
) -> Column:
    """Return an array of approximate quantiles with relative rank error ``error``.

    Each task shuffles one sketch per group with size proportional to ``1 / error``, so use the largest acceptable error.
    """
    probability_array = expr(
        f"array({', '.join(f'{probability}D' for probability in probabilities)})"
    )
    return percentile_approx(column, probability_array, math.ceil(1 / error))
