"""Binary search over a sorted array column that has been joined onto each row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, get, lit, size, when

from tallyhouse.functions.columns import as_column
from tallyhouse.operators.conversion import with_pushdown_barrier


def downsample_array(array: Column, at_most: int) -> Column:
    """Downsample an array to ``at_most`` or fewer evenly spaced elements. Arrays within the limit are unchanged."""
    step = ceil(size(array) / at_most)
    return when(
        step > 1, F.filter(array, lambda _, index: index % step == 0)
    ).otherwise(array)


def count_smaller(
    frame: DataFrame, array: str, value: str, name: str, at_most: int
) -> DataFrame:
    """Add a column ``name`` counting the elements of a sorted array less than ``value``, or 0 if either is null.

    The binary search is unrolled for ``at_most`` elements; longer arrays must go through ``downsample_array`` first.
    Each step is a projection, so the search runs inside generated code and reads the joined array in place.
    A higher-order function would copy the entire array for every row.
    """
    smaller_count = col(name)
    frame = frame.withColumn(name, lit(0))
    for level in reversed(range(at_most.bit_length())):
        step = 2**level
        is_smaller = get(as_column(array), smaller_count + (step - 1)) < as_column(
            value
        )
        frame = frame.withColumn(
            name, smaller_count + when(is_smaller, step).otherwise(0)
        )
    # Block predicate pushdown: each search step would double the size of a downstream filter expression.
    return with_pushdown_barrier(frame, name)
