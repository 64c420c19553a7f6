"""Row-level data quality checks for missing and uncastable values."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnan

from tallyhouse.functions.columns import as_column, concat_matching_names
from tallyhouse.operators.conversion import convert_column


def drop_incomplete(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null or NaN in any required column. The null checks are pushed down to the scan."""
    column_types = dict(df.select(*required_cols).dtypes)
    return df.filter(
        reduce(
            operator.and_,
            (
                ~_is_missing(as_column(name), dtype)
                for name, dtype in column_types.items()
            ),
        )
    )


def missing_columns(df: DataFrame, required_types: Mapping[str, str]) -> Column:
    """Return the names of each row's columns that are null or NaN after casting, or an empty string if none."""
    return concat_matching_names(
        {
            name: _is_missing(convert_column(df, name, dtype), dtype)
            for name, dtype in required_types.items()
        }
    )


def uncastable_columns(df: DataFrame, column_types: Mapping[str, str]) -> Column:
    """Return the names of each row's non-null columns that fail to cast, or an empty string if none."""
    return concat_matching_names(
        {
            name: as_column(name).isNotNull() & convert_column(df, name, dtype).isNull()
            for name, dtype in column_types.items()
        }
    )


def _is_missing(value: Column, dtype: str) -> Column:
    return (
        value.isNull() | isnan(value)
        if dtype in ("float", "double")
        else value.isNull()
    )
