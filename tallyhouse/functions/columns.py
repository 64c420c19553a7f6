"""Helpers for referencing columns and combining conditions."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, when

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Return a Column unchanged, or resolve a name with escaping, since CSV headers may contain dots and backticks."""
    if isinstance(column, str):
        return col("`" + column.replace("`", "``") + "`")
    return column


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Append underscores to a lowercase candidate name until it does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def all_not_null(*columns: ColumnOrName) -> Column:
    """Return true where all the columns are non-null."""
    return reduce(operator.and_, (as_column(column).isNotNull() for column in columns))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, in order, or an empty string if none are true."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
