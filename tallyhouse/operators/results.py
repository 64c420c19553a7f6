"""Shape small results, and hand them to Python one row at a time."""

from collections.abc import Iterator, Mapping
from functools import cached_property, reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, first, lit, when


class LazyOutputs:
    """The outputs of a job as cached properties, for jobs in which building some output already runs work."""

    def _asdict(self) -> dict[str, DataFrame]:
        """All outputs by name, as a named tuple would give them."""
        names = (
            name
            for name, member in vars(type(self)).items()
            if isinstance(member, cached_property)
        )
        return {name: getattr(self, name) for name in names}


def union_with_label(frames: Mapping[str, DataFrame], label: str) -> DataFrame:
    """The rows of named frames with the same columns, with each frame's name in a first column ``label``."""
    labelled = (
        frame.select(lit(name).alias(label), "*") for name, frame in frames.items()
    )
    return reduce(DataFrame.unionByName, labelled)


def row_or_default(frame: DataFrame, default: Mapping[str, Any]) -> DataFrame:
    """A frame of at most one row as exactly one row: its own, or else the default values by column."""
    has_row = count("*") > 0
    return frame.agg(
        *(
            when(has_row, first(name)).otherwise(default[name]).alias(name)
            for name in frame.columns
        )
    )


def first_or_default(frame: DataFrame, default: Any = None) -> Any:
    """The first row as a tuple, or its value if there is only one column; the default if there is no row."""
    row = frame.first()
    if row is None:
        return default
    return row[0] if len(row) == 1 else tuple(row)


def first_as_dict(frame: DataFrame) -> dict[str, Any]:
    """The first row by column name; empty if there is none."""
    row = frame.first()
    return {} if row is None else row.asDict()


def iter_values(frame: DataFrame) -> Iterator[Any]:
    """The values of the first column in the frame's order, fetched one partition at a time."""
    return (row[0] for row in frame.toLocalIterator())
