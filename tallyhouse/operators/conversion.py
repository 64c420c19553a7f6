"""Type conversion for both string and already typed columns."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, struct, timestamp_seconds

from tallyhouse.functions.columns import as_column, unique_column_name
from tallyhouse.functions.parsing import (
    parse_date,
    parse_day,
    parse_integer,
    parse_timestamp,
)
from tallyhouse.functions.times import midnight, utc_date

# Pseudo-type for dates whose source string may include a time component.
CALENDAR_DAY = "calendar day"


def _zoneless_as_utc(time: Column) -> Column:
    since_epoch = time - lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return timestamp_seconds(since_epoch.cast("decimal(20,6)"))


# Conversions for which a plain cast would be too lenient or would depend on the session time zone.
_CONVERSIONS = {
    ("string", "int"): parse_integer,
    ("string", "bigint"): partial(parse_integer, integer_type="bigint"),
    ("string", "date"): parse_date,
    ("string", "timestamp"): parse_timestamp,
    ("date", "timestamp"): midnight,
    ("timestamp", "date"): utc_date,
    ("timestamp_ntz", "timestamp"): _zoneless_as_utc,
}


def convert_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Convert the named columns to the given SQL types in one projection. Invalid values become null."""
    return df.withColumns(
        {
            name: convert_column(df, name, target_type)
            for name, target_type in types.items()
        }
    )


def convert_column(df: DataFrame, name: str, target_type: str) -> Column:
    """Convert a column to the given SQL type. Invalid values become null."""
    source_type = _get_column_type(df, name)
    if target_type == CALENDAR_DAY:
        return (
            parse_day(name)
            if source_type == "string"
            else convert_column(df, name, "date")
        )
    if source_type == target_type:
        return as_column(name)
    converter = _CONVERSIONS.get((source_type, target_type))
    return (
        converter(as_column(name))
        if converter
        else as_column(name).try_cast(target_type)
    )


def as_timestamp(
    df: DataFrame, name: str, parse: Callable[[str], Column] = parse_timestamp
) -> Column:
    """Convert a column to a timestamp, using ``parse`` for string columns."""
    return (
        parse(name)
        if _get_column_type(df, name) == "string"
        else convert_column(df, name, "timestamp")
    )


def with_pushdown_barrier(df: DataFrame, *names: str) -> DataFrame:
    """Block predicate pushdown on the named columns so expensive expressions, such as parsing, are evaluated once.

    Spark inlines a column's expression into every filter that references it, but not across a generator. Other
    columns bypass the generator, so they are still pruned and filtered at the scan. The rows are unchanged.
    """
    barrier_col = unique_column_name(df, "_once")
    packed_df = df.withColumn(
        barrier_col, explode(array(struct(*map(as_column, names))))
    )
    return packed_df.withColumns({name: col(barrier_col)[name] for name in names}).drop(
        barrier_col
    )


def _get_column_type(df: DataFrame, name: str) -> str:
    return dict(df.dtypes).get(name) or df.select(as_column(name)).dtypes[0][1]
