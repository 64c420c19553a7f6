"""Read CSV exports with a header row into typed DataFrames.

An unclosed quote, a wrong field count or a header mismatch fails the job. To quarantine malformed records
instead, use ``read_records``. See ``csv_records`` for a description of the format.
"""

import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, count, lit, trim
from pyspark.sql.types import StructType

from tallyhouse.functions.columns import as_column
from tallyhouse.functions.measures import first_match
from tallyhouse.functions.parsing import parse_integer
from tallyhouse.operators.conversion import convert_columns
from tallyhouse.operators.profiling import infer_column_types
from tallyhouse.sources.csv_records import (
    CsvFiles,
    CsvSource,
    normalize_source,
    group_by_header,
    read_records,
    extract_fields_or_fail,
)
from tallyhouse.sources.literal import create_dataframe
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import FILES_PER_BATCH, TABLES, table_path, table_schema

__all__ = [
    "ID",
    "NUMBER",
    "CsvFiles",
    "CsvSource",
    "import_table",
    "read_csv",
    "read_csv_text",
    "read_mixed_csv",
    "settle_types",
    "stream_csv",
]

_log = logging.getLogger(__name__)

# Placeholder types, resolved from the data in one extra pass. ID becomes bigint if every value round-trips losslessly,
# and string otherwise. NUMBER becomes the narrowest of int, bigint and double that fits all numeric values.
ID, NUMBER = "id", "number"


def read_csv(
    spark: SparkSession,
    source: CsvSource,
    types: Mapping[str, str] | None = None,
    *,
    schema: StructType | None = None,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Read CSV into typed columns. Values that fail to parse as their column's type become null.

    With a ``schema``, the header must match its columns exactly; otherwise column names come from the header.
    ``types`` maps column names (case-insensitive) to SQL types, ``ID`` or ``NUMBER``, and overrides the schema.
    ``keep`` limits the result to the given columns.

    Undeclared column types are inferred, which costs an extra pass over the files. These columns may hold IDs, so
    even small integers become ``bigint``, and they stay strings if no numeric type preserves all their digits.
    """
    files = normalize_source(source)
    raw_df = read_csv_text(spark, files, schema.names if schema else None)
    if keep:
        raw_df = raw_df.select(*keep)

    schema_types = {field.name: field.dataType.simpleString() for field in schema or ()}
    declared_types = {
        name.lower(): dtype
        for type_map in (schema_types, types or {}, files.types)
        for name, dtype in type_map.items()
    }
    column_types = {name: declared_types.get(name.lower()) for name in raw_df.columns}
    if inferred_types := settle_types(raw_df, column_types) | _infer_column_types(
        raw_df, column_types
    ):
        _log.info(
            "Inferred %s from %s; declare these types to save a pass.",
            inferred_types,
            files.path,
        )

    typed_df = convert_columns(raw_df, column_types | inferred_types)
    return materialize(typed_df) if files.parse_once else typed_df


def read_csv_text(
    spark: SparkSession, source: CsvSource, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read CSV with every field as a raw string. If ``columns`` are given, the header must match."""
    return extract_fields_or_fail(read_records(spark, source, columns))


def read_mixed_csv(
    spark: SparkSession, source: CsvSource, types: Mapping[str, str]
) -> DataFrame:
    """Read files with different headers into the given columns, matching by name. Missing columns are null."""

    def align_columns(df: DataFrame) -> DataFrame:
        source_columns = {name.lower() for name in df.columns}
        if source_columns.isdisjoint(map(str.lower, types)):
            raise ValueError(
                f"CSV header does not conform: {','.join(df.columns)} has none of the expected columns."
            )
        columns = (
            (as_column(name) if name.lower() in source_columns else lit(None)).alias(
                name
            )
            for name in types
        )
        return df.select(*columns)

    empty_df = create_dataframe(
        spark, [], ", ".join(f"`{name}` string" for name in types)
    )
    aligned_dfs = (
        align_columns(read_csv_text(spark, files))
        for files in group_by_header(spark, source)
    )
    return convert_columns(reduce(DataFrame.union, aligned_dfs, empty_df), types)


def import_table(
    spark: SparkSession,
    export: CsvSource,
    data_dir: str,
    table: str,
    append: bool = False,
) -> None:
    """Write a CSV export to a raw Parquet table for reporting. Fails if the table exists, unless ``append`` is set."""
    df = read_csv(spark, export, schema=table_schema(table))
    df.write.parquet(
        table_path(data_dir, table), mode="append" if append else "errorifexists"
    )


def stream_csv(
    spark: SparkSession,
    inbox: CsvSource,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream rows of a raw table from a landing directory of CSV exports."""
    records = read_records(
        spark,
        inbox,
        list(TABLES[name]),
        lambda: spark.readStream.option("maxFilesPerTrigger", files_per_batch),
    )
    return convert_columns(extract_fields_or_fail(records), TABLES[name])


def settle_types(df: DataFrame, types: Mapping[str, str | None]) -> dict[str, str]:
    """Resolve the SQL types of string columns declared as ``ID`` or ``NUMBER`` in a single pass."""

    def infer_id_type(column: Column) -> Column:
        is_lossy = ~column.try_cast("bigint").cast("string").eqNullSafe(trim(column))
        return first_match({"string": bool_or(is_lossy)}, "bigint")

    def infer_numeric_type(column: Column) -> Column:
        numeric_count = count(column.try_cast("double"))
        return first_match(
            {
                dtype: count(parse_integer(column, dtype)) == numeric_count
                for dtype in ("int", "bigint")
            },
            "double",
        )

    resolvers = {ID: infer_id_type, NUMBER: infer_numeric_type}
    type_exprs = [
        resolvers[dtype](as_column(name)).alias(name)
        for name, dtype in types.items()
        if dtype in resolvers
    ]
    return df.agg(*type_exprs).first().asDict() if type_exprs else {}


def _infer_column_types(
    df: DataFrame, types: Mapping[str, str | None]
) -> dict[str, str]:
    """Infer the SQL types of undeclared columns."""
    undeclared_columns = [
        as_column(name) for name, dtype in types.items() if dtype is None
    ]
    type_rows = (
        infer_column_types(df.select(*undeclared_columns), may_be_ids=True).collect()
        if undeclared_columns
        else []
    )
    return {row.column_name: row.inferred_type for row in type_rows}
