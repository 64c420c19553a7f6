"""Infer schemas for CSV exports that arrive without one."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.profiling import infer_column_types
from tallyhouse.operators.results import union_with_label
from tallyhouse.sources.csv import CsvSource, read_csv_text


def describe_exports(
    spark: SparkSession, exports: Mapping[str, CsvSource]
) -> DataFrame:
    """Return one row per ``table_name`` and column, with its position, inferred type and empty field count."""
    return union_with_label(
        {name: run(spark, source).columns for name, source in exports.items()},
        "table_name",
    )


class ExportOutputs(NamedTuple):
    """The inferred schema of an export, with one row per column."""

    columns: DataFrame


def run(spark: SparkSession, export: CsvSource) -> ExportOutputs:
    """Infer the column names and types of a CSV with a header, scanning all rows."""
    return ExportOutputs(infer_column_types(read_csv_text(spark, export)))
