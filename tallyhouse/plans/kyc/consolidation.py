"""Consolidate customer exports with different schemas into one typed table."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.kyc.job import CUSTOMER_TYPES
from tallyhouse.sources.csv import CsvSource, read_mixed_csv
from tallyhouse.sources.stored import StoredTable

# Risk scores are integers in some exports and fractional in others.
_TYPES = CUSTOMER_TYPES | {"risk_score": "double"}


def consolidate_exports(spark: SparkSession, exports: CsvSource, folder: str) -> None:
    """Union customer CSV files by column name and store the result. Column order and count may vary by file.

    Missing columns and unparseable dates become null. Each load overwrites the previous one.
    """
    _customers_table(spark, folder).replace(read_mixed_csv(spark, exports, _TYPES))


def read_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Read the consolidated customer table from ``folder``."""
    return _customers_table(spark, folder).read()


def _customers_table(spark: SparkSession, folder: str) -> StoredTable:
    return StoredTable(
        spark,
        f"{folder}/customers",
        ", ".join(f"{name} {dtype}" for name, dtype in _TYPES.items()),
    )
