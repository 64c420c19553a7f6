"""Find book loans with a valid return date and the most borrowed categories."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, datediff

from tallyhouse.operators.conversion import (
    CALENDAR_DAY,
    convert_columns,
    convert_column,
)
from tallyhouse.operators.ranking import top_n
from tallyhouse.operators.results import LazyOutputs
from tallyhouse.sources.csv import ID, CsvSource, read_csv, settle_types
from tallyhouse.sources.csv_records import normalize_source

LOAN_COLUMNS = ("book_id", "member_id", "borrow_date", "return_date", "category")
LOAN_TYPES = {
    "borrow_date": CALENDAR_DAY,
    "return_date": CALENDAR_DAY,
    "category": "string",
}


def load_circulation_data(
    spark: SparkSession, source: CsvSource, *, id_type: str = ID
) -> DataFrame:
    """Read the five loan columns of a circulation CSV, parsing both date columns as dates.

    By default, the id types are inferred in an extra pass over the files. If the output doesn't include ids, skip
    that pass with ``id_type="string"``, which can represent any id.
    """
    return read_csv(
        spark,
        source,
        LOAN_TYPES | {"book_id": id_type, "member_id": id_type},
        keep=LOAN_COLUMNS,
    )


def with_late_days(loans: DataFrame) -> DataFrame:
    """Add ``days``, the signed loan duration (not days overdue), which is null for open loans."""
    borrow_date, return_date = (
        convert_column(loans, name, CALENDAR_DAY)
        for name in ("borrow_date", "return_date")
    )
    return loans.withColumn("days", datediff(return_date, borrow_date))


def filter_valid_loans(loans: DataFrame) -> DataFrame:
    """Keep loans returned on or after their borrow date."""
    return loans.filter(col("days") >= 0)


def category_popularity(loans: DataFrame) -> DataFrame:
    """Return the number of ``borrows`` per category."""
    return loans.groupBy("category").agg(count("*").alias("borrows"))


def top_category(popularity: DataFrame) -> DataFrame:
    """Return the category with the most borrows, or no rows for empty input."""
    return top_n(popularity, 1, "borrows", ties=["category"])


@dataclass
class LoanOutputs(LazyOutputs):
    """Job outputs, each built lazily on first access."""

    _loans: DataFrame
    _untyped_ids: Sequence[str]

    @cached_property
    def valid_loans(self) -> DataFrame:
        """The valid loans with their duration. Only this output includes ids, so only it triggers type inference."""
        id_types = settle_types(self._loans, dict.fromkeys(self._untyped_ids, ID))
        return filter_valid_loans(
            with_late_days(convert_columns(self._loans, id_types))
        )

    @cached_property
    def popularity(self) -> DataFrame:
        """The number of valid loans per category."""
        return category_popularity(filter_valid_loans(with_late_days(self._loans)))

    @cached_property
    def top_category(self) -> DataFrame:
        """The category with the most valid loans."""
        return top_category(self.popularity)


def analyse(loans: DataFrame, untyped_ids: Sequence[str] = ()) -> LoanOutputs:
    """Return all outputs for a DataFrame of loans. ``untyped_ids`` lists string columns whose types are inferred."""
    return LoanOutputs(loans, untyped_ids)


def run(spark: SparkSession, source: CsvSource) -> LoanOutputs:
    """Count the loans with a valid return date in a CSV and find the most borrowed category."""
    declared_cols = {name.lower() for name in normalize_source(source).types}
    untyped_ids = [
        name for name in ("book_id", "member_id") if name not in declared_cols
    ]
    return analyse(load_circulation_data(spark, source, id_type="string"), untyped_ids)
