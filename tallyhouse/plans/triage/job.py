"""Measure how long urgent triage cases wait for a doctor."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, isnotnull

from tallyhouse.functions.parsing import parse_exact_timestamp
from tallyhouse.functions.times import MINUTE, elapsed
from tallyhouse.operators.conversion import with_pushdown_barrier, as_timestamp
from tallyhouse.operators.ranking import sorted_distinct_values
from tallyhouse.sources.csv import CsvSource, read_csv
from tallyhouse.sources.literal import create_dataframe

CASE_COLUMNS = (
    "case_id",
    "department",
    "arrival_time",
    "doctor_start_time",
    "priority",
    "status",
)

# Priorities that count as urgent, and the status value for cases still in treatment.
URGENT_PRIORITIES = ("Critical", "High")
ACTIVE = "ACTIVE"


def load_inline_triage_data(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame of cases from tuples of strings in ``CASE_COLUMNS`` order."""
    return create_dataframe(
        spark, rows, ", ".join(f"{name} string" for name in CASE_COLUMNS)
    )


def parse_case_time(cases: DataFrame, time_col: str) -> Column:
    """Return ``time_col`` as a timestamp. Strings that don't exactly match ``yyyy-MM-dd HH:mm:ss`` become null."""
    return as_timestamp(cases, time_col, parse_exact_timestamp)


def compute_wait_minutes(cases: DataFrame) -> DataFrame:
    """Add ``wait_minutes`` from arrival to doctor start time: 0 if negative, null if either timestamp is missing."""
    wait = elapsed(
        parse_case_time(cases, "arrival_time"),
        parse_case_time(cases, "doctor_start_time"),
        MINUTE,
    )
    return with_pushdown_barrier(cases.withColumn("wait_minutes", wait), "wait_minutes")


def filter_priority_cases(
    cases: DataFrame, priorities: Sequence[str] = URGENT_PRIORITIES
) -> DataFrame:
    """Filter to cases with one of the given priorities and a non-null wait time."""
    return cases.filter(col("priority").isin(*priorities)).filter(
        isnotnull("wait_minutes")
    )


def average_wait_by_department(cases: DataFrame) -> DataFrame:
    """Compute ``avg_wait_minutes`` per department."""
    return cases.groupBy("department").agg(
        avg("wait_minutes").alias("avg_wait_minutes")
    )


def list_active_departments(cases: DataFrame, position: str | None = None) -> DataFrame:
    """Return the sorted, distinct departments with an active case.

    If ``position`` is given, add a 1-based row number column with that name.
    """
    return sorted_distinct_values(
        cases.filter(col("status") == ACTIVE), "department", position
    )


class TriageOutputs(NamedTuple):
    """Triage job outputs: urgent cases with wait times, their mean wait per department, and active departments."""

    urgent_cases: DataFrame
    average_waits: DataFrame
    active_departments: DataFrame


def analyse(cases: DataFrame) -> TriageOutputs:
    """Compute all job outputs from a DataFrame of cases."""
    urgent_cases = filter_priority_cases(compute_wait_minutes(cases))
    return TriageOutputs(
        urgent_cases,
        average_wait_by_department(urgent_cases),
        list_active_departments(cases),
    )


def run(spark: SparkSession, cases: CsvSource) -> TriageOutputs:
    """Report wait times for the urgent cases in a triage CSV."""
    return analyse(
        read_csv(spark, cases, dict.fromkeys(CASE_COLUMNS, "string"), keep=CASE_COLUMNS)
    )
