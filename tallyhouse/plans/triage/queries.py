"""Triage reports over the raw ``patients`` table, which has one row per case."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.triage import job, reports
from tallyhouse.plans.vitals.job import classify_raw_readings
from tallyhouse.sources.tables import read_table


def _read_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "patients")


def triage_wait_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean wait time of Critical and High priority cases per department."""
    return job.analyse(_read_cases(spark, data_dir)).average_waits


def triage_case_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Critical and High priority cases with their wait times."""
    urgent_cases = job.analyse(_read_cases(spark, data_dir)).urgent_cases
    return urgent_cases.select(
        "case_id", "department", "priority", "status", "wait_minutes"
    )


def triage_active_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the departments with an active case, sorted and numbered."""
    return job.list_active_departments(
        _read_cases(spark, data_dir), position="list_position"
    )


def triage_target_breaches(
    spark: SparkSession,
    data_dir: str,
    targets: Sequence[tuple[str, int]] = reports.DEFAULT_TARGETS,
) -> DataFrame:
    """Count the cases that exceeded their wait time target (in minutes), per department and priority."""
    return reports.count_target_breaches(_read_cases(spark, data_dir), targets)


def triage_peak_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak queue length per department and day."""
    return reports.compute_peak_queue_lengths(_read_cases(spark, data_dir))


def triage_priority_vs_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases by priority and most severe vitals alert level in the six hours after arrival."""
    readings = classify_raw_readings(read_table(spark, data_dir, "vital_observations"))
    return reports.compare_priorities_with_vitals(
        _read_cases(spark, data_dir), readings
    )
