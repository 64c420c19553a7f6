"""Vaccine reports over the raw ``vaccine_batches`` table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.vaccines import job, reports
from tallyhouse.sources.tables import read_table

# A fixed default report date keeps reruns reproducible.
DEFAULT_REPORT_DATE = date(2026, 1, 1)


def _read_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vaccine_batches")


def vaccine_release_ready_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the released batches that have a measured potency."""
    return job.count_release_ready_batches(_read_batches(spark, data_dir))


def vaccine_incomplete_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return batches that fail the completeness check, with their missing columns."""
    return reports.find_incomplete_batches(_read_batches(spark, data_dir))


def vaccine_expiry_outlook(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Count released batches per product that have expired, expire within 90 days or expire later."""
    return reports.summarize_batch_expiry(_read_batches(spark, data_dir), as_of)
