"""Validate vaccine batches for completeness, derive stability review dates and filter by potency."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, current_date, date_add, datediff, lit

from tallyhouse.operators.quality import drop_incomplete
from tallyhouse.sources.csv import CsvSource, read_csv

# Required columns and their types. A batch missing any of these values is incomplete.
REQUIRED_TYPES = {
    "batch_id": "string",
    "product_name": "string",
    "manufacture_date": "date",
    "expiry_date": "date",
    "potency_pct": "double",
}

# The status of a released batch, and the days from manufacture to the stability review.
RELEASED = "RELEASED"
REVIEW_AFTER_DAYS = 30

# Default bounds for accepted potency, as a percentage of the labelled strength.
MIN_POTENCY = 95.0
MAX_POTENCY = 105.0


def load_vaccine_batches(spark: SparkSession, source: CsvSource) -> DataFrame:
    """Read the batch CSV, parsing the manufacture and expiry dates."""
    return read_csv(spark, source, REQUIRED_TYPES | {"release_status": "string"})


def drop_incomplete_batches(batches: DataFrame) -> DataFrame:
    """Drop batches with a missing value in any required column."""
    return drop_incomplete(batches, list(REQUIRED_TYPES))


def add_stability_dates(batches: DataFrame, as_of: date | None = None) -> DataFrame:
    """Add the signed ``shelf_life_days``, the ``review_date`` and the age in days on ``as_of`` (default: today)."""
    manufacture_date = col("manufacture_date")
    return batches.withColumns(
        {
            "shelf_life_days": datediff("expiry_date", manufacture_date),
            "review_date": date_add(manufacture_date, REVIEW_AFTER_DAYS),
            "days_since_manufacture": datediff(
                lit(as_of) if as_of else current_date(), manufacture_date
            ),
        }
    )


def filter_potency_range(
    batches: DataFrame, min_potency: float, max_potency: float
) -> DataFrame:
    """Return batches whose potency is within the bounds (inclusive)."""
    return batches.filter(col("potency_pct").between(min_potency, max_potency))


def count_release_ready_batches(batches: DataFrame) -> DataFrame:
    """Return a single row with the ``ready_count`` of released batches with a non-null potency."""
    return batches.filter(col("release_status") == RELEASED).agg(
        count("potency_pct").alias("ready_count")
    )


class VaccineOutputs(NamedTuple):
    """The complete batches within the potency bounds, and the count of all release-ready batches."""

    stable_batches: DataFrame
    release_ready: DataFrame


def analyse(
    batches: DataFrame,
    min_potency: float = MIN_POTENCY,
    max_potency: float = MAX_POTENCY,
    as_of: date | None = None,
) -> VaccineOutputs:
    """Compute all outputs from typed batches."""
    stable_batches = add_stability_dates(
        filter_potency_range(
            drop_incomplete_batches(batches), min_potency, max_potency
        ),
        as_of,
    )
    return VaccineOutputs(stable_batches, count_release_ready_batches(batches))


def run(
    spark: SparkSession,
    source: CsvSource,
    min_potency: float = MIN_POTENCY,
    max_potency: float = MAX_POTENCY,
    as_of: date | None = None,
) -> VaccineOutputs:
    """Load a batch CSV and report stability dates for complete batches within the potency bounds."""
    return analyse(load_vaccine_batches(spark, source), min_potency, max_potency, as_of)
