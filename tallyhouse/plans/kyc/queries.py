"""KYC reports over the raw ``merchants`` table."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.conversion import convert_columns
from tallyhouse.plans.kyc import job, screening
from tallyhouse.sources.tables import read_table


def _read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return convert_columns(read_table(spark, data_dir, "merchants"), job.CUSTOMER_TYPES)


def kyc_email_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's trimmed email and its validation result."""
    return job.screen_emails(_read_customers(spark, data_dir)).select(
        "merchant_id", "email", "verdict"
    )


def kyc_review_queue(
    spark: SparkSession,
    data_dir: str,
    min_score: int = job.MIN_REVIEW_SCORE,
    max_score: int = job.MAX_REVIEW_SCORE,
) -> DataFrame:
    """Return customers with a valid email, an open review and a risk score in the given range."""
    return job.filter_review_customers(
        job.remove_invalid_emails(_read_customers(spark, data_dir)),
        min_score,
        max_score,
    )


def kyc_risk_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return risk statistics for all customers, as a baseline for the review queue's statistics."""
    return job.risk_score_statistics(_read_customers(spark, data_dir))


def kyc_riskiest_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city with the highest average risk score across all customers."""
    return job.city_highest_average_risk(_read_customers(spark, data_dir))


def kyc_name_screening_job(
    spark: SparkSession, data_dir: str, max_edits: int = screening.MAX_EDITS
) -> DataFrame:
    """Return each customer awaiting review with the closest fuzzy name match among rejected customers, if any."""
    return screening.screen_names(_read_customers(spark, data_dir), max_edits)
