"""Screen onboarded customers: validate emails, build the review queue and report risk statistics."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, trim, try_divide, when

from tallyhouse.functions.aggregates import leader
from tallyhouse.functions.measures import first_match, zero_if_null
from tallyhouse.sources.csv import NUMBER, CsvSource, read_csv

CUSTOMER_TYPES = {
    "merchant_id": "string",
    "merchant_name": "string",
    "city": "string",
    "risk_score": "int",
    "email": "string",
    "kyc_status": "string",
    "onboarding_date": "date",
}

# Email validation patterns. Strict matches x@y.z on a single line, using atomic groups to avoid quadratic
# backtracking on long invalid input. Lenient matches any string containing an @.
STRICT_EMAIL = r"\A(?>.+?@)(?>.+?\.).+\z"
LENIENT_EMAIL = "@"

# Statuses of an open KYC review, and the default risk score range for the review queue.
OPEN_STATUSES = ("PENDING", "REVIEW")
MIN_REVIEW_SCORE = 40
MAX_REVIEW_SCORE = 90


def load_kyc_data(spark: SparkSession, source: CsvSource) -> DataFrame:
    """Read the customer CSV, with ``onboarding_date`` as a date. ``risk_score`` is a double if any is fractional."""
    return read_csv(spark, source, CUSTOMER_TYPES | {"risk_score": NUMBER})


def remove_invalid_emails(
    customers: DataFrame, pattern: str = STRICT_EMAIL
) -> DataFrame:
    """Trim ``email`` and keep customers whose trimmed email matches ``pattern``."""
    return _with_clean_email(customers).filter(col("email").rlike(pattern))


def screen_emails(customers: DataFrame) -> DataFrame:
    """Trim ``email`` and add a ``verdict``: missing, blank, valid, lenient_only or invalid."""
    email = col("email")
    conditions = {
        "missing": email.isNull(),
        "blank": email == "",
        "valid": email.rlike(STRICT_EMAIL),
        "lenient_only": email.rlike(LENIENT_EMAIL),
    }
    return _with_clean_email(customers).withColumn(
        "verdict", first_match(conditions, "invalid")
    )


def _with_clean_email(customers: DataFrame) -> DataFrame:
    return customers.withColumn("email", trim("email"))


def filter_review_customers(
    customers: DataFrame, min_score: int, max_score: int
) -> DataFrame:
    """Keep customers with an open review and a risk score between ``min_score`` and ``max_score``, inclusive."""
    return customers.filter(
        col("kyc_status").isin(*OPEN_STATUSES)
        & col("risk_score").between(min_score, max_score)
    )


def risk_score_statistics(customers: DataFrame) -> DataFrame:
    """Return one row with the minimum, maximum and average risk score, and the count of non-null scores."""
    return _summarise_risk_scores(customers).drop("score_sum")


def city_highest_average_risk(customers: DataFrame, lenient: bool = False) -> DataFrame:
    """Return one row with the highest-risk ``city`` and its ``average_risk``, as defined by ``risk_overview``."""
    return risk_overview(customers, lenient).select("city", "average_risk")


def risk_overview(customers: DataFrame, lenient: bool = False) -> DataFrame:
    """Return one row with the risk statistics and the city with the highest average score, in a single pass.

    A city is eligible if it has both a name and a score, or either one when ``lenient``. Ties are broken by
    ascending city name. If no city is eligible, ``city`` is an empty string and ``average_risk`` is 0.
    """
    has_city = col("city").isNotNull()
    has_score = col("total_customers") > 0
    overview = _summarise_risk_scores(customers, "city").agg(
        F.min("min_score").alias("min_score"),
        F.max("max_score").alias("max_score"),
        try_divide(F.sum("score_sum"), F.sum("total_customers")).alias("avg_score"),
        zero_if_null(F.sum("total_customers")).alias("total_customers"),
        leader(
            "city",
            "avg_score",
            among=has_city | has_score if lenient else has_city & has_score,
        ).alias("riskiest"),
    )
    riskiest = col("riskiest")
    return overview.withColumns(
        {
            "city": when(riskiest.isNull(), "").otherwise(riskiest["name"]),
            "average_risk": when(riskiest.isNull(), 0.0).otherwise(riskiest["value"]),
        }
    ).drop("riskiest")


def _summarise_risk_scores(customers: DataFrame, *group_cols: str) -> DataFrame:
    aggregations = {
        "min_score": F.min,
        "max_score": F.max,
        "avg_score": avg,
        "total_customers": count,
        "score_sum": F.sum,
    }
    return customers.groupBy(*group_cols).agg(
        *(agg_fn("risk_score").alias(name) for name, agg_fn in aggregations.items())
    )


class KycOutputs(NamedTuple):
    """The customers awaiting review, and the one-row risk overview."""

    review_queue: DataFrame
    risk_overview: DataFrame


def analyse(
    customers: DataFrame,
    min_score: int = MIN_REVIEW_SCORE,
    max_score: int = MAX_REVIEW_SCORE,
    lenient: bool = False,
) -> KycOutputs:
    """Compute all outputs from a typed DataFrame of customers.

    In strict mode, the overview covers only the review queue. In lenient mode, any email containing an @ is
    valid, and the overview covers all customers with a valid email, regardless of status.
    """
    valid_customers = remove_invalid_emails(
        customers, LENIENT_EMAIL if lenient else STRICT_EMAIL
    )
    review_queue = filter_review_customers(valid_customers, min_score, max_score)
    return KycOutputs(
        review_queue,
        risk_overview(valid_customers if lenient else review_queue, lenient),
    )


def run(
    spark: SparkSession,
    source: CsvSource,
    min_score: int = MIN_REVIEW_SCORE,
    max_score: int = MAX_REVIEW_SCORE,
    lenient: bool = False,
) -> KycOutputs:
    """Screen a customer CSV and return the review queue and risk overview."""
    return analyse(load_kyc_data(spark, source), min_score, max_score, lenient)
