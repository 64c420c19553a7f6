"""Reports on driver earnings and distinct customers per pickup place."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from tallyhouse.functions.aggregates import estimate_distinct_count
from tallyhouse.functions.measures import zero_if_null, round_to_cents
from tallyhouse.operators.ranking import rank
from tallyhouse.plans.rides.job import (
    LOYALTY_MIN_RIDES,
    apply_discounts,
    find_loyal_customers,
)
from tallyhouse.sources.scratch import materialize


def build_earnings_leaderboard(
    rides: DataFrame, loyal_from: int = LOYALTY_MIN_RIDES
) -> DataFrame:
    """Rank drivers by earnings, with their ride counts and total customer discount amount."""
    earnings = zero_if_null("earnings")
    loyal_customers = materialize(
        find_loyal_customers(rides, loyal_from).select("customerid")
    )
    totals = (
        apply_discounts(rides.filter(isnotnull("driverid")), loyal_customers)
        .groupBy("driverid")
        .agg(
            count("*").alias("ride_count"),
            count("is_loyal").alias("loyal_ride_count"),
            round_to_cents(F.sum(earnings)).alias("total_earnings"),
            F.sum(earnings * col("discount")).alias("discount_amount"),
        )
    )
    return rank(totals, "total_earnings", "earnings_rank")


def estimate_riders_per_place(rides: DataFrame) -> DataFrame:
    """Return the exact ride count and approximate distinct customer count per pickup place."""
    return (
        rides.filter(isnotnull("source"))
        .groupBy("source")
        .agg(
            count("*").alias("ride_count"),
            estimate_distinct_count("customerid").alias("approx_customers"),
        )
    )
