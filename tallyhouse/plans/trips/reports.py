"""On-time performance reports for delivery partners. Inputs must include the trip metric columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from tallyhouse.functions.aggregates import mean_hours, estimate_quantiles
from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.measures import percent_of
from tallyhouse.functions.times import month_start, utc_date
from tallyhouse.operators.ranking import rank
from tallyhouse.plans.trips.job import filter_completed

_PERCENTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}


def build_monthly_scorecard(trips: DataFrame) -> DataFrame:
    """Rank partners within each month by the percentage of their completed trips delivered on time."""
    monthly_stats = (
        filter_completed(trips)
        .filter(all_not_null("partner", "promised_ts", "actual_ts"))
        .groupBy(month_start(utc_date("promised_ts")).alias("trip_month"), "partner")
        .agg(
            count("*").alias("trip_count"),
            percent_of(count_if(col("delay_hours") == 0), count("*")).alias(
                "on_time_pct"
            ),
            mean_hours("delay_hours").alias("avg_delay_hours"),
        )
    )
    return rank(monthly_stats, "on_time_pct", "partner_rank", within=["trip_month"])


def estimate_delay_percentiles(
    trips: DataFrame, relative_error: float = 0.0005
) -> DataFrame:
    """Return the count and approximate p50, p90 and p99 delays of each partner's late completed trips.

    Each estimate is an observed delay whose rank error, as a fraction of the count, is at most ``relative_error``.
    """
    estimates = estimate_quantiles("delay_hours", _PERCENTILES.values(), relative_error)
    return (
        filter_completed(trips)
        .filter(col("delay_hours") > 0)
        .groupBy("partner")
        .agg(
            count("*").alias("late_count"),
            *(estimates[i].alias(name) for i, name in enumerate(_PERCENTILES))
        )
    )
