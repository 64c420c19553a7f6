"""Compute the delay, duration and speed of delivery trips, and summarise them per partner."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from tallyhouse.functions.aggregates import mean_hours, total_hours
from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.measures import safe_divide
from tallyhouse.functions.times import HOUR, elapsed
from tallyhouse.operators.conversion import as_timestamp
from tallyhouse.operators.ranking import top_groups
from tallyhouse.operators.results import row_or_default
from tallyhouse.sources.csv import ID, CsvSource, read_csv

TRIP_TYPES = {
    "partner": "string",
    "dispatch_ts": "timestamp",
    "promised_ts": "timestamp",
    "actual_ts": "timestamp",
    "distance_km": "double",
    "fare_amount": "double",
    "status": "string",
    "delay_reason": "string",
}

# Status values for completed and in-transit trips.
COMPLETED = "Completed"
IN_TRANSIT = "In Transit"

# Default thresholds for a significant delay.
SIGNIFICANT_HOURS = 0.5
SIGNIFICANT_KM = 5.0


def load_delivery_trips(spark: SparkSession, source: CsvSource) -> DataFrame:
    """Read the trip CSV, casting the timestamp, distance and fare columns."""
    return read_csv(spark, source, TRIP_TYPES | {"trip_id": ID})


def compute_trip_metrics(trips: DataFrame) -> DataFrame:
    """Add ``delay_hours``, ``trip_hours`` and ``avg_speed_kmph``.

    Delay and duration are 0 if they would be negative or a timestamp is missing. Speed is 0 when the duration
    is 0.
    """
    arrival = as_timestamp(trips, "actual_ts")
    delay, duration = (
        elapsed(as_timestamp(trips, start_col), arrival, HOUR, null_as_zero=True)
        for start_col in ("promised_ts", "dispatch_ts")
    )
    speed = safe_divide("distance_km", duration)
    return trips.withColumns(
        {"delay_hours": delay, "trip_hours": duration, "avg_speed_kmph": speed}
    )


def filter_completed(trips: DataFrame) -> DataFrame:
    """Filter to completed trips."""
    return trips.filter(col("status") == COMPLETED)


def filter_significant_delays(
    trips: DataFrame, delay_threshold: float, min_distance: float
) -> DataFrame:
    """Filter to trips of at least ``min_distance`` km that were more than ``delay_threshold`` hours late."""
    return trips.filter(
        (col("delay_hours") > delay_threshold) & (col("distance_km") >= min_distance)
    )


def partner_delay_summary(trips: DataFrame) -> DataFrame:
    """Compute ``total_delay_hours``, ``avg_fare`` and ``trip_count`` per partner over completed trips."""
    by_partner = filter_completed(trips).groupBy("partner")
    return by_partner.agg(
        total_hours("delay_hours").alias("total_delay_hours"),
        avg("fare_amount").alias("avg_fare"),
        count("trip_id").alias("trip_count"),
    )


def highest_average_delay_reason(trips: DataFrame) -> DataFrame:
    """Return one row with the non-null delay reason that has the highest ``avg_delay_hours``.

    Defaults to an empty string and 0 if there is none.
    """
    trips_with_reason = trips.filter(all_not_null("delay_reason", "delay_hours"))
    top_reason = top_groups(
        trips_with_reason, 1, "delay_reason", avg_delay_hours=mean_hours("delay_hours")
    )
    return row_or_default(top_reason, {"delay_reason": "", "avg_delay_hours": 0.0})


class TripOutputs(NamedTuple):
    """Trip job outputs: trip metrics, significant delays, partner summary and the top reason by mean delay."""

    trips: DataFrame
    significant_delays: DataFrame
    partner_summary: DataFrame
    worst_reason: DataFrame


def analyse(
    trips: DataFrame,
    delay_threshold: float = SIGNIFICANT_HOURS,
    min_distance: float = SIGNIFICANT_KM,
) -> TripOutputs:
    """Compute all job outputs from a DataFrame of trips."""
    trips_with_metrics = compute_trip_metrics(trips)
    return TripOutputs(
        trips_with_metrics,
        filter_significant_delays(trips_with_metrics, delay_threshold, min_distance),
        partner_delay_summary(trips_with_metrics),
        highest_average_delay_reason(trips_with_metrics),
    )


def run(
    spark: SparkSession,
    trips: CsvSource,
    delay_threshold: float = SIGNIFICANT_HOURS,
    min_distance: float = SIGNIFICANT_KM,
) -> TripOutputs:
    """Compute metrics for the trips in a CSV and summarise each partner's delays."""
    return analyse(load_delivery_trips(spark, trips), delay_threshold, min_distance)
