"""Delivery reports over the raw ``delivery_trips`` table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.learning import HOLDOUT_START
from tallyhouse.plans.trips import durations, job, reports, tariffs
from tallyhouse.sources.tables import read_table


def _read_trips_with_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return job.compute_trip_metrics(read_table(spark, data_dir, "delivery_trips"))


def trip_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every trip with its delay, duration and average speed."""
    return _read_trips_with_metrics(spark, data_dir).select(
        "trip_id",
        "partner",
        "status",
        "distance_km",
        "delay_hours",
        "trip_hours",
        "avg_speed_kmph",
    )


def trip_significant_delays(
    spark: SparkSession,
    data_dir: str,
    delay_threshold: float = job.SIGNIFICANT_HOURS,
    min_distance: float = job.SIGNIFICANT_KM,
) -> DataFrame:
    """Return trips of at least ``min_distance`` km that were more than ``delay_threshold`` hours late."""
    late_trips = job.filter_significant_delays(
        _read_trips_with_metrics(spark, data_dir), delay_threshold, min_distance
    )
    return late_trips.select(
        "trip_id", "partner", "status", "delay_reason", "distance_km", "delay_hours"
    )


def trip_worst_delay_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-null delay reason with the highest mean delay."""
    return job.highest_average_delay_reason(_read_trips_with_metrics(spark, data_dir))


def trip_partner_monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank partners by on-time rate within each month."""
    return reports.build_monthly_scorecard(_read_trips_with_metrics(spark, data_dir))


def approx_trip_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate p50, p90 and p99 delays for each partner's late trips."""
    return reports.estimate_delay_percentiles(_read_trips_with_metrics(spark, data_dir))


def trip_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each partner's base fare and price per kilometre from its completed trips."""
    return tariffs.fit_tariffs(read_table(spark, data_dir, "delivery_trips"))


def trip_duration_model(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Predict the duration of each completed trip, training on those dispatched before ``holdout_start``."""
    return durations.predict_durations(
        _read_trips_with_metrics(spark, data_dir), holdout_start
    ).scores


def trip_duration_model_quality(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Evaluate the duration model on the holdout set."""
    return durations.predict_durations(
        _read_trips_with_metrics(spark, data_dir), holdout_start
    ).quality


def trip_open_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the duration of in-transit trips and flag those likely to miss their promised delivery time."""
    return durations.forecast_open_trips(_read_trips_with_metrics(spark, data_dir))
