"""Emit an alert for each significantly delayed trip as soon as it is reported."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.plans.trips import job as trip_job
from tallyhouse.streaming.sinks import start_appending

_ALERT_TYPES = {
    "trip_id": "bigint",
    "partner": "string",
    "actual_ts": "timestamp",
    "delay_reason": "string",
    "distance_km": "double",
    "delay_hours": "double",
}


def start(
    trips: DataFrame,
    folder: str,
    delay_threshold: float = trip_job.SIGNIFICANT_HOURS,
    min_distance: float = trip_job.SIGNIFICANT_KM,
    interval: str | None = None,
) -> StreamingQuery:
    """Append an alert for each trip of at least ``min_distance`` km that is over ``delay_threshold`` hours late."""
    delayed_trips = trip_job.filter_significant_delays(
        trip_job.compute_trip_metrics(trips), delay_threshold, min_distance
    )
    return start_appending(
        delayed_trips.select(*_ALERT_TYPES), folder, f"{folder}/alerts", interval
    )


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Return the alerts from all committed batches."""
    schema = ", ".join(f"{name} {sql_type}" for name, sql_type in _ALERT_TYPES.items())
    return spark.read.schema(schema).parquet(f"{folder}/alerts")
