"""Streaming counts of Critical and Warning readings per care team and hour."""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.times import hour_start
from tallyhouse.operators.joins import kept_in_place
from tallyhouse.plans.vitals import job
from tallyhouse.sources.stored import StoredTable
from tallyhouse.streaming.sinks import release_on_termination, start_updating

_SCHEMA = "care_team string, hour_start timestamp, critical_count bigint, warning_count bigint"
_COUNT_COLUMNS = ("critical_count", "warning_count")


def hourly_alerts(raw_readings: DataFrame, members: DataFrame) -> DataFrame:
    """Count alerts per care team and hour. Each alert counts once per patient registration in ``team_members``."""
    patient_counts = (
        job.filter_timeline_readings(
            job.filter_alerts(job.classify_raw_readings(raw_readings))
        )
        .groupBy("patient_id", hour_start("reading_ts").alias("hour_start"))
        .agg(*job.alert_level_counts())
    )
    return job.sum_per_team(patient_counts, members, "hour_start")


def start(
    readings: DataFrame, patients: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains alert counts per care team and hour. Late readings count in their event-time hour.

    Each micro-batch writes partial counts that the table sums, so past hours can be updated without streaming state.
    Patients are aggregated once at startup and reused across batches.
    """
    counts = _hourly_alerts_table(readings.sparkSession, folder)
    with ExitStack() as resources:
        members = resources.enter_context(
            kept_in_place(job.team_members(patients), ["patient_id"])
        )

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            counts.add(hourly_alerts(batch_df, members), batch_id)

        return release_on_termination(
            start_updating(readings, folder, [counts], write_batch, interval),
            resources.pop_all(),
        )


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Return the alert counts as of the last completed batch."""
    return _hourly_alerts_table(spark, folder).read()


def _merge_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("care_team", "hour_start").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def _hourly_alerts_table(spark: SparkSession, folder: str) -> StoredTable:
    return StoredTable(
        spark, f"{folder}/hourly_alerts", _SCHEMA, merge=_merge_counts, key="hour_start"
    )
