"""Report current alerts, group past alerts into episodes, and attribute readings to cases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count, when

from tallyhouse.functions.parsing import parse_exact_timestamp
from tallyhouse.operators.sequences import (
    add_running_aggregates,
    as_of_join,
    sum_before,
)
from tallyhouse.plans.vitals.job import (
    CRITICAL,
    NORMAL,
    WARNING,
    latest_reading_per_patient,
    alert_level_counts,
    filter_timeline_readings,
    team_members,
)


def current_team_alerts(
    classified_readings: DataFrame, patients: DataFrame
) -> DataFrame:
    """Count each care team's monitored patients, and those whose latest reading is Critical or Warning."""
    latest_levels = latest_reading_per_patient(classified_readings).select(
        "patient_id", "alert_level"
    )
    return (
        team_members(patients)
        .join(latest_levels, "patient_id", "left")
        .groupBy("care_team")
        .agg(count("alert_level").alias("patient_count"), *alert_level_counts())
    )


def alert_episodes(classified_readings: DataFrame) -> DataFrame:
    """Return one row per run of a patient's consecutive alerts, with its start, end, length and highest severity.

    Readings with the same timestamp are aggregated to their most severe level. Only a Normal timestamp ends an
    episode, so the running count of preceding Normal timestamps identifies each episode (gaps and islands).
    """
    per_timestamp = (
        filter_timeline_readings(classified_readings)
        .groupBy("patient_id", "reading_ts")
        .agg(
            bool_and(col("alert_level") == NORMAL).alias("is_normal"),
            bool_or(col("alert_level") == CRITICAL).alias("is_critical"),
        )
    )
    return (
        add_running_aggregates(
            per_timestamp,
            ["patient_id"],
            "reading_ts",
            {"episode": sum_before(col("is_normal").cast("int"))},
        )
        .filter(~col("is_normal"))
        .groupBy("patient_id", "episode")
        .agg(
            F.min("reading_ts").alias("start_ts"),
            F.max("reading_ts").alias("end_ts"),
            count("*").alias("moment_count"),
            when(bool_or("is_critical"), CRITICAL)
            .otherwise(WARNING)
            .alias("worst_level"),
        )
        .drop("episode")
    )


def attribute_to_cases(readings: DataFrame, patients: DataFrame) -> DataFrame:
    """Add the ``case_id``, ``care_team`` and ``arrival_ts`` of the patient's latest case as of each typed reading.

    Arrival time ties are broken by highest case ID, then care team. Cases without a parseable arrival are ignored.
    """
    arrival_ts = parse_exact_timestamp("arrival_time").alias("arrival_ts")
    cases = patients.select("patient_id", arrival_ts, "case_id", "care_team")
    attributed = as_of_join(
        readings, cases, "patient_id", time="reading_ts", since="arrival_ts"
    )
    return attributed.select(*readings.columns, "case_id", "care_team", "arrival_ts")
