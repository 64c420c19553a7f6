"""Classify monitor readings and summarise the alerts per care team."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, try_divide
from pyspark.sql.types import StructType

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.measures import first_match
from tallyhouse.operators.conversion import with_pushdown_barrier, convert_columns
from tallyhouse.operators.ranking import latest_per_key
from tallyhouse.sources.csv import CsvSource, read_csv
from tallyhouse.sources.tables import TABLES, table_schema

READING_TYPES = {"reading_ts": "timestamp", "systolic": "int", "heart_rate": "int"}

# Alert levels and their inclusive thresholds for systolic pressure (mmHg) or heart rate (bpm).
CRITICAL, WARNING, NORMAL = LEVELS_WORST_FIRST = ("Critical", "Warning", "Normal")
ALERT_LIMITS = {
    CRITICAL: {"systolic": 180, "heart_rate": 130},
    WARNING: {"systolic": 140, "heart_rate": 100},
}

# Sort keys (descending) for selecting the latest reading. Columns after the timestamp are tie-breakers.
_RECENCY_ORDER = (
    "reading_ts",
    "observation_id",
    "systolic",
    "heart_rate",
    "device_status",
)


def define_observation_schema() -> StructType:
    """Return the monitor export schema: six string columns."""
    return table_schema("vital_observations")


def load_monitoring_data(
    spark: SparkSession,
    observations: CsvSource,
    patients: CsvSource,
    schema: StructType | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Read the monitor and patient CSVs, parsing the reading timestamp and both measurements."""
    readings = read_csv(
        spark, observations, READING_TYPES, schema=schema or define_observation_schema()
    )
    return readings, read_csv(spark, patients, TABLES["patients"])


def classify_readings(readings: DataFrame) -> DataFrame:
    """Add ``alert_level``, the most severe level whose threshold any measurement meets. Nulls never trigger alerts."""

    def meets_any_threshold(thresholds: dict[str, int]) -> Column:
        return greatest(
            *(
                col(measurement) >= threshold
                for measurement, threshold in thresholds.items()
            )
        )

    level_conditions = {
        level: meets_any_threshold(thresholds)
        for level, thresholds in ALERT_LIMITS.items()
    }
    return readings.withColumn("alert_level", first_match(level_conditions, NORMAL))


def classify_raw_readings(raw_readings: DataFrame) -> DataFrame:
    """Parse and classify raw string readings."""
    return classify_readings(convert_columns(raw_readings, READING_TYPES))


def filter_alerts(classified_readings: DataFrame) -> DataFrame:
    """Return only Critical and Warning readings."""
    return with_pushdown_barrier(classified_readings, "alert_level").filter(
        col("alert_level").isin(*ALERT_LIMITS)
    )


def filter_timeline_readings(classified_readings: DataFrame) -> DataFrame:
    """Return readings with a non-null patient ID and timestamp."""
    return with_pushdown_barrier(classified_readings, "reading_ts").filter(
        all_not_null("patient_id", "reading_ts")
    )


def alert_level_counts() -> list[Column]:
    """Return the ``critical_count`` and ``warning_count`` aggregate expressions for classified readings."""
    return [
        count_if(col("alert_level") == level).alias(f"{level.lower()}_count")
        for level in ALERT_LIMITS
    ]


def latest_reading_per_patient(readings: DataFrame) -> DataFrame:
    """Return the latest reading for each patient. Null timestamps sort as oldest."""
    return latest_per_key(
        readings,
        ["patient_id"],
        [name for name in _RECENCY_ORDER if name in readings.columns],
    )


def team_members(patients: DataFrame) -> DataFrame:
    """Count ``registrations`` per patient and care team."""
    return patients.groupBy("patient_id", "care_team").agg(
        count("*").alias("registrations")
    )


def sum_per_team(
    patient_totals: DataFrame, members: DataFrame, *group_keys: str
) -> DataFrame:
    """Roll up patient totals by care team and ``group_keys``, weighted by registration count.

    ``members`` comes from ``team_members``. Both sides of the join are pre-aggregated, which avoids fan-out between
    readings and registrations, and skew on hot patient keys.
    """
    metric_columns = [
        name
        for name in patient_totals.columns
        if name not in ("patient_id", *group_keys)
    ]
    return (
        patient_totals.join(members, "patient_id")
        .groupBy("care_team", *group_keys)
        .agg(
            *(
                F.sum(col(name) * col("registrations")).alias(name)
                for name in metric_columns
            )
        )
    )


def care_team_alert_summary(
    classified_readings: DataFrame, patients: DataFrame
) -> DataFrame:
    """Compute ``alert_count`` and ``avg_heart_rate`` per care team. Each alert counts once per patient registration."""
    patient_totals = (
        filter_alerts(classified_readings)
        .groupBy("patient_id")
        .agg(
            count("observation_id").alias("alert_count"),
            F.sum("heart_rate").alias("rate_sum"),
            count("heart_rate").alias("rate_count"),
        )
    )
    avg_heart_rate = try_divide("rate_sum", "rate_count").alias("avg_heart_rate")
    return sum_per_team(patient_totals, team_members(patients)).select(
        "care_team", "alert_count", avg_heart_rate
    )


class VitalsOutputs(NamedTuple):
    """The classified readings, the latest reading per patient, and the alert summary per care team."""

    readings: DataFrame
    latest_readings: DataFrame
    team_alerts: DataFrame


def analyse(readings: DataFrame, patients: DataFrame) -> VitalsOutputs:
    """Compute all outputs from typed readings and their patients."""
    classified_readings = classify_readings(readings)
    return VitalsOutputs(
        classified_readings,
        latest_reading_per_patient(classified_readings),
        care_team_alert_summary(classified_readings, patients),
    )


def run(
    spark: SparkSession, observations: CsvSource, patients: CsvSource
) -> VitalsOutputs:
    """Classify the readings in a monitor CSV and summarise the alerts per care team."""
    return analyse(*load_monitoring_data(spark, observations, patients))
