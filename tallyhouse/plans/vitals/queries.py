"""Monitor reports over the raw ``vital_observations`` and ``patients`` tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.learning import HOLDOUT_START
from tallyhouse.plans.vitals import job, reports
from tallyhouse.plans.vitals.early_warning import predict_deterioration
from tallyhouse.sources.tables import read_table


def vitals_classified_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings, parsed and classified as Critical, Warning or Normal."""
    return job.classify_raw_readings(read_table(spark, data_dir, "vital_observations"))


def vitals_latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each patient, with its alert level."""
    return job.latest_reading_per_patient(vitals_classified_readings(spark, data_dir))


def vitals_current_team_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients per care team whose latest reading is Critical or Warning."""
    patients = read_table(spark, data_dir, "patients")
    return reports.current_team_alerts(
        vitals_classified_readings(spark, data_dir), patients
    )


def vitals_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each patient's consecutive alerts into episodes."""
    return reports.alert_episodes(vitals_classified_readings(spark, data_dir))


def vitals_deterioration_warning(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Score the risk of becoming Critical within two hours at each of a patient's non-Critical timestamps."""
    return predict_deterioration(
        vitals_classified_readings(spark, data_dir), holdout_start
    ).scores


def vitals_deterioration_quality(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Evaluate the deterioration model on the holdout set."""
    return predict_deterioration(
        vitals_classified_readings(spark, data_dir), holdout_start
    ).quality


def vitals_case_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each reading to the single case and care team active when it was taken."""
    readings = vitals_classified_readings(spark, data_dir).select(
        "observation_id", "patient_id", "reading_ts"
    )
    return reports.attribute_to_cases(readings, read_table(spark, data_dir, "patients"))
