"""A streaming vitals board with each patient's latest reading and its alert level."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.plans.vitals.job import (
    READING_TYPES,
    classify_raw_readings,
    latest_reading_per_patient,
)
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.tables import table_schema
from tallyhouse.streaming.sinks import start_updating

_SCHEMA = table_schema("vital_observations", READING_TYPES | {"alert_level": "string"})


def start(
    readings: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts each patient's latest reading. A late, older reading never overwrites a newer one.

    Each micro-batch writes its latest reading per patient, and the table keeps the latest across batches.
    """
    board = _board_table(readings.sparkSession, folder)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        board.add(latest_reading_per_patient(batch_df), batch_id)

    patient_readings = classify_raw_readings(readings).filter(isnotnull("patient_id"))
    return start_updating(patient_readings, folder, [board], write_batch, interval)


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Return the vitals board as of the last completed batch."""
    board_df = _board_table(spark, folder).read()
    return board_df.select(
        "patient_id", *(name for name in board_df.columns if name != "patient_id")
    )


def _board_table(spark: SparkSession, folder: str) -> StoredTable:
    return StoredTable(
        spark,
        f"{folder}/board",
        _SCHEMA,
        merge=latest_reading_per_patient,
        key="patient_id",
    )
