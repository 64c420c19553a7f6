"""Schemas and readers for the raw tables: uncleaned exports in one folder, as ``NAME.parquet`` files or folders."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The columns of each table, in order, with their SQL types.
TABLES = {
    "ad_campaigns": {
        "campaign_id": "bigint",
        "campaign_name": "string",
    },
    "ad_impressions": {
        "impression_id": "bigint",
        "campaign_id": "bigint",
        "impression_ts": "timestamp",
        "watched_seconds": "double",
        "ad_length_seconds": "double",
        "spend_amount": "double",
        "clicked": "string",
        "delivery_status": "string",
    },
    "bioreactor_runs": {
        "run_id": "string",
        "reactor_id": "string",
        "process_type": "string",
        "start_ts": "string",
        "end_ts": "string",
        "input_mass": "double",
        "output_mass": "double",
        "run_status": "string",
    },
    "delivery_trips": {
        "trip_id": "bigint",
        "partner": "string",
        "dispatch_ts": "timestamp",
        "promised_ts": "timestamp",
        "actual_ts": "timestamp",
        "distance_km": "double",
        "fare_amount": "double",
        "status": "string",
        "delay_reason": "string",
    },
    "merchants": {
        "merchant_id": "string",
        "merchant_name": "string",
        "city": "string",
        "risk_score": "int",
        "email": "string",
        "kyc_status": "string",
        "onboarding_date": "string",
    },
    "music_tracks": {
        "track_id": "bigint",
        "track_title": "string",
        "artist_name": "string",
        "genre": "string",
        "release_date": "string",
        "status": "string",
        "stream_count": "bigint",
    },
    "patients": {
        "patient_id": "string",
        "care_team": "string",
        "case_id": "string",
        "department": "string",
        "arrival_time": "string",
        "doctor_start_time": "string",
        "priority": "string",
        "status": "string",
    },
    "reactors": {
        "reactor_id": "string",
        "reactor_name": "string",
        "facility": "string",
    },
    "rides": {
        "rideid": "bigint",
        "customerid": "bigint",
        "driverid": "bigint",
        "source": "string",
        "destination": "string",
        "distance": "double",
        "earnings": "double",
    },
    "settlements": {
        "settlement_id": "string",
        "merchant_id": "string",
        "settlement_ts": "string",
        "gross_amount": "double",
        "fee_amount": "double",
        "settlement_status": "string",
    },
    "vaccine_batches": {
        "batch_id": "string",
        "product_name": "string",
        "manufacture_date": "string",
        "expiry_date": "string",
        "potency_pct": "double",
        "release_status": "string",
    },
    "vital_observations": {
        "observation_id": "string",
        "patient_id": "string",
        "reading_ts": "string",
        "systolic": "string",
        "heart_rate": "string",
        "device_status": "string",
    },
}

# Default maximum number of files per micro-batch.
FILES_PER_BATCH = 1_000

_SPARK_TYPES = {
    data_type.simpleString(): data_type
    for data_type in (
        StringType(),
        IntegerType(),
        LongType(),
        DoubleType(),
        TimestampType(),
    )
}


def table_schema(
    name: str, type_overrides: Mapping[str, str] | None = None
) -> StructType:
    """Return a raw table's schema. ``type_overrides`` changes column types or appends new columns."""
    if name not in TABLES:
        raise ValueError(
            f"There is no raw table {name!r}; the tables are {', '.join(TABLES)}."
        )
    columns = {**TABLES[name], **(type_overrides or {})}
    return StructType(
        [
            StructField(column, _SPARK_TYPES[sql_type])
            for column, sql_type in columns.items()
        ]
    )


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with an explicit schema, which avoids an inference job and treats naive timestamps as UTC."""
    return spark.read.schema(table_schema(name)).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, inbox: str, name: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream a raw table from the Parquet files arriving in the ``inbox`` folder."""
    return (
        spark.readStream.schema(table_schema(name))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(inbox)
    )
