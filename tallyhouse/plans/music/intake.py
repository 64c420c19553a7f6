"""Ingest a catalogue export without dropping records: accept valid ones and quarantine malformed ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallyhouse.operators.conversion import with_pushdown_barrier, convert_columns
from tallyhouse.sources.csv_records import ACCEPTED, CsvSource, read_records
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.tables import TABLES, table_schema

_TYPES = TABLES["music_tracks"]
_ID, *_DETAILS = _TYPES
_QUARANTINED = "quarantined"


def load_with_quarantine(spark: SparkSession, tracks: CsvSource, folder: str) -> None:
    """Split the records of a track CSV into accepted and quarantined partitions.

    A single write produces both, so together they cover every input record. Each load overwrites the previous one.
    """
    is_valid = col("verdict") == ACCEPTED
    fields = col("fields")
    records = with_pushdown_barrier(
        read_records(spark, tracks, list(_TYPES)), "verdict", "fields"
    ).select(
        fields[_ID].alias(_ID),
        *(when(is_valid, fields[name]).alias(name) for name in _DETAILS),
        "verdict",
        when(~is_valid, col("record")).alias("record"),
        when(is_valid, ACCEPTED).otherwise(_QUARANTINED).alias("outcome"),
    )
    _loads_table(spark, folder).replace(
        convert_columns(records, _TYPES), partition_by=["outcome"]
    )


def read_accepted(spark: SparkSession, folder: str) -> DataFrame:
    """Read the valid rows from the latest catalogue load in ``folder``."""
    return (
        _loads_table(spark, folder)
        .read()
        .filter(col("outcome") == ACCEPTED)
        .select(*_TYPES)
    )


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Read each malformed raw ``record`` from the latest catalogue load, with its ``verdict`` and first field."""
    return (
        _loads_table(spark, folder)
        .read()
        .filter(col("outcome") == _QUARANTINED)
        .select(_ID, "record", "verdict")
    )


def read_validation_results(spark: SparkSession, folder: str) -> DataFrame:
    """Read every record from the latest catalogue load with its ``verdict``. Malformed records keep only their id."""
    return _loads_table(spark, folder).read().select(*_TYPES, "verdict")


def _loads_table(spark: SparkSession, folder: str) -> StoredTable:
    metadata_types = dict.fromkeys(["verdict", "record", "outcome"], "string")
    return StoredTable(
        spark, f"{folder}/loads", table_schema("music_tracks", metadata_types)
    )
