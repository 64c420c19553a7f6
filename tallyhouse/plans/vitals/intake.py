"""Ingest monitor exports, quarantining malformed records and rows with unparseable values.

The CSV is parsed once, by a single write to the ``outcome=accepted`` and ``outcome=quarantined`` partitions.
Both therefore always come from the same load, and together contain every input row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, when

from tallyhouse.functions.columns import concat_matching_names
from tallyhouse.operators.conversion import with_pushdown_barrier, convert_columns
from tallyhouse.plans.vitals.job import READING_TYPES, define_observation_schema
from tallyhouse.sources.csv_records import ACCEPTED, CsvSource, read_records
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.tables import table_schema

_ACCEPTED = "accepted"
_QUARANTINED = "quarantined"
_COLUMNS = define_observation_schema().names
# Columns that preserve the raw input text for quarantined rows.
_RAW_TEXT_COLUMNS = {name: f"{name}_text" for name in READING_TYPES}


def load_with_quarantine(
    spark: SparkSession, observations: CsvSource, folder: str
) -> None:
    """Load a monitor CSV, splitting it into typed readings and quarantined rows.

    A row is quarantined if it is malformed, or if a non-null timestamp or measurement fails to parse; missing and
    out-of-range values are accepted. Each load overwrites the previous one, so reruns are idempotent.
    """
    is_malformed = col("verdict") != ACCEPTED
    records = read_records(spark, observations, _COLUMNS)
    raw_df = records.select(
        "fields.*", "verdict", when(is_malformed, col("record")).alias("record")
    )
    typed_df = convert_columns(
        raw_df.withColumns(
            {raw_col: col(name) for name, raw_col in _RAW_TEXT_COLUMNS.items()}
        ),
        READING_TYPES,
    )
    unparseable_columns = concat_matching_names(
        {
            name: isnotnull(raw_col) & isnull(name)
            for name, raw_col in _RAW_TEXT_COLUMNS.items()
        }
    )
    is_invalid = col("bad_columns") != ""
    _loads_table(spark, folder).replace(
        with_pushdown_barrier(typed_df, *READING_TYPES)
        .withColumn(
            "bad_columns",
            when(is_malformed, col("verdict")).otherwise(unparseable_columns),
        )
        .drop("verdict")
        .withColumns(
            {
                raw_col: when(is_invalid, col(raw_col))
                for raw_col in _RAW_TEXT_COLUMNS.values()
            }
        )
        .withColumn("outcome", when(is_invalid, _QUARANTINED).otherwise(_ACCEPTED)),
        partition_by=["outcome"],
    )


def read_accepted(spark: SparkSession, folder: str) -> DataFrame:
    """Read the accepted, typed readings from the latest load in ``folder``."""
    return (
        _loads_table(spark, folder)
        .read()
        .filter(col("outcome") == _ACCEPTED)
        .select(*_COLUMNS)
    )


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Read the quarantined rows from the latest load in ``folder``, with their raw values and ``bad_columns``.

    For a malformed record, ``bad_columns`` holds the parse status, such as ``open_quote``, and fields are best-effort.
    """
    quarantined_df = (
        _loads_table(spark, folder).read().filter(col("outcome") == _QUARANTINED)
    )
    return quarantined_df.select(
        *(col(_RAW_TEXT_COLUMNS.get(name, name)).alias(name) for name in _COLUMNS),
        "bad_columns",
    )


def read_damaged_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw text and parse status of quarantined records that couldn't be split into fields."""
    quarantined_df = (
        _loads_table(spark, folder).read().filter(col("outcome") == _QUARANTINED)
    )
    return quarantined_df.filter(isnotnull("record")).select(
        "record", col("bad_columns").alias("verdict")
    )


def _loads_table(spark: SparkSession, folder: str) -> StoredTable:
    metadata_types = dict.fromkeys(
        [*_RAW_TEXT_COLUMNS.values(), "bad_columns", "record", "outcome"], "string"
    )
    return StoredTable(
        spark,
        f"{folder}/loads",
        table_schema("vital_observations", READING_TYPES | metadata_types),
    )
