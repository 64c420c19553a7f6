"""Spark session setup, and the configuration and size helpers that operators use to plan their work."""

import os
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from tallyhouse.functions.columns import as_column

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the default INT96, this encoding has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording a Python call site for every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterations and micro-batches repeatedly generate the same code; these settings let Spark compile it once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.ui.enabled": "false",
}

# Spark's defaults target long-running tasks on a cluster. These are tuned for short tasks in local mode.
SINGLE_MACHINE_SETTINGS = {
    "spark.sql.shuffle.partitions": str(os.cpu_count()),
    "spark.buffer.pageSize": "4m",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    "spark.sql.ui.explainMode": "simple",
}

# In-memory size may exceed an on-disk size limit by this factor, to allow for compression.
_TYPICAL_COMPRESSION_RATIO = 8
_FIXED_WIDTH_TYPES = (BooleanType, DateType, NumericType, TimestampType)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings.

    Any other session gives the same results: they depend neither on its time zone nor on ANSI mode.
    """
    defaults = DEFAULT_SETTINGS | (
        SINGLE_MACHINE_SETTINGS if master and master.startswith("local") else {}
    )
    builder = SparkSession.builder.appName("tallyhouse").config(
        map={**defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def changed_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame, as in ``explain("cost")``, without triggering a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a frame is within ``spark.sql.autoBroadcastJoinThreshold``; see ``_fits``."""
    return _fits_size_limit(
        df, _get_config_bytes(df.sparkSession, "spark.sql.autoBroadcastJoinThreshold")
    )


def fits_one_partition(df: DataFrame) -> bool:
    """Check whether a materialized table is small enough that AQE would coalesce it into one partition anyway."""
    spark = df.sparkSession
    coalesce_prefix = "spark.sql.adaptive.coalescePartitions"
    coalesce_enabled = all(
        spark.conf.get(f"{prefix}.enabled").lower() == "true"
        for prefix in ("spark.sql.adaptive", coalesce_prefix)
    )
    return coalesce_enabled and _fits_size_limit(
        df, _get_config_bytes(spark, f"{coalesce_prefix}.minPartitionSize")
    )


def _fits_size_limit(df: DataFrame, max_bytes: int) -> bool:
    """Check that Spark's size estimate is within ``max_bytes``, and the in-memory size within a small multiple of it.

    The estimate is based on compressed file size, which can greatly understate repetitive data. If it passes, a job
    measures the uncompressed rows.
    """
    if estimated_bytes(df) > max_bytes:
        return False
    variable_width_columns = (
        as_column(field.name)
        for field in df.schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    )
    byte_lengths = (
        coalesce(octet_length(column.cast("string")), lit(0))
        for column in variable_width_columns
    )
    row_bytes = sum(byte_lengths, lit(8 + 8 * len(df.columns)).cast("bigint"))
    return (
        df.agg(F.sum(row_bytes)).collect()[0][0] or 0
    ) <= _TYPICAL_COMPRESSION_RATIO * max_bytes


def _get_config_bytes(spark: SparkSession, key: str) -> int:
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(key).strip().lower()
    ).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
