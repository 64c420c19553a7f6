"""Aggregate swap energy by battery type and month, and find the type with the highest total."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from tallyhouse.functions.times import midnight, month_start
from tallyhouse.operators.conversion import CALENDAR_DAY, convert_column
from tallyhouse.operators.ranking import top_groups
from tallyhouse.operators.results import row_or_default
from tallyhouse.sources.csv import CsvSource, read_csv

SWAP_TYPES = {
    "battery_type": "string",
    "swap_date": CALENDAR_DAY,
    "energy_kwh": "double",
}


def load_battery_swap_data(spark: SparkSession, source: CsvSource) -> DataFrame:
    """Read the swap CSV, parsing ``swap_date`` as a date."""
    return read_csv(spark, source, SWAP_TYPES)


def add_swap_month(swaps: DataFrame) -> DataFrame:
    """Add ``swap_month``, the swap date truncated to the month, as a timestamp."""
    return swaps.withColumn(
        "swap_month",
        midnight(month_start(convert_column(swaps, "swap_date", CALENDAR_DAY))),
    )


def filter_valid_swaps(swaps: DataFrame) -> DataFrame:
    """Filter to swaps with a non-null battery type and non-negative energy. Null dates are allowed."""
    return swaps.filter(isnotnull("battery_type") & (col("energy_kwh") >= 0))


def monthly_battery_energy(swaps: DataFrame) -> DataFrame:
    """Compute ``total_energy_kwh`` per battery type and month."""
    return swaps.groupBy("battery_type", "swap_month").agg(
        F.sum("energy_kwh").alias("total_energy_kwh")
    )


def top_battery_type(monthly_energy: DataFrame) -> DataFrame:
    """Return one row with the battery type that has the highest ``total_energy`` across all months.

    Defaults to an empty string and 0 if there is none.
    """
    top_type = top_groups(
        monthly_energy, 1, "battery_type", total_energy=F.sum("total_energy_kwh")
    )
    return row_or_default(top_type, {"battery_type": "", "total_energy": 0.0})


class SwapOutputs(NamedTuple):
    """Swap job outputs: monthly energy per battery type and the type with the highest total."""

    monthly_energy: DataFrame
    top_battery: DataFrame


def analyse(swaps: DataFrame) -> SwapOutputs:
    """Compute all job outputs from a DataFrame of swaps."""
    monthly_energy = monthly_battery_energy(add_swap_month(filter_valid_swaps(swaps)))
    return SwapOutputs(monthly_energy, top_battery_type(monthly_energy))


def run(spark: SparkSession, swaps: CsvSource) -> SwapOutputs:
    """Aggregate the valid swaps in a CSV and find the battery type with the highest total energy."""
    return analyse(load_battery_swap_data(spark, swaps))
