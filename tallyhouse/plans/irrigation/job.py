"""Aggregate irrigation water usage by crop and month, and find the crops with the highest usage."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from tallyhouse.functions.aggregates import leader
from tallyhouse.functions.measures import safe_divide
from tallyhouse.functions.times import month_start
from tallyhouse.operators.conversion import CALENDAR_DAY, convert_column
from tallyhouse.operators.ranking import top_groups
from tallyhouse.sources.csv import CsvSource, read_csv

IRRIGATION_TYPES = {
    "crop_type": "string",
    "irrigation_date": CALENDAR_DAY,
    "liters_used": "double",
}


def load_irrigation_data(spark: SparkSession, source: CsvSource) -> DataFrame:
    """Read the irrigation CSV, with ``irrigation_date`` as a date."""
    return read_csv(spark, source, IRRIGATION_TYPES)


def with_month(records: DataFrame) -> DataFrame:
    """Add ``month``, the irrigation date truncated to the first day of the month."""
    return records.withColumn(
        "month", month_start(convert_column(records, "irrigation_date", CALENDAR_DAY))
    )


def filter_valid(records: DataFrame) -> DataFrame:
    """Keep records with non-negative ``liters_used``, even if the date or crop is null."""
    return records.filter(col("liters_used") >= 0)


def monthly_crop_water(records: DataFrame) -> DataFrame:
    """Return ``total_liters`` per crop and month."""
    return records.groupBy("crop_type", "month").agg(
        F.sum("liters_used").alias("total_liters")
    )


def top_crop_by_month(monthly_water: DataFrame) -> DataFrame:
    """Return the crop with the highest ``total_liters`` summed over all months, or no rows for empty input."""
    return top_groups(monthly_water, 1, "crop_type", total_liters=F.sum("total_liters"))


def top_crop_of_each_month(monthly_water: DataFrame) -> DataFrame:
    """Return each month's top crop by liters (rounded to two decimals), with its ``share_pct`` of the monthly total."""
    monthly_stats = (
        monthly_water.filter(isnotnull("month"))
        .groupBy("month")
        .agg(
            leader("crop_type", F.round("total_liters", 2)).alias("top"),
            F.sum("total_liters").alias("all_liters"),
        )
    )
    return monthly_stats.select(
        "month",
        col("top.name").alias("crop_type"),
        col("top.value").alias("total_liters"),
        (safe_divide(col("top.value"), "all_liters") * 100).alias("share_pct"),
    )


class IrrigationOutputs(NamedTuple):
    """Water usage per crop and month, the top crop of each month, and the top crop overall."""

    monthly_water: DataFrame
    monthly_top_crops: DataFrame
    top_crop: DataFrame


def analyse(records: DataFrame) -> IrrigationOutputs:
    """Compute all outputs from a DataFrame of irrigation records."""
    monthly_water = monthly_crop_water(with_month(filter_valid(records)))
    return IrrigationOutputs(
        monthly_water,
        top_crop_of_each_month(monthly_water),
        top_crop_by_month(monthly_water),
    )


def run(spark: SparkSession, source: CsvSource) -> IrrigationOutputs:
    """Aggregate the valid irrigation records in a CSV and find the crop with the highest water usage."""
    return analyse(load_irrigation_data(spark, source))
