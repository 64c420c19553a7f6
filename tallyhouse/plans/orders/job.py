"""Compute order delivery delays and find the partner and reason with the highest delay."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, grouping, isnotnull

from tallyhouse.functions.aggregates import leader, mean_hours, total_hours
from tallyhouse.functions.parsing import parse_exact_timestamp
from tallyhouse.functions.times import HOUR, elapsed
from tallyhouse.operators.conversion import as_timestamp
from tallyhouse.operators.ranking import top_groups
from tallyhouse.sources.csv import CsvSource, read_csv
from tallyhouse.sources.literal import create_dataframe

ORDER_COLUMNS = (
    "order_id",
    "partner",
    "expected_delivery",
    "actual_delivery",
    "delay_reason",
)

# Default delay threshold, in hours, above which an order is reported as late.
LATE_AFTER_HOURS = 1.0


def load_inline_data(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame of orders from tuples of strings in ``ORDER_COLUMNS`` order."""
    return create_dataframe(
        spark, rows, ", ".join(f"{name} string" for name in ORDER_COLUMNS)
    )


def trips_to_orders(trips: DataFrame) -> DataFrame:
    """Map delivery trips to the order schema, one order per trip."""
    return trips.select(
        "trip_id", "partner", "promised_ts", "actual_ts", "delay_reason"
    ).toDF(*ORDER_COLUMNS)


def compute_delay(orders: DataFrame) -> DataFrame:
    """Add ``delay_hours``: 0 for early orders, and null if either timestamp is missing.

    String timestamps must match ``yyyy-MM-dd HH:mm:ss`` exactly.
    """
    return orders.withColumn(
        "delay_hours", _hours_between(orders, "expected_delivery", "actual_delivery")
    )


def get_delayed_orders(orders: DataFrame, threshold: float) -> DataFrame:
    """Keep orders with ``delay_hours`` above the threshold, and add ``delay``, the number of hours delivered early."""
    late_orders = orders.filter(col("delay_hours") > threshold)
    return late_orders.withColumn(
        "delay", _hours_between(orders, "actual_delivery", "expected_delivery")
    )


def _hours_between(orders: DataFrame, start: str, end: str) -> Column:
    return elapsed(
        as_timestamp(orders, start, parse_exact_timestamp),
        as_timestamp(orders, end, parse_exact_timestamp),
        HOUR,
    )


def most_delayed_partner(orders: DataFrame) -> DataFrame:
    """Return the partner with the highest ``total_delay``, or no rows for empty input."""
    return top_groups(orders, 1, "partner", total_delay=total_hours("delay_hours"))


def most_common_delay_reason(orders: DataFrame) -> DataFrame:
    """Return the reason with the highest ``avg_delay`` regardless of order count, or no rows for empty input."""
    return top_groups(orders, 1, "delay_reason", avg_delay=mean_hours("delay_hours"))


def find_top_delay_contributors(orders: DataFrame) -> DataFrame:
    """Return the top partner and reason by delay as one row, computed in a single pass, or no rows for empty input."""
    delay_stats = orders.groupingSets(
        [["partner"], ["delay_reason"]], "partner", "delay_reason"
    ).agg(
        (grouping("partner") == 0).alias("is_partner"),
        total_hours("delay_hours").alias("total_delay"),
        mean_hours("delay_hours").alias("avg_delay"),
    )
    top_contributors = delay_stats.agg(
        leader("partner", "total_delay", among=col("is_partner")).alias("by_partner"),
        leader("delay_reason", "avg_delay", among=~col("is_partner")).alias(
            "by_reason"
        ),
    )
    return top_contributors.filter(isnotnull("by_partner")).select(
        col("by_partner.name").alias("partner"),
        col("by_partner.value").alias("total_delay"),
        col("by_reason.name").alias("delay_reason"),
        col("by_reason.value").alias("avg_delay"),
    )


class OrderOutputs(NamedTuple):
    """The orders delayed beyond the threshold, and the top partner and reason by delay across all orders."""

    delayed_orders: DataFrame
    culprits: DataFrame


def analyse(orders: DataFrame, threshold: float = LATE_AFTER_HOURS) -> OrderOutputs:
    """Compute all outputs from a DataFrame of orders."""
    order_delays = compute_delay(orders)
    return OrderOutputs(
        get_delayed_orders(order_delays, threshold),
        find_top_delay_contributors(order_delays),
    )


def run(
    spark: SparkSession, source: CsvSource, threshold: float = LATE_AFTER_HOURS
) -> OrderOutputs:
    """List the late orders in a CSV and find the partner and reason with the highest delay."""
    return analyse(
        read_csv(
            spark, source, dict.fromkeys(ORDER_COLUMNS, "string"), keep=ORDER_COLUMNS
        ),
        threshold,
    )
