"""Order delay reports over the raw ``delivery_trips`` table, which has one order per row."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.orders import job
from tallyhouse.sources.tables import read_table


def _read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return job.trips_to_orders(read_table(spark, data_dir, "delivery_trips"))


def order_delay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partner with the highest total delay and the reason with the highest average delay."""
    return job.analyse(_read_orders(spark, data_dir)).culprits


def order_delayed_list(
    spark: SparkSession, data_dir: str, threshold: float = job.LATE_AFTER_HOURS
) -> DataFrame:
    """Return orders delivered more than ``threshold`` hours late."""
    return job.get_delayed_orders(
        job.compute_delay(_read_orders(spark, data_dir)), threshold
    )


def order_most_delayed_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partner with the highest total delay in hours."""
    return job.most_delayed_partner(job.compute_delay(_read_orders(spark, data_dir)))


def order_worst_delay_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reason with the highest average delay, ignoring null delays."""
    return job.most_common_delay_reason(
        job.compute_delay(_read_orders(spark, data_dir))
    )
