"""Ride-hailing reports over the raw ``rides`` table."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.rides import job, network, reports
from tallyhouse.sources.tables import read_table


def _rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rides")


def ride_loyal_customers(
    spark: SparkSession, data_dir: str, loyal_from: int = job.LOYALTY_MIN_RIDES
) -> DataFrame:
    """Return customers with at least ``loyal_from`` rides."""
    return job.find_loyal_customers(_rides(spark, data_dir), loyal_from)


def ride_longest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three longest rides."""
    return job.top_three_longest_trips(_rides(spark, data_dir))


def ride_top_earners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three drivers by total earnings."""
    return job.get_top_earners(_rides(spark, data_dir))


def ride_driver_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all drivers by earnings, with the total customer discount on their rides."""
    return reports.build_earnings_leaderboard(_rides(spark, data_dir))


def approx_riders_per_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct customer count per pickup place."""
    return reports.estimate_riders_per_place(_rides(spark, data_dir))


def ride_shortest_routes(
    spark: SparkSession, data_dir: str, origin: str | None = None
) -> DataFrame:
    """Return the shortest path length from ``origin`` (default: the busiest pickup place) to each reachable place."""
    return network.find_shortest_routes(_rides(spark, data_dir), origin)


def ride_place_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each place by PageRank to help decide where to position cars."""
    return network.compute_place_pagerank(_rides(spark, data_dir))


def ride_regular_circles(
    spark: SparkSession, data_dir: str, min_rides: int = 3
) -> DataFrame:
    """Find connected components of frequent customer-driver pairs to flag possible loyalty discount abuse."""
    return network.find_regular_rider_components(_rides(spark, data_dir), min_rides)
