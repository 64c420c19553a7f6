"""Apply loyalty discounts to rides, and find the longest rides and the top earners."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tallyhouse.functions.measures import round_to_cents
from tallyhouse.operators.joins import flag_matching_keys
from tallyhouse.operators.ranking import top_groups, top_n
from tallyhouse.operators.results import LazyOutputs
from tallyhouse.sources.csv import ID, CsvSource, read_csv
from tallyhouse.sources.scratch import materialize

RIDE_TYPES = {
    "source": "string",
    "destination": "string",
    "distance": "double",
    "earnings": "double",
}

# Discount rates for loyal and standard customers, and the default minimum ride count to qualify as loyal.
LOYAL_DISCOUNT = 0.10
STANDARD_DISCOUNT = 0.07
LOYALTY_MIN_RIDES = 5


def load_rides_csv(spark: SparkSession, source: CsvSource) -> DataFrame:
    """Read the ride CSV. Header names are case-insensitive."""
    return read_csv(
        spark, source, RIDE_TYPES | {"rideid": ID, "customerid": ID, "driverid": ID}
    )


def find_loyal_customers(
    rides: DataFrame, min_rides: int = LOYALTY_MIN_RIDES
) -> DataFrame:
    """Return customers whose ``number_rides``, the count of non-null ride ids, is at least ``min_rides``."""
    counts = rides.groupBy("customerid").agg(count("rideid").alias("number_rides"))
    return counts.filter(col("number_rides") >= min_rides)


def apply_discounts(rides: DataFrame, loyal_customers: DataFrame) -> DataFrame:
    """Add ``is_loyal`` (true or null) and the ``discount`` rate. A null customer id is never flagged as loyal."""
    rate = when(col("is_loyal"), LOYAL_DISCOUNT).otherwise(STANDARD_DISCOUNT)
    return flag_matching_keys(rides, loyal_customers, "customerid", "is_loyal").select(
        *rides.columns, "is_loyal", rate.alias("discount")
    )


def top_three_longest_trips(rides: DataFrame) -> DataFrame:
    """Return the id, source, destination and distance of the three longest rides."""
    key_cols = ["rideid", "source", "destination"]
    return top_n(rides.select(*key_cols, "distance"), 3, "distance", ties=key_cols)


def get_top_earners(rides: DataFrame, n: int = 3) -> DataFrame:
    """Return the top ``n`` drivers by ``total_earnings``, rounded to cents."""
    return top_groups(
        rides, n, "driverid", total_earnings=round_to_cents(F.sum("earnings"))
    )


@dataclass
class RideOutputs(LazyOutputs):
    """Job outputs, each built lazily on first access."""

    _rides: DataFrame
    _loyal_from: int

    @cached_property
    def rides(self) -> DataFrame:
        """The rides with their discount."""
        return apply_discounts(self._rides, self.loyal_customers)

    @cached_property
    def loyal_customers(self) -> DataFrame:
        """The loyal customers, materialized eagerly since accurate size statistics often avoid shuffling the rides."""
        return materialize(find_loyal_customers(self._rides, self._loyal_from))

    @cached_property
    def longest_rides(self) -> DataFrame:
        """The three longest rides."""
        return top_three_longest_trips(self._rides)

    @cached_property
    def top_earners(self) -> DataFrame:
        """The three highest-earning drivers."""
        return get_top_earners(self._rides)


def analyse(rides: DataFrame, loyal_from: int = LOYALTY_MIN_RIDES) -> RideOutputs:
    """Return all outputs for a DataFrame of rides."""
    return RideOutputs(rides, loyal_from)


def run(
    spark: SparkSession, source: CsvSource, loyal_from: int = LOYALTY_MIN_RIDES
) -> RideOutputs:
    """Find the loyal customers in a ride CSV and assign a discount rate to each ride."""
    return analyse(load_rides_csv(spark, source), loyal_from)
