"""Enrich settlements with merchant data and rank merchants by net payout."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from tallyhouse.functions.measures import (
    location_or_unknown,
    format_location_label,
    round_to_cents,
)
from tallyhouse.operators.joins import lookup_join, anti_join
from tallyhouse.operators.ranking import rank
from tallyhouse.operators.results import LazyOutputs
from tallyhouse.plans.kyc.job import load_kyc_data
from tallyhouse.sources.csv import CsvSource, read_csv
from tallyhouse.sources.tables import table_schema

SETTLEMENT_TYPES = {"settlement_ts": "timestamp"}

# Status values for paid and in-progress settlements.
SUCCESS = "SUCCESS"
PENDING = "PENDING"


def define_settlement_schema() -> StructType:
    """Return the six-column schema of a raw settlement export, with the timestamp as a string."""
    return table_schema("settlements")


def load_settlements(
    spark: SparkSession, source: CsvSource, schema: StructType | None = None
) -> DataFrame:
    """Read settlement CSV files using the declared schema. A header mismatch fails the job."""
    return read_csv(
        spark, source, SETTLEMENT_TYPES, schema=schema or define_settlement_schema()
    )


def load_settlement_data(
    spark: SparkSession,
    settlements: CsvSource,
    merchants: CsvSource,
    schema: StructType | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Read the settlement and merchant CSVs into typed DataFrames."""
    return load_settlements(spark, settlements, schema), load_kyc_data(spark, merchants)


def net_amount() -> Column:
    """Return the gross amount minus the fee, or null if either is null."""
    return col("gross_amount") - col("fee_amount")


def filter_successful(settlements: DataFrame) -> DataFrame:
    """Filter to settlement rows with status ``SUCCESS``."""
    return settlements.filter(col("settlement_status") == SUCCESS)


def enrich_settlements(settlements: DataFrame, merchants: DataFrame) -> DataFrame:
    """Join each settlement to every matching merchant row, and add ``merchant_label`` and ``net_amount``."""
    joined = lookup_join(
        settlements, _add_merchant_label(merchants), "merchant_id", many_to_many=True
    )
    return joined.withColumn("net_amount", net_amount())


def _add_merchant_label(merchants: DataFrame) -> DataFrame:
    return merchants.withColumns(
        {
            "city": location_or_unknown("city"),
            "merchant_label": format_location_label("merchant_name", "city"),
        }
    )


def merchants_without_successful_settlement(
    merchants: DataFrame, settlements: DataFrame
) -> DataFrame:
    """Return merchants with no successful settlement, including those with no settlements or a null ID."""
    return anti_join(merchants, filter_successful(settlements), "merchant_id")


def rank_merchants_by_net_amount(enriched: DataFrame) -> DataFrame:
    """Rank all merchants by the net amount of their successful, enriched settlements.

    Returns one row per ``merchant_id`` and ``merchant_label``, with ``total_net_amount`` rounded to cents,
    ``settlement_count`` and ``settlement_rank``. Ties share a rank, and null totals rank last.
    """
    return _rank_totals(
        _aggregate_successful(enriched, "merchant_id", "merchant_label")
    )


def rank_merchants(settlements: DataFrame, merchants: DataFrame) -> DataFrame:
    """Compute the same ranking as ``rank_merchants_by_net_amount`` from unenriched settlements.

    Settlements are pre-aggregated to one row per merchant to keep the join small.
    """
    totals = _aggregate_successful(
        settlements.withColumn("net_amount", net_amount()), "merchant_id"
    )
    totals_by_label = (
        lookup_join(_add_merchant_label(merchants), totals, "merchant_id")
        .groupBy("merchant_id", "merchant_label")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("total_net_amount", "settlement_count")
            )
        )
    )
    return _rank_totals(totals_by_label)


def _aggregate_successful(settlements: DataFrame, *keys: str) -> DataFrame:
    agg_exprs = F.sum("net_amount").alias("total_net_amount"), count(
        "settlement_id"
    ).alias("settlement_count")
    return filter_successful(settlements).groupBy(*keys).agg(*agg_exprs)


def _rank_totals(totals: DataFrame) -> DataFrame:
    rounded = totals.withColumn("total_net_amount", round_to_cents("total_net_amount"))
    return rank(rounded, "total_net_amount", "settlement_rank")


@dataclass
class SettlementOutputs(LazyOutputs):
    """Settlement job outputs, each built lazily on first access."""

    _settlements: DataFrame
    _merchants: DataFrame

    @cached_property
    def enriched(self) -> DataFrame:
        """Settlements enriched with merchant details and net amounts."""
        return enrich_settlements(self._settlements, self._merchants)

    @cached_property
    def merchants_without_success(self) -> DataFrame:
        """Merchants with no successful settlement."""
        return merchants_without_successful_settlement(
            self._merchants, self._settlements
        )

    @cached_property
    def ranking(self) -> DataFrame:
        """Merchants ranked by net amount."""
        return rank_merchants(self._settlements, self._merchants)


def analyse(settlements: DataFrame, merchants: DataFrame) -> SettlementOutputs:
    """Return all job outputs for the typed settlement and merchant DataFrames."""
    return SettlementOutputs(settlements, merchants)


def run(
    spark: SparkSession, settlements: CsvSource, merchants: CsvSource
) -> SettlementOutputs:
    """Enrich a settlement CSV from a merchant CSV and rank all merchants by net amount."""
    return analyse(*load_settlement_data(spark, settlements, merchants))
