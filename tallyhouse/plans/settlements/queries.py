"""Payout reports over the raw ``settlements`` and ``merchants`` tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.conversion import convert_columns
from tallyhouse.plans.settlements import job, reports
from tallyhouse.plans.settlements.segments import segment_merchants
from tallyhouse.sources.tables import read_table


def _settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    return convert_columns(
        read_table(spark, data_dir, "settlements"), job.SETTLEMENT_TYPES
    )


def _read_merchant_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "merchants").select(
        "merchant_id", "merchant_name", "city", "risk_score"
    )


def settlement_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return settlements with a matching merchant, enriched with merchant details, label and net amount."""
    enriched = job.enrich_settlements(
        _settlements(spark, data_dir), _read_merchant_details(spark, data_dir)
    )
    return enriched.select(
        *job.define_settlement_schema().names,
        "merchant_name",
        "city",
        "risk_score",
        "merchant_label",
        "net_amount"
    )


def merchants_without_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return merchants that have never had a successful settlement."""
    merchants = _read_merchant_details(spark, data_dir)
    return job.merchants_without_successful_settlement(
        merchants, _settlements(spark, data_dir)
    )


def merchant_net_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all merchants by the net amount of their successful settlements."""
    return job.rank_merchants(
        _settlements(spark, data_dir), _read_merchant_details(spark, data_dir)
    )


def merchant_review_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total payout to each merchant with an open KYC review."""
    return reports.compute_review_exposure(
        read_table(spark, data_dir, "merchants"), _settlements(spark, data_dir)
    )


def merchant_payout_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each merchant's reported payouts against the total excluding duplicates and reversals."""
    return reports.reconcile_payouts(_settlements(spark, data_dir))


def merchant_monthly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank merchants by net amount within each month, and include their previous month's rank."""
    return reports.rank_merchants_by_month(_settlements(spark, data_dir))


def merchant_segments(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Segment merchants with successful settlements by payout frequency and amount."""
    return segment_merchants(_settlements(spark, data_dir), segments)


def settlement_unusual_amounts(
    spark: SparkSession, data_dir: str, days: int = 90, factor: float = 10
) -> DataFrame:
    """Return successful settlements that exceed ``factor`` times the merchant's trailing average amount."""
    return reports.find_unusual_amounts(_settlements(spark, data_dir), days, factor)
