"""Compute ad engagement metrics and aggregate delivery and spend per campaign."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tallyhouse.functions.measures import bucketize, safe_divide
from tallyhouse.operators.conversion import convert_columns
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import top_n
from tallyhouse.sources.csv import ID, CsvSource, read_csv

IMPRESSION_TYPES = {
    "impression_ts": "timestamp",
    "watched_seconds": "double",
    "ad_length_seconds": "double",
    "spend_amount": "double",
    "clicked": "string",
    "delivery_status": "string",
}

# The delivery status of a served ad, and the values of the ``clicked`` flag.
DELIVERED = "DELIVERED"
CLICKED, NOT_CLICKED = "Y", "N"

# Minimum watch percentage for each engagement band.
ENGAGEMENT_BANDS = {"High": 80, "Medium": 40}
LOWEST_BAND = "Low"

TOTAL_COLUMNS = ("impression_count", "total_spend", "click_count")


def load_ad_impressions(spark: SparkSession, source: CsvSource) -> DataFrame:
    """Read the impression CSV and cast the timestamp, duration and spend columns."""
    return read_csv(
        spark, source, IMPRESSION_TYPES | {"impression_id": ID, "campaign_id": ID}
    )


def join_campaign_metadata(impressions: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Join campaign metadata to impressions, dropping rows with no matching campaign."""
    return lookup_join(impressions, campaigns, "campaign_id")


def add_engagement_metrics(impressions: DataFrame) -> DataFrame:
    """Add ``watch_pct`` (0 for ads without a positive length) and ``engagement_band``."""
    watch_pct = safe_divide("watched_seconds", "ad_length_seconds") * 100
    return impressions.withColumns(
        {
            "watch_pct": watch_pct,
            "engagement_band": bucketize(watch_pct, ENGAGEMENT_BANDS, LOWEST_BAND),
        }
    )


def filter_delivered(impressions: DataFrame) -> DataFrame:
    """Return only delivered impressions."""
    return impressions.filter(col("delivery_status") == DELIVERED)


def deduplicate_delivered(impressions: DataFrame, *columns: str) -> DataFrame:
    """Select ``impression_id`` and ``columns`` from delivered impressions and drop duplicate rows."""
    return filter_delivered(impressions).select("impression_id", *columns).distinct()


def aggregate_totals(impressions: DataFrame, *keys: str) -> DataFrame:
    """Compute ``impression_count``, ``total_spend`` and ``click_count`` per key, for batch or streaming input."""
    aggregates = (
        count("impression_id"),
        F.sum("spend_amount"),
        count_if(col("clicked") == CLICKED),
    )
    return impressions.groupBy(*keys).agg(
        *(expr.alias(name) for expr, name in zip(aggregates, TOTAL_COLUMNS))
    )


def campaign_performance_summary(impressions: DataFrame) -> DataFrame:
    """Aggregate delivered impressions per campaign. The input must already include ``campaign_name``."""
    return aggregate_totals(
        filter_delivered(impressions), "campaign_id", "campaign_name"
    )


def summarise_campaigns(impressions: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Aggregate delivered impressions before adding campaign names, so only one row per campaign is joined."""
    return with_campaign_names(
        aggregate_totals(filter_delivered(impressions), "campaign_id"), campaigns
    )


def with_campaign_names(totals: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Add ``campaign_name`` to the totals, dropping rows with no matching campaign."""
    return totals.join(campaigns, "campaign_id").select(
        "campaign_id", "campaign_name", *TOTAL_COLUMNS
    )


def top_n_campaigns_by_spend(summary: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` campaigns by spend rounded to six decimals, breaking ties by smallest id."""
    return top_n(summary, n, F.round("total_spend", 6), ties=["campaign_id"])


class AdOutputs(NamedTuple):
    """Per-impression engagement for known campaigns, campaign totals, and the top campaigns by spend."""

    engagement: DataFrame
    campaign_summary: DataFrame
    top_campaigns: DataFrame


def analyse(
    impressions: DataFrame, campaigns: DataFrame, campaign_count: int = 10
) -> AdOutputs:
    """Compute all outputs from typed impressions and their campaigns."""
    summary = summarise_campaigns(impressions, campaigns)
    engagement = add_engagement_metrics(join_campaign_metadata(impressions, campaigns))
    return AdOutputs(
        engagement, summary, top_n_campaigns_by_spend(summary, campaign_count)
    )


def run(
    spark: SparkSession,
    impressions: CsvSource,
    campaigns: CsvSource,
    campaign_count: int = 10,
) -> AdOutputs:
    """Summarise an impression CSV per campaign and report the top campaigns by spend."""
    campaign_lookup = read_csv(
        spark, campaigns, {"campaign_id": ID, "campaign_name": "string"}
    )
    # The join key needs the same type on both sides. Ids that can't be cast to the lookup's type match no campaign.
    id_type = dict(campaign_lookup.select("campaign_id").dtypes)
    return analyse(
        convert_columns(load_ad_impressions(spark, impressions), id_type),
        campaign_lookup,
        campaign_count,
    )
