"""Reports on click-through rate by engagement, duplicate billing and high-traffic campaigns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when

from tallyhouse.functions.measures import zero_if_null, percent_of
from tallyhouse.operators.sketches import find_frequent_keys
from tallyhouse.plans.ads.job import (
    CLICKED,
    add_engagement_metrics,
    filter_delivered,
    deduplicate_delivered,
    aggregate_totals,
)


def compute_band_click_rates(impressions: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Compute click-through rate and cost per click by known campaign and engagement band, after deduplication."""
    keys = ["campaign_id", "engagement_band"]
    deduplicated = deduplicate_delivered(
        add_engagement_metrics(impressions), *keys, "spend_amount", "clicked"
    )
    band_totals = aggregate_totals(deduplicated, *keys).join(
        campaigns, "campaign_id", "left_semi"
    )
    return band_totals.select(
        *keys,
        "impression_count",
        "click_count",
        percent_of("click_count", "impression_count").alias("click_pct"),
        try_divide(zero_if_null("total_spend"), "click_count").alias("cost_per_click"),
    )


def compute_duplicate_billing(
    impressions: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Compute the overcounted impressions, spend and clicks to credit to each known campaign with duplicates."""
    duplicates = (
        filter_delivered(impressions)
        .groupBy("impression_id", "campaign_id", "spend_amount", "clicked")
        .agg((count("*") - 1).alias("surplus"))
        .filter(col("surplus") > 0)
    )
    credits = duplicates.groupBy("campaign_id").agg(
        F.sum("surplus").alias("surplus_impressions"),
        zero_if_null(F.sum(col("surplus") * col("spend_amount"))).alias(
            "surplus_spend"
        ),
        zero_if_null(F.sum(when(col("clicked") == CLICKED, col("surplus")))).alias(
            "surplus_clicks"
        ),
    )
    return credits.join(campaigns, "campaign_id", "left_semi")


def find_high_traffic_campaigns(
    impressions: DataFrame, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Return estimated row counts for campaigns with at least ``min_share`` of all traffic, including unknown ones."""
    return find_frequent_keys(impressions, "campaign_id", min_share, error)
