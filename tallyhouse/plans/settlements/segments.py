"""Cluster merchants by settlement frequency and amount."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, isnotnull, log

from tallyhouse.functions.measures import finite_or_null, zero_if_null
from tallyhouse.operators.learning import fit_kmeans, aggregate_into_bins
from tallyhouse.plans.settlements.job import filter_successful
from tallyhouse.sources.scratch import materialize

# Centroids are fitted on bins of merchants whose counts and amounts are within about 5% of each other.
_BIN_WIDTH = 0.05


def segment_merchants(settlements: DataFrame, num_segments: int = 5) -> DataFrame:
    """Assign a ``segment`` to each merchant with payouts, using k-means on payout count and mean amount.

    Both features span orders of magnitude, so they are log-transformed. Refunds are excluded. Segment 0 contains
    the merchants with the lowest settlement frequency.
    """
    profiles = materialize(
        filter_successful(settlements)
        .filter(isnotnull("merchant_id") & (col("gross_amount") > 0))
        .groupBy("merchant_id")
        .agg(
            count("*").alias("settlement_count"),
            avg("gross_amount").alias("avg_gross_amount"),
        )
    )
    features = {
        "log_count": log("settlement_count"),
        "log_amount": zero_if_null(finite_or_null(log("avg_gross_amount"))),
    }
    with_features = profiles.withColumns(features)
    bins = aggregate_into_bins(with_features, dict.fromkeys(features, _BIN_WIDTH))
    cluster_id = fit_kmeans(
        bins, [col(name) for name in features], num_segments, col("weight")
    )
    return with_features.withColumn("segment", cluster_id).drop(*features)
