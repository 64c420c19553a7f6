"""Approximations with guaranteed error bounds, computed from bounded-size sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    isnotnull,
    lit,
    spark_partition_id,
    struct,
    when,
)

from tallyhouse.functions.aggregates import estimate_quantiles
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.search import count_smaller
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.scratch import materialize

# A frequent-items sketch tracking m items has a count error of at most 2.625/m of its input rows, and
# reports every item whose count exceeds twice that bound.
_SKETCH_ERROR_FACTOR = 2 * 2.625
# Fraction of the percent rank error budget given to the quantile sketch. The rest covers the quantile spacing.
_SKETCH_SHARE = 0.1


def find_frequent_keys(
    df: DataFrame, key: str, min_share: float, error: float
) -> DataFrame:
    """Find the keys that account for at least ``min_share`` of the rows with a non-null key.

    Returns the key, ``approx_rows`` and the exact ``total_rows``. No key below ``min_share - error`` is
    reported, and counts are accurate to within ``error / 2`` times the total.

    Per-task sketches are merged in several groups to avoid a single-task bottleneck, then their counts are summed.
    """
    max_items_tracked = lit(math.ceil(_SKETCH_ERROR_FACTOR / (error / 2)))
    merge_group = spark_partition_id() % shuffle_partitions(df.sparkSession)
    partial_counts = materialize(
        df.filter(col(key).isNotNull())
        .select(key, merge_group.alias("_group"))
        .groupBy("_group")
        .agg(
            call_function(
                "approx_top_k", col(key), max_items_tracked, max_items_tracked
            ).alias("items"),
            count("*").alias("rows"),
        )
    )
    return (
        partial_counts.select(inline("items"))
        .groupBy(col("item").alias(key))
        .agg(F.sum("count").alias("approx_rows"))
        .withColumn("total_rows", partial_counts.agg(F.sum("rows")).scalar())
        .filter(col("approx_rows") >= (min_share - error / 2) * col("total_rows"))
    )


def add_approx_percent_rank(
    df: DataFrame, value_col: str, group_col: str, output_col: str, error: float = 0.01
) -> DataFrame:
    """Add the fraction of each row's group with a smaller value, to within ``error``. Null keys form their own group.

    To avoid sorting the rows, each value is located by binary search in its group's evenly spaced quantiles.
    Ranks are monotonic: equal values get equal ranks, and a larger value never gets a lower rank.
    """
    if not 0 < error < 1:
        raise ValueError("error must lie between 0 and 1")
    num_buckets = 2 ** math.ceil(-math.log2(error * (1 - _SKETCH_SHARE)))
    quantiles = estimate_quantiles(
        value_col,
        [i / num_buckets for i in range(1, num_buckets)],
        error * _SKETCH_SHARE,
    )

    keyed_df = df.withColumn("_group", struct(group_col))
    # Quantile sketches depend on merge order, so materialize them to give every task the same quantiles.
    quantiles_df = materialize(
        keyed_df.groupBy("_group").agg(quantiles.alias("_ladder"))
    )
    bucketed_df = count_smaller(
        lookup_join(keyed_df, quantiles_df, "_group"),
        "_ladder",
        value_col,
        "_rung",
        at_most=num_buckets - 1,
    )
    return bucketed_df.select(
        *df.columns,
        when(isnotnull(value_col), col("_rung") / num_buckets).alias(output_col)
    )
