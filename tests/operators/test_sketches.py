import random
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, lit, when

from tallyhouse.functions.aggregates import estimate_distinct_count, estimate_quantiles
from tallyhouse.operators.sketches import add_approx_percent_rank, find_frequent_keys
from tallyhouse.sources.literal import create_dataframe
from tests.support import assert_same_rows, collect_rows


def test_finds_frequent_keys_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1_000
    key = (
        when(bucket < 300, -1)
        .when(bucket < 305, -2)
        .when(bucket < 308, -3)
        .otherwise(col("id"))
    )
    df = spark.range(1_000_000, numPartitions=20).select(key.alias("key"))
    df = df.union(spark.range(500_000).select(lit(None)))

    actual = collect_rows(find_frequent_keys(df, "key", min_share=0.005, error=0.001))
    assert {key: count for key, count, _ in actual} == pytest.approx(
        {-1: 300_000, -2: 5_000}, abs=500
    )
    assert {total for _, _, total in actual} == {1_000_000}


def test_approx_percent_rank_is_monotonic_and_within_tolerance(spark, at_scale):
    rng = random.Random(5)
    groups = {
        "spread": [rng.gauss(0, 1) for _ in range(30_000)],
        "tied": [rng.choice([1.0, 1.0, 1.0, 2.0, 3.0]) for _ in range(500)],
        "single": [4.0],
        None: [-1.0, 0.0, 7.0],
    }
    rows = [(group, value) for group, values in groups.items() for value in values]
    actual = collect_rows(
        add_approx_percent_rank(
            create_dataframe(spark, rows, "kind string, value double"),
            "value",
            "kind",
            "standing",
        )
    )
    assert_same_rows([row[:2] for row in actual], rows)
    for group, values in groups.items():
        values.sort()
        value_ranks = sorted(
            {(value, rank) for kind, value, rank in actual if kind == group}
        )
        assert len(value_ranks) == len(set(values))
        assert [rank for _, rank in value_ranks] == sorted(
            rank for _, rank in value_ranks
        )
        for value, rank in value_ranks:
            assert bisect_left(values, value) / len(values) - 0.01 <= rank
            assert rank <= bisect_right(values, value) / len(values) + 0.01


def test_distinct_count_estimates_are_within_tolerance(spark):
    cardinalities = [1, 50, 5_000, 200_000]
    estimates = spark.range(400_000).agg(
        estimate_distinct_count(lit(None).cast("bigint")),
        *(estimate_distinct_count(col("id") % n) for n in cardinalities),
    )
    assert list(collect_rows(estimates)[0]) == pytest.approx(
        [0, *cardinalities], rel=0.04
    )


def test_quantile_error_bound_holds_after_merging_many_sketches(spark):
    row_count = 1_000_003
    probabilities = [0.5, 0.9, 0.99]
    ranks_df = spark.range(row_count, numPartitions=100).select(
        (col("id") * 7_919 % row_count + 1).alias("place")
    )
    [(estimates,)] = collect_rows(
        ranks_df.agg(estimate_quantiles("place", probabilities, error=0.0005))
    )
    assert estimates == pytest.approx(
        [p * row_count for p in probabilities], abs=0.0005 * row_count + 1
    )
