import random

import pytest
from pyspark.sql.functions import col, greatest, lit, spark_partition_id, when

from tallyhouse.operators.joins import flag_matching_keys, lookup_join, anti_join
from tallyhouse.session import (
    changed_settings,
    estimated_bytes,
    fits_broadcast,
    fits_one_partition,
)
from tallyhouse.sources.literal import create_dataframe
from tallyhouse.sources.scratch import materialize
from tests.support import assert_same_rows, get_final_plan, collect_values


def make_skewed_df(spark, value_column, hot_key, num_rows):
    rng = random.Random(num_rows)
    rows = [
        (rng.choice([hot_key, None, rng.randrange(40)]), rng.randrange(2), i % 5)
        for i in range(num_rows)
    ]
    return create_dataframe(spark, rows, f"key int, part int, {value_column} int")


def largest_partition_share(df):
    sizes = collect_values(
        df.select(spark_partition_id().alias("task")).groupBy("task").count(), "count"
    )
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, at_scale, how):
    facts = make_skewed_df(spark, "fact", 1, 300)
    lookup = make_skewed_df(spark, "detail", 2, 60)
    salted_df = lookup_join(facts, lookup, ["key", "part"], how)
    expected_df = facts.join(lookup, ["key", "part"], how)
    assert salted_df.columns == expected_df.columns
    assert_same_rows(salted_df, expected_df)


def test_hot_key_on_both_sides_produces_each_pair_once(spark, at_scale):
    facts = make_skewed_df(spark, "fact", 1, 200)
    lookup = make_skewed_df(spark, "detail", 1, 60).drop("part")
    assert_same_rows(
        lookup_join(facts, lookup, "key", many_to_many=True), facts.join(lookup, "key")
    )


@pytest.mark.parametrize("hot_key", [0, None])
def test_duplicate_hot_key_rows_are_spread_across_partitions(spark, at_scale, hot_key):
    facts = spark.range(48_000, numPartitions=24).select(
        when(col("id") % 3 > 0, hot_key).otherwise(col("id"))
    )
    facts = facts.toDF("key")
    lookup = spark.range(48_000).groupBy(col("id").alias("key")).count()
    assert largest_partition_share(facts.repartition("key")) > 0.66
    assert (
        largest_partition_share(
            lookup_join(facts, lookup, "key", "left").filter(
                "count IS NULL OR count > 0"
            )
        )
        < 0.35
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_many_to_many_join_spreads_adjacent_duplicates_across_partitions(
    spark, broadcast_limit
):
    def make_join_input(num_hot_rows):
        return spark.range(40_000, numPartitions=8).select(
            greatest("id", lit(num_hot_rows - 1)).alias("key")
        )

    lookup = make_join_input(2_000).select(
        when(col("key") == 1_999, 3_999).otherwise(col("key") + 2_000).alias("key")
    )
    with changed_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        joined_df = lookup_join(
            make_join_input(4_000), lookup, "key", many_to_many=True
        )
        assert joined_df.count() == 4_000 * 2_000 + 36_000
        assert largest_partition_share(joined_df) < 1 / 3


def test_highly_compressible_duplicates_are_not_treated_as_small_table(spark):
    duplicates_df = materialize(spark.range(5_000_000).select(lit("same").alias("key")))
    assert estimated_bytes(duplicates_df) < 100_000
    assert not fits_broadcast(duplicates_df) and not fits_one_partition(duplicates_df)


def test_small_lookup_is_broadcast_without_shuffling_facts(spark):
    plan = get_final_plan(
        lookup_join(
            make_skewed_df(spark, "fact", 1, 300),
            make_skewed_df(spark, "detail", 2, 60),
            ["key", "part"],
        )
    )
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_rejects_join_types_incompatible_with_salting(spark):
    df = spark.range(1)
    with pytest.raises(ValueError, match="how must be"):
        lookup_join(df, df, "id", "full")
    with pytest.raises(ValueError, match="inner join"):
        lookup_join(df, df, "id", "left", many_to_many=True)


def test_membership_joins_neither_duplicate_rows_nor_match_null_keys(spark):
    df = create_dataframe(spark, [(1,), (1,), (2,), (None,)], "key int")
    lookup = create_dataframe(spark, [(1,), (1,), (None,)], "key int")
    assert_same_rows(
        flag_matching_keys(df, lookup, "key", "flag"),
        [(1, True), (1, True), (2, None), (None, None)],
    )
    assert_same_rows(anti_join(df, lookup, "key"), [(2,), (None,)])
