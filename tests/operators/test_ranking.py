import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, dense_rank, desc, lit

from tallyhouse.operators.ranking import (
    latest_per_key,
    rank,
    sorted_distinct_values,
    top_groups,
    top_n,
    top_n_per_group,
)
from tallyhouse.operators.slices import assign_slices
from tallyhouse.sources.literal import create_dataframe
from tallyhouse.sources.scratch import materialize
from tests.support import assert_same_rows, get_final_plan, collect_rows, collect_values

VALUE_POOLS = {
    "all_equal": [1.0],
    "long_ties": [1.0] * 6 + [None] * 4 + [0.0, -0.0, 2.5, float("nan"), float("inf")],
    "few_ties": [None, *map(float, range(300))],
}


@pytest.mark.parametrize("pool", VALUE_POOLS)
@pytest.mark.parametrize(
    ("within", "ascending"), [([], False), (["team"], True)], ids=["whole", "grouped"]
)
@pytest.mark.parametrize("dense", [False, True], ids=["gaps", "dense"])
def test_rank_matches_builtin_window_function(
    spark, at_scale, pool, within, ascending, dense
):
    rng = random.Random(pool)
    teams = ["hot"] * 5 + [None] * 3 + ["a", "b"]
    rows = [(i, rng.choice(teams), rng.choice(VALUE_POOLS[pool])) for i in range(400)]
    df = create_dataframe(spark, rows, "id int, team string, score double")
    window = Window.partitionBy(*within).orderBy(
        asc("score") if ascending else desc("score")
    )
    expected_df = df.withColumn(
        "place", (dense_rank() if dense else F.rank()).over(window)
    )
    ranked_df = rank(
        df, "score", "place", within=within, dense=dense, ascending=ascending
    )
    assert ranked_df.dtypes == expected_df.dtypes
    assert_same_rows(ranked_df, expected_df)


def test_hot_value_in_single_group_is_spread_across_slices(spark, at_scale):
    duplicates_df = spark.range(16_000, numPartitions=16).select(
        lit("hot").alias("team"), lit(1.0).alias("score")
    )
    slices = assign_slices(materialize(duplicates_df), ["team"], "score")
    sizes = collect_values(slices.groupBy("_slice", "_salt").count(), "count")
    assert sum(sizes) == 16_000
    assert max(sizes) <= 3_000


def test_top_n_breaks_ties_and_sorts_null_scores_last(spark):
    df = create_dataframe(
        spark,
        [("b", 5), ("a", 5), (None, 5), ("z", None), ("c", -1)],
        "name string, score int",
    )
    assert collect_values(top_n(df, 2, "score", ["name"]), "name") == [None, "a"]
    assert collect_values(top_n(df, 9, "score", ["name"]), "name") == [
        None,
        "a",
        "b",
        "c",
        "z",
    ]
    assert collect_rows(top_n(df.limit(0), 2, "score", ["name"])) == []


def test_top_groups_avoids_global_sort(spark):
    top_df = top_groups(
        spark.range(100).withColumn("key", col("id") % 7), 2, "key", total=F.sum("id")
    )
    assert collect_rows(top_df) == [(1, 750), (0, 735)]
    assert "TakeOrderedAndProject" in get_final_plan(top_df)


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(100).select(
        "id", (col("id") % 2).alias("team"), (col("id") % 10).alias("score")
    )
    top_df = top_n_per_group(df, 2, "score", ["id"], within=["team"], position="place")
    assert_same_rows(top_df, [(8, 0, 8, 1), (18, 0, 8, 2), (9, 1, 9, 1), (19, 1, 9, 2)])
    assert "row_number(), 2, Partial" in get_final_plan(top_df)


def test_latest_per_key_takes_all_columns_from_one_row(spark):
    rows = [
        ("x", "a", 1),
        ("a", "a", 2),
        ("z", "a", None),
        ("p", "b", None),
        ("q", "b", None),
        ("n", None, 1),
    ]
    df = create_dataframe(spark, rows, "note string, key string, time int")
    assert_same_rows(
        latest_per_key(df, ["key"], ["time"]),
        [("a", "a", 2), ("q", "b", None), ("n", None, 1)],
    )


def test_sorted_distinct_values_uses_code_point_order(spark, at_scale):
    names = [None, "", " a", "Z", "a", "é", "é", "～", "😀"]
    df = create_dataframe(spark, [(name,) for name in names[::-1] * 3], "name string")
    assert collect_values(sorted_distinct_values(df, "name"), "name") == names
    assert collect_rows(sorted_distinct_values(df, "name", "position")) == [
        (name, i) for i, name in enumerate(names, 1)
    ]
