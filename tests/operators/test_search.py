from bisect import bisect_left

from pyspark.sql.functions import broadcast, col, lit, sequence

from tallyhouse.operators.search import count_smaller, downsample_array
from tallyhouse.sources.literal import create_dataframe
from tests.support import get_final_plan, collect_values


def test_count_smaller_matches_bisect_left_for_every_array_length(spark):
    rows = [
        ([i // 2 * 2 for i in range(size)], value)
        for size in range(12)
        for value in range(-1, 13)
    ]
    df = create_dataframe(
        spark, [*rows, (None, 1), ([0], None)], "ladder array<int>, value int"
    )
    expected = [bisect_left(sorted_values, value) for sorted_values, value in rows] + [
        0,
        0,
    ]
    assert (
        collect_values(
            count_smaller(df, "ladder", "value", "place", at_most=11), "place"
        )
        == expected
    )


def test_large_array_search_shares_codegen_stage_with_join(spark):
    sorted_array_df = spark.range(1).select(
        col("id").alias("key"), sequence("id", lit(200_000), lit(2)).alias("ladder")
    )
    joined_df = (
        spark.range(1_000)
        .withColumn("key", col("id") % 1)
        .join(broadcast(sorted_array_df), "key")
    )
    result = (
        count_smaller(joined_df, "ladder", "id", "place", at_most=100_001)
        .filter("place = 3")
        .select("id")
    )

    plan_lines = get_final_plan(result).splitlines()
    search_lines = plan_lines[
        next(i for i, line in enumerate(plan_lines) if "Filter" in line) :
    ]
    search_lines = search_lines[
        : next(i for i, line in enumerate(search_lines) if "BroadcastHashJoin" in line)
        + 1
    ]
    assert len({line[line.index("*(") : line.index(")")] for line in search_lines}) == 1
    assert collect_values(result, "id") == [5, 6]


def test_downsample_array_respects_max_length(spark):
    arrays = spark.range(1).select(
        *(downsample_array(sequence(lit(1), lit(size)), 3) for size in (3, 4, 10))
    )
    assert list(arrays.first()) == [[1, 2, 3], [1, 3], [1, 5, 9]]
