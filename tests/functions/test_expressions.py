from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from tallyhouse.functions import aggregates, columns, measures, times
from tallyhouse.sources.literal import create_dataframe
from tests.support import collect_rows

pytestmark = pytest.mark.usefixtures("at_scale")


def at(minute, second=0, micros=0):
    return datetime(2025, 5, 1, 12, minute, second, micros)


def test_elapsed_time_is_clamped_and_truncated_to_seconds(spark):
    pairs = [
        (at(0), at(30)),
        (at(30), at(0)),
        (None, at(0)),
        (at(0), None),
        (at(0, 0, 900_000), at(0, 30, 100_000)),
    ]
    df = create_dataframe(spark, pairs, "a timestamp, b timestamp")
    elapsed_df = df.select(
        times.elapsed("a", "b", times.MINUTE),
        times.elapsed("a", "b", times.MINUTE, null_as_zero=True),
    )
    assert collect_rows(elapsed_df) == [
        (30, 30),
        (0, 0),
        (None, 0),
        (None, 0),
        (0.5, 0.5),
    ]


def test_date_parts_use_utc(spark):
    timestamps = [
        datetime(2025, 3, 1, 0, 10),
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
        None,
    ]
    month = times.month_start(times.utc_date("t"))
    parts_df = create_dataframe(
        spark, [(ts,) for ts in timestamps], "t timestamp"
    ).select(
        times.utc_date("t"),
        month,
        times.midnight(month),
        times.hour_start("t"),
        times.hour_of_day("t"),
    )
    assert collect_rows(parts_df) == [
        (
            date(2025, 3, 1),
            date(2025, 3, 1),
            datetime(2025, 3, 1),
            datetime(2025, 3, 1),
            0,
        ),
        (
            date(1969, 12, 31),
            date(1969, 12, 1),
            datetime(1969, 12, 1),
            datetime(1969, 12, 31, 23),
            23,
        ),
        (None,) * 5,
    ]


def test_bucketize_includes_lower_bounds_regardless_of_order(spark):
    df = create_dataframe(
        spark, [(80.0,), (79.99,), (40.0,), (39.99,), (None,)], "x double"
    )
    bucketed_df = df.select(measures.bucketize("x", {"mid": 40, "top": 80}, "low"))
    assert collect_rows(bucketed_df) == [
        ("top",),
        ("mid",),
        ("mid",),
        ("low",),
        ("low",),
    ]


def test_ratios_handle_zero_null_and_negative_denominators(spark):
    df = create_dataframe(
        spark,
        [(1, 4), (1, 0), (1, None), (1, -2), (None, 4), (None, 0)],
        "a int, b int",
    )
    ratios_df = df.select(measures.percent_of("a", "b"), measures.safe_divide("a", "b"))
    assert collect_rows(ratios_df) == [
        (25, 0.25),
        (None, 0),
        (None, 0),
        (-50, 0),
        (None, None),
        (None, 0),
    ]


def test_location_label_fills_nulls_but_not_empty_strings(spark):
    df = create_dataframe(
        spark,
        [("A", "B"), ("A", None), (None, None), ("A", "")],
        "name string, place string",
    )
    labels_df = df.select(measures.format_location_label("name", "place"))
    assert collect_rows(labels_df) == [
        ("A - B",),
        ("A - Unknown",),
        ("Unknown",),
        ("A - ",),
    ]


def test_non_finite_values_become_null(spark):
    df = create_dataframe(
        spark, [(-1.5,), (float("nan"),), (float("-inf"),)], "x double"
    )
    assert collect_rows(df.select(measures.finite_or_null("x"))) == [
        (-1.5,),
        (None,),
        (None,),
    ]


def test_handles_column_names_with_dots_and_backticks(spark):
    df = create_dataframe(spark, [(1, None)], "a int, b int").toDF("a.b", "c`d")
    null_column_names = columns.concat_matching_names(
        {name: columns.as_column(name).isNull() for name in df.columns}
    )
    assert collect_rows(df.select(columns.all_not_null("a.b"), null_column_names)) == [
        (True, "c`d")
    ]


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([("b", 2), ("a", 2), ("c", 1)], ("a", 2)),
        ([("a", 2), (None, 2)], (None, 2)),
        ([("a", None), ("b", -5)], ("b", -5)),
        ([("b", None), ("a", None)], ("a", None)),
        ([("barred", 9), ("a", 1)], ("a", 1)),
    ],
)
def test_leader_selects_max_eligible_value_and_breaks_ties_by_name(
    spark, rows, expected
):
    top = aggregates.leader("name", "value", among=~col("name").eqNullSafe("barred"))
    assert collect_rows(
        create_dataframe(spark, rows, "name string, value int").agg(
            top["name"], top["value"]
        )
    ) == [expected]


def test_hour_aggregates_avoid_floating_point_error(spark):
    assert 0.1 + 0.2 != 0.3
    df = create_dataframe(
        spark,
        [("a", 0.1), ("a", 0.2), ("b", 0.3), ("b", 0.0)],
        "key string, hours double",
    )
    totals_df = (
        df.groupBy("key")
        .agg(aggregates.total_hours("hours"), aggregates.mean_hours("hours"))
        .drop("key")
    )
    assert collect_rows(totals_df) == [(0.3, 0.15)] * 2
