from datetime import date, datetime

from pyspark.sql.functions import lit

from tallyhouse.operators import profiling, quality, results
from tallyhouse.operators.conversion import convert_columns
from tallyhouse.sources.literal import create_dataframe
from tests.support import assert_same_rows, collect_rows


def test_typed_columns_convert_as_utc_in_any_session_time_zone(spark, at_scale):
    near_midnight = datetime(2025, 3, 1, 0, 30, 0, 5)
    df = create_dataframe(
        spark,
        [(date(2025, 3, 1), near_midnight, 2**40)],
        "Day date, time timestamp, big bigint",
    )
    df = df.withColumn(
        "zoneless", lit("2025-11-02 01:30:00.000001").cast("timestamp_ntz")
    )
    converted_df = convert_columns(
        df, {"day": "timestamp", "time": "date", "big": "int", "zoneless": "timestamp"}
    )
    assert collect_rows(converted_df) == [
        (
            datetime(2025, 3, 1),
            date(2025, 3, 1),
            None,
            datetime(2025, 11, 2, 1, 30, 0, 1),
        )
    ]


def test_infers_narrowest_type_that_fits_all_values(spark):
    samples = [
        ("int", ["1", "-2147483648", None]),
        ("bigint", ["1", "2147483648", "+3"]),
        ("double", ["1", "2.5", "1.0E7"]),
        ("double", ["1", "9223372036854775808", "NaN"]),
        ("date", ["2025-01-01", None, "2024-02-29"]),
        ("timestamp", ["2025-01-01", "2025-01-01T10:00:00.5Z", None]),
        ("string", ["2025-01-01", "2025-02-30", "2025-01-02"]),
        ("string", ["2025-01-01", "2025", None]),
        ("string", ["1", "1d", "2"]),
        ("string", [None, None, None]),
    ]
    schema = ", ".join(f"`c.{i}` string" for i in range(len(samples)))
    df = create_dataframe(spark, zip(*(values for _, values in samples)), schema)
    expected = [
        (f"c.{i}", i + 1, data_type, values.count(None))
        for i, (data_type, values) in enumerate(samples)
    ]
    assert_same_rows(profiling.infer_column_types(df), expected)


def test_cast_outcome_counts_sum_to_row_count(spark):
    df = create_dataframe(
        spark, [("7",), (" 8 ",), ("",), ("9.0",), ("x",), (None,)], "n string"
    )
    assert collect_rows(profiling.count_cast_outcomes(df, {"n": "int"})) == [
        ("n", 1, 2, 3)
    ]


def test_code_variants_differ_only_by_case_or_surrounding_spaces(spark):
    df = create_dataframe(
        spark,
        [("Paid",), ("PAID",), ("Paid ",), ("Unpaid",), ("",), (None,)],
        "status string",
    )
    counts = profiling.count_code_variants(df, {"status": ["Paid", "Open"]})
    assert collect_rows(counts) == [("status", "Paid", 1, 2), ("status", "Open", 0, 0)]


def test_distinguishes_duplicates_from_conflicts_when_only_null_position_differs(spark):
    rows = [(1, "x", None)] * 3 + [
        (2, "x", None),
        (2, None, "x"),
        (None, "a", "b"),
        (None, "a", "b"),
        (None, "", ""),
    ]
    df = create_dataframe(spark, rows, "key int, one string, other string")
    assert collect_rows(profiling.count_duplicates(df, "key")) == [(8, 3, 3, 1)]


def test_join_key_counts(spark):
    facts = create_dataframe(
        spark, [(key,) for key in (None, None, 9, 1, 1, 1, 2)], "key int"
    )
    lookup = create_dataframe(
        spark, [(key,) for key in (None, None, 1, 1, 2, 3, 3, 4, 5)], "key int"
    )
    assert collect_rows(profiling.profile_join_keys(facts, lookup, "key")) == [
        (2, 1, 4, 7, 2, 3)
    ]


def test_drops_incomplete_rows_and_reports_invalid_columns(spark):
    rows = [("", "1", 1.0), (None, "x", 2.0), ("a", None, float("nan"))]
    df = create_dataframe(spark, rows, "id string, n string, x double")
    assert collect_rows(quality.drop_incomplete(df, ["id", "x"])) == [("", "1", 1.0)]
    types = {"id": "string", "n": "int", "x": "double"}
    violations_df = df.select(
        quality.missing_columns(df, types), quality.uncastable_columns(df, types)
    )
    assert collect_rows(violations_df) == [("", ""), ("id,n", "n"), ("n,x", "")]


def test_collects_small_results_as_python_values(spark):
    df = create_dataframe(spark, [(None, 1.5), ("b", 2.0)], "name string, value double")
    empty_df = df.limit(0)
    default = {"name": "", "value": 0.0}
    assert results.first_or_default(df) == (None, 1.5)
    assert results.first_or_default(df.select("value")) == 1.5
    assert results.first_or_default(empty_df, ("", 0.0)) == ("", 0.0)
    assert results.first_as_dict(results.row_or_default(df.limit(1), default)) == {
        "name": None,
        "value": 1.5,
    }
    assert results.first_as_dict(results.row_or_default(empty_df, default)) == default
    assert list(results.iter_values(df)) == [None, "b"]
