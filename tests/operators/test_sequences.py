import random
from datetime import datetime, timedelta

from pyspark.sql.functions import col, lit

from tallyhouse.operators.sequences import (
    add_running_aggregates,
    as_of_join,
    flag_events_within,
    max_before,
    min_after,
    sum_before,
    add_rolling_sums,
)
from tallyhouse.sources.literal import create_dataframe
from tests.support import assert_same_rows

EPOCH = datetime(1970, 1, 1)
KEYS = ["hot"] * 5 + [None] * 3 + ["a", "b"]


def test_running_aggregates_match_brute_force(spark, at_scale):
    rng = random.Random(1)
    minutes = [*range(300), *(rng.randrange(300) for _ in range(100)), *[150] * 100]
    rows = [
        (
            rng.choice(KEYS),
            EPOCH + timedelta(minutes=minute),
            rng.choice([None, rng.randrange(-50, minute + 1)]),
        )
        for minute in minutes
    ]
    rng.shuffle(rows)
    expected = []
    for key, time, value in rows:
        preceding = [v for k, t, v in rows if k == key and t < time and v is not None]
        following = [v for k, t, v in rows if k == key and t > time and v is not None]
        expected.append(
            (
                key,
                time,
                value,
                sum(preceding),
                max(preceding, default=None),
                min(following, default=None),
            )
        )

    df = create_dataframe(spark, rows, "key string, time timestamp, value int")
    aggregates = {
        "total": sum_before("value"),
        "peak": max_before("value"),
        "trough": min_after("value"),
    }
    result = add_running_aggregates(df, ["key"], "time", aggregates)
    assert result.columns == ["key", "time", "value", "total", "peak", "trough"]
    assert_same_rows(result, expected)


def test_flag_events_within_matches_brute_force(spark, at_scale):
    rng = random.Random(2)
    window_duration = timedelta(minutes=30)

    def random_timestamp():
        near_boundary_offset = timedelta(
            minutes=10 * rng.randrange(-60, 60), microseconds=rng.choice([-1, 0, 0, 1])
        )
        return None if rng.random() < 0.05 else EPOCH + near_boundary_offset

    probes = [(rng.choice(KEYS), random_timestamp()) for _ in range(400)]
    events = [
        (rng.choice(KEYS), random_timestamp(), rng.choice([True, False, None]))
        for _ in range(150)
    ]
    expected = []
    for key, start in probes:
        matches = [
            severe
            for k, t, severe in events
            if key and k == key and start and t and start <= t < start + window_duration
        ]
        expected.append((key, start, bool(matches), any(matches)))

    result = flag_events_within(
        create_dataframe(spark, probes, "key string, start timestamp"),
        create_dataframe(spark, events, "key string, time timestamp, severe boolean"),
        "key",
        start="start",
        length=window_duration,
        event_time="time",
        flags={"any_event": lit(True), "severe_event": col("severe")},
    )
    assert {row[2:] for row in expected} == {
        (False, False),
        (True, False),
        (True, True),
    }
    assert_same_rows(result, expected)


def test_rolling_sums_include_window_start_and_keep_precision_after_large_values(
    spark, at_scale
):
    rng = random.Random(9)
    window_duration = timedelta(seconds=10)
    rows = [
        (
            rng.choice(KEYS),
            EPOCH + timedelta(seconds=rng.randrange(-40, 40)),
            rng.random(),
        )
        for _ in range(400)
    ]
    rows.append(("hot", EPOCH - timedelta(seconds=25), 1e30))
    df = create_dataframe(spark, rows, "key string, time timestamp, value double")
    expected = [
        (
            *row,
            sum(
                (
                    value
                    for key, time, value in rows
                    if key == row[0] and row[1] - window_duration <= time < row[1]
                ),
                0.0,
            ),
        )
        for row in rows
    ]
    assert_same_rows(
        add_rolling_sums(df, ["key"], "time", window_duration, {"total": col("value")}),
        expected,
    )


def test_as_of_join_selects_latest_state_at_or_before_each_row(spark, at_scale):
    rng = random.Random(10)
    times = [None, *(EPOCH + timedelta(microseconds=step) for step in range(30))]
    rows, states = (
        [(rng.choice(KEYS), rng.choice(times), i) for i in range(count)]
        for count in (300, 40)
    )

    def get_latest_state(key, time):
        candidates = (
            state[1:]
            for state in states
            if key and time and state[0] == key and state[1] and state[1] <= time
        )
        return max(candidates, default=(None, None))

    df = create_dataframe(spark, rows, "key string, time timestamp, number int")
    joined_df = as_of_join(
        df,
        create_dataframe(spark, states, "key string, since timestamp, state int"),
        "key",
        time="time",
        since="since",
    )
    assert_same_rows(joined_df, [(*row, *get_latest_state(*row[:2])) for row in rows])
