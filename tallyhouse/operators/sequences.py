"""Lookback and lookahead operators over each key's events that run in linear time, even for hot keys."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tallyhouse.functions.columns import ColumnOrName, all_not_null, as_column
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.slices import (
    MAX,
    MIN,
    SUM,
    Combiner,
    RunningAggregate,
    compute_sliced_windows,
)

# Sort key for null timestamps, in epoch microseconds. Sorts before every valid timestamp.
_NULL_TIME_SENTINEL = -(2**62)


def add_running_aggregates(
    df: DataFrame,
    within: Sequence[str],
    time: str,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add named columns defined with ``sum_before``, ``max_before`` and ``min_after``, using a single shuffle.

    Each covers the rows in the same group with a strictly earlier or later timestamp, so ties are excluded.
    Null timestamps sort first. The input is materialized eagerly; see ``compute_sliced_windows``.
    """
    with_sort_key = df.withColumn(
        "_position", coalesce(unix_micros(time), lit(_NULL_TIME_SENTINEL))
    )
    return compute_sliced_windows(with_sort_key, within, "_position", aggregates).drop(
        "_position"
    )


def sum_before(value: ColumnOrName) -> RunningAggregate:
    """Build a running sum over earlier rows, which is 0 if they have no non-null values."""
    return _exclusive_running_aggregate(as_column(value), SUM, descending=False)


def max_before(value: ColumnOrName) -> RunningAggregate:
    """Build a running maximum over earlier rows, which is null if they have no non-null values."""
    return _exclusive_running_aggregate(as_column(value), MAX, descending=False)


def min_after(value: ColumnOrName) -> RunningAggregate:
    """Build a running minimum over later rows, which is null if they have no non-null values."""
    return _exclusive_running_aggregate(as_column(value), MIN, descending=True)


def _exclusive_running_aggregate(
    value: Column, combiner: Combiner, descending: bool
) -> RunningAggregate:
    def aggregate_preceding(window: WindowSpec) -> Column:
        return combiner.over_rows(value).over(
            window.rangeBetween(Window.unboundedPreceding, -1)
        )

    return RunningAggregate(
        aggregate_preceding, combiner.over_rows(value), combiner, descending
    )


def flag_events_within(
    df: DataFrame,
    events: DataFrame,
    key: str,
    *,
    start: ColumnOrName,
    length: timedelta,
    event_time: str,
    flags: Mapping[str, Column],
) -> DataFrame:
    """Flag whether each row's key has matching events in the interval ``[start, start + length)``.

    ``flags`` maps each boolean output column to the condition that an event must meet.

    To avoid a range join, events are aggregated into time buckets of the given length. Each interval spans the
    end of one bucket and the start of the next, so it contains an event if and only if it contains the last
    event of the first bucket or the first event of the second. Both timestamps are simple aggregates.
    """
    bucket_width = length // timedelta(microseconds=1)

    def floor_to_bucket(micros: Column) -> Column:
        return micros - pmod(micros, lit(bucket_width))

    event_micros = col("_at")
    in_bucket = event_micros < col("_bucket") + bucket_width
    last_cols = {name: f"_last_{name}" for name in flags}
    next_cols = {name: f"_following_{name}" for name in flags}
    boundary_events = (
        events.select(
            key,
            unix_micros(event_time).alias("_at"),
            *(condition.alias(name) for name, condition in flags.items()),
        )
        .withColumn(
            "_bucket",
            explode(
                array(
                    floor_to_bucket(event_micros),
                    floor_to_bucket(event_micros) - bucket_width,
                )
            ),
        )
        .groupBy(key, "_bucket")
        .agg(
            *(
                F.max(when(col(name) & in_bucket, event_micros)).alias(last_cols[name])
                for name in flags
            ),
            *(
                F.min(when(col(name) & ~in_bucket, event_micros)).alias(next_cols[name])
                for name in flags
            ),
        )
    )
    start_micros = unix_micros(start)
    flag_exprs = {
        name: (col(last_cols[name]) >= start_micros)
        | (col(next_cols[name]) < start_micros + bucket_width)
        for name in flags
    }
    return lookup_join(
        df.withColumn("_bucket", floor_to_bucket(start_micros)),
        boundary_events,
        [key, "_bucket"],
        "left",
    ).select(
        *df.columns,
        *(coalesce(expr, lit(False)).alias(name) for name, expr in flag_exprs.items()),
    )


def add_rolling_sums(
    df: DataFrame,
    within: Sequence[str],
    time: str,
    length: timedelta,
    values: Mapping[str, Column],
) -> DataFrame:
    """Add named rolling sums per group over the interval ``[time - length, time)``. Timestamps must be non-null.

    Rows are assigned to time buckets of that length and carried over into the next bucket until they expire. Each
    result adds two running sums: earlier rows in the same bucket, and carried-over rows that have not yet expired.
    Nothing is subtracted, so a very large value leaves no floating-point error once it exits the window.
    """
    bucket_width = length // timedelta(microseconds=1)
    micros = unix_micros(time)
    is_carryover = col("_lingers")
    events = df.withColumn("_lingers", explode(lit([False, True]))).select(
        *within,
        (
            micros
            - pmod(micros, lit(bucket_width))
            + when(is_carryover, bucket_width).otherwise(0)
        ).alias("_bucket"),
        timestamp_micros(
            micros + when(is_carryover, bucket_width + 1).otherwise(0)
        ).alias("_at"),
        when(~is_carryover, struct(*map(as_column, df.columns))).alias("_row"),
        *(value.alias(name) for name, value in values.items()),
    )
    running_sums = {}
    for name in values:
        running_sums[f"_earlier_{name}"] = sum_before(
            when(isnotnull("_row"), col(name))
        )
        running_sums[f"_lingering_{name}"] = _exclusive_running_aggregate(
            when(isnull("_row"), col(name)), SUM, descending=True
        )
    totals = (
        (col(f"_earlier_{name}") + col(f"_lingering_{name}")).alias(name)
        for name in values
    )
    return (
        add_running_aggregates(events, [*within, "_bucket"], "_at", running_sums)
        .filter(isnotnull("_row"))
        .select("_row.*", *totals)
    )


def as_of_join(
    df: DataFrame, states: DataFrame, key: str, *, time: str, since: str
) -> DataFrame:
    """Left join each row to the latest state for its key that took effect at or before the row's timestamp.

    Ties on ``since`` go to the state with the greatest remaining columns. Null keys and timestamps never match.
    To avoid a range join, both inputs are unioned and the latest state is forward-filled.
    """
    state = struct(since, *map(as_column, states.drop(key, since).columns)).alias(
        "_state"
    )
    shifted_time = timestamp_micros(unix_micros(since) - 1).alias(time)
    state_changes = states.filter(all_not_null(key, since)).select(
        key, shifted_time, state
    )
    combined_df = df.unionByName(state_changes, allowMissingColumns=True)
    filled_df = add_running_aggregates(
        combined_df, [key], time, {"_last": max_before("_state")}
    )
    return filled_df.filter(isnull("_state")).select(
        *map(as_column, df.columns), "_last.*"
    )
