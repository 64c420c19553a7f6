"""Triage reports: wait time target breaches, peak queue lengths and priority versus post-arrival vitals."""

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.measures import first_match, zero_if_null
from tallyhouse.functions.times import utc_date
from tallyhouse.operators.conversion import with_pushdown_barrier
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.sequences import flag_events_within
from tallyhouse.plans.triage.job import parse_case_time, compute_wait_minutes
from tallyhouse.plans.vitals.job import LEVELS_WORST_FIRST, filter_timeline_readings
from tallyhouse.sources.literal import create_dataframe

# Maximum acceptable wait time per priority, in minutes.
DEFAULT_TARGETS = (("Critical", 10), ("High", 30), ("Medium", 60), ("Low", 120))


def count_target_breaches(
    cases: DataFrame, targets: Iterable[tuple[str, int]] = DEFAULT_TARGETS
) -> DataFrame:
    """Count cases with a non-null wait time and those that exceeded the target, per department and priority."""
    target_lookup = create_dataframe(
        cases.sparkSession, targets, "priority string, target_minutes int"
    )
    return (
        lookup_join(
            compute_wait_minutes(cases).filter(isnotnull("wait_minutes")),
            target_lookup,
            "priority",
        )
        .groupBy("department", "priority", "target_minutes")
        .agg(
            count("*").alias("case_count"),
            count_if(col("wait_minutes") > col("target_minutes")).alias("breach_count"),
        )
    )


def compute_peak_queue_lengths(cases: DataFrame) -> DataFrame:
    """Return the arrival count and the peak queue length at any arrival, per department and day.

    Queue length is a running sum of +1 at arrival and -1 at doctor start time. To avoid partition skew from busy
    departments, it is computed within each day, over at most one row per second, and then offset by the backlog
    from prior days.
    """
    arrival, start = col("arrival"), col("start")
    queue_delta = (start > arrival).cast("int")
    events = array(
        struct(
            arrival.alias("moment"),
            lit(1).alias("arrivals"),
            queue_delta.alias("change"),
        ),
        struct(
            start.alias("moment"),
            lit(0).alias("arrivals"),
            (-queue_delta).alias("change"),
        ),
    )
    time_cols = {
        "arrival": parse_case_time(cases, "arrival_time"),
        "start": parse_case_time(cases, "doctor_start_time"),
    }
    queue_changes = (
        with_pushdown_barrier(cases.withColumns(time_cols), *time_cols)
        .filter(all_not_null(arrival, start))
        .select("department", inline(events))
        .groupBy("department", "moment")
        .agg(F.sum("arrivals").alias("arrivals"), F.sum("change").alias("change"))
        .withColumn("arrival_date", utc_date("moment"))
    )

    intraday_window = Window.partitionBy("department", "arrival_date").orderBy("moment")
    daily_stats = (
        queue_changes.withColumn(
            "since_midnight", F.sum("change").over(intraday_window)
        )
        .groupBy("department", "arrival_date")
        .agg(
            F.sum("arrivals").alias("arrival_count"),
            F.sum("change").alias("change"),
            F.max(when(col("arrivals") > 0, col("since_midnight"))).alias(
                "peak_since_midnight"
            ),
        )
    )

    prior_days_window = (
        Window.partitionBy("department")
        .orderBy("arrival_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    peak_length = zero_if_null(F.sum("change").over(prior_days_window)) + col(
        "peak_since_midnight"
    )
    daily_peaks = daily_stats.select(
        "department", "arrival_date", "arrival_count", peak_length.alias("peak_waiting")
    )
    return daily_peaks.filter(col("arrival_count") > 0)


def compare_priorities_with_vitals(
    cases: DataFrame, readings: DataFrame, period: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Count cases by priority and the most severe alert level of their readings within ``period`` after arrival.

    A low priority with a Critical reading indicates undertriage. Cases with no readings are labelled Unmonitored.
    """
    arrivals = with_pushdown_barrier(
        cases.withColumn("arrival", parse_case_time(cases, "arrival_time")), "arrival"
    )
    flagged_cases = flag_events_within(
        arrivals.filter(isnotnull("arrival")),
        filter_timeline_readings(readings),
        "patient_id",
        start="arrival",
        length=period,
        event_time="reading_ts",
        flags={level: col("alert_level") == level for level in LEVELS_WORST_FIRST},
    )
    worst_level = first_match(
        {level: col(level) for level in LEVELS_WORST_FIRST}, "Unmonitored"
    )
    return flagged_cases.groupBy("priority", worst_level.alias("worst_level")).agg(
        count("*").alias("case_count")
    )
