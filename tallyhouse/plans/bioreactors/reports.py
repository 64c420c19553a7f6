"""Reactor performance, run turnaround and yield percentile reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    when,
)

from tallyhouse.functions.measures import location_or_unknown, zero_if_null
from tallyhouse.functions.times import MINUTE, elapsed
from tallyhouse.operators.conversion import with_pushdown_barrier
from tallyhouse.operators.ranking import rank
from tallyhouse.operators.sequences import add_running_aggregates, max_before
from tallyhouse.operators.sketches import add_approx_percent_rank
from tallyhouse.plans.bioreactors.job import COMPLETED, select_completed_yields


def build_reactor_scorecard(run_metrics: DataFrame, reactors: DataFrame) -> DataFrame:
    """Return run counts and average completed yield per reactor, with a dense ``facility_rank`` by that average.

    Averages are rounded to six decimal places for ranking. Reactors with no yield get a null rank.
    """
    is_completed = col("run_status") == COMPLETED
    reactor_stats = run_metrics.groupBy("reactor_id").agg(
        count("*").alias("run_count"),
        count_if(is_completed).alias("completed_count"),
        avg(when(is_completed, col("yield_pct"))).alias("avg_yield_pct"),
    )
    scorecards = reactors.join(reactor_stats, "reactor_id", "left").select(
        "reactor_id",
        location_or_unknown("facility").alias("facility"),
        zero_if_null("run_count").alias("run_count"),
        zero_if_null("completed_count").alias("completed_count"),
        "avg_yield_pct",
        F.round("avg_yield_pct", 6).alias("compared"),
    )
    ranked = rank(
        scorecards, "compared", "facility_rank", within=["facility"], dense=True
    )
    return ranked.withColumn(
        "facility_rank", when(isnotnull("compared"), col("facility_rank"))
    ).drop("compared")


def compute_run_turnaround(runs: DataFrame) -> DataFrame:
    """Return each run with the latest end time of its reactor's earlier runs, the idle time and an overlap flag.

    Runs with the same start time are not compared with each other.
    """
    run_times = with_pushdown_barrier(
        runs.select("run_id", "reactor_id", "start_ts", "end_ts"), "start_ts", "end_ts"
    )
    valid_runs = run_times.filter(
        isnotnull("reactor_id") & (col("end_ts") >= col("start_ts"))
    )
    return add_running_aggregates(
        valid_runs,
        ["reactor_id"],
        "start_ts",
        {"previous_end_ts": max_before("end_ts")},
    ).withColumns(
        {
            "idle_minutes": elapsed("previous_end_ts", "start_ts", MINUTE),
            "is_overlap": coalesce(
                col("previous_end_ts") > col("start_ts"), lit(False)
            ),
        }
    )


def estimate_yield_percent_ranks(
    run_metrics: DataFrame, error: float = 0.01
) -> DataFrame:
    """Add the approximate percent rank of each completed run's yield within its process type."""
    return add_approx_percent_rank(
        select_completed_yields(run_metrics),
        "yield_pct",
        "process_type",
        "yield_standing",
        error,
    )
