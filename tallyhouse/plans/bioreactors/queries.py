"""Production reports over the raw ``bioreactor_runs`` and ``reactors`` tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.conversion import convert_columns
from tallyhouse.plans.bioreactors import job, reports
from tallyhouse.sources.tables import read_table


def _read_runs_with_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return job.compute_run_metrics(
        convert_columns(read_table(spark, data_dir, "bioreactor_runs"), job.RUN_TYPES)
    )


def bioreactor_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration, yield and reactor label of each run on a known reactor."""
    runs = job.join_reactor_metadata(
        _read_runs_with_metrics(spark, data_dir),
        read_table(spark, data_dir, "reactors"),
    )
    run_columns = ["run_id", "reactor_id", "process_type", "run_status"]
    return runs.select(
        *run_columns, "duration_minutes", "yield_pct", "facility", "reactor_label"
    )


def bioreactor_reactor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all reactors, including idle ones, by mean yield within their facility."""
    return reports.build_reactor_scorecard(
        _read_runs_with_metrics(spark, data_dir),
        read_table(spark, data_dir, "reactors"),
    )


def bioreactor_run_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reactor's idle time before each run and whether the run overlaps an earlier one."""
    return reports.compute_run_turnaround(_read_runs_with_metrics(spark, data_dir))


def approx_run_yield_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each completed run's percent rank by yield within its process type, to within one percent."""
    return reports.estimate_yield_percent_ranks(
        _read_runs_with_metrics(spark, data_dir)
    )
