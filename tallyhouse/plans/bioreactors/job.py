"""Compute bioreactor run metrics and rank completed runs by yield."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.types import StructType

from tallyhouse.functions.measures import (
    location_or_unknown,
    percent_of,
    format_location_label,
)
from tallyhouse.functions.times import MINUTE, elapsed
from tallyhouse.operators.conversion import as_timestamp
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import rank
from tallyhouse.operators.results import LazyOutputs
from tallyhouse.sources.csv import CsvSource, read_csv
from tallyhouse.sources.tables import TABLES, table_schema

RUN_TYPES = {"start_ts": "timestamp", "end_ts": "timestamp"}

# The ``run_status`` of a completed run.
COMPLETED = "COMPLETED"


def define_run_schema() -> StructType:
    """Return the eight-column schema of a run export, with timestamps as strings."""
    return table_schema("bioreactor_runs")


def load_bioreactor_data(
    spark: SparkSession,
    runs: CsvSource,
    reactors: CsvSource,
    schema: StructType | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Read the run and reactor CSVs, parsing the start and end timestamps."""
    typed_runs = read_csv(spark, runs, RUN_TYPES, schema=schema or define_run_schema())
    return typed_runs, read_csv(spark, reactors, TABLES["reactors"])


def compute_run_metrics(runs: DataFrame) -> DataFrame:
    """Add ``duration_minutes`` (0 if negative) and ``yield_pct`` (null without input mass). Nulls propagate."""
    return runs.withColumns(
        {
            "duration_minutes": elapsed(
                as_timestamp(runs, "start_ts"), as_timestamp(runs, "end_ts"), MINUTE
            ),
            "yield_pct": percent_of("output_mass", "input_mass"),
        }
    )


def join_reactor_metadata(runs: DataFrame, reactors: DataFrame) -> DataFrame:
    """Join reactor metadata and ``reactor_label`` to runs, dropping rows with no matching reactor."""
    labels = {
        "facility": location_or_unknown("facility"),
        "reactor_label": format_location_label("reactor_name", "facility"),
    }
    return lookup_join(runs, reactors.withColumns(labels), "reactor_id")


def select_completed_yields(runs: DataFrame) -> DataFrame:
    """Select the id, process type and yield of completed runs with a non-null yield."""
    completed = runs.filter(col("run_status") == COMPLETED)
    return completed.select("run_id", "process_type", "yield_pct").filter(
        isnotnull("yield_pct")
    )


def dense_rank_runs_by_yield(runs: DataFrame) -> DataFrame:
    """Compute ``yield_rank``, the dense rank of completed runs by yield within each process type."""
    return rank(
        select_completed_yields(runs),
        "yield_pct",
        "yield_rank",
        within=["process_type"],
        dense=True,
    )


@dataclass
class BioreactorOutputs(LazyOutputs):
    """Job outputs, each built lazily on first access."""

    _measured: DataFrame
    _reactors: DataFrame

    @cached_property
    def runs(self) -> DataFrame:
        """Runs on known reactors, with their metrics and reactor label."""
        return join_reactor_metadata(self._measured, self._reactors)

    @cached_property
    def yield_ranking(self) -> DataFrame:
        """Completed runs on known reactors, ranked by yield."""
        completed = self._measured.filter(col("run_status") == COMPLETED)
        return dense_rank_runs_by_yield(
            join_reactor_metadata(completed, self._reactors)
        )


def analyse(runs: DataFrame, reactors: DataFrame) -> BioreactorOutputs:
    """Build all outputs from the run and reactor tables."""
    return BioreactorOutputs(compute_run_metrics(runs), reactors)


def run(spark: SparkSession, runs: CsvSource, reactors: CsvSource) -> BioreactorOutputs:
    """Compute run metrics from CSV and rank completed runs by yield within each process type."""
    return analyse(*load_bioreactor_data(spark, runs, reactors))
