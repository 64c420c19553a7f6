"""Helpers for building test input and comparing results."""

import csv
import inspect
import math
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.literal import create_dataframe
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.tables import TABLES, table_schema

# Force large-table query plans on small inputs by disabling automatic broadcast joins and partition coalescing.
# The time zone and ANSI mode use non-default values because results must not depend on them.
AT_SCALE = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "America/St_Johns",
    "spark.sql.ansi.enabled": "false",
}

# Matches joins without a join key, Python execution outside the JVM, and unpartitioned windows.
_UNSCALABLE_PLAN_PATTERN = r"CartesianProduct|NestedLoopJoin|Python|InPandas|Sort .*\n.*Exchange SinglePartition"

_DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


@contextmanager
def failing_write(after: int) -> Iterator[None]:
    """Patch ``StoredTable`` so the first ``after`` writes succeed and later writes raise ``OSError``."""
    original_write = StoredTable._write
    allowed_writes = iter(range(after))

    def write_or_fail(*args) -> None:
        if next(allowed_writes, None) is None:
            raise OSError("storage is down")
        original_write(*args)

    with mock.patch.object(StoredTable, "_write", write_or_fail):
        yield


def raw_table(
    spark: SparkSession, name: str, columns: str, rows: Iterable[Sequence], **constants
) -> DataFrame:
    """Build a raw table from rows for the space-separated columns. Fill other columns with constants or null."""
    records = [constants | dict(zip(columns.split(), row, strict=True)) for row in rows]
    assert all(set(record) <= set(TABLES[name]) for record in records)
    return create_dataframe(
        spark,
        [[record.get(key) for key in TABLES[name]] for record in records],
        table_schema(name),
    )


def write_csv(path: Path, header: str, rows: Iterable[Sequence]) -> str:
    """Write a CSV file with a header row using the standard library writer, and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n").writerows([header.split(), *rows])
    return str(path)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect DataFrame rows as tuples, converting timestamps to naive UTC datetimes."""
    table = (df.select(*columns) if columns else df).toArrow()
    return [
        tuple(map(_plain, row))
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def collect_values(df: DataFrame, column: str) -> list:
    """Collect a single column's values as a list."""
    return [value for (value,) in collect_rows(df, column)]


def _plain(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows are equal within floating-point tolerance, ignoring row order."""
    actual, expected = (
        sorted(
            map(tuple, collect_rows(rows) if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_same_value, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _sort_key(row: Sequence) -> tuple:
    exact_key = ["float" if isinstance(value, float) else repr(value) for value in row]
    return exact_key, [
        math.inf if math.isnan(value) else value
        for value in row
        if isinstance(value, float)
    ]


def _same_value(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def load_reference_sql(query: Callable) -> str | None:
    """Return the reference SQL for a query, or None if it has no SQL file."""
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return sql_path.read_text(encoding="utf-8") if sql_path.exists() else None


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(spark: SparkSession, query: Callable, data_dir: str) -> None:
    """Assert that a query's schema and rows match its reference SQL and its plan has no unscalable operators."""
    actual = query(spark, data_dir)
    assert not re.findall(_UNSCALABLE_PLAN_PATTERN, get_physical_plan(actual))
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(load_reference_sql(query))
        expected_types = [
            _DUCKDB_TYPES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        assert actual.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(actual, expected.fetchall())


def levenshtein(left: str, right: str) -> int:
    """Compute the edit distance between two strings by evaluating the full dynamic programming table."""
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def exact_auc(rows: Sequence[tuple[bool, float]]) -> float:
    """Compute the exact ROC AUC of ``(label, score)`` rows by comparing all positive-negative pairs."""
    positives, negatives = (
        np.array([score for label, score in rows if label == target])
        for target in (True, False)
    )
    return float((np.sign(positives[:, None] - negatives).mean() + 1) / 2)


def exact_page_rank(edges: Sequence[tuple]) -> dict:
    """Compute PageRank (damping factor 0.85) for ``(source, target, weight)`` edges by solving the linear system."""
    index = {
        node: i for i, node in enumerate({node for edge in edges for node in edge[:2]})
    }
    adjacency = np.zeros((len(index), len(index)))
    for source, target, weight in edges:
        adjacency[index[target], index[source]] += weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    ranks = np.linalg.solve(
        np.eye(len(index)) - 0.85 * adjacency / adjacency.sum(axis=0),
        np.full(len(index), 0.15 / len(index)),
    )
    return dict(zip(index, ranks))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's current physical plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return get_physical_plan(df)
