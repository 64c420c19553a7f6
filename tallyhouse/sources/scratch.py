"""Materialized intermediate tables that survive executor loss.

Tables are written to an application-specific subfolder of the shared ``spark.checkpoint.dir`` location.
The subfolder is deleted when the application exits.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import changed_settings
from tallyhouse.sources.files import resolve_hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_APP_SCRATCH_FOLDER = f"tallyhouse-{uuid.uuid4().hex}"

# Shuffle files are no longer needed once a table is written. By default, Spark keeps them until garbage
# collection triggers a cleanup.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Tables written within the innermost `scratch_scope`.
_SCOPED_TABLES: ContextVar[list[tuple[SparkSession, str]]] = ContextVar("scoped_tables")


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if context.master.startswith("local"):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can read and write."
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is cleaned up when the application exits."""
    app_folder = f"{shared_folder(spark)}/{_APP_SCRATCH_FOLDER}"
    file_system, hadoop_path = resolve_hadoop_path(spark, app_folder)
    if not file_system.exists(hadoop_path):
        file_system.mkdirs(hadoop_path)
        file_system.deleteOnExit(hadoop_path)
    return f"{app_folder}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back.

    This truncates its lineage, ensures that all downstream readers see the same data, and gives Spark accurate
    size statistics for choosing join strategies.
    """
    return IterationState().advance(frame)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this scope's scratch tables on exit. DataFrames that read them must not be used afterwards."""
    token = _SCOPED_TABLES.set(tables := [])
    try:
        yield
    finally:
        _SCOPED_TABLES.reset(token)
        for spark, path in tables:
            _delete_scratch_table(spark, path)


def written_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result and delete its intermediate scratch tables."""

    @wraps(job)
    def wrapper(*args, **kwargs) -> DataFrame:
        with scratch_scope():
            result = materialize(job(*args, **kwargs))
            result_table = _SCOPED_TABLES.get().pop()
        _SCOPED_TABLES.get([]).append(result_table)
        return result

    return wrapper


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the context exits. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


class IterationState:
    """State of an iterative job. Only the latest table is retained, so storage doesn't grow across iterations."""

    def __init__(self) -> None:
        self._written: str | None = None

    def advance(self, frame: DataFrame) -> DataFrame:
        """Materialize and return the next state, invalidating DataFrames returned by earlier calls."""
        spark = frame.sparkSession
        path = new_scratch_path(spark, "table")
        _SCOPED_TABLES.get([]).append((spark, path))
        with changed_settings(spark, SHUFFLE_CLEANUP_SETTINGS):
            frame.write.parquet(path)
        if self._written:
            _delete_scratch_table(spark, self._written)
        self._written = path
        return spark.read.schema(frame.schema).parquet(path)


def _delete_scratch_table(spark: SparkSession, scratch_path: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, scratch_path)
    file_system.delete(hadoop_path, True)
