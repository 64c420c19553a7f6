"""Streaming sinks with exactly-once batch writes.

A sink treats any batch ID it has already reached as a replay and skips it. This is only correct if the IDs come from
the checkpoint that the output was written with, so the checkpoint is validated against the output on every start.
"""

import json
import threading
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import ExitStack, suppress

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.session import changed_settings
from tallyhouse.sources.files import list_names, make_folder, read_small_file
from tallyhouse.sources.stored import StoredTable

_STREAM_SETTINGS = {
    # Keep unbounded state on disk in RocksDB and checkpoint only its changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would cost a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Without this, even a small cached batch would be written as one file per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

# Subfolder of each output that holds a marker named after the ID of the query writing to it.
_STREAM_MARKER_FILE = "_stream"


def start_appending(
    stream: DataFrame, folder: str, path: str, interval: str | None
) -> StreamingQuery:
    """Append a stream's rows to the Parquet folder at ``path``, keeping the checkpoint in ``folder``."""
    spark = stream.sparkSession
    _validate_checkpoint(
        spark, folder, {path: _get_last_batch_id(spark, f"{path}/_spark_metadata")}
    )
    return _register_output_owner(
        spark,
        _build_writer(stream, folder, interval).format("parquet").start(path),
        [path],
    )


def start_updating(
    stream: DataFrame,
    folder: str,
    output_tables: Sequence[StoredTable],
    write_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Start an update-mode query that passes each batch's new and changed rows to ``write_batch``.

    The callback must write to all ``output_tables`` using the batch ID, which stays the same on replay.
    """
    spark = stream.sparkSession
    last_batch_ids = {table.path: table.last_number() for table in output_tables}
    _validate_checkpoint(spark, folder, last_batch_ids)
    # A streaming query copies the session configuration when it starts.
    with changed_settings(
        spark,
        {key: spark.conf.get(key, value) for key, value in _STREAM_SETTINGS.items()},
    ):
        query = (
            _build_writer(stream, folder, interval)
            .outputMode("update")
            .foreachBatch(write_batch)
            .start()
        )
    return _register_output_owner(spark, query, last_batch_ids)


def release_on_termination(
    query: StreamingQuery, resources: ExitStack
) -> StreamingQuery:
    """Keep resources open until the query terminates, then release them."""

    def await_and_release() -> None:
        with resources, suppress(StreamingQueryException):
            query.awaitTermination()

    threading.Thread(target=await_and_release, daemon=True).start()
    return query


def _validate_checkpoint(
    spark: SparkSession, folder: str, last_batch_ids: Mapping[str, int]
) -> None:
    """Raise if an output's checkpoint is missing, belongs to another query, or is behind or ahead of its last batch."""
    checkpoint = _checkpoint_path(folder)
    query_id = json.loads(read_small_file(spark, f"{checkpoint}/metadata") or "{}").get(
        "id"
    )
    committed_batch_id, started_batch_id = (
        _get_last_batch_id(spark, f"{checkpoint}/{log_name}")
        for log_name in ("commits", "offsets")
    )
    for path, output_batch_id in last_batch_ids.items():
        owner_ids = list_names(spark, f"{path}/{_STREAM_MARKER_FILE}")
        error_conditions = {
            "has no checkpoint": output_batch_id >= 0 and not query_id,
            "was written with another checkpoint": output_batch_id >= 0
            and owner_ids
            and query_id not in owner_ids,
            f"has reached batch {output_batch_id}, but its checkpoint only batch {started_batch_id}": output_batch_id
            > started_batch_id,
            f"has reached batch {output_batch_id}, but its checkpoint already batch {committed_batch_id}": output_batch_id
            < committed_batch_id,
        }
        if error := next(
            (message for message, failed in error_conditions.items() if failed), None
        ):
            raise RuntimeError(
                f"The result in {path} {error}. Restore both together, or start afresh in a new folder."
            )


def _get_last_batch_id(spark: SparkSession, log_path: str) -> int:
    batch_ids = (name.removesuffix(".compact") for name in list_names(spark, log_path))
    return max(
        (int(batch_id) for batch_id in batch_ids if batch_id.isdecimal()), default=-1
    )


def _register_output_owner(
    spark: SparkSession, query: StreamingQuery, paths: Iterable[str]
) -> StreamingQuery:
    for path in paths:
        make_folder(spark, f"{path}/{_STREAM_MARKER_FILE}/{query.id}")
    return query


def _checkpoint_path(folder: str) -> str:
    return f"{folder}/checkpoint"


def _build_writer(
    stream: DataFrame, folder: str, interval: str | None
) -> DataStreamWriter:
    writer = stream.writeStream.option("checkpointLocation", _checkpoint_path(folder))
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
