"""Tables persisted across runs as immutable, versioned Parquet folders.

Each write goes to a new folder and is committed only when Spark writes its ``_SUCCESS`` marker. Partial writes
are therefore invisible, concurrent readers are unaffected, and nothing is ever deleted. Folders are nested by
version number, so finding the latest takes a constant number of listings regardless of how many exist.
"""

import logging
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.operators.narrowing import (
    should_prefilter,
    possible_matches,
    split_by_candidate_keys,
)
from tallyhouse.session import estimated_bytes
from tallyhouse.sources import key_ranges
from tallyhouse.sources.files import exists, list_names
from tallyhouse.sources.literal import create_dataframe
from tallyhouse.sources.scratch import cached

_log = logging.getLogger(__name__)

# A folder holds either a delta (appended rows) or a full snapshot. Within a version, the snapshot sorts last.
_ADDED, _WHOLE = "added", "whole"
# Folders are nested in version ranges of these sizes, each named after its first version.
_GROUP, _GROUP_SIZES = "from-", (1024, 32)

# Deltas are compacted once there are this many and their combined size reaches that of the base snapshot.
# This keeps the total rewrite cost proportional to the rows appended.
MERGE_FROM_FOLDERS = 8
# This many deltas trigger compaction regardless of their size.
COMPACTION_FOLDER_THRESHOLD = 256


@dataclass(frozen=True)
class StoredTable:
    """A single-writer, merge-on-read table at ``path``.

    ``merge`` combines rows from multiple writes into the table's contents, such as the latest row or the sums
    per key. It must preserve the schema and give the same result when applied incrementally. Set ``key`` if it
    never combines rows that differ in that column, so that rows unaffected by recent deltas can bypass it.
    ``by_range`` range-partitions large writes by that key, which lets ``possible_matches`` skip files.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    merge: Callable[[DataFrame], DataFrame] = lambda df: df
    key: str | None = None
    by_range: bool = False

    def read(self) -> DataFrame:
        """Return the merged table contents, or an empty DataFrame before the first write."""
        folders = self._current_folders()
        if not any(_ADDED in name for name in folders):
            return self._rows_in(folders)
        if self.key and _WHOLE in folders[0]:
            snapshot = self._rows_in(folders[:1])
            deltas = self._rows_in(folders[1:])
            if should_prefilter(snapshot, deltas):
                candidate_rows, unaffected_rows = split_by_candidate_keys(
                    snapshot, deltas, self.key
                )
                return unaffected_rows.unionByName(
                    self.merge(candidate_rows.union(deltas))
                )
        return self.merge(self._rows_in(folders))

    def unmerged(self) -> DataFrame:
        """Return the stored rows without applying ``merge``."""
        return self._rows_in(self._current_folders())

    def possible_matches(self, updates: DataFrame) -> DataFrame:
        """Return a superset of the unmerged rows that share a non-null key with ``updates``.

        Large tables are prefiltered, so they return few false positives.
        """
        folders = self._current_folders()
        if not should_prefilter(all_rows := self._rows_in(folders), updates):
            return all_rows
        candidate_paths = key_ranges.find_paths_for_keys(
            updates.select(self.key), self.path, folders
        )
        return possible_matches(self._rows_in(candidate_paths), updates, self.key)

    def last_number(self) -> int:
        """Return the latest committed version number, or -1 before the first write."""
        latest_folder = next(filter(self._is_finished, self._newest_first()), None)
        return (
            int(latest_folder.rpartition("/")[2].split("-")[0]) if latest_folder else -1
        )

    def add(self, df: DataFrame, number: int | None = None) -> bool:
        """Append rows and return whether they were written. The cost is proportional to the rows appended.

        The write is skipped if the table has already reached version ``number``, which makes retries idempotent.
        """
        latest_version = self.last_number()
        if number is not None and number <= latest_version:
            _log.info(
                "Skipped write %d to %s, which has reached %d.",
                number,
                self.path,
                latest_version,
            )
            return False
        self._write(df, latest_version + 1 if number is None else number, _ADDED)
        if self._is_fragmented():
            self.compact()
        return True

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Replace the contents with a new snapshot. Use ``partition_by`` only if the table is never appended to."""
        self._write(df, self.last_number() + 1, _WHOLE, partition_by)

    def compact(self) -> None:
        """Write the merged contents as a snapshot, so that reads are a plain scan."""
        if any(_ADDED in name for name in self._current_folders()):
            self._write(self.read(), self.last_number(), _WHOLE)

    def superseded_folders(self) -> list[str]:
        """Return the folders that new readers no longer need, for cleanup under the owner's retention policy."""
        all_folders = list(self._newest_first())[::-1]
        current_folders = self._current_folders()
        return (
            [
                f"{self.path}/{name}"
                for name in all_folders[: all_folders.index(current_folders[0])]
            ]
            if current_folders
            else []
        )

    def _newest_first(self, prefix: str = "") -> Iterator[str]:
        """Yield all folders, committed or not, newest first. Nested groups are listed lazily."""
        for name in reversed(list_names(self.spark, f"{self.path}/{prefix}")):
            if name.startswith(_GROUP):
                yield from self._newest_first(f"{prefix}{name}/")
            elif f"-{_ADDED}-" in name or f"-{_WHOLE}-" in name:
                yield prefix + name

    def _is_finished(self, folder: str) -> bool:
        return exists(self.spark, f"{self.path}/{folder}/_SUCCESS")

    def _current_folders(self) -> list[str]:
        """Return the latest committed snapshot and the committed deltas after it, oldest first."""
        folders = []
        for name in filter(self._is_finished, self._newest_first()):
            folders.append(name)
            if _WHOLE in name:
                break
        return folders[::-1]

    def _is_fragmented(self) -> bool:
        base_folder, *delta_folders = self._current_folders()
        if len(delta_folders) < MERGE_FROM_FOLDERS:
            return False
        size_threshold_reached = estimated_bytes(
            self._rows_in(delta_folders)
        ) >= estimated_bytes(self._rows_in([base_folder]))
        return (
            size_threshold_reached or len(delta_folders) >= COMPACTION_FOLDER_THRESHOLD
        )

    def _rows_in(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{name}" for name in folders)
        )

    def _write(
        self, df: DataFrame, number: int, kind: str, partition_by: Sequence[str] = ()
    ) -> None:
        prefix = "".join(
            f"{_GROUP}{number - number % size:010d}/" for size in _GROUP_SIZES
        )
        folder = f"{prefix}{number:010d}-{kind}-{uuid.uuid4().int}"
        num_ranges = 1
        with ExitStack() as stack:
            if self.by_range:
                num_ranges = key_ranges.range_count(
                    stack.enter_context(cached(df)).count()
                )
            if num_ranges > 1:
                df = df.repartitionByRange(num_ranges, self.key).sortWithinPartitions(
                    self.key
                )
            writer = df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            )
            writer.partitionBy(*partition_by).parquet(f"{self.path}/{folder}")
        if num_ranges > 1:
            key_ranges.write_index(self.spark, self.path, folder, self.key)
        _log.info("Wrote %s/%s.", self.path, folder)
