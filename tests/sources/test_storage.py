from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.session import changed_settings
from tallyhouse.sources import key_ranges, stored
from tallyhouse.sources.literal import create_dataframe
from tallyhouse.sources.scratch import (
    IterationState,
    materialize,
    shared_folder,
    written_result,
)
from tallyhouse.sources.stored import StoredTable
from tests.support import assert_same_rows, get_physical_plan, collect_rows

SCHEMA = "key string, total bigint"


@pytest.fixture
def totals(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("total").alias("total"))

    return StoredTable(
        spark, str(tmp_path / "totals"), SCHEMA, merge=sum_by_key, key="key"
    )


def test_merges_appended_batches_and_skips_replays(spark, totals):
    assert collect_rows(totals.read()) == []
    df = create_dataframe(spark, [("a", 1), (None, 2)], SCHEMA)
    assert [totals.add(df, batch_id) for batch_id in (0, 1, 1, 0)] == [
        True,
        True,
        False,
        False,
    ]
    assert_same_rows(totals.read(), [("a", 2), (None, 4)])


def test_uncommitted_write_is_ignored_and_can_be_retried(spark, totals):
    df = create_dataframe(spark, [("a", 1)], SCHEMA)
    totals.add(df, 0)
    totals.add(df, 1)
    max(Path(totals.path).rglob("_SUCCESS")).unlink()
    assert collect_rows(totals.read()) == [("a", 1)]
    assert totals.add(df, 1)
    assert collect_rows(totals.read()) == [("a", 2)]


def test_auto_compaction_retains_superseded_files(spark, totals, monkeypatch):
    monkeypatch.setattr(stored, "MERGE_FROM_FOLDERS", 2)
    df = create_dataframe(spark, [("a", 1)], SCHEMA)
    totals.add(df)
    snapshot_df = totals.read()
    for _ in range(3):
        totals.add(df)
    assert_same_rows(totals.unmerged(), [("a", 3), ("a", 1)])
    assert totals.last_number() == 3
    assert len(totals.superseded_folders()) == 3
    assert collect_rows(snapshot_df) == [("a", 1)]


def test_unchanged_rows_bypass_merge_after_small_append_to_large_table(spark, totals):
    unchanged = [(str(i), i) for i in range(5_000)]
    totals.replace(create_dataframe(spark, [*unchanged, ("a", 1), (None, 2)], SCHEMA))
    totals.add(create_dataframe(spark, [("a", 10), (None, 20), ("new", 30)], SCHEMA))
    assert "LeftAnti" in get_physical_plan(totals.read())
    assert_same_rows(totals.read(), [*unchanged, ("a", 11), (None, 22), ("new", 30)])


def test_read_does_not_list_superseded_directory_groups(spark, totals):
    df = create_dataframe(spark, [("a", 1)], SCHEMA)
    df.write.parquet(f"{totals.path}/0000000000-added-1")
    for batch_id in (31, 32, 1_500, 5_000):
        totals.add(df, batch_id)
    totals.compact()
    with mock.patch.object(
        stored, "list_names", wraps=stored.list_names
    ) as list_names_spy:
        assert collect_rows(totals.read()) == [("a", 5)]
    assert list_names_spy.call_count == 3
    assert len(totals.superseded_folders()) == 5


def test_key_lookup_prunes_files_by_key_range(spark, totals, monkeypatch):
    monkeypatch.setattr(key_ranges, "ROWS_PER_RANGE", 1_000)
    table = replace(totals, by_range=True)
    table.add(create_dataframe(spark, [(f"k{i:05}", i) for i in range(20_000)], SCHEMA))
    table.add(create_dataframe(spark, [("k00007", -1)], SCHEMA))
    updates = create_dataframe(
        spark,
        [(key, 0) for key in ("a", "k00000", "k00007", "k19999", "new", None)],
        SCHEMA,
    )
    matches = table.possible_matches(updates)
    assert len(table.unmerged().inputFiles()) == 21 and len(matches.inputFiles()) == 3
    assert_same_rows(
        matches, [("k00000", 0), ("k00007", 7), ("k00007", -1), ("k19999", 19_999)]
    )


def test_replace_supersedes_all_existing_rows(spark, totals):
    totals.add(create_dataframe(spark, [("a", 1)], SCHEMA))
    totals.replace(create_dataframe(spark, [("b", 5)], SCHEMA))
    assert collect_rows(totals.read()) == [("b", 5)]


def test_scratch_tables_use_checkpoint_dir_and_cleanup_removes_only_owned_tables(
    spark, tmp_path
):
    (tmp_path / "foreign").write_text("someone else's file")
    with changed_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with changed_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            initial_df = materialize(spark.range(3))
            state, current_df = IterationState(), initial_df
            for _ in range(3):
                current_df = state.advance(current_df.withColumn("id", col("id") + 1))
    assert_same_rows(current_df, [(3,), (4,), (5,)])
    assert initial_df.count() == 3
    assert len(list(tmp_path.glob("*/table-*"))) == 2
    assert (tmp_path / "foreign").exists()


def test_written_result_removes_intermediate_tables_and_preserves_input(spark):
    def list_scratch_tables():
        return set(Path(shared_folder(spark)).glob("*/table-*"))

    @written_result
    def double_ids(df, iterations):
        doubled_df = materialize(df.withColumn("id", col("id") * 2))
        return double_ids(doubled_df, iterations - 1) if iterations > 1 else doubled_df

    input_df = materialize(spark.range(3))
    tables_before = list_scratch_tables()
    assert_same_rows(double_ids(input_df, 2), [(0,), (4,), (8,)])
    assert (
        tables_before < list_scratch_tables()
        and len(list_scratch_tables() - tables_before) == 1
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_create_dataframe_preserves_null_column_types_and_rejects_short_rows(spark):
    assert create_dataframe(spark, [(None, None)], SCHEMA).dtypes == [
        ("key", "string"),
        ("total", "bigint"),
    ]
    with pytest.raises(ValueError):
        create_dataframe(spark, [("too short",)], SCHEMA)
