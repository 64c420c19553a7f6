"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tallyhouse.session import build_session, changed_settings
from tallyhouse.sources.tables import TABLES
from tests.support import AT_SCALE

_TABLE_NAMES = (*TABLES, "customer", "orders", "lineitem")

# Non-null ID columns; all except impression_id are also unique.
_ID_COLUMNS = {
    "ad_impressions": "impression_id",
    "ad_campaigns": "campaign_id",
    "customer": "c_custkey",
    "music_tracks": "track_id",
    "orders": "o_orderkey",
    "reactors": "reactor_id",
}
_SKEWED_COLUMNS = {
    "ad_impressions": ["campaign_id"],
    "bioreactor_runs": ["reactor_id", "start_ts"],
    "delivery_trips": ["partner"],
    "music_tracks": ["artist_name"],
    "patients": ["department"],
    "rides": ["customerid", "driverid", "source"],
    "settlements": ["merchant_id", "settlement_id"],
    "vital_observations": ["patient_id"],
}
_FREE_TEXT_COLUMNS = {
    "merchant_name",
    "city",
    "email",
    "artist_name",
    "product_name",
    "care_team",
    "destination",
    "facility",
}
# Synthetic strings that are hard to round-trip through CSV.
_EDGE_CASE_STRINGS = ["", " ", 'a "b", c\\', "two\nlines@x.y", "#é😀", "null"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            # On tables this small, the JVM's optimising compiler doubles CPU time with no benefit.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def at_scale(spark: SparkSession) -> Iterator[None]:
    """Force small tables through the code paths used for large tables."""
    with changed_settings(spark, AT_SCALE):
        yield


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def empty_dir(tiny_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of empty tables with the same schemas as the sample data."""
    folder = tmp_path_factory.mktemp("empty")
    for name in _TABLE_NAMES:
        pq.write_table(
            pq.read_schema(f"{tiny_dir}/{name}.parquet").empty_table(),
            folder / f"{name}.parquet",
        )
    return str(folder)


@pytest.fixture(scope="session")
def rough_dir(tiny_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of multi-file tables with skewed keys, extra nulls, edge-case strings and duplicate rows."""
    folder = tmp_path_factory.mktemp("rough")
    rng = np.random.default_rng(7)
    for name in _TABLE_NAMES:
        _write_part_files(
            _inject_dirty_data(name, pq.read_table(f"{tiny_dir}/{name}.parquet"), rng),
            folder / f"{name}.parquet",
        )
    return str(folder)


def _sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def _inject_dirty_data(
    name: str, table: pa.Table, rng: np.random.Generator
) -> pa.Table:
    def replace_randomly(
        values: pa.ChunkedArray, fraction: float, replacement
    ) -> pa.ChunkedArray:
        return pc.if_else(rng.random(len(table)) < fraction, replacement, values)

    if name == "ad_impressions":
        # Rows sharing an impression_id must stay identical, so deduplicate now and add duplicates after mutating.
        table = table.group_by(table.column_names, use_threads=False).aggregate([])

    columns = {}
    for column, values in zip(table.column_names, table.columns):
        if column in _SKEWED_COLUMNS.get(name, ()):
            values = replace_randomly(
                values, 1 / 3, values.drop_null()[len(table) // 2]
            )
        if column in _FREE_TEXT_COLUMNS:
            values = replace_randomly(
                values,
                0.1,
                pa.array(rng.choice(_EDGE_CASE_STRINGS, len(table)).tolist()),
            )
        columns[column] = (
            values
            if column == _ID_COLUMNS.get(name)
            else replace_randomly(values, 0.05, pa.scalar(None, values.type))
        )

    indices = np.arange(len(table))
    if name == "ad_impressions" or name not in _ID_COLUMNS:
        indices = np.concatenate(
            [
                indices,
                rng.choice(indices, len(indices) // 5),
                np.full(20, len(indices) // 3),
            ]
        )
    return pa.table(columns).take(rng.permutation(indices))


def _write_part_files(table: pa.Table, folder: Path) -> None:
    folder.mkdir()
    for part_id, indices in enumerate(np.array_split(np.arange(len(table)), 4)):
        pq.write_table(table.take(indices), folder / f"part-{part_id}.parquet")
