"""A persisted report of daily campaign totals that supports refreshing individual days.

Data is partitioned as ``days/revision=.../report_date=...``, and a small index maps each day to its current revision.
A refresh writes a new revision and then swaps the index. It therefore replaces the requested days atomically,
leaves other days untouched, and never deletes files that a reader may be using.
"""

import operator
import uuid
from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit

from tallyhouse.functions.times import midnight, utc_date
from tallyhouse.plans.ads.job import deduplicate_delivered, aggregate_totals
from tallyhouse.session import estimated_bytes, shuffle_partitions
from tallyhouse.sources.files import list_names
from tallyhouse.sources.literal import create_dataframe
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.tables import read_table

_INDEX_SCHEMA = "report_date date, revision string"
_REPORT_SCHEMA = f"campaign_id bigint, impression_count bigint, total_spend double, click_count bigint, {_INDEX_SCHEMA}"
_BYTES_PER_FILE = 128 << 20


def compute_daily_totals(impressions: DataFrame) -> DataFrame:
    """Aggregate deduplicated, delivered impressions by ``report_date`` and campaign, including null keys."""
    keys = ["report_date", "campaign_id"]
    with_date = impressions.withColumn("report_date", utc_date("impression_ts"))
    return aggregate_totals(
        deduplicate_delivered(with_date, *keys, "spend_amount", "clicked"), *keys
    )


def write_report(impressions: DataFrame, folder: str) -> None:
    """Compute totals for all days and replace the report in ``folder``."""
    totals = materialize(compute_daily_totals(impressions))
    days = {
        row.report_date for row in totals.select("report_date").distinct().collect()
    }
    _index_table(impressions.sparkSession, folder).replace(
        _write_revision(totals, folder, days)
    )


def refresh_days(
    impressions: DataFrame, folder: str, days: Sequence[date | None]
) -> None:
    """Recompute only the given days of the report in ``folder``. A ``None`` day selects null timestamps."""
    if not days:
        return
    totals = materialize(
        compute_daily_totals(impressions.filter(_report_date_filter(days)))
    )
    refreshed = _write_revision(totals, folder, set(days))
    index = _index_table(impressions.sparkSession, folder)
    existing = index.read()
    unchanged = existing.join(
        refreshed,
        existing["report_date"].eqNullSafe(refreshed["report_date"]),
        "left_anti",
    )
    index.replace(unchanged.union(refreshed))


def update_report(
    spark: SparkSession, data_dir: str, folder: str, days: Sequence[date] = ()
) -> None:
    """Recompute the given days of the daily campaign report from the raw tables, or all days if none is given."""
    impressions = read_table(spark, data_dir, "ad_impressions")
    if days:
        refresh_days(impressions, folder, days)
    else:
        write_report(impressions, folder)


def read_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read the daily campaign report. Superseded revisions are pruned without opening their files."""
    partition = concat_ws("/", "report_date", "revision")
    revision_by_partition = dict(
        _index_table(spark, folder).read().select(partition, "revision").collect()
    )
    paths = {
        _revision_path(folder, revision) for revision in revision_by_partition.values()
    }
    reader = spark.read.schema(_REPORT_SCHEMA).option("basePath", f"{folder}/days")
    report = reader.parquet(*paths).filter(partition.isin(*revision_by_partition))
    return report.select(
        "report_date", "campaign_id", "impression_count", "total_spend", "click_count"
    )


def get_latest_report_date(spark: SparkSession, folder: str) -> date | None:
    """Return the latest ``report_date``, or ``None`` if the report has no non-null dates."""
    return _index_table(spark, folder).read().agg(F.max("report_date")).first()[0]


def list_superseded_revisions(spark: SparkSession, folder: str) -> list[str]:
    """List unreferenced revision directories for the caller to delete. Do not call while an update is running."""
    active_revisions = (
        _index_table(spark, folder).read().select("revision").distinct().collect()
    )
    all_paths = {
        f"{folder}/days/{name}"
        for name in list_names(spark, f"{folder}/days")
        if name.startswith("revision=")
    }
    return sorted(
        all_paths - {_revision_path(folder, row.revision) for row in active_revisions}
    )


def _index_table(spark: SparkSession, folder: str) -> StoredTable:
    return StoredTable(spark, f"{folder}/index", _INDEX_SCHEMA)


def _report_date_filter(days: Sequence[date | None]) -> Column:
    """Build a filter for the given days, with bounds on the raw timestamp to allow predicate pushdown."""
    timestamp = col("impression_ts")
    dates = [day for day in days if day is not None]
    predicates = [timestamp.isNull()] if None in days else []
    if dates:
        start = lit(min(dates))
        end_exclusive = lit(max(dates) + timedelta(days=1))
        predicates.append(
            (timestamp >= midnight(start))
            & (timestamp < midnight(end_exclusive))
            & utc_date(timestamp).isin(dates)
        )
    return reduce(operator.or_, predicates)


def _write_revision(
    totals: DataFrame, folder: str, days: set[date | None]
) -> DataFrame:
    """Write ``totals`` as a new revision of the given days and return their index rows.

    Range partitioning produces about one file per low-volume day and spreads high-volume days over several tasks.
    """
    spark = totals.sparkSession
    revision = f"r{uuid.uuid4().hex}"
    num_partitions = min(
        max(len(days), 1) + estimated_bytes(totals) // _BYTES_PER_FILE,
        shuffle_partitions(spark),
    )
    repartitioned = totals.repartitionByRange(
        num_partitions, "report_date", "campaign_id"
    )
    repartitioned.write.partitionBy("report_date").parquet(
        _revision_path(folder, revision)
    )
    return create_dataframe(spark, [(day, revision) for day in days], _INDEX_SCHEMA)


def _revision_path(folder: str, revision: str) -> str:
    return f"{folder}/days/revision={revision}"
