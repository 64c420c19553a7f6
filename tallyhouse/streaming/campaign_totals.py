"""Running totals of impressions, spend and clicks per campaign, with each impression billed exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, lit, max_by
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.plans.ads.job import (
    TOTAL_COLUMNS,
    filter_delivered,
    aggregate_totals,
    with_campaign_names,
)
from tallyhouse.sources.scratch import cached
from tallyhouse.sources.stored import StoredTable
from tallyhouse.streaming.sinks import start_updating

_SCHEMA = (
    "campaign_id bigint, campaign_name string, impression_count bigint, total_spend double, click_count bigint,"
    " batch bigint"
)
# Spark doesn't coalesce small partitions in stateful streams, so output files are sized explicitly.
_ROWS_PER_FILE = 1_000_000


def start(
    impressions: DataFrame,
    campaigns: DataFrame,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains totals for known campaigns, ignoring duplicate impressions.

    Duplicates can arrive arbitrarily late, so the state retains every delivered impression. It is distributed across
    executors and stored on disk. Each batch appends the totals of its new impressions, which the table then sums.
    """
    table = _totals_table(impressions.sparkSession, folder)

    def write_batch(new_impressions: DataFrame, batch_id: int) -> None:
        with cached(aggregate_totals(new_impressions, "campaign_id")) as totals:
            # Evaluating the batch updates the state store, so it must run even if the write is skipped.
            num_files = totals.count() // _ROWS_PER_FILE + 1
            enriched_totals = with_campaign_names(totals, campaigns).withColumn(
                "batch", lit(batch_id).cast("bigint")
            )
            table.add(enriched_totals.coalesce(num_files), batch_id)

    billable = filter_delivered(impressions).select(
        "impression_id", "campaign_id", "spend_amount", "clicked"
    )
    return start_updating(
        deduplicate_stream(billable), folder, [table], write_batch, interval
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first arrives. Requires update output mode.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas an aggregation combines them before the
    shuffle. In a stream, ``current_timestamp`` is the batch timestamp, so a row is new if its min and max are equal.
    """
    grouped = stream.withColumn("_batch_time", current_timestamp()).groupBy(
        *stream.columns
    )
    return (
        grouped.agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Return the totals as of the last committed batch."""
    return _totals_table(spark, folder).read().drop("batch")


def _merge_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("campaign_id").agg(
        max_by("campaign_name", "batch").alias("campaign_name"),
        *(F.sum(name).alias(name) for name in TOTAL_COLUMNS),
        F.max("batch").alias("batch"),
    )


def _totals_table(spark: SparkSession, folder: str) -> StoredTable:
    return StoredTable(spark, f"{folder}/totals", _SCHEMA, merge=_merge_totals)
