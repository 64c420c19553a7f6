"""Reports on incomplete and expiring vaccine batches."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, datediff, lit

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.measures import bucketize
from tallyhouse.operators.conversion import with_pushdown_barrier, convert_columns
from tallyhouse.operators.quality import missing_columns
from tallyhouse.plans.vaccines.job import RELEASED, REQUIRED_TYPES


def find_incomplete_batches(raw_batches: DataFrame) -> DataFrame:
    """Return incomplete batches with their ``missing_columns``, preserving raw values so they can be repaired."""
    missing = missing_columns(raw_batches, REQUIRED_TYPES).alias("missing_columns")
    return raw_batches.select(*REQUIRED_TYPES, missing).filter(
        col("missing_columns") != ""
    )


def summarize_batch_expiry(
    batches: DataFrame, as_of: date, horizon_days: int = 90
) -> DataFrame:
    """Count complete, released batches by product and expiry band (Expired, Soon or Later)."""
    days_to_expiry = datediff("expiry_date", lit(as_of))
    return (
        with_pushdown_barrier(convert_columns(batches, REQUIRED_TYPES), "expiry_date")
        .filter((col("release_status") == RELEASED) & all_not_null(*REQUIRED_TYPES))
        .groupBy(
            "product_name",
            bucketize(
                days_to_expiry, {"Soon": 0, "Later": horizon_days + 1}, "Expired"
            ).alias("expiry_band"),
        )
        .agg(
            count_distinct("batch_id").alias("batch_count"),
            F.min("expiry_date").alias("earliest_expiry"),
            F.min("potency_pct").alias("min_potency_pct"),
        )
    )
