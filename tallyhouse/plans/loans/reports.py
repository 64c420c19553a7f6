"""Track the number of open loans over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, isnotnull, posexplode

from tallyhouse.operators.conversion import (
    CALENDAR_DAY,
    with_pushdown_barrier,
    convert_columns,
)

_DATES = ("borrow_date", "return_date")


def compute_daily_circulation(loans: DataFrame) -> DataFrame:
    """Count borrows, returns and end-of-day open loans per category and ``activity_date``.

    Loans with no borrow date, or returned before it, are excluded. The running total is computed over daily
    aggregates, so it stays cheap even when the data is skewed towards one category.
    """
    borrow_date, return_date = map(col, _DATES)
    typed_loans = with_pushdown_barrier(
        convert_columns(loans, dict.fromkeys(_DATES, CALENDAR_DAY)), *_DATES
    )
    daily_counts = (
        typed_loans.filter(coalesce(return_date, borrow_date) >= borrow_date)
        .select(
            "category", posexplode(array(*_DATES)).alias("is_return", "activity_date")
        )
        .filter(isnotnull("activity_date"))
        .groupBy("category", "activity_date")
        .agg(
            F.sum(1 - col("is_return")).alias("borrowed_count"),
            F.sum("is_return").alias("returned_count"),
        )
    )
    window = Window.partitionBy("category").orderBy("activity_date")
    return daily_counts.withColumn(
        "open_count", F.sum(col("borrowed_count") - col("returned_count")).over(window)
    )
