"""Merchant reports: KYC review exposure, payout reconciliation, monthly rankings and outlier detection."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    isnotnull,
    lag,
    lit,
    try_divide,
    when,
)

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.measures import finite_or_null, zero_if_null, round_to_cents
from tallyhouse.functions.times import month_start, utc_date
from tallyhouse.operators.conversion import with_pushdown_barrier
from tallyhouse.operators.ranking import rank
from tallyhouse.operators.sequences import add_rolling_sums
from tallyhouse.plans.kyc.job import (
    MAX_REVIEW_SCORE,
    MIN_REVIEW_SCORE,
    filter_review_customers,
)
from tallyhouse.plans.settlements.job import net_amount, filter_successful
from tallyhouse.plans.settlements.ledger import current_states


def compute_review_exposure(
    merchants: DataFrame,
    settlements: DataFrame,
    min_score: int = MIN_REVIEW_SCORE,
    max_score: int = MAX_REVIEW_SCORE,
) -> DataFrame:
    """Return one row per merchant under KYC review, with its highest open-review risk score and payout totals."""
    under_review = (
        filter_review_customers(merchants, min_score, max_score)
        .filter(isnotnull("merchant_id"))
        .groupBy("merchant_id")
        .agg(F.max("risk_score").alias("risk_score"))
    )
    payout_totals = (
        filter_successful(settlements)
        .groupBy("merchant_id")
        .agg(
            count("*").alias("settlement_count"),
            round_to_cents(F.sum(net_amount())).alias("total_net_amount"),
        )
    )
    exposure = under_review.join(payout_totals, "merchant_id", "left")
    return exposure.withColumns(
        {name: zero_if_null(name) for name in ("settlement_count", "total_net_amount")}
    )


def reconcile_payouts(settlements: DataFrame) -> DataFrame:
    """Return ``reported_amount``, ``confirmed_amount`` and their ``difference`` for each merchant with payouts.

    The reported amount sums every successful row, as the rankings do. The confirmed amount counts each non-null
    settlement ID once, and only if its current state is successful, so the difference reflects duplicates and
    reversals.
    """

    def select_payouts(df: DataFrame, name: str) -> DataFrame:
        return (
            filter_successful(df)
            .filter(isnotnull("merchant_id"))
            .select("merchant_id", net_amount().alias(name))
        )

    reported_col = "reported_amount"
    confirmed_col = "confirmed_amount"
    return (
        select_payouts(settlements, reported_col)
        .unionByName(
            select_payouts(current_states(settlements), confirmed_col),
            allowMissingColumns=True,
        )
        .groupBy("merchant_id")
        .agg(
            *(
                round_to_cents(zero_if_null(F.sum(name))).alias(name)
                for name in (reported_col, confirmed_col)
            )
        )
        .withColumn(
            "difference", round_to_cents(col(reported_col) - col(confirmed_col))
        )
    )


def rank_merchants_by_month(settlements: DataFrame) -> DataFrame:
    """Rank merchants by net amount within each month, and add ``previous_rank`` from the prior calendar month."""
    totals = (
        with_pushdown_barrier(filter_successful(settlements), "settlement_ts")
        .filter(
            all_not_null("merchant_id", "settlement_ts", "gross_amount", "fee_amount")
        )
        .groupBy(
            month_start(utc_date("settlement_ts")).alias("settlement_month"),
            "merchant_id",
        )
        .agg(round_to_cents(F.sum(net_amount())).alias("total_net_amount"))
    )
    ranked = rank(
        totals, "total_net_amount", "settlement_rank", within=["settlement_month"]
    )

    # There is one row per merchant and month, so window partitions stay small even for high-volume merchants.
    merchant_window = Window.partitionBy("merchant_id").orderBy("settlement_month")
    has_prior_month = lag("settlement_month").over(merchant_window) == add_months(
        "settlement_month", -1
    )
    return ranked.withColumn(
        "previous_rank",
        when(has_prior_month, lag("settlement_rank").over(merchant_window)),
    )


def find_unusual_amounts(
    settlements: DataFrame, days: int = 90, factor: float = 10, min_history: int = 5
) -> DataFrame:
    """Return payouts above ``factor`` times ``usual_amount``, the merchant's mean over the preceding ``days`` days.

    The lookback window must contain at least ``min_history`` payouts (``history_count``). Refunds and non-finite
    amounts are excluded, and payouts with the same timestamp are not part of each other's history.
    """
    payouts = with_pushdown_barrier(
        filter_successful(settlements).filter(finite_or_null("gross_amount") > 0),
        "settlement_ts",
    )
    payouts = payouts.filter(all_not_null("merchant_id", "settlement_ts"))
    history = add_rolling_sums(
        payouts.select("settlement_id", "merchant_id", "settlement_ts", "gross_amount"),
        ["merchant_id"],
        "settlement_ts",
        timedelta(days=days),
        {"history_count": lit(1), "history_amount": col("gross_amount")},
    )
    with_avg = history.withColumn(
        "usual_amount", try_divide("history_amount", "history_count")
    ).drop("history_amount")
    ratio_to_avg = F.round(try_divide("gross_amount", "usual_amount"), 6)
    return with_avg.filter(
        (col("history_count") >= min_history) & (ratio_to_avg > factor)
    )
