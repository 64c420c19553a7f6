"""Running settled and pending balances per merchant, updated as settlements change status."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.measures import zero_if_null, round_to_cents
from tallyhouse.operators.conversion import convert_columns
from tallyhouse.plans.settlements.job import (
    PENDING,
    SETTLEMENT_TYPES,
    SUCCESS,
    net_amount,
)
from tallyhouse.plans.settlements.ledger import (
    ledger_table,
    unpack_states,
    compute_state_changes,
)
from tallyhouse.sources.scratch import cached
from tallyhouse.sources.stored import StoredTable
from tallyhouse.streaming.sinks import start_updating

# Amounts are stored as decimals so that reversals cancel exactly, however long the stream runs. A value that doesn't
# fit (overflow, infinity or NaN) goes in `outsized` on a separate row, whose amount columns count its occurrences.
_SCHEMA = (
    "merchant_id string, outsized double, settlement_count bigint, settled_amount decimal(38,8),"
    " pending_amount decimal(38,8)"
)
_ENTRY_TYPE = "decimal(28,8)"
_STATUS_BY_AMOUNT_COLUMN = {"settled_amount": SUCCESS, "pending_amount": PENDING}


def start(
    settlements: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains merchant balances, counting each settlement once in its current state."""
    balances = _balances_table(settlements.sparkSession, folder)
    ledger = ledger_table(settlements.sparkSession, f"{folder}/states")
    return start_updating(
        settlements,
        folder,
        [balances, ledger],
        partial(_apply_settlement_batch, ledger, balances),
        interval,
    )


def _apply_settlement_batch(
    ledger: StoredTable, balances: StoredTable, settlements: DataFrame, number: int
) -> None:
    """Apply a micro-batch by reversing each changed settlement's previous state and adding its new state.

    Balances are written before the ledger, which supplies the previous states. A batch retried after a failure
    at any point therefore computes the same changes, and each table applies them exactly once.
    """
    with cached(
        compute_state_changes(ledger, convert_columns(settlements, SETTLEMENT_TYPES))
    ) as changes:
        entries = _build_balance_entries(unpack_states(changes, "after"), 1).union(
            _build_balance_entries(unpack_states(changes, "before"), -1)
        )
        balances.add(_aggregate_balances(entries), number)
        ledger.add(unpack_states(changes, "after"), number)


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Return the balances as of the last committed batch, rounded to cents."""

    def sum_amount(amount: Column) -> Column:
        in_range_total = round_to_cents(
            zero_if_null(F.sum(when(isnull("outsized"), amount)))
        ).cast("double")
        return in_range_total + zero_if_null(
            F.sum(when(amount != 0, amount * col("outsized")))
        )

    settlement_count = F.sum("settlement_count")
    amounts = (sum_amount(col(name)).alias(name) for name in _STATUS_BY_AMOUNT_COLUMN)
    balances = (
        _balances_table(spark, folder)
        .read()
        .groupBy("merchant_id")
        .agg(settlement_count.alias("settlement_count"), *amounts)
    )
    return balances.filter(col("settlement_count") > 0)


def _build_balance_entries(settlements: DataFrame, sign: int) -> DataFrame:
    decimal_amount = net_amount().try_cast(_ENTRY_TYPE)
    overflow_amount = when(decimal_amount.isNull(), net_amount())
    signed_amount = (
        when(overflow_amount.isNull(), decimal_amount).otherwise(1) * sign
    ).cast(_ENTRY_TYPE)
    return settlements.filter(isnotnull("merchant_id")).select(
        "merchant_id",
        overflow_amount.alias("outsized"),
        lit(sign).alias("settlement_count"),
        *(
            when(col("settlement_status") == status, signed_amount).alias(name)
            for name, status in _STATUS_BY_AMOUNT_COLUMN.items()
        ),
    )


def _aggregate_balances(entries: DataFrame) -> DataFrame:
    sums = (
        F.sum(name).alias(name)
        for name in ("settlement_count", *_STATUS_BY_AMOUNT_COLUMN)
    )
    return entries.groupBy("merchant_id", "outsized").agg(*sums)


def _balances_table(spark: SparkSession, folder: str) -> StoredTable:
    return StoredTable(
        spark,
        f"{folder}/balances",
        _SCHEMA,
        merge=_aggregate_balances,
        key="merchant_id",
    )
