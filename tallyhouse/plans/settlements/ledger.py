"""Maintain a persistent ledger of the current state of each settlement.

The current state is the maximum row under a total ordering, so upserts are idempotent and the result does not
depend on batch boundaries or arrival order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, struct

from tallyhouse.operators.conversion import convert_columns
from tallyhouse.plans.settlements.job import PENDING, SETTLEMENT_TYPES, load_settlements
from tallyhouse.sources.csv import CsvSource
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.tables import table_schema

LEDGER_SCHEMA = table_schema("settlements", SETTLEMENT_TYPES)
_ID, *_DETAILS = LEDGER_SCHEMA.names


def upsert_settlements(delivery: DataFrame, folder: str) -> None:
    """Upsert a batch of raw or typed settlements into the ledger. Rows with a null ID go to the rejects table.

    Only new and changed settlements are written. To recover from a failure, retry the same batch.
    """
    spark = delivery.sparkSession
    typed_batch = convert_columns(delivery, SETTLEMENT_TYPES).select(
        *LEDGER_SCHEMA.names
    )
    ledger = ledger_table(spark, folder)
    ledger.add(unpack_states(compute_state_changes(ledger, typed_batch), "after"))
    _rejects_table(spark, folder).add(typed_batch.filter(isnull(_ID)))


def update_ledger(spark: SparkSession, delivery: CsvSource, folder: str) -> None:
    """Upsert a settlement CSV into the ledger stored in ``folder``."""
    upsert_settlements(load_settlements(spark, delivery), folder)


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current record for each settlement from the ledger stored in ``folder``."""
    return ledger_table(spark, folder).read()


def read_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Read the deduplicated rows that were rejected for a null settlement ID."""
    return _rejects_table(spark, folder).read()


def ledger_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the ledger table stored in ``folder``."""
    return StoredTable(
        spark,
        f"{folder}/ledger",
        LEDGER_SCHEMA,
        merge=current_states,
        key=_ID,
        by_range=True,
    )


def _rejects_table(spark: SparkSession, folder: str) -> StoredTable:
    return StoredTable(
        spark, f"{folder}/rejects", LEDGER_SCHEMA, merge=lambda df: df.distinct()
    )


def current_states(settlements: DataFrame) -> DataFrame:
    """Deduplicate settlements by ID, keeping the current record for each."""
    return unpack_states(
        _pack_states(settlements, "state")
        .groupBy(_ID)
        .agg(F.max("state").alias("state")),
        "state",
    )


def compute_state_changes(ledger: StoredTable, delivery: DataFrame) -> DataFrame:
    """Return the settlements a batch would insert or update, with their ``before`` and ``after`` states.

    ``before`` is null for inserts. For a large ledger, the scan is pruned to the ID ranges in the batch and then
    filtered to approximately the batch's IDs, so the cost scales with batch size rather than ledger size.
    """
    existing = ledger.possible_matches(delivery)
    states = _pack_states(existing, "before").unionByName(
        _pack_states(delivery, "after"), allowMissingColumns=True
    )
    latest_states = states.groupBy(_ID).agg(
        F.max("before").alias("before"), F.max("after").alias("after")
    )
    return latest_states.filter(isnull("before") | (col("after") > col("before")))


def unpack_states(states: DataFrame, state_col: str) -> DataFrame:
    """Flatten a state struct column, such as ``before`` or ``after``, into ledger rows, skipping null states."""
    return states.filter(isnotnull(state_col)).select(
        _ID, *(col(state_col)[name].alias(name) for name in _DETAILS)
    )


def _pack_states(settlements: DataFrame, state_col: str) -> DataFrame:
    """Pack rows with a non-null ID into structs that sort by precedence.

    The latest timestamp takes precedence. Ties are broken by preferring any status over PENDING, then by the
    remaining column values.
    """
    is_not_pending = (~col("settlement_status").eqNullSafe(PENDING)).alias("is_decided")
    state = struct(
        "settlement_ts",
        is_not_pending,
        "settlement_status",
        "merchant_id",
        "gross_amount",
        "fee_amount",
    )
    return settlements.filter(isnotnull(_ID)).select(_ID, state.alias(state_col))
