"""Corpus-wide aggregation over keys too numerous to store as Spark rows, such as every window hash of every text.

This is equivalent to ``agg(value) OVER (PARTITION BY key)``. Rows are partitioned into *shards* of a few megabytes.
Each shard computes its keys with numpy, pre-aggregates by key, and sends the results in packed messages to the shards
that own those keys; the totals return along the same route. Each shard exchanges messages with a limited number of
others, so a large corpus takes several hops, as in a tree aggregation. This keeps messages large at any scale. Since
every hop reduces by key, no shard receives more than ``fan_out`` entries per key, however skewed the data is.
"""

import math
from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import group_start_mask, offsets, pack, unpack
from tallyhouse.session import shuffle_partitions

# The shard size is the total input size divided by the shuffle partition count, clamped to this range.
_MIN_SHARD_BYTES, SHARD_BYTES = 512 << 10, 4 << 20
_FAN_OUT = 4096


class ShardEntries(NamedTuple):
    """A shard's input to the aggregation, as parallel arrays with one element per entry.

    The upper 32 bits of each 64-bit hash select the shard that owns the key, and ``names`` identifies the key within
    that shard. ``context`` is arbitrary caller state that is passed back with the totals.
    """

    hashes: np.ndarray
    names: np.ndarray
    values: Sequence[np.ndarray]
    context: Any = None


class AggregationSpec(NamedTuple):
    """The numpy dtype of the key identifiers (``names``), and a (dtype, reduce function) pair per value column.

    Sums saturate at the maximum of their dtype. With 32-bit identifiers, about one key in several thousand collides
    with another and shares its totals, at any scale, which is acceptable for candidate generation. With 64-bit
    identifiers, the collision rate is one in 10^13.
    """

    name_type: type
    folds: Sequence[tuple[type, np.ufunc]]


FinalizeFn = Callable[[Any, list[np.ndarray]], pa.Table]


def aggregate_across_shards(
    df: DataFrame,
    partition_cols: Sequence[str],
    total_bytes: int,
    spec: AggregationSpec,
    build_entries: Callable[[pa.Table], ShardEntries],
    finalize: FinalizeFn,
    schema: str,
    fan_out: int = _FAN_OUT,
) -> DataFrame:
    """Shard ``df`` by ``partition_cols``, aggregate the entries by key, and return each shard's ``finalize`` output.

    ``finalize`` receives the context of the shard's entries and, for each value column, every entry's global total.
    ``build_entries`` runs twice per shard and must produce the same keys regardless of row order.
    """
    partition_bytes = math.ceil(total_bytes / shuffle_partitions(df.sparkSession))
    shard_bytes = min(max(partition_bytes, _MIN_SHARD_BYTES), SHARD_BYTES)
    min_shards = max(math.ceil(total_bytes / shard_bytes), 2)
    hops = math.ceil(math.log(min_shards, fan_out))
    base = math.ceil(min_shards ** (1 / hops))

    def build_routed_entries(shard: pa.Table) -> _RoutedEntries:
        entries = build_entries(shard)
        values = [
            column.astype(dtype, copy=False)
            for column, (dtype, _) in zip(entries.values, spec.folds)
        ]
        owner_ids = (entries.hashes >> 32) * base**hops >> 32
        return _RoutedEntries(
            owner_ids,
            entries.names.astype(spec.name_type, copy=False),
            values,
            entries.context,
        )

    sharded_df = df.withColumn(
        "shard", pmod(xxhash64(*partition_cols), lit(base**hops)).cast("int")
    )
    return _exchange_entries(
        sharded_df,
        spec,
        build_routed_entries,
        finalize,
        schema,
        base,
        base ** (hops - 1),
    )


class _RoutedEntries(NamedTuple):
    """Entries whose ``routes`` hold the digits of the owning shard's id that are left for the remaining hops."""

    routes: np.ndarray
    names: np.ndarray
    values: Sequence[np.ndarray]
    context: Any = None


def _exchange_entries(
    df: DataFrame,
    spec: AggregationSpec,
    read_entries: Callable[[pa.Table], _RoutedEntries],
    finalize: FinalizeFn,
    schema: str,
    base: int,
    place_value: int,
) -> DataFrame:
    """Shuffle entries one hop toward their owning shards, recurse, and shuffle the totals back.

    The hop routes on the digit of the owner's id at ``place_value``. A ``place_value`` of 0 ends the recursion.
    """
    value_columns = [f"value_{i}" for i in range(len(spec.folds))]
    reply_schema = ", ".join(
        ["shard int", "sender int", *(f"{name} binary" for name in value_columns)]
    )
    route_type = np.min_scalar_type(place_value)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def unpack_values(messages: pa.Table) -> list[np.ndarray]:
        return [
            unpack(messages[name], dtype)
            for name, (dtype, _) in zip(value_columns, spec.folds)
        ]

    def pack_values(
        values: Sequence[np.ndarray], bounds: np.ndarray
    ) -> dict[str, pa.Array]:
        return {
            name: pack(column, bounds) for name, column in zip(value_columns, values)
        }

    def aggregate_locally(shard: pa.Table) -> pa.Table:
        entries = read_entries(shard)
        order, is_group_start = _sort_by_key(entries)
        return finalize(
            entries.context,
            _scatter_totals(
                _reduce_by_key(entries, order, is_group_start, spec).values,
                order,
                is_group_start,
            ),
        )

    def build_messages(shard: pa.Table) -> pa.Table:
        entries = read_entries(shard)
        shard_id = shard["shard"][0].as_py()
        combined = _reduce_by_key(entries, *_sort_by_key(entries), spec)
        digits, routes = np.divmod(combined.routes.astype(np.uint32), place_value)
        group_starts = np.flatnonzero(group_start_mask(digits))
        bounds = np.append(group_starts, len(digits))
        receivers = (
            shard_id
            + (digits[group_starts].astype(np.int32) - shard_id // place_value % base)
            * place_value
        )
        keys = {
            "routes": pack(routes.astype(route_type), bounds),
            "names": pack(combined.names, bounds),
        }
        header = {"shard": receivers, "sender": np.full_like(receivers, shard_id)}
        return pa.table(header | pack_values(combined.values, bounds) | keys)

    def unpack_messages(messages: pa.Table) -> _RoutedEntries:
        routes = unpack(messages["routes"], route_type)
        names = unpack(messages["names"], spec.name_type)
        return _RoutedEntries(routes, names, unpack_values(messages), messages)

    def build_replies(messages: pa.Table, totals: list[np.ndarray]) -> pa.Table:
        bounds = offsets(
            pc.binary_length(messages["routes"]).to_numpy() // route_type.itemsize
        )
        return pa.table(
            {"shard": messages["sender"], "sender": messages["shard"]}
            | pack_values(totals, bounds)
        )

    def apply_replies(shard: pa.Table, replies: pa.Table) -> pa.Table:
        entries = read_entries(shard)
        totals = (
            unpack_values(replies.sort_by("sender"))
            if len(entries.names)
            else entries.values
        )
        return finalize(
            entries.context, _scatter_totals(totals, *_sort_by_key(entries))
        ).cast(arrow_schema)

    if not place_value:
        return _group_by_shard(df).applyInArrow(aggregate_locally, schema)
    messages_df = _group_by_shard(df).applyInArrow(
        build_messages, f"{reply_schema}, routes binary, names binary"
    )
    replies_df = _exchange_entries(
        messages_df,
        spec,
        unpack_messages,
        build_replies,
        reply_schema,
        base,
        place_value // base,
    )
    return (
        _group_by_shard(df)
        .cogroup(_group_by_shard(replies_df))
        .applyInArrow(apply_replies, schema)
    )


def _group_by_shard(df: DataFrame) -> GroupedData:
    """Group rows by shard. Shards are equally sized, so round-robin placement balances tasks; hashing would not."""
    return df.repartitionById(shuffle_partitions(df.sparkSession), "shard").groupBy(
        "shard"
    )


def _sort_by_key(entries: _RoutedEntries) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the entries by route and name, and a mask of where each key starts in that order."""
    if entries.names.itemsize > 4:
        order = np.lexsort((entries.names, entries.routes))
        return order, group_start_mask(entries.routes[order], entries.names[order])
    keys = entries.routes.astype(np.uint64) << 32 | entries.names
    order = np.argsort(keys)
    return order, group_start_mask(keys[order])


def _reduce_by_key(
    entries: _RoutedEntries,
    order: np.ndarray,
    is_group_start: np.ndarray,
    spec: AggregationSpec,
) -> _RoutedEntries:
    """Reduce the entries to one per key, in sorted key order."""
    first_indices = order[is_group_start]
    rest_indices = order[~is_group_start]
    rest_group_ids = np.cumsum(is_group_start)[~is_group_start] - 1
    values = []
    for column, (dtype, reducer) in zip(entries.values, spec.folds):
        totals = column[first_indices].astype(np.int64)
        reducer.at(totals, rest_group_ids, column[rest_indices].astype(np.int64))
        values.append(np.minimum(totals, np.iinfo(dtype).max).astype(dtype))
    return _RoutedEntries(
        entries.routes[first_indices], entries.names[first_indices], values
    )


def _scatter_totals(
    totals: Sequence[np.ndarray], order: np.ndarray, is_group_start: np.ndarray
) -> list[np.ndarray]:
    """Map the sorted per-key totals back to every entry, in the original entry order."""
    if len(totals[0]) != np.count_nonzero(is_group_start):
        raise RuntimeError(
            "A shard's rows changed between two readings; write the input to a table first."
        )
    group_ids = np.empty_like(order)
    group_ids[order] = np.cumsum(is_group_start) - 1
    return [column[group_ids] for column in totals]
