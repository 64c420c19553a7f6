"""Compare similarity join candidates without materializing the candidate pairs.

The caller assigns items that share an index entry to a candidate group (``neighbourhood``), keyed by its most
representative item, the leader. Small groups are packed into bins, and a task searches each bin in memory. Large
groups are split into blocks, and each block is searched together with the leader, which resolves almost all of a
near-duplicate cluster in linear time. Only the *unresolved* members are then compared with the other blocks, one tile
(pair of blocks) at a time, until they are resolved or have been compared with every block. No candidate is skipped,
and no task holds more than a few blocks.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.scratch import materialize

# The block size is the total member size divided by the shuffle partition count, clamped to this range.
MIN_BLOCK_BYTES = 256 << 10
MAX_BLOCK_BYTES = 4 << 20
# Lower bound on item size, which caps the number of items, and therefore comparisons, per block.
_MIN_ITEM_BYTES = 2 << 10
# A block fits at least this many of its largest items; otherwise huge items would be replicated to many empty blocks.
_MIN_BLOCK_ITEMS = 2
# Number of blocks that unresolved members are compared with in the first round, and the growth factor for later rounds.
PORTION_GROWTH = 16

# Takes a bin's rows and returns the index of each row's match, or -1 if it has none.
BinSearchFn = Callable[[pa.Table], np.ndarray]


def find_matches(
    members: DataFrame,
    payloads: DataFrame,
    search_fn: BinSearchFn,
    settles: Column,
    viable: Callable[[DataFrame], DataFrame] = lambda members: members,
) -> DataFrame:
    """Return the (``item``, ``partner``) matches found by ``search_fn``, at most one per item and bin.

    ``members`` has one row per ``neighbourhood`` and ``item``, with the item's ``size`` in bytes and the leader flag
    ``leads``. ``payloads`` has one row per item. Both should be materialized. Each bin has the columns of ``payloads``
    plus ``seeks``, which marks the probe rows; other rows need no match. ``settles`` is a predicate on
    ``neighbourhood`` and ``partner`` that marks a member as resolved, so it can skip the rest of its group.
    ``viable`` optionally filters the members of split groups to those that could match another member.
    """
    members = members.withColumn("size", greatest("size", lit(_MIN_ITEM_BYTES)))
    total_bytes = members.agg(F.sum("size")).first()[0] or 0
    num_partitions = shuffle_partitions(members.sparkSession)
    block_bytes = min(
        max(total_bytes // num_partitions, MIN_BLOCK_BYTES), MAX_BLOCK_BYTES
    )
    large_groups = materialize(
        _count_blocks(members, block_bytes, "blocks").filter(col("blocks") > 1)
    )
    members = lookup_join(members, large_groups, "neighbourhood", "left").fillna(
        {"blocks": 1}
    )
    matches = _search_bins(
        _initial_bin_assignments(members, max(math.ceil(total_bytes / block_bytes), 1)),
        payloads,
        search_fn,
    )
    if not (max_blocks := large_groups.agg(F.max("blocks")).first()[0]):
        return matches

    def find_unresolved(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        matched = matches.withColumnRenamed("item", "settled")
        unresolved = materialize(
            df.join(matched, (col("item") == col("settled")) & settles, "left_anti")
        )
        return unresolved, materialize(
            _count_blocks(unresolved, block_bytes, "stray_blocks")
        )

    split_members = members.filter((col("blocks") > 1) & ~col("leads"))
    unresolved, unresolved_block_counts = find_unresolved(split_members)
    # With a single block of unresolved members, searching the tiles costs no more than pruning would.
    if not unresolved_block_counts.filter(col("stray_blocks") > 1).isEmpty():
        split_members = viable(split_members)
        unresolved, unresolved_block_counts = find_unresolved(split_members)
    block_range = range(PORTION_GROWTH)
    while not unresolved_block_counts.isEmpty():
        matches = matches.union(
            _search_bins(
                _tiles(unresolved, split_members, unresolved_block_counts, block_range),
                payloads,
                search_fn,
            )
        )
        if block_range.stop >= max_blocks:
            break
        unresolved, unresolved_block_counts = find_unresolved(
            unresolved.filter(col("blocks") > block_range.stop)
        )
        block_range = range(block_range.stop, block_range.stop * PORTION_GROWTH)
    return matches


def _count_blocks(members: DataFrame, block_bytes: int, name: str) -> DataFrame:
    """Count the blocks needed for each candidate group.

    More blocks mean more replication, so beyond one tile per partition the blocks grow in size instead.
    """
    max_blocks = greatest(
        _required_block_count(MAX_BLOCK_BYTES),
        lit(math.isqrt(shuffle_partitions(members.sparkSession)) + 1),
    )
    return members.groupBy("neighbourhood").agg(
        least(_required_block_count(block_bytes), max_blocks).alias(name)
    )


def _required_block_count(block_bytes: int) -> Column:
    return ceil(
        F.sum("size") / greatest(lit(block_bytes), _MIN_BLOCK_ITEMS * F.max("size"))
    )


def _item_block_id(count: str) -> Column:
    return pmod(xxhash64("item"), col(count))


def _all_block_ids(count: str) -> Column:
    return sequence(lit(0).cast("bigint"), col(count) - 1)


def _initial_bin_assignments(members: DataFrame, num_shared_bins: int) -> DataFrame:
    """Assign unsplit groups to shared bins, and each block of a split group to its own bin along with the leader."""
    shared_bin = pmod(xxhash64("neighbourhood"), lit(num_shared_bins))
    block_ids = when(col("leads"), _all_block_ids("blocks")).otherwise(
        array(_item_block_id("blocks"))
    )
    return members.withColumn("block", explode(block_ids)).select(
        when(col("blocks") == 1, shared_bin)
        .otherwise(xxhash64("neighbourhood", "block"))
        .alias("bin"),
        "item",
        lit(True).alias("seeks"),
    )


def _tiles(
    strays: DataFrame, members: DataFrame, stray_blocks: DataFrame, portion: range
) -> DataFrame:
    """Return bin assignments pairing each block of unresolved members with each block of its group in ``portion``."""

    def assign_bins(
        df: DataFrame, probe_block: Column, block: Column, is_probe: bool
    ) -> DataFrame:
        assigned = lookup_join(df, stray_blocks, "neighbourhood")
        assigned = assigned.withColumns({"stray_block": probe_block, "block": block})
        tile_id = xxhash64("neighbourhood", "stray_block", "block")
        return assigned.select(
            tile_id.alias("bin"), "item", lit(is_probe).alias("seeks")
        )

    target_blocks = F.slice(_all_block_ids("blocks"), portion.start + 1, len(portion))
    target_members = members.filter(
        _item_block_id("blocks").between(portion[0], portion[-1])
    )
    probe_assignments = assign_bins(
        strays, _item_block_id("stray_blocks"), explode(target_blocks), True
    )
    return probe_assignments.union(
        assign_bins(
            target_members,
            explode(_all_block_ids("stray_blocks")),
            _item_block_id("blocks"),
            False,
        )
    )


def _search_bins(
    assignments: DataFrame, payloads: DataFrame, search_fn: BinSearchFn
) -> DataFrame:
    def search_bin(rows: pa.Table) -> pa.Table:
        match_indices = search_fn(rows)
        matched_rows = np.flatnonzero(match_indices >= 0)
        return pa.table(
            {
                "item": rows["item"].take(matched_rows),
                "partner": rows["item"].take(match_indices[matched_rows]),
            }
        )

    item_type = payloads.schema["item"].dataType.simpleString()
    bins = (
        assignments.groupBy("bin", "item")
        .agg(F.max("seeks").alias("seeks"))
        .join(payloads, "item")
        .groupBy("bin")
    )
    return materialize(
        bins.applyInArrow(search_bin, f"item {item_type}, partner {item_type}")
    )
