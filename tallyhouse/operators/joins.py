"""Skew-resistant equi-joins.

Spark's adaptive skew join optimization only applies when both sides come directly from a shuffle, which is not
the case when one side is aggregated on the join key. These joins therefore salt hot keys explicitly.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    sqrt,
    struct,
    to_json,
    when,
    xxhash64,
)

from tallyhouse.functions.columns import all_not_null, as_column
from tallyhouse.session import fits_broadcast, shuffle_partitions
from tallyhouse.sources.scratch import cached, materialize

# Use more splits than shuffle partitions so that hash partitioning balances the load.
_SPLITS_PER_PARTITION = 4
# Maximum factor by which a broadcast join may multiply a task's row count.
_MAX_SAFE_FANOUT = 8
_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    many_to_many: bool = False,
) -> DataFrame:
    """Return the same rows as ``fact_df.join(lookup_df, on, how)``, spreading hot keys across tasks.

    A lookup within the session's broadcast threshold is broadcast, which avoids shuffling the fact table.
    Otherwise, the fact rows of each hot key are salted and its lookup rows are replicated once per salt.
    With ``many_to_many`` (inner joins only), hot keys are detected by their join output size and salted on
    both sides, even if the lookup is small.

    Detecting hot keys costs an extra pass over the fact keys, so use a plain join if the facts are already
    reduced to a few rows per key. Filter before joining: Spark doesn't push predicates below the salting step.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"how must be one of {_JOIN_TYPES}, not {how!r}")
    if many_to_many and how != "inner":
        raise ValueError("only an inner join can split the hot keys of both sides")
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup_df) and not (
        many_to_many and _has_high_fanout(lookup_df, keys)
    ):
        return fact_df.join(broadcast(lookup_df), keys, how)
    if many_to_many:
        return _grid_salted_join(fact_df, lookup_df, keys)

    # Derive the salt from the input partition ID. Unlike a row hash, it spreads out exact duplicates, and
    # unlike a random number, it is deterministic across task retries.
    hot_keys = _find_hot_keys(fact_df, keys)
    left = _add_salt_counts(fact_df, hot_keys, keys).withColumn(
        "_salt", spark_partition_id() % _pieces("_pieces")
    )
    right = _add_salt_counts(lookup_df, hot_keys, keys).withColumn(
        "_salt", _explode_salts("_pieces")
    )
    return (
        left.drop(*hot_keys.columns)
        .join(right.drop(*hot_keys.columns), [*keys, "_salt"], how)
        .drop("_salt")
    )


@contextmanager
def kept_in_place(table: DataFrame, keys: Sequence[str]) -> Iterator[DataFrame]:
    """Yield a table that can be joined repeatedly without reshuffling: broadcast if it fits, otherwise presorted.

    The table is computed once. Lost cache partitions are rebuilt from the materialized copy.
    """
    table = materialize(table)
    if fits_broadcast(table):
        yield broadcast(table)
    else:
        partitioned = table.repartition(shuffle_partitions(table.sparkSession), *keys)
        with cached(partitioned.sortWithinPartitions(*keys)) as presorted:
            yield presorted.hint("merge")


def flag_matching_keys(
    df: DataFrame, lookup_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a flag that is true if the key exists in ``lookup_df`` and null otherwise. Preserves the row count."""
    return lookup_join(
        df,
        lookup_df.select(key).distinct().withColumn(flag_col, lit(True)),
        key,
        "left",
    )


def anti_join(df: DataFrame, exclude_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is not in ``exclude_df``. Null keys never match, so those rows are kept."""
    return lookup_join(df, exclude_df.select(key).distinct(), key, "left_anti")


def get_target_split_count(df: DataFrame) -> int:
    """Return the target number of equal-sized splits. A key is hot if its rows exceed one split."""
    return _SPLITS_PER_PARTITION * shuffle_partitions(df.sparkSession)


def _find_hot_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the hot keys, including null, with the number of salts each needs.

    Each hot key exceeds one split's share of the rows, so there are fewer hot keys than splits regardless
    of data size. This bound makes the result safe to broadcast.
    """
    counts = df.groupBy(*(col(key).alias(f"_hot_{key}") for key in keys)).agg(
        count("*").alias("_rows")
    )
    row_fraction = col("_rows") / counts.agg(F.sum("_rows")).scalar()
    salt_count = ceil(row_fraction * get_target_split_count(df)).cast("int")
    return (
        counts.withColumn("_pieces", salt_count)
        .filter(col("_pieces") > 1)
        .drop("_rows")
    )


def _add_salt_counts(df: DataFrame, hot_keys: DataFrame, keys: list[str]) -> DataFrame:
    return df.join(
        broadcast(hot_keys),
        [col(key).eqNullSafe(col(f"_hot_{key}")) for key in keys],
        "left",
    )


def _pieces(salt_count_col: str) -> Column:
    return coalesce(salt_count_col, lit(1))


def _explode_salts(salt_count_col: str) -> Column:
    return explode(sequence(lit(0), _pieces(salt_count_col) - 1))


def _has_high_fanout(lookup_df: DataFrame, keys: list[str]) -> bool:
    """Return whether any join key has enough lookup rows to cause a straggler task in a broadcast join."""
    match_counts = (
        lookup_df.filter(all_not_null(*keys))
        .groupBy(*keys)
        .agg(count("*").alias("_matches"))
    )
    return not match_counts.filter(col("_matches") > _MAX_SAFE_FANOUT).isEmpty()


def _grid_salted_join(
    fact_df: DataFrame, lookup_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Inner join with hot keys salted on both sides, forming a grid with about one split of work per cell."""
    fact_df, lookup_df = (df.filter(all_not_null(*keys)) for df in (fact_df, lookup_df))
    grids = materialize(_compute_salt_grids(fact_df, lookup_df, keys))
    salted_keys = [*keys, "_across_salt", "_down_salt"]

    def salt_and_repartition(
        df: DataFrame, split_axis: str, replicate_axis: str
    ) -> DataFrame:
        # Salt by row index within the partition. Sorting by row hash makes this deterministic across task retries.
        row_hash = when(
            col(split_axis) > 1, xxhash64(to_json(struct(*map(as_column, df.columns))))
        )
        sorted_df = (
            _add_salt_counts(df, grids, keys)
            .withColumn("_content", row_hash)
            .sortWithinPartitions("_content")
        )
        row_index = (
            monotonically_increasing_id().bitwiseAND(2**33 - 1) + spark_partition_id()
        )
        salted_df = sorted_df.withColumn(
            f"{split_axis}_salt", (row_index % _pieces(split_axis)).cast("int")
        )
        salted_df = salted_df.withColumn(
            f"{replicate_axis}_salt", _explode_salts(replicate_axis)
        ).drop("_content", *grids.columns)
        # An explicit partition count stops AQE from coalescing partitions based on their small input size.
        return salted_df.repartition(shuffle_partitions(df.sparkSession), *salted_keys)

    joined_df = salt_and_repartition(fact_df, "_across", "_down").join(
        salt_and_repartition(lookup_df, "_down", "_across").hint("merge"), salted_keys
    )
    return joined_df.drop(*salted_keys[len(keys) :])


def _compute_salt_grids(
    fact_df: DataFrame, lookup_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Compute each hot key's salt counts for the fact side (``_across``) and the lookup side (``_down``).

    A key's cost is its input rows plus its output rows. As in ``_find_hot_keys``, there are fewer hot keys than splits.
    """
    combined_df = fact_df.select(*keys, lit(1.0).alias("_is_fact")).union(
        lookup_df.select(*keys, lit(0.0))
    )
    counts = combined_df.groupBy(*(col(key).alias(f"_hot_{key}") for key in keys)).agg(
        (F.sum("_is_fact") + 1).alias("_facts"),
        (F.sum(1 - col("_is_fact")) + 1).alias("_matches"),
    )
    cost = col("_facts") * col("_matches")
    split_count = ceil(
        cost / counts.agg(F.sum(cost)).scalar() * get_target_split_count(fact_df)
    )
    # Square grid cells minimize row replication.
    fact_salt_count = least(
        ceil(sqrt(col("_pieces") * col("_facts") / col("_matches"))), "_pieces"
    )
    grid_shape = {
        "_across": fact_salt_count.cast("int"),
        "_down": ceil(col("_pieces") / fact_salt_count).cast("int"),
    }
    hot_keys = counts.withColumn("_pieces", split_count).filter(col("_pieces") > 1)
    return hot_keys.withColumns(grid_shape).drop("_facts", "_matches", "_pieces")
