"""Ranking, top-N and latest-record operators. Ties are deterministic, and no task sorts an entire large group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    dense_rank,
    isnull,
    row_number,
    struct,
)

from tallyhouse.functions.columns import ColumnOrName, as_column
from tallyhouse.operators.slices import SUM, RunningAggregate, compute_sliced_windows


def top_n(
    df: DataFrame, n: int, order_by: ColumnOrName, ties: Sequence[str]
) -> DataFrame:
    """Return the top ``n`` rows by ``order_by`` (descending, nulls last), then ``ties`` (ascending, nulls first).

    Each task keeps only its local top ``n`` rows, which avoids a full sort.
    """
    return df.orderBy(as_column(order_by).desc_nulls_last(), *ties).limit(n)


def top_groups(df: DataFrame, n: int, key: str, **measure: Column) -> DataFrame:
    """Return the top ``n`` values of ``key`` by an aggregate passed as ``name=aggregate``. See ``top_n``."""
    [(name, aggregate)] = measure.items()
    return top_n(df.groupBy(key).agg(aggregate.alias(name)), n, name, ties=[key])


def top_n_per_group(
    df: DataFrame,
    n: int,
    order_by: str,
    ties: Sequence[str],
    *,
    within: Sequence[str],
    position: str,
) -> DataFrame:
    """Return each group's top ``n`` rows, ranked as in ``top_n``, with a 1-based row number in ``position``.

    For ``n`` up to 1,000, Spark limits each task to ``n`` rows per group before the shuffle.
    """
    window = Window.partitionBy(*within).orderBy(col(order_by).desc_nulls_last(), *ties)
    return df.withColumn(position, row_number().over(window)).filter(col(position) <= n)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``, breaking ties on the remaining columns. Nulls sort lowest.

    Implemented as an aggregation, so each task shuffles one row per key and streaming input is supported.
    """
    sort_cols = [
        *order_by,
        *(name for name in df.columns if name not in keys and name not in order_by),
    ]
    latest_df = df.groupBy(*keys).agg(
        F.max(struct(*map(as_column, sort_cols))).alias("_latest")
    )
    return latest_df.select(
        *(
            name if name in keys else col("_latest")[name].alias(name)
            for name in df.columns
        )
    )


def rank(
    df: DataFrame,
    order_by: str,
    output_col: str,
    *,
    within: Sequence[str] = (),
    dense: bool = False,
    ascending: bool = False,
    rank_type: str = "int",
) -> DataFrame:
    """Add each row's exact rank within its group, or within the whole table, as ``output_col``.

    Ranks in descending order with nulls last; ``ascending`` reverses both. Ties share a rank and leave a gap
    unless ``dense`` is set. The input is materialized eagerly; see ``compute_sliced_windows``.
    """
    if dense:
        local_rank = dense_rank()
        rank_increment = count_distinct(order_by) + F.max(isnull(order_by).cast("int"))
    else:
        local_rank = F.rank()
        rank_increment = count("*")
    ranked_df = compute_sliced_windows(
        df,
        within,
        order_by,
        {
            output_col: RunningAggregate(
                local_rank.over, rank_increment, SUM, descending=not ascending
            )
        },
    )
    return ranked_df.withColumn(output_col, col(output_col).cast(rank_type))


def sorted_distinct_values(
    df: DataFrame, column: str, position: str | None = None
) -> DataFrame:
    """Return a column's distinct values (ascending, nulls first), with a 1-based index in ``position`` if given."""
    distinct_df = df.select(column).distinct()
    if position is None:
        return distinct_df.orderBy(column)
    return rank(
        distinct_df, column, position, ascending=True, rank_type="bigint"
    ).orderBy(position)
