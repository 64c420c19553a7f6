"""Window computations that never put a large group into one task.

A plain window sorts each group in a single task. Here a random draw of the rows serves as *borders*, which cut
each group's range of values into *slices*: a large group into many, and a small one not at all. The window
runs within each slice, and a summary of each slice tells the later slices of its group what came before them.
The draw only divides the work; every row is computed exactly, and shuffled once.

The rows that equal a border form a slice of their own. None of them comes before another, so they are dealt out
over all tasks. A frequent value is all but sure to be drawn, so not even a mass of copies fills a task.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    collect_set,
    count,
    desc,
    get,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sort_array,
    when,
    xxhash64,
)

from tallyhouse.functions.measures import zero_if_null
from tallyhouse.operators.search import count_smaller, downsample_array
from tallyhouse.session import fits_one_partition, shuffle_partitions
from tallyhouse.sources.scratch import materialize

# Slices differ in size by chance; with this many to a partition, the differences even out.
_BOUNDARIES_PER_PARTITION = 32
# A group is cut if it is drawn this often, that is, if it fills about a quarter of a partition or more.
_MIN_SAMPLES_TO_SPLIT = 8

_ONE_GROUP = "_one_group"
_IS_CUT = "_is_cut"
_SLICE = "_slice"
_SALT = "_salt"


class Combiner(NamedTuple):
    """How partial results combine: as an aggregate over rows, and as a function of two values that may be null."""

    over_rows: Callable[[Column], Column]
    of_pair: Callable[[Column, Column], Column]


SUM = Combiner(F.sum, lambda one, other: zero_if_null(one) + zero_if_null(other))
MAX = Combiner(F.max, greatest)
MIN = Combiner(F.min, least)


class RunningAggregate(NamedTuple):
    """A computation along a group's ordered rows, in the parts that let it run slice by slice.

    ``inside`` computes it over the window of one slice, and ``summary`` aggregates what a slice adds to the rows
    of later slices. Rows with equal values must not affect each other.
    """

    inside: Callable[[WindowSpec], Column]
    summary: Column
    fold: Combiner
    descending: bool = False

    def window(self, parts: Sequence[str], by: str) -> WindowSpec:
        """Each part's rows in this computation's direction, null being least.

        Leading with a hash speeds up the sort, whose quick comparison sees only the first bytes of a key.
        """
        return Window.partitionBy(F.hash(*parts), *parts).orderBy(
            desc(by) if self.descending else asc(by)
        )


def compute_sliced_windows(
    frame: DataFrame,
    within: Sequence[str],
    by: str,
    computations: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add the named computations over each group's rows in the order of ``by``. No ``within`` means one group.

    The frame is computed at once and written to the shared folder, because it is read several times.
    """
    groups = list(within) or [_ONE_GROUP]
    rows = materialize(frame.withColumn(_ONE_GROUP, lit(True)))
    carried = {name: f"_carried_{name}" for name in computations}

    def inside(*parts: str) -> dict[str, Column]:
        return {
            name: running.inside(running.window(parts, by))
            for name, running in computations.items()
        }

    if fits_one_partition(rows):
        rows = rows.withColumns(
            inside(*groups) | dict.fromkeys(carried.values(), lit(None))
        )
    else:
        rows = assign_slices(rows, groups, by)
        earlier = _compute_slice_offsets(
            rows,
            groups,
            {carried[name]: running for name, running in computations.items()},
        )
        same_slice = [
            col(key).eqNullSafe(col(f"_of_{key}")) for key in (*groups, _SLICE)
        ]
        rows = rows.withColumns(inside(*groups, _SLICE, _SALT)).join(
            broadcast(earlier), same_slice, "left"
        )

    totals = {
        name: running.fold.of_pair(col(carried[name]), col(name))
        for name, running in computations.items()
    }
    helpers = [
        name for name in rows.columns if name not in (*frame.columns, *computations)
    ]
    return rows.withColumns(totals).drop(*helpers)


def assign_slices(table: DataFrame, groups: Sequence[str], by: str) -> DataFrame:
    """Give the rows of a written table their ``_slice`` and ``_salt``, which are null unless the group ``_is_cut``.

    The number of borders depends on the shuffle partitions and not on the data, which bounds what is broadcast:
    the borders themselves, and at most four summaries for each.
    """
    partitions = shuffle_partitions(table.sparkSession)
    border_count = _BOUNDARIES_PER_PARTITION * partitions
    # A row's place in its file decides its lot, so that every reader and every retried task draws the same.
    rows = table.withColumns(
        {
            "_lot": xxhash64("_metadata.file_name", "_metadata.row_index"),
            "_group": xxhash64(*groups),
        }
    )
    drawn = rows.filter(pmod("_lot", lit(table.count() // border_count + 1)) == 0)
    reach = 2 * border_count - 1
    borders = drawn.groupBy("_group").agg(
        downsample_array(sort_array(collect_set(by)), reach).alias("_borders"),
        (count("*") >= _MIN_SAMPLES_TO_SPLIT).alias(_IS_CUT),
    )

    # Even slices lie between two borders. Odd ones hold one value each, beginning with null.
    is_border = (
        when(isnull(by), -1).when(get("_borders", "_below") == col(by), 1).otherwise(0)
    )
    return (
        rows.join(broadcast(borders.filter(_IS_CUT)), "_group", "left")
        .transform(count_smaller, "_borders", by, "_below", at_most=reach)
        .withColumn(_SLICE, when(col(_IS_CUT), 2 * col("_below") + is_border))
        .withColumn(_SALT, when(col(_SLICE) % 2 != 0, pmod("_lot", lit(border_count))))
        .drop("_lot", "_group", "_borders", "_below")
    )


def _compute_slice_offsets(
    rows: DataFrame, groups: Sequence[str], computations: Mapping[str, RunningAggregate]
) -> DataFrame:
    """One row per slice of a cut group, with what the slices before it add to each computation."""
    summaries = (
        rows.filter(_IS_CUT)
        .groupBy(*groups, _SLICE)
        .agg(*(running.summary.alias(name) for name, running in computations.items()))
    )

    def before(name: str, running: RunningAggregate) -> Column:
        earlier = running.window(groups, _SLICE).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return running.fold.over_rows(col(name)).over(earlier).alias(name)

    keys = (col(key).alias(f"_of_{key}") for key in (*groups, _SLICE))
    return summaries.select(
        *keys, *(before(name, running) for name, running in computations.items())
    )
