"""Shortest paths, PageRank and connected components, implemented as iterative joins and aggregations.

Each algorithm runs to convergence, with no iteration limit. High-degree nodes are split across tasks, and
state is checkpointed to shared storage, so losing an executor costs at most a few iterations.
Weighted graphs are edge lists with one row per ``source`` and ``target``. They are scanned several times, so
pass a materialized table, such as the result of ``materialize``.
"""

import itertools
import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from tallyhouse.functions.measures import zero_if_null
from tallyhouse.operators.joins import get_target_split_count, lookup_join
from tallyhouse.session import changed_settings, shuffle_partitions
from tallyhouse.sources.scratch import IterationState, cached, materialize

_log = logging.getLogger(__name__)

# Iterations per Spark job. After each job, the state is checkpointed and tested for convergence.
_STEPS_PER_JOB = 7

_LINK_KEYS = ["node", "piece", "block"]
# The split that holds only a node's self-link, so inactive nodes aren't joined with their outgoing edges.
_SELF_LINK_PIECE = -1
# Fewer links than this don't justify the overhead of a separate task in every iteration.
_LINKS_PER_TASK = 50_000
# Without this, Spark reshuffles a table that is partitioned by only a subset of the join keys.
_COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def shortest_distances(edges: DataFrame, weight: str, origin: object) -> DataFrame:
    """Return the weighted shortest-path ``distance`` from the origin to each reachable ``node``.

    Weights must be non-negative. Uses the Bellman-Ford algorithm: in each iteration, nodes whose distance
    just decreased send it to their neighbors.
    """
    has_changed = ~col("value").eqNullSafe(col("previous"))
    final_state = _propagate(
        edges.select("source", "target", col(weight).alias("weight")),
        start=when(col("node") == lit(origin), 0.0),
        sends=has_changed,
        update=F.min(col("value") + zero_if_null("weight")),
        is_settled=lambda state: state.filter(has_changed).isEmpty(),
    )
    return final_state.filter(col("value").isNotNull()).select(
        "node", col("value").alias("distance")
    )


def page_rank(
    edges: DataFrame, weight: str, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Return each ``node`` with its PageRank as ``rank``. Ranks sum to 1, each with relative error within ``tolerance``.

    A node distributes its rank in proportion to the positive weights of its outgoing edges. Dangling nodes
    distribute theirs uniformly to all nodes.

    Dangling nodes and teleportation contribute equally to every node, so the ranks are proportional to the
    solution of ``x = 1 + damping * inflow(x)``, and no iteration needs a global sum. If an iteration increases
    values by at most ``r`` and decreases them by at most ``f``, every value lies between ``1 - r`` and
    ``1 + f`` times that solution, which gives the convergence criterion.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "damping must be at least 0 and below 1, and tolerance above 0"
        )

    def has_converged(state: DataFrame) -> bool:
        delta = col("value") - col("previous")
        max_increase, max_decrease = state.agg(
            *(greatest(F.max(change), lit(0.0)) for change in (delta, -delta))
        ).first()
        return 1 + max_decrease <= (1 + tolerance) * (1 - max_increase)

    inflow = zero_if_null(F.sum(col("value") * try_divide("weight", "out_weight")))
    final_state = _propagate(
        edges.select("source", "target", col(weight).alias("weight")),
        start=lit(1 / (1 - damping)),
        sends=lit(True),
        update=1 + damping * inflow,
        is_settled=has_converged,
    )
    return final_state.select(
        "node", (col("value") / final_state.agg(F.sum("value")).scalar()).alias("rank")
    )


def _propagate(
    edges: DataFrame,
    *,
    start: Column,
    sends: Column,
    update: Column,
    is_settled: Callable[[DataFrame], bool],
) -> DataFrame:
    """Run Pregel-style message passing to convergence; return each ``node`` with its ``value`` and ``previous`` value.

    In each iteration, nodes that satisfy ``sends`` send their row along their outgoing edges, and every node
    sends its row to itself with a null weight. ``update`` aggregates the messages a node receives.

    Iterations shuffle only numeric data, and each block's messages to a node are combined map-side before the shuffle.
    """
    nodes = _partition_nodes(edges)
    is_self_link = col("weight").isNull()
    split_ids = explode(sequence(lit(_SELF_LINK_PIECE), col("pieces") - 1))
    state_aggs = [
        F.max(when(is_self_link, col("pieces"))).alias("pieces"),
        F.max(when(is_self_link, col("home"))).alias("home"),
        F.max(when(is_self_link, col("value"))).alias("previous"),
        update.alias("value"),
    ]

    checkpointer = IterationState()
    state = nodes.withColumns({"previous": lit(None).cast("double"), "value": start})
    state = state.select(
        col("number").alias("node"), "pieces", "home", "previous", "value"
    )
    with _copartitioned_link_join(_build_links(edges, nodes)) as join_links:
        for iterations in itertools.count(_STEPS_PER_JOB, _STEPS_PER_JOB):
            for _ in range(_STEPS_PER_JOB):
                senders = state.withColumn("piece", split_ids).filter(
                    (col("piece") == _SELF_LINK_PIECE) | sends
                )
                state = (
                    join_links(senders)
                    .groupBy(col("target").alias("node"))
                    .agg(*state_aggs)
                )
            state = checkpointer.advance(state)
            if is_settled(state):
                break
            _log.info("The values are still changing after %d steps.", iterations)
    with_original_ids = state.withColumnRenamed("node", "number").join(
        nodes.hint("merge"), "number", "left"
    )
    return with_original_ids.select("node", "value", "previous")


def _partition_nodes(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ID (``number``), ``out_weight``, split count (``pieces``) and ``home`` block.

    A node's ``neighbourhood`` is the MinHash of the node and its targets, so nodes with more targets in common are more
    likely to be co-located. High-degree nodes get several splits, and skewed neighborhoods are salted across several
    home blocks. A skewed neighborhood has more edges than one split, so there are fewer of them than splits and they
    can be broadcast.
    """
    edges_per_split = max(edges.count() / get_target_split_count(edges), 1)

    def count_splits(edge_count: Column) -> Column:
        return greatest(ceil(edge_count / edges_per_split), lit(1)).cast("int")

    sources = edges.select(
        col("source").alias("node"), "weight", F.hash("target").alias("lot")
    )
    endpoints = sources.union(edges.select("target", lit(None), lit(None)))
    nodes = materialize(
        endpoints.groupBy("node").agg(
            count("weight").alias("edge_count"),
            F.sum("weight").alias("out_weight"),
            least(F.min("lot"), F.hash("node")).alias("neighbourhood"),
        )
    )
    skewed_neighborhoods = (
        nodes.groupBy("neighbourhood")
        .agg(count_splits(F.sum("edge_count")).alias("homes"))
        .filter(col("homes") > 1)
    )
    return materialize(
        nodes.join(broadcast(skewed_neighborhoods), "neighbourhood", "left").select(
            "node",
            when(isnotnull("node"), monotonically_increasing_id()).alias("number"),
            "out_weight",
            count_splits(col("edge_count")).alias("pieces"),
            F.hash("neighbourhood", pmod(xxhash64("node"), "homes")).alias("home"),
        )
    )


def _build_links(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Map edges to numeric node IDs, assign splits and blocks, and add a null-weight self-link for each node."""
    sources = nodes.withColumnsRenamed({"node": "source", "number": "sender"})
    targets = nodes.select(col("node").alias("target"), "number")
    links = lookup_join(
        materialize(lookup_join(edges, targets, "target", "left").drop("target")),
        sources,
        "source",
    )
    links = links.select(
        "sender",
        pmod(F.hash("number"), "pieces"),
        "home",
        "number",
        "weight",
        "out_weight",
    )
    self_links = nodes.select(
        "number", lit(_SELF_LINK_PIECE), "home", "number", lit(None), lit(None)
    )
    links = links.union(self_links).toDF(
        "node", "piece", "home", "target", "weight", "out_weight"
    )
    return links.withColumn("block", _block_id()).drop("home")


def _block_id() -> Column:
    """Map a node's self-link and first split to its home block, and each additional split to a different block."""
    return col("home").bitwiseXOR(greatest("piece", lit(0)))


@contextmanager
def _copartitioned_link_join(
    links: DataFrame,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Cache links partitioned by block, and yield a function that joins senders to them without reshuffling the links."""
    spark = links.sparkSession
    links = materialize(links)
    num_partitions = min(
        shuffle_partitions(spark), 2 + links.count() // _LINKS_PER_TASK
    )
    partitioned_links = links.repartition(num_partitions, "block").sortWithinPartitions(
        *_LINK_KEYS
    )

    def join_links(senders: DataFrame) -> DataFrame:
        partitioned_senders = senders.withColumn("block", _block_id()).repartition(
            num_partitions, "block"
        )
        return partitioned_senders.join(partitioned_links.hint("merge"), _LINK_KEYS)

    with changed_settings(spark, _COPARTITIONED_JOIN_CONF), cached(partitioned_links):
        # Populate the cache first; Spark only uses its partitioning once it is materialized.
        partitioned_links.count()
        yield join_links


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each ``node`` of an undirected edge list with its connected ``component``.

    A component is identified by its smallest node. Edges are rewired until each component is a star centered on that
    node, using the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    Long chains converge in roughly O(log n) iterations, and the number of edges never grows.
    """
    child = greatest(src_col, dst_col).alias("child")
    parent = least(src_col, dst_col).alias("parent")
    pairs = materialize(edges.select(child, parent).distinct())
    checkpointer = IterationState()
    links = pairs.filter(col("child") != col("parent"))
    while not _is_star_forest(links):
        links = checkpointer.advance(_large_star(links))
        links = checkpointer.advance(_small_star(links))

    nodes = pairs.select(explode(array("child", "parent")).alias("child")).distinct()
    return nodes.join(links, "child", "left").select(
        col("child").alias("node"), coalesce("parent", "child").alias("component")
    )


def _min_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("child").agg(F.min("parent").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Apply the large-star step: redirect each link to its parent's smallest parent, if there is one."""
    grandparents = _min_parents(links).withColumnRenamed("child", "parent")
    return lookup_join(links, grandparents, "parent", "left").select(
        "child", coalesce("least", "parent").alias("parent")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Apply the small-star step: link each child and its other parents to its smallest parent."""
    new_child = when(col("parent") == col("least"), col("child")).otherwise(
        col("parent")
    )
    with_min_parent = lookup_join(links, _min_parents(links), "child")
    return with_min_parent.select(
        new_child.alias("child"), col("least").alias("parent")
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every child has exactly one parent and is not itself a parent."""
    roles = links.select(
        posexplode(array("child", "parent")).alias("is_parent", "node")
    )
    role_counts = roles.groupBy("node").agg(
        (count_if(col("is_parent") == 0) + F.max("is_parent")).alias("roles")
    )
    return role_counts.filter(col("roles") > 1).isEmpty()
