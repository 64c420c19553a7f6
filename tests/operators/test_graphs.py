import random
import re
from unittest import mock

import numpy as np
import pytest

from tallyhouse.operators import graphs
from tallyhouse.operators.graphs import (
    connected_components,
    page_rank,
    shortest_distances,
)
from tallyhouse.sources.literal import create_dataframe
from tallyhouse.sources.scratch import IterationState
from tests.support import (
    assert_same_rows,
    exact_page_rank,
    get_physical_plan,
    collect_rows,
)

EDGE_SCHEMA = "source int, target int, length double"


def make_hub_graph():
    """Build a graph with a hub, a long path cheaper than the hub's direct edges, a sink and a disconnected cycle."""
    rng = random.Random(3)
    edges = {(0, node): 50.0 for node in range(1, 60)}
    edges |= {
        (rng.randrange(20, 58), rng.randrange(60)): float(rng.randrange(1, 9))
        for _ in range(60)
    }
    edges |= {(node, node + 1): 0.5 for node in range(12)}
    edges |= {(70, 71): 1.0, (71, 70): 1.0, (72, 70): 1.0}
    return [(source, target, length) for (source, target), length in edges.items()]


def test_shortest_distances_match_floyd_warshall(spark, at_scale):
    edges = make_hub_graph()
    distances = np.where(np.eye(73), 0, np.inf)
    for source, target, length in edges:
        distances[source, target] = min(distances[source, target], length)
    for via in range(73):
        distances = np.minimum(distances, distances[:, [via]] + distances[[via], :])

    expected = [
        (node, float(distance))
        for node, distance in enumerate(distances[0])
        if distance < np.inf
    ]
    assert_same_rows(
        shortest_distances(create_dataframe(spark, edges, EDGE_SCHEMA), "length", 0),
        expected,
    )


def test_page_rank_matches_exact_solution_within_tolerance(spark, at_scale):
    edges = make_hub_graph()
    ranks = dict(
        collect_rows(page_rank(create_dataframe(spark, edges, EDGE_SCHEMA), "length"))
    )
    assert sum(ranks.values()) == pytest.approx(1)
    assert ranks == pytest.approx(exact_page_rank(edges), rel=0.01)


def test_page_rank_rejects_non_convergent_damping_factor(spark):
    with pytest.raises(ValueError, match="damping"):
        page_rank(create_dataframe(spark, [], EDGE_SCHEMA), "length", damping=1)


def test_connected_components_handles_long_chain_star_and_cycles(spark, at_scale):
    chain = random.Random(4).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(400, 600)),
        (700, 700),
        (801, 800),
        (800, 801),
    ]
    expected = [(node, 0) for node in chain] + [
        (node, 400) for node in (999, *range(400, 600))
    ]
    expected += [(700, 700), (800, 800), (801, 800)]
    assert_same_rows(
        connected_components(create_dataframe(spark, edges, "a int, b int"), "a", "b"),
        expected,
    )


def test_shortest_distances_joins_only_updated_nodes_with_edges(spark):
    with mock.patch.object(
        IterationState, "advance", autospec=True, side_effect=IterationState.advance
    ) as advance_spy:
        shortest_distances(
            create_dataframe(spark, [(0, 1, 1.0)], EDGE_SCHEMA), "length", 0
        )
    above_join, below_join = get_physical_plan(advance_spy.call_args.args[1]).split(
        "Join", 1
    )
    assert "Filter" not in above_join and re.search("Filter .*previous", below_join)


def count_shuffled_rows(plan):
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    rows_written = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if plan.nodeName() == "Exchange"
        else 0
    )
    return rows_written + sum(
        count_shuffled_rows(plan.children().apply(i))
        for i in range(plan.children().size())
    )


def test_page_rank_step_shuffles_few_rows_per_node_on_clustered_graph(
    spark, at_scale, monkeypatch
):
    edges = [
        (source, target, 1.0)
        for source in range(600)
        for target in range(600)
        if source // 15 == target // 15
    ]
    original_advance = IterationState.advance
    rows_per_step = []

    def advance_with_metrics(state, df):
        if "previous" in df.columns:
            df.collect()
            rows_per_step.append(
                count_shuffled_rows(df._jdf.queryExecution().executedPlan())
                / graphs._STEPS_PER_JOB
            )
        return original_advance(state, df)

    monkeypatch.setattr(IterationState, "advance", advance_with_metrics)
    monkeypatch.setattr(graphs, "_LINKS_PER_TASK", 1)
    assert_same_rows(
        page_rank(create_dataframe(spark, edges, EDGE_SCHEMA), "length"),
        [(node, 1 / 600) for node in range(600)],
    )
    assert 600 <= max(rows_per_step) <= 4 * 600
