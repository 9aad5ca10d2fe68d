import random

import pytest

from docketlens.operators.chains import summarize_chains, walk_chains
from docketlens.operators.frames import create_literal_df
from docketlens.operators.graphs import (
    connected_components,
    find_nearest_goal,
    page_rank,
)
from docketlens.sources.workspace import materialize
from tests.comparing import assert_rows, listed


def _table(spark, rows, schema):
    return materialize(create_literal_df(spark, rows, schema).coalesce(1))


def _build_successors(chain_length):
    """Build a graph with a chain, a path into a cycle, short cycles and a high in-degree node."""
    successors = {n: n + 1 for n in range(chain_length)} | {chain_length: None}
    successors |= {-n: -n - 1 for n in range(1, chain_length)} | {
        -chain_length: -(chain_length // 2)
    }
    successors |= {1000: 1000, 1001: 1002, 1002: 1001, 1003: 1002, 1004: None}
    return successors | dict.fromkeys(range(2000, 2012), 2)


def _walk(successors, node, max_steps=None):
    visited = []
    while node is not None and (
        len(visited) < max_steps if max_steps else node not in visited
    ):
        visited.append(node)
        node = successors[node]
    return visited


@pytest.fixture(
    params=[("spark", 130), ("cramped_spark", 4)], ids=lambda param: param[0]
)
def chains(request):
    """Return a successor map and its DataFrame.

    Shuffle joins need more iterations, so that variant uses short chains.
    """
    session = request.getfixturevalue(request.param[0])
    successors = _build_successors(request.param[1])
    rows = [(node, successor, node % 7) for node, successor in successors.items()]
    return successors, _table(session, rows, "node bigint, next bigint, weight int")


@pytest.mark.parametrize("max_steps", [None, 3])
def test_walk_chains_numbers_each_step(chains, max_steps):
    successors, links_df = chains
    expected = [
        (start, step, node)
        for start in successors
        for step, node in enumerate(_walk(successors, start, max_steps), 1)
    ]
    starts_df = links_df.selectExpr("node AS walk", "node")
    assert_rows(walk_chains(starts_df, links_df, max_steps), expected)


def test_summarize_chains_counts_each_cycle_node_once(chains):
    successors, links_df = chains
    expected = []
    for start in successors:
        walk = _walk(successors, start)
        terminal_node = walk[-1] if successors[walk[-1]] is None else None
        expected.append(
            (start, len(walk), sum(node % 7 for node in walk), terminal_node)
        )
    assert_rows(summarize_chains(links_df), expected)


def _create_edges_df(spark, edges):
    return _table(spark, sorted(edges), "source bigint, target bigint")


def _random_edges(n_nodes, n_edges):
    rng = random.Random(3)
    return {tuple(rng.sample(range(n_nodes), 2)) for _ in range(n_edges)}


def test_page_rank_matches_power_iteration_on_cyclic_graph(spark):
    nodes = range(40)
    edges = _random_edges(30, 50) | {(1, 2), (2, 1)}
    scores = dict.fromkeys(nodes, 1.0)
    for _ in range(5):
        contributions = dict.fromkeys(nodes, 0.0)
        for node in nodes:
            targets = [target for source, target in edges if source == node] or nodes
            for target in targets:
                contributions[target] += scores[node] / len(targets)
        scores = {node: 0.15 + 0.85 * total for node, total in contributions.items()}
    ranks_df = page_rank(
        spark.range(40).toDF("node"), _create_edges_df(spark, edges), 5, 0.85
    )
    assert dict(listed(ranks_df)) == pytest.approx(scores, abs=1e-12)


def test_connected_components_labels_long_paths_and_stars_by_min_node_id(spark):
    random_path = random.Random(4).sample(range(1000, 1040), 40)
    edges = set(zip(random_path, random_path[1:]))
    edges |= {(n, n + 1) for n in range(300)} | {(n, 600) for n in range(500, 550)}
    expected = [(n, 1000) for n in random_path] + [(n, 0) for n in range(301)]
    expected += [(n, 500) for n in [*range(500, 550), 600]]
    assert_rows(connected_components(_create_edges_df(spark, edges)), expected)


def test_nearest_goal_distances_match_bfs_on_long_paths_with_shortcuts(spark):
    edges = _random_edges(20, 30) | {(n + 1, n) for n in range(19, 200)}
    edges |= {(19, 0), (19, 1), (150, 60), (90, 80), (190, 195)}
    expected, frontier, hops = {}, {0: 0, 1: 1}, 0
    while frontier:
        expected |= {node: (node, goal, hops) for node, goal in frontier.items()}
        candidates = [
            (src, frontier[dst])
            for src, dst in edges
            if dst in frontier and src not in expected
        ]
        frontier, hops = dict(sorted(candidates, reverse=True)), hops + 1
    assert_rows(
        find_nearest_goal(_create_edges_df(spark, edges), spark.range(2).toDF("goal")),
        expected.values(),
    )
