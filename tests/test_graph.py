"""Tests that compare the graph operators with breadth-first search on a batch of small graphs."""

import random
from collections import defaultdict
from functools import cache

import pytest

from landfall.operators import graph
from tests.support import assert_rows

SCHEMA = "graph int, tail string, head string"


def _build_graphs():
    rng = random.Random(3)
    chain = [(n, n + 1) for n in range(20)]
    graphs = [
        chain,
        [*chain, (20, 18)],
        [(0, 0)],
        [(n, n + d) for n in range(6) for d in (1, 2)],
    ]
    graphs.append([edge for n in range(1, 9) for edge in ((0, n), (n, 0))])
    for size in range(2, 30):
        graphs.append([(rng.randrange(size), rng.randrange(size)) for _ in range(size)])
    return [
        [(str(tail), str(head)) for tail, head in edge_list] for edge_list in graphs
    ]


GRAPHS = _build_graphs()


def _compute_distances(edges, start_nodes):
    distances = dict.fromkeys(start_nodes, 0)
    queue = list(start_nodes)
    for node in queue:
        for tail, head in edges:
            if tail == node and head not in distances:
                distances[head] = distances[node] + 1
                queue.append(head)
    return distances


def _get_nodes(edges):
    return {node for edge in edges for node in edge}


@pytest.fixture(scope="module")
def edges(spark):
    rows = [
        (graph_id, *edge)
        for graph_id, edge_list in enumerate(GRAPHS)
        for edge in edge_list
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_reachable_pairs(edges):
    expected = [
        (graph_id, tail, head, hops)
        for graph_id, edge_list in enumerate(GRAPHS)
        for tail in _get_nodes(edge_list)
        for head, hops in _compute_distances(edge_list, [tail]).items()
        if hops
    ]
    assert_rows(graph.find_reachable_pairs(edges, ["graph"]), expected)


def test_reachable_marked_nodes(spark, edges):
    graph_ids_df = spark.range(len(GRAPHS))
    marked_nodes_df = graph_ids_df.selectExpr(
        "int(id) AS graph", "explode(array('1', '4')) AS node"
    )
    expected = [
        (graph_id, node, reached_node, hops)
        for graph_id, edge_list in enumerate(GRAPHS)
        for node in _get_nodes(edge_list) | {"1", "4"}
        for reached_node, hops in _compute_distances(edge_list, [node]).items()
        if reached_node in ("1", "4")
    ]
    assert_rows(
        graph.find_reachable_marked_nodes(edges, marked_nodes_df, ["graph"]), expected
    )


def test_aggregation_counts_each_reachable_node_once(edges):
    nodes_df = edges.selectExpr(
        "graph", "explode(array(tail, head)) AS node"
    ).distinct()
    values_df = nodes_df.selectExpr(
        "*", "shiftleft(1L, int(node)) AS bits", "int(node) AS greatest"
    )
    reachability = [
        (graph_id, node, list(map(int, _compute_distances(edge_list, [node]))))
        for graph_id, edge_list in enumerate(GRAPHS)
        for node in _get_nodes(edge_list)
    ]
    expected = [
        (*key, sum(1 << n for n in node_ids), max(node_ids))
        for *key, node_ids in reachability
    ]
    totals_df = graph.aggregate_reachable_nodes(
        edges, values_df, {"bits": "sum", "greatest": "max"}, ["graph"]
    )
    assert_rows(totals_df, expected)


def test_component_root_is_minimum_node(edges):
    node_roots_df = edges.selectExpr(
        "graph || ':' || greatest(tail, head) AS node",
        "graph || ':' || least(tail, head) AS root",
    )
    expected = [
        (f"{graph_id}:{node}", f"{graph_id}:{min_node}")
        for graph_id, edge_list in enumerate(GRAPHS)
        for node in _get_nodes(edge_list)
        if (
            min_node := min(
                _compute_distances(
                    [*edge_list, *(edge[::-1] for edge in edge_list)], [node]
                )
            )
        )
        != node
    ]
    assert_rows(graph.find_component_roots(node_roots_df), expected)


def test_depths_from_multiple_roots(edges):
    expected = [
        (graph_id, node, depth)
        for graph_id, edge_list in enumerate(GRAPHS)
        for node, depth in _compute_distances(edge_list, ["0", "2"]).items()
        if depth
    ]
    assert_rows(graph.compute_depths(edges, ["0", "2"], ["graph"]), expected)


def _compute_longest_paths(edges):
    cycle_nodes = {
        tail for tail, head in edges if tail in _compute_distances(edges, [head])
    }

    @cache
    def get_max_path_length(node):
        if cycle_nodes & set(_compute_distances(edges, [node])):
            return None
        return max(
            (1 + get_max_path_length(head) for tail, head in edges if tail == node),
            default=0,
        )

    return [(node, get_max_path_length(node)) for node in _get_nodes(edges)]


def test_longest_paths(edges):
    expected = [
        (graph_id, *row)
        for graph_id, edge_list in enumerate(GRAPHS)
        for row in _compute_longest_paths(edge_list)
    ]
    assert_rows(graph.longest_paths(edges, ["graph"]), expected)


def test_connected_components(edges):
    components = defaultdict(set)
    for row in graph.connected_components(edges, ["graph"]).collect():
        components[row.graph, row.component].add(row.node)
    expected = {
        (
            graph_id,
            frozenset(
                _compute_distances(
                    [*edge_list, *(edge[::-1] for edge in edge_list)], [tail]
                )
            ),
        )
        for graph_id, edge_list in enumerate(GRAPHS)
        for tail, head in edge_list
        if tail != head
    }
    assert {
        (graph_id, frozenset(nodes)) for (graph_id, _), nodes in components.items()
    } == expected


@pytest.mark.parametrize(
    ("operator", "measure", "expected"),
    [
        (graph.longest_paths, "max(length)", 1000),
        (
            lambda edges, scope: graph.compute_depths(edges, ["0"], scope),
            "max(depth)",
            1000,
        ),
        (graph.connected_components, "count(DISTINCT component)", 1),
    ],
)
def test_long_chain_converges_in_few_iterations(
    spark, monkeypatch, operator, measure, expected
):
    iterations, original_keep = [], graph._keep
    monkeypatch.setattr(
        graph,
        "_keep",
        lambda df, iteration: iterations.append(iteration)
        or original_keep(df, iteration),
    )
    chain_df = spark.range(1000).selectExpr(
        "string(id) AS tail", "string(id + 1) AS head"
    )
    assert operator(chain_df, []).selectExpr(measure).first()[0] == expected
    assert max(iterations) <= 14
