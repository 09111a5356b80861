"""Test graph traversals against a reference breadth-first search in Python."""

import random
from collections import defaultdict

import pytest

from lineloom.operators import graph
from tests.builders import make_dataframe
from tests.compare import assert_rows_equal


def make_cyclic_graph_edges() -> set[tuple[int, int]]:
    """Return edges for a chain with shortcuts, back edges, self-loops and a hub, plus a disconnected cycle."""
    rng = random.Random(2)
    chain_edges = {(node, node + 1) for node in range(16)}
    random_edges = {
        (node, max(0, node + rng.randint(-4, 2))) for node in rng.sample(range(16), 10)
    }
    hub_edges = {(node, 100) for node in range(101, 106)} | {
        (100, node) for node in (0, 107, 108)
    }
    return (
        chain_edges
        | random_edges
        | hub_edges
        | {(3, 3), (200, 201), (201, 202), (202, 200)}
    )


def compute_hop_distances(
    edges: set, frontier: set, initial_hops: int
) -> dict[int, int]:
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    distances, hops = {}, initial_hops
    while frontier:
        distances |= dict.fromkeys(frontier, hops)
        frontier, hops = {
            target for node in frontier for target in adjacency[node]
        } - distances.keys(), hops + 1
    return distances


@pytest.fixture(params=["doubling, with hubs salted", "partly doubling", "hop by hop"])
def edges(request, monkeypatch) -> set:
    join_row_limits = {"partly doubling": 70, "hop by hop": 0}
    if request.param in join_row_limits:
        monkeypatch.setattr(graph, "_SMALL_JOIN_ROWS", join_row_limits[request.param])
        monkeypatch.setattr(graph, "_MAX_JOIN_GROWTH", 0)
    else:
        request.getfixturevalue("hot_keys")
    return make_cyclic_graph_edges()


def test_shortest_paths(spark, edges):
    expected = [
        (origin, *node_distance)
        for origin in {source for source, _ in edges}
        for node_distance in compute_hop_distances(
            edges, {target for source, target in edges if source == origin}, 1
        ).items()
    ]
    assert_rows_equal(
        graph.compute_shortest_paths(
            make_dataframe(spark, "source int, target int", edges)
        ),
        expected,
    )


def test_reachable_nodes(spark, edges):
    seeds = {"hub": {101}, "two": {9, 200}, "alone": {999}}
    seeds_df = make_dataframe(
        spark,
        "origin string, node int",
        [(origin, node) for origin in seeds for node in seeds[origin]],
    )
    expected = [
        (origin, *node_distance)
        for origin in seeds
        for node_distance in compute_hop_distances(edges, seeds[origin], 0).items()
    ]
    assert_rows_equal(
        graph.find_reachable_nodes(
            seeds_df, make_dataframe(spark, "source int, target int", edges)
        ),
        expected,
    )


def test_long_chain_converges_in_logarithmic_iterations(spark, monkeypatch):
    calls, original_new_paths = [], graph._new_paths
    monkeypatch.setattr(
        graph, "_new_paths", lambda *args: calls.append(1) or original_new_paths(*args)
    )
    chain_df = make_dataframe(
        spark, "source int, target int", [(node, node + 1) for node in range(500)]
    )
    reachable_df = graph.find_reachable_nodes(
        make_dataframe(spark, "origin int, node int", [(0, 0)]), chain_df
    )
    assert_rows_equal(reachable_df, [(0, node, node) for node in range(501)])
    assert len(calls) == 9


def test_classifies_chain_ends_as_root_external_or_cycle(spark):
    links = {node: node - 1 for node in range(1, 600)} | {
        0: None,
        -1: -99,
        -2: -1,
        -3: -3,
        -4: -5,
        -5: -4,
        -6: -5,
    }
    expected = [(node, 0, node, "root") for node in range(600)]
    expected += [(-1, -99, 1, "external"), (-2, -99, 2, "external")]
    expected += [(node, None, None, "cycle") for node in (-3, -4, -5, -6)]
    assert_rows_equal(
        graph.resolve_chain_ends(
            make_dataframe(spark, "node int, next int", list(links.items()))
        ),
        expected,
    )


def test_empty_graphs(spark):
    empty_df = make_dataframe(spark, "source int, target int", [])
    assert graph.compute_shortest_paths(empty_df).isEmpty()
    assert graph.find_reachable_nodes(
        empty_df.toDF("origin", "node"), empty_df
    ).isEmpty()
    assert graph.resolve_chain_ends(empty_df.toDF("node", "next")).isEmpty()
