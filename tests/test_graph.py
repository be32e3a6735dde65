"""Tests for connected components and reachability against a reference breadth-first search."""

from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise

import pytest

from chartsweep.operators import graph
from tests.support import to_multiset, create_df

EDGE_SCHEMA = "source bigint, target bigint"


def search(seeds, edges):
    """Map each reachable node to (depth, nearest seed), breaking ties by smallest seed."""
    visited = frontier = {seed: (0, seed) for seed in seeds}
    while frontier:
        next_frontier = {}
        for source, target in edges:
            if source in frontier and target is not None and target not in visited:
                candidate = (frontier[source][0] + 1, frontier[source][1])
                next_frontier[target] = min(
                    candidate, next_frontier.get(target, candidate)
                )
        visited = {**visited, **next_frontier}
        frontier = next_frontier
    return visited


def random_graph(seed):
    """Return seed nodes and edges for many small, disjoint subgraphs.

    The subgraphs are chains and cycles with shortcut edges, self-loops and duplicate edges.
    """
    rng = random.Random(seed)
    nodes = rng.sample(range(-(10**12), 10**12), 3000)
    edges = [(nodes[0], None), (None, nodes[1])]
    for start in range(0, len(nodes), 30):
        group = nodes[start : start + 30]
        edges += [pair for pair in pairwise([*group, group[0]]) if rng.random() < 0.93]
        edges += [
            tuple(rng.choices(group, k=2)) for _ in range(rng.choice([0, 2, 8, 30]))
        ]
    return rng.sample(nodes, 120), edges + edges[:50]


@pytest.fixture
def passes(monkeypatch):
    """Record calls to `pin_and_measure`, one per iteration of either graph algorithm."""
    calls, pin_and_measure = [], graph.pin_and_measure

    def record_call(df, **measures):
        calls.append(measures)
        return pin_and_measure(df, **measures)

    monkeypatch.setattr(graph, "pin_and_measure", record_call)
    return calls


def test_reachability_picks_nearest_seed_and_breaks_ties_by_smallest_id(spark):
    seeds, edges = random_graph(1)
    reachable_df = graph.find_reachable_nodes(
        create_df(spark, "id bigint", seeds), create_df(spark, EDGE_SCHEMA, edges)
    )
    assert to_multiset(reachable_df) == Counter(
        (node, *depth_and_seed) for node, depth_and_seed in search(seeds, edges).items()
    )


def test_connected_components_ignore_edge_direction(spark):
    _, edges = random_graph(2)
    valid_edges = [(a, b) for a, b in edges if a != b and None not in (a, b)]
    undirected_edges = valid_edges + [(b, a) for a, b in valid_edges]
    expected = {}
    for node, _ in sorted(undirected_edges):
        if node not in expected:
            component = search([node], undirected_edges)
            expected.update(
                {member: (member, node, len(component)) for member in component}
            )
    assert to_multiset(
        graph.connected_components(create_df(spark, EDGE_SCHEMA, edges))
    ) == Counter(expected.values())


def test_reachability_converges_in_few_iterations_on_long_chain(spark, passes):
    chain_edges = create_df(spark, EDGE_SCHEMA, list(pairwise(range(2000))))
    reachable_df = graph.find_reachable_nodes(
        create_df(spark, "id bigint", [0]), chain_edges
    )
    assert to_multiset(reachable_df) == Counter((node, node, 0) for node in range(2000))
    assert len(passes) <= 13


def test_connected_components_converge_in_few_iterations_on_long_chain(spark, passes):
    components = graph.connected_components(
        create_df(spark, EDGE_SCHEMA, list(pairwise(range(2000))))
    )
    assert to_multiset(components) == Counter((node, 0, 2000) for node in range(2000))
    assert len(passes) <= 13


def test_connected_components_converge_in_two_iterations_on_star_graphs(spark, passes):
    star_edges = create_df(
        spark, EDGE_SCHEMA, [(node % 5, node) for node in range(5000)]
    )
    components = graph.connected_components(star_edges)
    assert to_multiset(components) == Counter(
        (node, node % 5, 1000) for node in range(5000)
    )
    assert len(passes) == 2
