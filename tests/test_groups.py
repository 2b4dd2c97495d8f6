from itertools import combinations
from unittest.mock import Mock

import pytest

from linkloom.operators import cohesion, components, cores
from tests import brute_force
from tests.comparing import SHUFFLED_ROWS, collect_by_id, rows, stored_steps
from tests.samples import generate_messy_graph, generate_sparse_graph


def test_weak_components_of_disconnected_graph_with_long_chain(edges_of):
    graph = generate_sparse_graph(1) + [
        (n + n % 2, n + 1 - n % 2) for n in range(1000, 1200)
    ]
    assert collect_by_id(
        components.weak_components(edges_of(graph))
    ) == brute_force.weak_components(graph)


def test_weak_components_with_split_hubs(edges_of, as_if_large):
    graph = [(n, 1) for n in range(150)] + [(200, 201), (202, 202)]
    assert collect_by_id(
        components.weak_components(edges_of(graph))
    ) == brute_force.weak_components(graph)


@pytest.mark.parametrize("seed", [2, 3])
def test_strong_components(edges_of, seed):
    graph = generate_sparse_graph(seed)
    result_df = components.strong_components(edges_of(graph))
    assert collect_by_id(result_df) == brute_force.strong_components(graph)


def test_diameter_uses_largest_component_regardless_of_max_degree(edges_of):
    star = [(100, leaf) for leaf in range(101, 107)]
    tree = [(1, 2), (3, 2), (3, 4), (4, 5), (6, 3), (6, 7), (7, 7)]
    [(size, start, end, lower, upper)] = rows(
        components.approximate_diameter(edges_of(star + tree))
    )
    assert size == 7
    assert (
        lower == brute_force.distances(brute_force.undirected_edges(tree), start)[end]
    )
    assert lower <= 4 <= upper <= 2 * lower


@pytest.mark.parametrize("counters", [0, 32])
def test_core_numbers(edges_of, monkeypatch, counters):
    monkeypatch.setattr(cores, "_MOST_COUNTERS", counters)
    tail = [(n, n + 1) for n in range(100, 105)]
    graph = (
        generate_messy_graph(1, size=40, edges=300)
        + list(combinations(range(105, 112), 2))
        + tail
    )
    # Attach a triangle strip to the clique. It keeps updating after the rest has converged.
    graph += [(n, n + step) for n in range(110, 134) for step in (1, 2)]
    prune_spy = Mock(wraps=cores._without_settled)
    monkeypatch.setattr(cores, "_without_settled", prune_spy)
    assert collect_by_id(
        cores.core_numbers(edges_of(graph))
    ) == brute_force.core_numbers(graph)
    assert prune_spy.called


@pytest.mark.parametrize("min_support", [2, 9])
def test_truss(edges_of, min_support):
    graph = generate_messy_graph(2)
    result_df = cohesion.truss(edges_of(graph), min_support)
    assert rows(result_df) == brute_force.truss(graph, min_support)


def test_truss_cascades_edge_removals(edges_of):
    # Two fan graphs sharing a path are peeled from the ends of the path, one vertex at a time.
    fan_edges = [(hub, n) for hub in (98, 99) for n in range(200, 206)]
    graph = (
        list(combinations(range(24), 2))
        + fan_edges
        + [(n, n + 1) for n in range(200, 205)]
    )
    expected = brute_force.truss(graph, 2)
    assert len(expected) == 24 * 23 // 2
    assert rows(cohesion.truss(edges_of(graph))) == expected


def test_label_propagation_uses_only_mutual_follows(edges_of):
    mutual_pairs = [*combinations([1, 2, 3], 2), *combinations([7, 8, 9], 2), (3, 9)]
    graph = [*brute_force.undirected_edges(mutual_pairs), (1, 7), (20, 1), (21, 21)]
    expected = {account: (1 if account < 5 else 7, 3) for account in (1, 2, 3, 7, 8, 9)}
    assert collect_by_id(cohesion.label_communities(edges_of(graph), 3)) == expected


def test_truss_iterations_shuffle_only_removed_triangles(spark, edges_of):
    fan_edges = [(hub, n) for hub in (98, 99) for n in range(200, 204)]
    graph = (
        list(combinations(range(24), 2))
        + fan_edges
        + [(n, n + 1) for n in range(200, 203)]
    )
    with stored_steps(spark) as metrics:
        assert rows(cohesion.truss(edges_of(graph))) == brute_force.truss(graph, 2)
    *_, previous_count, last_count, _ = metrics[SHUFFLED_ROWS]
    assert previous_count + last_count < 30


def test_truss_keeps_or_drops_hub_to_hub_edges_atomically(
    edges_of, as_if_large, monkeypatch
):
    monkeypatch.setattr(cohesion, "_MAX_PASSES_APART", 1)
    spoke_edges = [(hub, n) for hub in (1, 2, 3) for n in range(10, 25)]
    graph = [(1, 2), (1, 3), (2, 3), *spoke_edges]
    graph += [(4, 5), *((hub, n) for hub in (4, 5) for n in range(30, 45))]
    graph += [(4, 1), (5, 1), (4, 2)]
    assert rows(cohesion.truss(edges_of(graph))) == brute_force.truss(graph, 2)
