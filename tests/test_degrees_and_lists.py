import math
from collections import Counter

import pytest

from linkloom.operators import adjacency, degrees, edges
from linkloom.plans.rows import create_small_df
from tests import brute_force
from tests.comparing import collect_by_id, rows
from tests.samples import TINY_EDGES, generate_messy_graph, read_warehouse_edges


def test_degrees_include_zeros_and_follower_counts_do_not(edges_of):
    expected = {
        1: (3, 1),
        2: (1, 2),
        3: (2, 2),
        4: (1, 1),
        5: (1, 2),
        6: (1, 0),
        7: (0, 1),
    }
    assert collect_by_id(degrees.degrees(edges_of(TINY_EDGES))) == expected
    assert collect_by_id(degrees.follower_counts(edges_of(TINY_EDGES))) == {
        1: 3,
        2: 1,
        3: 2,
        4: 1,
        5: 1,
        6: 1,
    }


def test_numerically_equal_text_ids_are_counted_separately(spark):
    text_edges = create_small_df(
        spark, [("2", "01"), ("3", "1")], "src string, dst string"
    )
    assert collect_by_id(degrees.follower_counts(text_edges)) == {"01": 1, "1": 1}


def test_max_id_is_exclusive_for_src_and_dst(edges_of):
    assert rows(edges.filter_max_id(edges_of("1,3 3,1 2,2 -5,2"), 3)) == [
        (-5, 2),
        (2, 2),
    ]


def test_profile_counts_duplicates_self_loops_and_nulls(edges_of):
    edges_df = edges_of(
        [(1, 2), (1, 2), (2, 1), (2, 3), (4, 4), (4, 4), (None, 9), (None, None)]
    )
    assert rows(degrees.profile_edges(edges_df)) == [
        (8, 2, 4, 2, 4, 1, 0, 2, 2, pytest.approx(2 / 3))
    ]


@pytest.mark.parametrize("page_size", [2, 1000])
def test_adjacency_lists_round_trip_to_edges(edges_of, monkeypatch, page_size):
    monkeypatch.setattr(adjacency, "NEIGHBORS_PER_SORT", page_size)
    graph = generate_messy_graph(1)
    adjacency_df = adjacency.adjacency_lists(edges_of(graph))
    assert collect_by_id(adjacency_df) == {
        a: sorted(dst for src, dst in graph if src == a) for a, _ in graph
    }
    assert rows(adjacency.adjacency_to_edges(adjacency_df)) == sorted(graph)


def test_long_adjacency_lists_are_paginated(edges_of, as_if_large):
    graph = generate_messy_graph(2) + [(1, 5)] * 11
    expected = []
    for account in {src for src, _ in graph}:
        neighbors = sorted(dst for src, dst in graph if src == account)
        expected += [
            (account, offset // 4, neighbors[offset : offset + 4])
            for offset in range(0, len(neighbors), 4)
        ]
    assert rows(adjacency.neighbor_pages(edges_of(graph), 4)) == sorted(expected)


def test_sampled_subgraph_is_unbiased_induced_and_independent_of_row_order(
    edges_of, warehouse
):
    graph = read_warehouse_edges(warehouse) + generate_messy_graph(3)
    sample = collect_by_id(adjacency.sample_subgraph(edges_of(graph), 0.2, seed=0))
    assert sample == collect_by_id(
        adjacency.sample_subgraph(edges_of(graph[::-1]), 0.2, seed=0)
    )
    assert sample != collect_by_id(
        adjacency.sample_subgraph(edges_of(graph), 0.2, seed=1)
    )
    induced_edges = Counter(edge for edge in graph if sample.keys() >= set(edge))
    assert Counter((src, dst) for src in sample for dst in sample[src]) == induced_edges
    ids = sorted(brute_force.vertices(graph))
    for subset in (ids, ids[: len(ids) // 2], ids[len(ids) // 2 :]):
        assert abs(len(sample.keys() & subset) - 0.2 * len(subset)) <= 2 * math.sqrt(
            len(subset)
        )
