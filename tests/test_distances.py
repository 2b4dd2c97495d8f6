import time
from pathlib import Path

import pytest

from linkloom.operators import distances, reach, search
from linkloom.operators.adjacency import adjacency_to_edges
from linkloom.operators.betweenness import source_betweenness
from linkloom.plans import sizing
from linkloom.plans.rows import create_small_df
from linkloom.sources.readers import read_text_adjacency
from tests import brute_force
from tests.comparing import (
    SHUFFLED_ROWS,
    SORT_FALLBACK_TASKS,
    collect_by_id,
    rows,
    stored_steps,
)
from tests.samples import (
    LARGEST_ID,
    TINY_EDGES,
    generate_messy_graph,
    read_warehouse_edges,
)

CHAIN_EDGES = [(n, n + 1) for n in range(1, 13)]


def collect_reachable_distances(df):
    return {
        account: dist for account, dist in collect_by_id(df).items() if dist is not None
    }


@pytest.mark.parametrize(
    ("source", "expected"),
    [(1, [0, 1, 2, 3, 4, 5, None]), (6, [None] * 5 + [0, None]), (99, [None] * 7)],
)
def test_shortest_distances_returns_row_for_every_vertex(edges_of, source, expected):
    result_df = distances.shortest_distances(edges_of(TINY_EDGES), source)
    assert collect_by_id(result_df) == dict(enumerate(expected, start=1))


def test_bfs_completes_when_depth_exceeds_max_frontiers(edges_of, monkeypatch):
    monkeypatch.setattr(search, "_MAX_FRONTIERS", 2)
    result_df = distances.shortest_distances(edges_of(CHAIN_EDGES), 1)
    assert collect_reachable_distances(result_df) == brute_force.distances(
        CHAIN_EDGES, 1
    )


def test_bfs_handles_split_hubs_and_small_frontiers(edges_of, as_if_large):
    graph = [(1, n) for n in range(300)] + [
        (299, 300),
        (300, 301),
        (301, 5),
        (301, 302),
    ]
    result_df = distances.shortest_distances(edges_of(graph), 1)
    assert collect_reachable_distances(result_df) == brute_force.distances(graph, 1)


def test_bfs_supports_string_ids(spark, text_folder):
    input_dir = text_folder(
        "adjacency", "ann:07,,bo\n7:cy\nbo:\nno colon\n:ann\nann:cy:1"
    )
    adjacency = read_text_adjacency(spark, input_dir)
    result_df = distances.shortest_distances(
        adjacency_to_edges(adjacency), "ann", None, adjacency
    )
    assert collect_by_id(result_df) == {
        "ann": 0,
        "07": 1,
        "bo": 1,
        "7": None,
        "cy": None,
    }


def test_distances_wide_returns_hop_limited_column_per_source(edges_of):
    wide_df = distances.distances_wide(edges_of(TINY_EDGES), [1, 4, 1, 99], max_hops=2)
    assert collect_reachable_distances(wide_df.select("id", "dist1")) == {
        1: 0,
        2: 1,
        3: 2,
    }
    assert collect_reachable_distances(wide_df.select("id", "dist2")) == {
        4: 0,
        5: 1,
        3: 2,
        6: 2,
    }
    assert rows(wide_df.select("id", "dist3")) == rows(wide_df.select("id", "dist1"))
    assert rows(distances.diameter_lower_bound(wide_df)) == [(2, 2, 2, None, 2)]


def test_relax_distances_advances_all_columns_by_one_hop(spark, edges_of):
    state_df = create_small_df(
        spark, [(1, 0, None), (2, 5, 0), (3, None, None)], "id long, a long, b long"
    )
    relaxed_df = distances.relax_distances(edges_of("1,2 2,3 3,4"), state_df)
    assert collect_by_id(relaxed_df) == {1: (0, None), 2: (1, 0), 3: (6, 1)}


def test_resume_corrects_overestimated_distances(spark, edges_of):
    saved_df = create_small_df(
        spark, [(1, 0), (4, 9), (5, 10), (50, None)], "id long, dist long"
    )
    expected = {**brute_force.distances(TINY_EDGES, 1), 7: None, 50: None}
    assert (
        collect_by_id(distances.resume_distances(edges_of(TINY_EDGES), saved_df))
        == expected
    )


def test_ties_are_broken_by_smallest_source_and_parent_id(edges_of, ids_of):
    diamond_df = edges_of("1,3 1,2 3,4 2,5 4,6 5,6 7,4 9,1")
    nearest = collect_by_id(distances.nearest_source(diamond_df, ids_of(7, 3, 3, 50)))
    assert (nearest[4], nearest[6], nearest[7], nearest[9]) == (
        (3, 1),
        (3, 2),
        (7, 0),
        (None, None),
    )
    routes = collect_by_id(distances.shortest_routes(diamond_df, ids_of(1)))
    assert (routes[1], routes[6]) == ((0, None, [1]), (3, 4, [1, 3, 4, 6]))


@pytest.mark.parametrize(
    ("gone", "came"),
    [([(2, 1)], [(6, 1)]), ([(3, 4)], [(2, 6), (6, 8)])],
    ids=["harmless", "longer, shorter and lost"],
)
def test_incremental_distance_refresh_matches_full_recompute(
    spark, edges_of, gone, came
):
    graph = [edge for edge in TINY_EDGES if edge not in gone] + came
    previous_df = create_small_df(
        spark, brute_force.distances(TINY_EDGES, 1).items(), "id long, dist long"
    )
    changes = [(*edge, -1) for edge in gone] + [(*edge, 1) for edge in came]
    changes = create_small_df(spark, changes, "src long, dst long, change long")
    refreshed_df = distances.refresh_distances(edges_of(graph), previous_df, changes)
    assert collect_by_id(refreshed_df) == brute_force.distances(graph, 1)


def test_betweenness_matches_brute_force(edges_of, ids_of):
    graph = generate_messy_graph(1, edges=40)
    sources = [2, 2, 5, LARGEST_ID, 24, 500]
    expected = pytest.approx(brute_force.betweenness(graph, sources), abs=0, rel=1e-9)
    assert (
        collect_by_id(source_betweenness(edges_of(graph), ids_of(*sources))) == expected
    )


@pytest.fixture(scope="module")
def all_hops(warehouse):
    graph = read_warehouse_edges(warehouse) + generate_messy_graph(2)
    return graph, brute_force.all_distances(graph, brute_force.vertices(graph))


def test_hop_plot_is_within_tolerance_and_non_decreasing(edges_of, all_hops):
    graph, hops = all_hops
    lengths = [length for row in hops.values() for length in row.values()]
    exact = {
        limit: sum(length <= limit for length in lengths) for limit in range(1, 11)
    }
    plot = collect_by_id(reach.estimate_hop_plot(edges_of(graph), 10))
    assert plot == pytest.approx(exact, rel=0.15)
    assert list(plot.values()) == sorted(plot.values())


def test_audience_estimates_are_within_tolerance_and_independent_of_row_order(
    edges_of, all_hops
):
    graph, hops = all_hops
    estimates = collect_by_id(reach.estimate_audiences(edges_of(graph), 3))
    assert estimates.keys() == brute_force.vertices(brute_force.simple_edges(graph))
    exact = {v: sum(0 < row.get(v, 0) <= 3 for row in hops.values()) for v in estimates}
    errors = [(abs(estimates[v] - size), size) for v, size in exact.items()]
    assert all(error <= (0.5 * size + 2 if size else 0) for error, size in errors)
    assert sum(error <= 0.1 * size + 1 for error, size in errors) >= 0.95 * len(errors)
    assert estimates == collect_by_id(
        reach.estimate_audiences(edges_of(graph[::-1]).repartition(3), 3)
    )


def test_audience_estimation_batches_sketches_and_handles_hubs(
    spark, edges_of, monkeypatch
):
    graph = [(n, 7 * n % 600 + step) for n in range(1, 600) for step in (1, 2)]
    graph += [(0, n) for n in range(1, 600)] + [(n, 0) for n in range(1000, 1100)]
    monkeypatch.setattr(sizing, "MAX_ROWS_PER_TASK", 4000)
    with stored_steps(spark) as metrics:
        estimates = collect_by_id(reach.estimate_audiences(edges_of(graph), 3))
    followers = brute_force.neighbors((dst, src) for src, dst in graph)
    audiences = {account: {account} for account in brute_force.vertices(graph)}
    for _ in range(3):
        audiences = {
            v: ids.union(*map(audiences.get, followers[v]))
            for v, ids in audiences.items()
        }
    assert estimates == {account: len(ids) - 1 for account, ids in audiences.items()}
    assert metrics[SHUFFLED_ROWS][-1] < 0.6 * len(graph)


def test_hop_plot_cleans_up_shuffle_files(spark, edges_of):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            file for path in local_dirs for file in Path(path).glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    assert collect_by_id(reach.estimate_hop_plot(edges_of(CHAIN_EDGES), 3)) == {
        1: 25,
        2: 36,
        3: 46,
    }
    deadline = time.monotonic() + 10
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - files_before


def test_hop_plot_merges_sketches_without_sort_fallback(spark, edges_of):
    ring_df = edges_of([(n, (n + 1) % 500) for n in range(500)])
    with stored_steps(spark) as metrics:
        assert collect_by_id(reach.estimate_hop_plot(ring_df, 2)) == {1: 1000, 2: 1500}
    assert set(metrics[SORT_FALLBACK_TASKS]) == {0}
