import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkloom.operators import triangles
from linkloom.plans.rows import create_small_df
from tests import brute_force
from tests.comparing import collect_by_id, rows
from tests.samples import TINY_EDGES, generate_messy_graph


@pytest.mark.parametrize(
    ("graph", "options", "walks"),
    [
        (TINY_EDGES, {}, 6),
        (TINY_EDGES, {"max_id": 5}, 3),
        ("1,2 2,3 1,3", {}, 0),
        ("1,2 2,3 3,1 2,1 3,2 1,3", {}, 6),
        ("1,2 1,2 2,3 3,1", {}, 6),
        ("1,2 1,2 2,3 3,1", {"closing": "semi"}, 5),
        ("1,1", {"closing": "semi"}, 1),
        ("1,1 1,2 2,1", {}, 4),
        ("1,1 1,2 2,1 1,2 2,3 3,1", {"simple": True}, 3),
    ],
)
def test_known_counts(edges_of, graph, options, walks):
    assert rows(triangles.triangle_count(edges_of(graph), **options)) == [
        (walks, walks // 3)
    ]


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    graph=st.lists(
        st.tuples(st.integers(-2, 3), st.integers(-2, 3)), min_size=12, max_size=40
    ),
    closing=st.sampled_from(["inner", "semi"]),
    strategy=st.sampled_from(["shuffle", "broadcast"]),
)
def test_closed_walk_count_matches_brute_force_on_multigraphs(
    spark, graph, closing, strategy
):
    edges_df = create_small_df(spark, graph, "src long, dst long")
    count_df = triangles.closed_walk_count(edges_df, closing=closing, strategy=strategy)
    assert rows(count_df) == [(len(brute_force.closed_paths(graph, closing)),)]


def test_text_ids_must_match_exactly_to_form_triangles(spark):
    graph = [("a", "b"), ("b", "1"), ("1", "a"), ("b", "2"), ("02", "a")]
    edges_df = create_small_df(spark, graph, "src string, dst string")
    assert rows(triangles.triangle_count(edges_df)) == [(3, 1)]


def test_list_triangles_with_split_hubs(edges_of, as_if_large):
    graph = generate_messy_graph(1, size=80, edges=60) + [(n, 1) for n in range(80)]
    assert rows(triangles.list_triangles(edges_of(graph))) == sorted(
        brute_force.cycles(graph)
    )


def test_census_classifies_patterns_regardless_of_id_order(edges_of):
    pattern_edges = {
        "cycle": "ab bc ca",
        "transitive": "ab bc ac",
        "third_follows_both": "ab ba ca cb",
        "both_follow_third": "ab ba ac bc",
        "mutual_chain": "ab ba bc ca",
        "two_mutual": "ab ba bc cb ac",
        "all_mutual": "ab ba bc cb ac ca aa ab",
    }
    expected = Counter({pattern: 10 + i for i, pattern in enumerate(pattern_edges)})
    unused_ids = random.Random(0).sample(range(1000), 1000)
    graph = []
    for pattern in expected.elements():
        ids = {vertex: unused_ids.pop() for vertex in "abc"}
        graph += [(ids[src], ids[dst]) for src, dst in pattern_edges[pattern].split()]
    assert collect_by_id(triangles.triangle_census(edges_of(graph))) == expected


def test_formed_and_broken_triangles(edges_of):
    edges = sorted(set(generate_messy_graph(2)))
    before, after = edges[15:], edges[:-15]
    old = brute_force.cycles(before)
    new = brute_force.cycles(after)
    diff_df = triangles.compare_triangles(edges_of(before), edges_of(after))
    assert rows(diff_df) == [(len(old), len(new - old), len(old - new), len(new))]


def test_sampled_estimate_is_within_tolerance_and_independent_of_row_order(edges_of):
    rng = random.Random(0)
    graph = [(n, n + rng.randint(-8, 8)) for n in range(15_000) for _ in range(6)]
    # Add skew: the edge (-1, -2) is shared by thousands of triangles.
    graph += [(-1, -2)] + [edge for n in range(4000) for edge in ((-2, n), (n, -1))]
    exact_count = len(brute_force.cycles(graph))
    [(estimate,)] = rows(triangles.estimate_triangles(edges_of(graph)))
    assert 0 < abs(estimate - exact_count) <= 0.1 * exact_count
    assert rows(triangles.estimate_triangles(edges_of(graph[::-1]))) == [(estimate,)]
