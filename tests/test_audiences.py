import random
from fractions import Fraction
from itertools import combinations

import pytest

from linkloom.operators import audiences
from linkloom.queries.audiences import audience_cover
from tests import brute_force
from tests.comparing import rows
from tests.samples import generate_messy_graph, read_warehouse_edges


def get_followers_by_account(graph):
    return brute_force.neighbors(
        (dst, src) for src, dst in brute_force.simple_edges(graph)
    )


def greedy_cover(graph, limit):
    followers, covered, selected = get_followers_by_account(graph), set(), []
    for rank in range(1, limit + 1):
        best_account = min(
            followers, key=lambda account: (-len(followers[account] - covered), account)
        )
        if newly_covered := followers[best_account] - covered:
            covered |= newly_covered
            selected.append(
                (
                    rank,
                    best_account,
                    len(followers[best_account]),
                    len(newly_covered),
                    len(covered),
                )
            )
    return selected


@pytest.mark.parametrize(("overlap", "common"), [("1/4", 3), ("3/5", 1)])
def test_similar_audiences_match_brute_force(edges_of, as_if_large, overlap, common):
    rng = random.Random(0)
    graph = generate_messy_graph(1) + [(1, n) for n in range(30, 70)]
    for account in range(30, 70):
        graph += [
            (follower, account)
            for follower in rng.sample(range(14), rng.randint(1, 12))
        ]
    followers = get_followers_by_account(graph)
    expected = []
    for a, b in combinations(sorted(followers), 2):
        intersection_size = len(followers[a] & followers[b])
        union_size = len(followers[a] | followers[b])
        if intersection_size >= common and Fraction(
            intersection_size, union_size
        ) >= Fraction(overlap):
            expected.append((a, b, intersection_size, intersection_size / union_size))
    assert float(Fraction(overlap)) in {row[3] for row in expected}
    result_df = audiences.similar_audiences(
        edges_of(graph), float(Fraction(overlap)), common
    )
    assert rows(result_df) == expected


def test_cover_remains_greedy_when_candidates_are_exhausted(edges_of, monkeypatch):
    monkeypatch.setattr(audiences, "_SHORTLIST", 3)
    expected = greedy_cover(generate_messy_graph(2), 20)
    assert len(expected) < 20
    assert (
        rows(audiences.audience_cover(edges_of(generate_messy_graph(2)), 20))
        == expected
    )


def test_cover_report_matches_brute_force(spark, warehouse):
    assert rows(audience_cover(spark, warehouse)) == greedy_cover(
        read_warehouse_edges(warehouse), 20
    )
