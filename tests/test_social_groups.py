"""Tests for friend groups, contact circles, HITS scores and graph sharding."""

import random
from collections import Counter
from itertools import combinations, product

import numpy as np

from linkloom.jobs.sharding import read_shard, shard_graph
from linkloom.operators.circles import contact_circles
from linkloom.operators.hits import hubs_and_authorities
from linkloom.operators.sharding import balanced_shards
from tests import brute_force
from tests.comparing import (
    SHUFFLED_ROWS,
    collect_by_id,
    rows,
    count_scanned_rows,
    stored_steps,
)
from tests.samples import generate_messy_graph, write_table


def brute_force_maximal_cliques(graph):
    friends = brute_force.neighbors(
        brute_force.simple_edges(graph) & {(b, a) for a, b in graph}
    )
    cliques, maximal = {frozenset([account]) for account in friends}, []
    while cliques:
        candidates = {
            clique: set.intersection(*(friends[m] for m in clique))
            for clique in cliques
        }
        maximal += [
            sorted(clique)
            for clique in cliques
            if len(clique) > 2 and not candidates[clique]
        ]
        cliques = {
            clique | {candidate}
            for clique in cliques
            for candidate in candidates[clique]
        }
    return sorted((members,) for members in maximal)


def test_contact_circles_match_ego_network_components(edges_of):
    graph = generate_messy_graph(2, size=40, edges=70) + [
        (1, n) for n in range(100, 160)
    ]
    graph += [(n, n + 1) for n in range(100, 150)]
    undirected_edges = brute_force.undirected_edges(graph)
    expected = []
    for account, contacts in brute_force.neighbors(undirected_edges).items():
        induced_edges = [edge for edge in undirected_edges if contacts.issuperset(edge)]
        circles = brute_force.all_distances(induced_edges, contacts)
        expected += [
            (account, c, min(circle), len(circle)) for c, circle in circles.items()
        ]
    assert rows(contact_circles(edges_of(graph))) == sorted(expected)


def test_hits_scores_match_power_iteration(edges_of, as_if_large):
    graph = generate_messy_graph(3) + [(1, n) for n in range(100, 200)]
    ids = sorted(brute_force.vertices(brute_force.simple_edges(graph)))
    adjacency = np.array(
        [[a != b and (a, b) in graph for b in ids] for a in ids], float
    )
    hubs = np.ones(len(ids))
    for _ in range(3):
        authorities = hubs @ adjacency / (hubs @ adjacency).sum()
        hubs = adjacency @ authorities / (adjacency @ authorities).sum()
    scores = collect_by_id(hubs_and_authorities(edges_of(graph), 3))
    assert list(scores) == ids
    np.testing.assert_allclose(
        list(scores.values()), np.stack((hubs, authorities), 1), rtol=1e-12
    )


def validate_and_get_locality(result, graph, num_shards, slack_percent=5):
    """Check bounds on shard size, locality and remaining swaps; return the intra-shard edge ratio."""
    contacts = brute_force.neighbors(brute_force.undirected_edges(graph))
    shard_of = {account: row[0] for account, row in result.items()}
    degree_by_shard = {
        account: Counter(map(shard_of.get, ids)) for account, ids in contacts.items()
    }
    assert result == {
        a: (shard_of[a], len(contacts[a]), degree_by_shard[a][shard_of[a]])
        for a in contacts
    }
    shard_sizes = Counter(shard_of.values())
    num_accounts = len(shard_of)
    assert set(shard_sizes) <= set(range(num_shards))
    assert max(shard_sizes.values()) <= -(
        -(100 + slack_percent) * num_accounts // (100 * num_shards)
    )
    range_shard_of = {
        account: num_shards * i // num_accounts
        for i, account in enumerate(sorted(shard_of))
    }
    num_local = sum(row[2] for row in result.values())
    assert num_local >= sum(
        range_shard_of[a] == range_shard_of[b] for a in contacts for b in contacts[a]
    )
    candidate_moves = Counter(
        (shard_of[a], target)
        for a in degree_by_shard
        for target, n in degree_by_shard[a].items()
        if n >= degree_by_shard[a][shard_of[a]] + 2
    )
    swaps = sum(
        min(candidate_moves[a, b], candidate_moves[b, a])
        for a, b in combinations(range(num_shards), 2)
    )
    assert 100 * swaps <= num_accounts
    return num_local / sum(row[1] for row in result.values())


def test_sharding_converges_on_complete_bipartite_graph(edges_of):
    graph = list(product(range(6), range(6, 12)))
    result = collect_by_id(balanced_shards(edges_of(graph), 2, slack_percent=0))
    assert validate_and_get_locality(result, graph, 2, slack_percent=0) == 0.5


def test_planted_communities_become_independently_readable_shards(
    spark, edges_of, tmp_path
):
    rng = random.Random(0)
    graph = [(n, rng.randrange(n % 2, 60, 2)) for n in range(60) for _ in range(12)] + [
        (0, 1)
    ]
    edges_path = write_table(
        tmp_path / "edges.parquet", "follow_edges", [*graph, (None, 1)]
    )
    result = collect_by_id(shard_graph(spark, edges_path, f"{tmp_path}/out", shards=2))
    assert validate_and_get_locality(result, graph, 2) > 0.9
    assert (
        collect_by_id(balanced_shards(edges_of([(b, a) for a, b in graph[::-1]]), 2))
        == result
    )
    for shard in range(2):
        shard_df = read_shard(spark, f"{tmp_path}/out", shard)
        expected = sorted(
            edge
            for edge in brute_force.simple_edges(graph)
            if result[edge[0]][0] == shard
        )
        assert (
            count_scanned_rows(shard_df) == len(expected) and rows(shard_df) == expected
        )


def test_hits_scores_are_shuffled_as_arrays(spark, edges_of):
    ring = [(n, (n + step) % 256) for n in range(256) for step in (1, 1, 2)]
    with stored_steps(spark) as metrics:
        scores = collect_by_id(hubs_and_authorities(edges_of(ring), 6))
    assert scores == dict.fromkeys(range(256), (1 / 256, 1 / 256))
    assert max(metrics[SHUFFLED_ROWS]) < 10
