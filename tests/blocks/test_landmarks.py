from itertools import product

from linkloom.operators import distances
from tests import brute_force
from tests.comparing import SHUFFLED_ROWS, rows, stored_steps
from tests.samples import WIDE_RING_EDGES, generate_messy_graph


def test_hop_does_not_shuffle_a_row_per_landmark_and_account(spark, edges_of, ids_of):
    with stored_steps(spark) as metrics:
        actual = distances.landmark_estimates(
            edges_of("0,30"), edges_of(WIDE_RING_EDGES), ids_of(5, 15)
        )
    assert rows(actual) == [(0, 30, 2, 15)] and max(metrics[SHUFFLED_ROWS]) < 10


def test_batched_landmarks_on_skewed_graph(
    edges_of, ids_of, in_few_blocks, monkeypatch
):
    monkeypatch.setattr(distances, "_LANDMARKS_AT_ONCE", 9)
    graph = (
        generate_messy_graph(4, edges=40)
        + [(1, n) for n in range(100, 300)]
        + [(150, 2), (400, 401)]
    )
    landmarks = [*range(2, 12), 150, 401, 999]
    ids = [*range(12), 150, 151, 400, 401, 999]
    hops = brute_force.all_distances(graph, brute_force.vertices(graph))
    expected = []
    for a, b in product(ids, ids):
        candidates = (
            landmark
            for landmark in landmarks
            if landmark in hops.get(a, ()) and b in hops[landmark]
        )
        best = min(
            (
                (hops[a][landmark] + hops[landmark][b], landmark)
                for landmark in candidates
            ),
            default=(None, None),
        )
        expected.append((a, b, *best))
    pairs_df = edges_of(product(ids, ids))
    landmarks_df = ids_of(*landmarks)
    assert (
        rows(distances.landmark_estimates(pairs_df, edges_of(graph), landmarks_df))
        == expected
    )
