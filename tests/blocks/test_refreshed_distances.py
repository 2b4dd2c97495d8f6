from linkloom.operators import distances, search
from linkloom.plans.rows import create_small_df
from tests import brute_force
from tests.comparing import SHUFFLED_ROWS, collect_by_id, stored_steps
from tests.samples import WIDE_RING_EDGES

CHANGES_SCHEMA = "src long, dst long, change long"


def test_full_and_incremental_searches_do_not_shuffle_a_row_per_account(
    spark, edges_of
):
    graph = [edge for edge in WIDE_RING_EDGES if edge != (0, 1)]
    changes = create_small_df(spark, [(0, 1, -1)], CHANGES_SCHEMA)
    with stored_steps(spark) as metrics:
        before = distances.shortest_distances(edges_of(WIDE_RING_EDGES), 0)
        after = distances.refresh_distances(edges_of(graph), before, changes)
    assert collect_by_id(before) == brute_force.distances(WIDE_RING_EDGES, 0)
    assert (
        collect_by_id(after) == brute_force.distances(graph, 0)
        and max(metrics[SHUFFLED_ROWS]) < 10
    )


def test_source_keeps_zero_distance_when_all_its_edges_are_deleted(spark, edges_of):
    before = edges_of("1,0 2,1 3,2").toDF("id", "dist")
    deletions = [(1, 2, -1)]
    after = distances.refresh_distances(
        edges_of("2,3"), before, create_small_df(spark, deletions, CHANGES_SCHEMA)
    )
    assert collect_by_id(after) == {1: 0}


def test_deep_search_gives_same_distances_with_and_without_limit(edges_of, monkeypatch):
    monkeypatch.setattr(search, "_MAX_FRONTIERS", 2)
    ring = edges_of([(n, (n + 1) % 8) for n in range(8)])
    for limit in (None, 20):
        assert collect_by_id(distances.shortest_distances(ring, 0, limit)) == {
            n: n for n in range(8)
        }
