"""Tests for shuffle volume when reading an updated edge store."""

from linkloom.jobs.edge_store import EdgeStore
from linkloom.plans.lineage import materialize
from linkloom.plans.rows import create_small_df
from tests.comparing import rows, rows_shuffled
from tests.samples import WIDE_RING_EDGES, at


def test_unchanged_edges_are_not_shuffled_when_events_exceed_broadcast_limit(
    spark, edges_of, tmp_path, as_if_large
):
    store = EdgeStore(spark, f"{tmp_path}/store")
    store.load(edges_of(WIDE_RING_EDGES + WIDE_RING_EDGES[:5]))
    schema = (
        "event_id long, src long, dst long, event_time timestamp, following boolean"
    )
    events = [(1, 0, 1, at(0), False), (2, 50, 51, at(1), True)]
    store.merge_events("log", create_small_df(spark, events, schema))
    assert rows(store.edges()) == sorted([*WIDE_RING_EDGES[1:], (50, 51)])
    assert rows_shuffled(store.edges()) < 20


def test_read_filters_to_matching_pairs_before_shuffle(
    spark, edges_of, tmp_path, as_if_large
):
    store = EdgeStore(spark, f"{tmp_path}/store")
    store.load(edges_of(WIDE_RING_EDGES))
    result_df = store.table.read(
        matching=materialize(edges_of(WIDE_RING_EDGES[::20]))
    ).select("src", "dst")
    assert rows_shuffled(result_df) < 100 and rows(result_df) == WIDE_RING_EDGES[::20]
