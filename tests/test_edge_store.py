"""Tests for the edge store and its derived tables. All events are synthetic."""

import pytest

from linkloom.jobs import edge_store, exports, refresh
from linkloom.jobs.edge_store import EdgeStore
from tests import brute_force
from tests.comparing import collect_by_id, rows
from tests.samples import at, make_event, generate_messy_graph, write_table

CRAWLED_EDGES = [(1, 2), (1, 2), (2, 3), (3, 4), (4, 4), (None, 5)]


@pytest.fixture
def crawl(spark, tmp_path):
    return write_table(tmp_path / "crawl.parquet", "follow_edges", CRAWLED_EDGES)


@pytest.fixture
def store(spark, crawl, tmp_path):
    edge_store.load_edges(spark, crawl, f"{tmp_path}/store")
    return f"{tmp_path}/store"


@pytest.fixture
def merge(spark, store, tmp_path):
    """Return a function that appends events to the log and merges the full log into the store."""

    def append_and_merge(*events):
        batch_id = len(list(tmp_path.glob("log/*")))
        write_table(
            tmp_path / "log" / f"{batch_id}.parquet", "follow_events", list(events)
        )
        return edge_store.merge_events(spark, f"{tmp_path}/log", store)

    return append_and_merge


def test_late_arriving_event_does_not_overwrite_newer_event(merge):
    merged_df = merge(
        make_event(1, 1, 2, "unfollow", 50),
        make_event(2, 5, 6, "follow", 50),
        make_event(3, 1, 2, "follow", 10, logged_day=1),
        make_event(4, 5, 6, "unfollow", 10, logged_day=1),
        make_event(6, 2, 3, "follow", 20),
        make_event(5, 2, 3, "unfollow", 20, logged_day=1),
        make_event(7, 3, 4, "mute", 20),
        make_event(8, 3, 4, "unfollow", None),
    )
    assert rows(merged_df) == [
        (2, 3, at(20)),
        (3, 4, None),
        (4, 4, None),
        (5, 6, at(50)),
    ]


def test_merge_processes_only_days_with_new_events(spark, store, merge):
    merge(
        make_event(1, 7, 8, "follow", 0), make_event(2, 7, 9, "follow", 0, logged_day=1)
    )
    merge()
    assert EdgeStore(spark, store).table.version == 3
    merged_df = merge(make_event(3, 7, 8, "unfollow", 5, logged_day=1))
    assert EdgeStore(spark, store).table.version == 4
    assert rows(merged_df.where("follower = 7")) == [(7, 9, at(0))]


def test_refresh_raises_when_store_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        refresh.refresh_counts(spark, f"{tmp_path}/store", f"{tmp_path}/counts")


def test_merge_crawl_replaces_crawled_adjacency_lists_idempotently(
    spark, store, merge, tmp_path
):
    merge(make_event(1, 1, 8, "follow", 0), make_event(2, 1, 9, "unfollow", 0))
    crawled_lines = [
        (1, "f", "1,9"),
        (2, "f", "1,09"),
        (3, "f", "2,3"),
        (4, "f", "3,x"),
    ]
    lines_path = write_table(tmp_path / "lines.parquet", "edge_lines", crawled_lines)
    statuses_df = edge_store.merge_crawl(
        spark, lines_path, store, f"{tmp_path}/quarantine"
    )
    expected = ["removed", "removed", "added", "confirmed", "untouched", "untouched"]
    assert [status for *_, status in rows(statuses_df)] == expected
    edge_store.merge_crawl(spark, lines_path, store, f"{tmp_path}/quarantine")
    assert EdgeStore(spark, store).table.version == 3
    assert rows(EdgeStore(spark, store).edges()) == [(1, 9), (2, 3), (3, 4), (4, 4)]
    assert rows(spark.read.parquet(f"{tmp_path}/quarantine/*")) == [
        (4, "f", "3,x", "bad_id")
    ]


def test_refresh_counts_upserts_and_deletes_idempotently(spark, store, merge, tmp_path):
    output = f"{tmp_path}/counts"
    refresh.refresh_counts(spark, store, output)
    events = [
        make_event(1, 1, 2, "unfollow", 0),
        make_event(2, 1, 4, "follow", 0),
        make_event(3, 1, 9, "follow", 0),
    ]
    merge(*events, make_event(4, 2, 3, "follow", 0), make_event(5, 8, 3, "unfollow", 0))
    expected = {2: (1, 0, 1, 0), 3: (1, 0, 0, 1), 4: (2, 1, 0, 3), 9: (0, 1, 0, 1)}
    assert collect_by_id(refresh.refresh_counts(spark, store, output)) == expected
    merge(*events)
    refresh.refresh_counts(spark, store, output)
    assert collect_by_id(refresh.counts_table(spark, output).read()) == {
        3: 1,
        4: 3,
        9: 1,
    }


def test_refresh_distances_writes_only_changed_rows(spark, store, merge, tmp_path):
    output = f"{tmp_path}/distances"
    refresh.refresh_distances(spark, 1, store, output)
    merge(
        make_event(1, 2, 3, "unfollow", 0),
        make_event(2, 1, 4, "follow", 0),
        make_event(3, 3, 4, "unfollow", 0),
    )
    report_df = refresh.refresh_distances(spark, 1, store, output)
    assert collect_by_id(report_df) == {1: (0, 0), 2: (1, 1), 3: (2, None), 4: (3, 1)}
    refresh.refresh_distances(spark, 1, store, output)
    table = refresh.distances_table(spark, output, 1)
    assert (table.version, rows(table.keys_written_after(1))) == (2, [(3,), (4,)])
    assert collect_by_id(table.read()) == {1: 0, 2: 1, 4: 1}


def test_refresh_triangles_updates_count_incrementally(spark, edges_of, tmp_path):
    edges = sorted(set(generate_messy_graph(1)), key=hash)
    before, after = edges[20:], edges[:-20]
    old = brute_force.cycles(before)
    new = brute_force.cycles(after)
    store = f"{tmp_path}/store"
    output = f"{tmp_path}/triangles"
    EdgeStore(spark, store).load(edges_of(before))
    assert rows(refresh.refresh_triangles(spark, store, output)) == [
        (0, len(old), 0, len(old))
    ]
    log = [
        make_event(n, *e, "follow" if e in after else "unfollow", 0)
        for n, e in enumerate(edges)
    ]
    edge_store.merge_events(
        spark, write_table(tmp_path / "log", "follow_events", log), store
    )
    refreshed_df = refresh.refresh_triangles(spark, store, output)
    assert rows(refreshed_df) == [(len(old), len(new - old), len(old - new), len(new))]
    assert rows(refresh.refresh_triangles(spark, store, output)) == [
        (len(new), 0, 0, len(new))
    ]


def test_refresh_ranks_warm_starts_from_stored_ranks(spark, store, merge, tmp_path):
    output = f"{tmp_path}/ranks"
    refresh.refresh_ranks(spark, store, output, first_iterations=1)
    merge(make_event(1, 4, 5, "follow", 0))
    refresh.refresh_ranks(spark, store, output, later_iterations=0)
    expected = {1: 0, 2: 0.25 / 1.2, 3: 0.25 / 1.2, 4: 0.5 / 1.2, 5: 0.2 / 1.2}
    assert collect_by_id(refresh.ranks_table(spark, output).read()) == pytest.approx(
        expected
    )


def test_follow_intervals_start_and_end_only_on_state_change(
    spark, crawl, tmp_path, as_if_large
):
    event_types = [
        "follow",
        "unfollow",
        "unfollow",
        "follow",
        "follow",
        "unfollow",
    ] * 20
    log = [
        make_event(n, 1, 2, event_type, n) for n, event_type in enumerate(event_types)
    ]
    log += [
        log[1],
        make_event(200, 7, 8, "follow", 5),
        make_event(201, 7, 8, "unfollow", 5),
    ]
    log += [make_event(202, 7, 9, "unfollow", 5)]
    log_path = write_table(tmp_path / "events.parquet", "follow_events", log)
    starts = [None] + [at(n) for n in range(3, 120, 3)]
    ends = [at(base + offset) for base in range(0, 120, 6) for offset in (1, 5)]
    expected = [
        (1, 2, n, *interval) for n, interval in enumerate(zip(starts, ends), start=1)
    ]
    expected += [(*edge, 1, None, None) for edge in CRAWLED_EDGES[2:5]] + [
        (7, 8, 1, at(5), at(5))
    ]
    assert (
        rows(exports.export_follow_history(spark, crawl, log_path, f"{tmp_path}/out"))
        == expected
    )
