"""Tests for the streaming jobs. All events and input lines are synthetic.

Recovery tests run a job, simulate a crash just before its last micro-batch is committed, add
more input files, and restart the job from its checkpoint.
"""

import random
from dataclasses import replace
from itertools import product
from pathlib import Path

import pytest

from linkloom.plans.rows import create_small_df
from linkloom.streaming import clustering, counts, follows
from linkloom.streaming.clustering import DecayedCluster
from linkloom.streaming.runner import StreamingJob
from tests.comparing import collect_by_id, rows
from tests.samples import at, make_event, write_table


class FileStreamFeeder:
    def __init__(self, spark, base_dir: Path) -> None:
        self._input = base_dir / "input"
        self._state = base_dir / "state"
        self._input.mkdir()
        self.stream = StreamingJob(
            spark, str(self._state), files_per_batch=1, state_partitions=2
        )
        self.arguments = (self.stream, str(self._input))

    def events(self, *events: tuple) -> None:
        write_table(self._next_file(), "follow_events", list(events))

    def text(self, text: str) -> None:
        self._next_file().write_text(text)

    def forget_last_batch(self) -> None:
        for commits_dir in self._state.glob("checkpoints/*/commits"):
            last_batch_id = max(
                int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
            )
            for path in (
                commits_dir / str(last_batch_id),
                commits_dir / f".{last_batch_id}.crc",
            ):
                path.unlink(missing_ok=True)

    def table(self, name: str):
        return self.stream.spark.read.parquet(self.stream.path(name))

    def _next_file(self) -> Path:
        return self._input / f"delivery-{len(list(self._input.iterdir()))}"


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamFeeder(spark, tmp_path)


def test_follower_counts(feed):
    feed.text("1,7\n1,7\n2,8\nbad\n")
    assert collect_by_id(counts.track_follower_counts(*feed.arguments)) == {7: 2, 8: 1}
    feed.forget_last_batch()
    feed.text("3,07\n\n4,9\n4,x\n")
    assert collect_by_id(counts.track_follower_counts(*feed.arguments)) == {
        7: 3,
        8: 1,
        9: 1,
    }
    assert rows(feed.table("quarantine")) == [("4,x", "bad_id"), ("bad", "short")]


def test_follow_state(feed):
    unfollow = make_event(5, 1, 2, "unfollow", 9000)
    feed.events(
        unfollow, make_event(6, 3, 3, "follow", 0), make_event(7, None, 2, "follow", 0)
    )
    follows.track_follow_state(*feed.arguments)
    feed.forget_last_batch()
    feed.events(
        unfollow, make_event(1, 1, 2, "follow", 0), make_event(8, 3, 3, "mute", 5)
    )
    state_df = follows.track_follow_state(*feed.arguments)
    assert rows(state_df) == [(1, 2, False, 5, at(9000), 2), (3, 3, True, 6, at(0), 1)]
    quarantine_df = feed.table("quarantine").select("event_id", "defect")
    assert rows(quarantine_df) == [(7, "missing_value"), (8, "unknown_kind")]


def test_late_events_correct_stored_rankings(feed):
    events = [
        make_event(1, 1, 7, "follow", 0),
        make_event(2, 2, 7, "follow", 0),
        make_event(3, 1, 8, "follow", 0),
    ]
    feed.events(*events, make_event(4, 1, 9, "follow", 14400))
    options = {"limit": 2, "window": "1 day", "slide": "1 day"}
    counts.track_trending_accounts(*feed.arguments, **options)
    feed.forget_last_batch()
    feed.events(
        events[0],
        make_event(5, 1, 7, "unfollow", 1),
        make_event(6, 2, 7, "unfollow", 1439),
    )
    trending_df = counts.track_trending_accounts(*feed.arguments, **options)
    assert rows(trending_df) == [(at(0), 1, 8, 1, 0, 1), (at(14400), 1, 9, 1, 0, 1)]


def test_follow_backs_are_matched_regardless_of_arrival_order(feed):
    follow_backs = [
        make_event(n, 2, 1, "follow", minute)
        for n, minute in enumerate([100, 100.51, 1540, 1541])
    ]
    feed.events(
        *follow_backs,
        make_event(8, 5, 5, "follow", 0),
        make_event(9, 5, 5, "follow", 1),
    )
    assert rows(follows.track_follow_backs(*feed.arguments)) == []
    feed.forget_last_batch()
    feed.events(follow_backs[1], make_event(7, 1, 2, "follow", 100))
    matches_df = follows.track_follow_backs(*feed.arguments)
    assert rows(matches_df) == [(7, 1, 1, 2, 30), (7, 2, 1, 2, 86400)]


def test_skewed_out_of_order_events_match_brute_force(feed, tmp_path, as_if_large):
    rng = random.Random(0)
    pairs = rng.choices([(1, 2), (2, 1), (1, 3), (3, 1)], [9, 9, 1, 1], k=150)
    events = [(n, *pair, rng.randrange(700)) for n, pair in enumerate(pairs)]
    for batch in (events[:130], events[125:135], events[135:]):
        feed.events(
            *(
                make_event(n, src, dst, "follow", minute)
                for n, src, dst, minute in batch
            )
        )
    assert rows(follows.track_follow_backs(*feed.arguments, within_hours=1)) == [
        (event_id, back_id, a, b, 60 * (back_minute - minute))
        for (event_id, a, b, minute), (back_id, c, d, back_minute) in product(
            events, events
        )
        if (a, b) == (d, c) and 0 < back_minute - minute <= 60
    ]
    sessions = []
    for src, minute, dst in sorted(
        (src, minute, dst) for _, src, dst, minute in events
    ):
        if not sessions or sessions[-1][0] != src or minute > sessions[-1][1][-1] + 10:
            sessions.append((src, [], set()))
        sessions[-1][1].append(minute)
        sessions[-1][2].add(dst)
    stream = replace(feed.stream, state=f"{tmp_path}/bursts")
    assert rows(
        follows.track_follow_bursts(stream, feed.arguments[1], min_follows=3)
    ) == [
        (src, at(minutes[0]), at(minutes[-1]), len(minutes), len(followees))
        for src, minutes, followees in sessions
        if len(minutes) >= 3
    ]


def test_late_follow_merges_two_sessions(feed):
    minutes = [0, 10, 30, 31, 41.1]
    events = [
        make_event(n, 1, n % 3, "follow", minute) for n, minute in enumerate(minutes)
    ]
    feed.events(*events)
    bursts_df = follows.track_follow_bursts(*feed.arguments, min_follows=2)
    assert rows(bursts_df) == [(1, at(0), at(10), 2, 2), (1, at(30), at(31), 2, 2)]
    feed.forget_last_batch()
    feed.events(
        events[0],
        make_event(9, 1, 1, "follow", 20),
        make_event(10, 1, 1, "unfollow", 35),
    )
    bursts_df = follows.track_follow_bursts(*feed.arguments, min_follows=2)
    assert rows(bursts_df) == [(1, at(0), at(31), 5, 3)]


def test_triangle_closures(feed, tmp_path):
    crawl_edges = [(2, 3), (2, 3), (3, 1), (2, 4), (4, 1), (2, 2), (2, 1), (1, 2)]
    edges_path = write_table(tmp_path / "crawl.parquet", "follow_edges", crawl_edges)
    feed.events(
        make_event(1, 1, 2, "follow", 0),
        make_event(2, 1, 1, "follow", 0),
        make_event(3, 9, 2, "follow", 0),
    )
    follows.track_triangle_closures(*feed.arguments, edges_path)
    feed.forget_last_batch()
    feed.events(make_event(1, 1, 2, "follow", 0), make_event(4, 1, 2, "follow", 1))
    closures_df = follows.track_triangle_closures(*feed.arguments, edges_path)
    assert rows(closures_df) == [(1, 1, 2, 2), (4, 1, 2, 2)]


def test_tier_change_is_removed_when_account_returns_to_original_tier(
    feed, text_folder, tmp_path
):
    edges_path = write_table(
        tmp_path / "crawl.parquet", "follow_edges", [(1, 7), (1, 7), (1, 8)]
    )
    job_args = (*feed.arguments, edges_path, text_folder("model", "1,0\n2,0\n"))
    feed.events(make_event(1, 2, 7, "follow", 10), make_event(2, 1, 8, "unfollow", 10))
    assert collect_by_id(counts.track_tier_changes(*job_args)) == {
        7: (1, 2, 0, 1),
        8: (1, 0, 0, -1),
    }
    feed.forget_last_batch()
    feed.events(make_event(3, 1, 7, "unfollow", 20), make_event(4, 1, 8, "follow", 5))
    assert collect_by_id(counts.track_tier_changes(*job_args)) == {8: (1, 0, 0, -1)}


def test_clusters_are_updated_exactly_once_per_batch(feed, text_folder):
    job_args = (*feed.arguments, text_folder("model", "0,1\n100,1\n"))
    feed.text("1,2\n2,4\n3,90\n4,110\nid,count\n")
    model_df = clustering.track_clusters(*job_args, k=2, decay=0.5)
    assert rows(model_df) == [(0, 3, 1, 2), (1, 100, 100, 2)]
    feed.forget_last_batch()
    feed.text("5,7\n")
    model_df = clustering.track_clusters(*job_args, k=2, decay=0.5)
    assert rows(model_df) == [(0, 5, 4.5, 2), (1, 100, 100, 1)]


def test_drops_decayed_cluster_and_splits_highest_error_cluster(spark):
    batch_df = create_small_df(spark, [(0,), (2,), (20,), (22,)], "followers long")
    clusters = [DecayedCluster(10, 1, 4), DecayedCluster(1000, 1, 4)]
    split_clusters = clustering.update_clusters(clusters, batch_df, k=2, decay=0)
    assert split_clusters == [
        DecayedCluster(5.5, 25.25, 2),
        DecayedCluster(16.5, 25.25, 2),
    ]
    converged_clusters = [DecayedCluster(1, 1, 2), DecayedCluster(21, 1, 2)]
    assert (
        clustering.update_clusters(split_clusters, batch_df, k=2, decay=0)
        == converged_clusters
    )
    assert clustering.update_clusters([], batch_df, k=2, decay=0) == converged_clusters
