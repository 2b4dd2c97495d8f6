"""Detect patterns in the stream of follow and unfollow events.

Each event is counted exactly once, even if it is late or redelivered. These jobs therefore set no
watermark, and their state grows with the event log.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    explode,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
)

from linkloom.operators import events
from linkloom.operators.edges import reverse_edges, drop_self_loops
from linkloom.operators.pairs import PAIR_KEY, RouteIndex
from linkloom.plans.joins import fan_out_join, lookup_join
from linkloom.plans.lineage import Snapshot, materialize
from linkloom.sources.stored_table import StoredTable
from linkloom.sources.warehouse import read_edge_table
from linkloom.streaming.runner import StreamingJob

STATE_SCHEMA = "src long, dst long, following boolean, event_id long, event_time timestamp, events long"
FOLLOWS_SCHEMA = "src long, event_id long, dst long, event_time timestamp"
BURSTS_SCHEMA = "src long, started_at timestamp, ended_at timestamp, follow_count long, followees long"
FOLLOW_BACKS_SCHEMA = (
    "event_id long, back_event_id long, src long, dst long, delay_seconds long"
)
CLOSURES_SCHEMA = "event_id long, src long, dst long, triangles long"


def track_follow_state(stream: StreamingJob, event_folder: str) -> DataFrame:
    """Upsert each pair's latest event into STATE/follow_state; invalid events go to STATE/quarantine."""
    table = StoredTable(
        stream.spark, stream.path("follow_state"), STATE_SCHEMA, PAIR_KEY
    )
    raw_events = stream.events(event_folder)
    state = (
        events.usable_events(raw_events)
        .dropDuplicates(["event_id"])
        .groupBy(*PAIR_KEY)
        .agg(events.latest_event_agg().alias("last"), count("*").alias("events"))
        .select(*PAIR_KEY, "last.*", "events")
    )
    invalid_events = raw_events.withColumn("defect", events.rejection_reason()).where(
        "defect IS NOT NULL"
    )
    stream.run(
        stream.handling(
            "follow_state", state, lambda label, batch: table.upsert(label, batch.df)
        ),
        stream.appending("quarantine", invalid_events),
    )
    return table.read()


def track_follow_backs(
    stream: StreamingJob, event_folder: str, within_hours: int = 24
) -> DataFrame:
    """Append each follow/follow-back pair within the time limit to STATE/follow_backs.

    STATE/follows stores follows sorted by event time, so a batch reads only the surrounding range.
    The join key is the account pair and time bucket, and hot keys are split across tasks.
    """
    follows = _get_follows_table(stream)
    max_delay = timedelta(hours=within_hours)
    key_columns = ["event_id", "back_event_id"]
    matches = StoredTable(
        stream.spark, stream.path("follow_backs"), FOLLOW_BACKS_SCHEMA, key_columns
    )
    bucket = events.time_bucket("event_time", max_delay)

    def upsert_matches(label: str, batch: Snapshot) -> None:
        time_filter = _event_time_between(
            *_get_time_ranges(batch.df, [], max_delay).first()
        )
        existing = follows.read(where=time_filter).withColumn("new", lit(False))
        combined = existing.unionByName(batch.df.withColumn("new", lit(True)))
        deduplicated = combined.groupBy(*batch.df.columns).agg(
            bool_and("new").alias("new")
        )
        candidates = materialize(deduplicated)
        new_follows = candidates.df.where("new").drop("new")
        probes = new_follows.withColumn(
            "slot", explode(sequence(bucket - 1, bucket + 1))
        )
        reversed_follows = candidates.df.select(
            "dst", "src", bucket, "event_id", "event_time", "new"
        )
        reversed_follows = reversed_follows.toDF(
            *PAIR_KEY, "slot", "other_id", "other_time", "other_is_new"
        )
        # Two new follows match in both directions, so emit the pair only from the earlier one.
        new_matches = (
            fan_out_join(
                probes,
                reversed_follows,
                [*PAIR_KEY, "slot"],
                3 * batch.rows,
                candidates.rows,
            )
            .withColumn("delay", unix_micros("other_time") - unix_micros("event_time"))
            .where(F.abs("delay").between(1, max_delay // timedelta(microseconds=1)))
            .where("delay > 0 OR NOT other_is_new")
            .selectExpr(
                "if(delay > 0, event_id, other_id) AS event_id",
                "if(delay > 0, other_id, event_id) AS back_event_id",
                "if(delay > 0, src, dst) AS src",
                "if(delay > 0, dst, src) AS dst",
                "abs(delay) DIV 1000000 AS delay_seconds",
            )
        )
        # Write the matches first: once a batch's follows are stored, a replay sees none as new.
        matches.upsert(label, new_matches)
        follows.upsert(label, new_follows)

    follow_stream = drop_self_loops(_read_follow_stream(stream, event_folder))
    stream.run(stream.handling("follow_backs", follow_stream, upsert_matches))
    return matches.read()


def track_follow_bursts(
    stream: StreamingJob,
    event_folder: str,
    gap_minutes: int = 10,
    min_follows: int = 10,
) -> DataFrame:
    """Maintain each account's sessions with at least min_follows follows in STATE/bursts.

    A late follow can merge two sessions, so STATE/follows stores follows sorted by event time.
    Each batch recomputes only the time range around each account's new follows. That range covers
    all affected sessions: bursts have stored bounds, and others last less than min_follows gaps.
    """
    follows = _get_follows_table(stream)
    gap = timedelta(minutes=gap_minutes)
    bursts = StoredTable(
        stream.spark, stream.path("bursts"), BURSTS_SCHEMA, ["src", "started_at"]
    )

    def update_bursts(label: str, batch: Snapshot) -> None:
        follows.upsert(label, batch.df.distinct())
        batch_ranges = materialize(
            _get_time_ranges(batch.df, ["src"], min_follows * gap)
        )
        existing = lookup_join(
            bursts.read(matching=batch_ranges),
            batch_ranges.df,
            "src",
            batch_ranges.rows,
        )
        start = unix_micros("started_at")
        end = unix_micros("ended_at")
        overlapping = materialize(
            existing.where((start <= col("until")) & (end >= col("since")))
        ).df
        ranges_by_src = batch_ranges.df.union(
            overlapping.select("src", start, end)
        ).groupBy("src")
        bounds = {"since": F.min("since"), "until": F.max("until")}
        merged_ranges = materialize(
            ranges_by_src.agg(*bounds.values()).toDF("src", *bounds), **bounds
        )
        candidates = follows.read(where=_event_time_between(**merged_ranges.metrics))
        with_ranges = lookup_join(
            candidates, merged_ranges.df, "src", merged_ranges.rows
        )
        in_range = with_ranges.where("unix_micros(event_time) BETWEEN since AND until")
        bursts.exchange(
            label, overlapping, events.sessionize_follows(in_range, gap, min_follows)
        )

    stream.run(
        stream.handling(
            "bursts", _read_follow_stream(stream, event_folder), update_bursts
        )
    )
    return bursts.read()


def track_triangle_closures(
    stream: StreamingJob, event_folder: str, edges_table: str
) -> DataFrame:
    """Upsert follows that close triangles with the edges of a static crawl into STATE/closures."""
    table = StoredTable(
        stream.spark, stream.path("closures"), CLOSURES_SCHEMA, ["event_id"]
    )
    index = RouteIndex(read_edge_table(stream.spark, edges_table))

    def upsert_closures(label: str, batch: Snapshot) -> None:
        graph = index.between(reverse_edges(batch.df))
        reversed_pairs = graph.with_degrees(reverse_edges(batch.df))
        closing_paths = reverse_edges(graph.routes(reversed_pairs))
        counts = closing_paths.groupBy(*PAIR_KEY).agg(count("*").alias("triangles"))
        table.upsert(
            label,
            lookup_join(batch.df.distinct(), counts, PAIR_KEY, reversed_pairs.rows),
        )

    # Upserts keyed by event_id are idempotent, so the stream needs no deduplication state.
    follows = drop_self_loops(_read_follow_stream(stream, event_folder))
    stream.run(stream.handling("closures", follows, upsert_closures))
    return table.read()


def _read_follow_stream(stream: StreamingJob, event_folder: str) -> DataFrame:
    return (
        events.usable_events(stream.events(event_folder))
        .where("following")
        .drop("following")
    )


def _get_follows_table(stream: StreamingJob) -> StoredTable:
    return StoredTable(
        stream.spark, stream.path("follows"), FOLLOWS_SCHEMA, events.EVENT_ORDER
    )


def _get_time_ranges(
    follows: DataFrame, keys: list[str], margin: timedelta
) -> DataFrame:
    """Return the event-time range per key in epoch microseconds, padded by ``margin``."""
    micros = unix_micros("event_time")
    margin_micros = margin // timedelta(microseconds=1)
    return follows.groupBy(*keys).agg(
        (F.min(micros) - margin_micros).alias("since"),
        (F.max(micros) + margin_micros).alias("until"),
    )


def _event_time_between(since: int | None, until: int | None) -> Column:
    bounds = (timestamp_micros(lit(micros).cast("long")) for micros in (since, until))
    return col("event_time").between(*bounds)
