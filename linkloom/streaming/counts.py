"""Incrementally update follower counts and their derived tables as files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, row_number

from linkloom.functions.centroids import follower_tier
from linkloom.jobs.edge_store import EdgeStore
from linkloom.jobs.refresh import (
    sync_counts,
    counts_table,
    upstream_version_label,
    get_synced_version,
)
from linkloom.operators.degrees import follower_counts
from linkloom.operators.events import usable_events
from linkloom.operators.kmeans import load_model
from linkloom.plans.lineage import Snapshot, materialize
from linkloom.sources import lines
from linkloom.sources.readers import read_centroids
from linkloom.sources.stored_table import StoredTable
from linkloom.sources.warehouse import read_edge_table
from linkloom.streaming.runner import StreamingJob

TIER_CHANGES_SCHEMA = "id long, followers_before long, followers_after long, tier_before int, tier_after int"
GAINS_SCHEMA = "window_start timestamp, id long, follow_count long, unfollow_count long"
TRENDING_SCHEMA = (
    "window_start timestamp, place int, id long, follow_count long, unfollow_count long, "
    "net_gain long"
)


def track_follower_counts(stream: StreamingJob, edge_folder: str) -> DataFrame:
    """Update STATE/counts from incoming edge files; invalid lines go to STATE/quarantine."""
    table = counts_table(stream.spark, stream.path("counts"))
    raw_lines = stream.lines(edge_folder)
    counts = follower_counts(lines.parse_edges(raw_lines))
    stream.run(
        stream.handling(
            "counts", counts, lambda label, batch: table.upsert(label, batch.df)
        ),
        stream.appending("quarantine", lines.get_invalid_edge_lines(raw_lines)),
    )
    return table.read()


def track_trending_accounts(
    stream: StreamingJob,
    event_folder: str,
    limit: int = 10,
    window: str = "24 hours",
    slide: str = "6 hours",
) -> DataFrame:
    """Maintain the top accounts by net follower gain per sliding window in STATE/trending.

    Late events update their windows regardless of age. Only affected windows are re-ranked.
    """
    gains = StoredTable(
        stream.spark, stream.path("gains"), GAINS_SCHEMA, ["window_start", "id"]
    )
    trending = StoredTable(
        stream.spark,
        stream.path("trending"),
        TRENDING_SCHEMA,
        ["window_start", "place"],
    )
    windowed_counts = (
        usable_events(stream.events(event_folder))
        .dropDuplicates(["event_id"])
        .groupBy(F.window("event_time", window, slide), col("dst").alias("id"))
        .agg(
            count_if("following").alias("follow_count"),
            count_if(~col("following")).alias("unfollow_count"),
        )
        .withColumn("window_start", col("window.start"))
    )
    # For this ranking, Spark keeps only each task's top rows per window before the shuffle.
    rank = row_number().over(
        Window.partitionBy("window_start").orderBy(desc("net_gain"), "id")
    )

    def update_rankings(label: str, batch: Snapshot) -> None:
        gains.upsert(label, batch.df)
        affected_windows = materialize(batch.df.select("window_start").distinct())
        top_accounts = (
            gains.read(matching=affected_windows)
            .withColumn("net_gain", col("follow_count") - col("unfollow_count"))
            .where("net_gain > 0")
            .withColumn("place", rank)
            .where(col("place") <= limit)
        )
        trending.replace_matching(label, affected_windows, top_accounts)

    stream.run(stream.handling("trending", windowed_counts, update_rankings))
    return trending.read()


def track_tier_changes(
    stream: StreamingJob, event_folder: str, edges_table: str, model_folder: str
) -> DataFrame:
    """Apply follow events and track accounts whose follower tier changed in STATE/tier_changes."""
    spark = stream.spark
    centroids = load_model(read_centroids(spark, model_folder)).centroids
    tier_changes = StoredTable(
        spark, stream.path("tier_changes"), TIER_CHANGES_SCHEMA, ["id"]
    )
    counts = counts_table(spark, stream.path("counts"))
    edges = EdgeStore(spark, stream.path("edges"))
    edges.load(read_edge_table(spark, edges_table))
    sync_counts(edges, counts)

    def update_tiers(label: str, batch: Snapshot) -> None:
        edges.merge_events(label, batch.df)
        sync_counts(edges, counts)
        changed_ids = materialize(
            counts.keys_written_after(get_synced_version(tier_changes))
        )
        before = counts.read(version=1, matching=changed_ids).toDF(
            "id", "followers_before"
        )
        after = counts.read(matching=changed_ids).toDF("id", "followers_after")
        tiers = (
            before.join(after, "id", "full")
            .fillna(0)
            .withColumn("tier_before", follower_tier("followers_before", centroids))
            .withColumn("tier_after", follower_tier("followers_after", centroids))
        )
        tier_changes.replace_matching(
            upstream_version_label(counts),
            changed_ids,
            tiers.where("tier_before != tier_after"),
        )

    stream.run(
        stream.handling(
            "tiers", usable_events(stream.events(event_folder)), update_tiers
        )
    )
    return tier_changes.read()
