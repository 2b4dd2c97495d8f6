"""Persistent edge table and the jobs that merge events and subsequent crawls into it."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, concat_ws, count, lit, xxhash64

from linkloom.operators import events
from linkloom.plans.lineage import materialize, scratch_path
from linkloom.sources import lines
from linkloom.sources.publishing import OutputPublisher, compute_run_digest
from linkloom.sources.stored_table import StoredTable
from linkloom.sources.warehouse import read_edge_table, read_table

_SCHEMA = "src long, dst long, event_time timestamp, event_id long, following boolean"


class EdgeStore:
    """Current follow state and latest event for each (src, dst) pair.

    Unfollowed pairs are kept as tombstones, so a late-arriving older follow cannot restore them.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = StoredTable(
            spark, path, _SCHEMA, ["src", "dst"], events.EVENT_ORDER
        )

    @classmethod
    def existing(cls, spark: SparkSession, path: str) -> EdgeStore:
        store = cls(spark, path)
        if not store.table.version:
            raise FileNotFoundError(f"no edges have been loaded into {path}")
        return store

    def load(self, edges: DataFrame) -> None:
        """Load the initial crawl. This is a no-op if one has already been loaded."""
        # The table is stored in this order, so one shuffle covers both sorting and deduplication.
        distinct_edges = (
            edges.select("src", "dst").repartitionByRange("src", "dst").distinct()
        )
        defaults = {
            "event_time": lit(None),
            "event_id": lit(None),
            "following": lit(True),
        }
        self.table.replace("first-crawl", distinct_edges.withColumns(defaults))

    def merge_events(self, label: str, valid_events: DataFrame) -> None:
        """Upsert a batch of valid events. Only the batch is written; the table is not read."""
        self.table.upsert(label, events.get_latest_events(valid_events))

    def override(self, label: str, pairs: DataFrame) -> None:
        """Set ``following`` for the given pairs, regardless of previously merged events."""
        updates = materialize(pairs)
        latest_events = self.table.read(matching=updates).drop("following")
        self.table.upsert(label, updates.df.join(latest_events, ["src", "dst"], "left"))

    def edges(self, version: int | None = None) -> DataFrame:
        return self.table.read(version).where("following").select("src", "dst")

    def dated_edges(self) -> DataFrame:
        """Return edges as ``follower``, ``followee`` and ``last_followed_at`` (null if no event)."""
        active_edges = (
            self.table.read().where("following").select("src", "dst", "event_time")
        )
        return active_edges.toDF("follower", "followee", "last_followed_at")

    def changes_after(self, version: int) -> DataFrame:
        """Return the edges added (``change`` 1) or removed (-1) since the given table version."""
        before, after = self.table.before_and_after(version)
        deltas = before.withColumn("change", lit(-1)).union(
            after.withColumn("change", lit(1))
        )
        deltas_by_edge = deltas.where("following").groupBy("src", "dst")
        return deltas_by_edge.agg(F.sum("change").alias("change")).where("change != 0")


def load_edges(spark: SparkSession, edges_table: str, store: str) -> DataFrame:
    """Initialize an edge store from the distinct edges of a crawl."""
    edge_store = EdgeStore(spark, store)
    edge_store.load(read_edge_table(spark, edges_table))
    return edge_store.dated_edges()


def merge_events(
    spark: SparkSession, events_table: str, store: str, days_per_batch: int = 1
) -> DataFrame:
    """Merge follow and unfollow events into an edge store, batched by whole UTC days of logged_at.

    Previously merged batches are skipped unless they contain new events.
    """
    if days_per_batch < 1:
        raise ValueError("days_per_batch must be positive")
    edge_store = EdgeStore.existing(spark, store)
    period = events.time_bucket("logged_at", timedelta(days=days_per_batch))
    event_log = read_table(spark, events_table, "follow_events").withColumn(
        "period", period
    )
    fingerprint = concat_ws("-", count("*"), F.hex(bit_xor(xxhash64("event_id"))))
    batches = event_log.groupBy("period").agg(
        concat_ws("-", lit("days"), "period", fingerprint)
    )
    pending = {
        day: label
        for day, label in batches.collect()
        if not edge_store.table.has(label)
    }
    if pending:
        # Partition the log by period in one pass, so each batch reads only its own events.
        staging_path = scratch_path(spark)
        pending_events = event_log.where(col("period").isin(*pending))
        pending_events.write.partitionBy("period").parquet(staging_path)
        for day, label in sorted(pending.items()):
            batch = read_table(spark, f"{staging_path}/period={day}", "follow_events")
            edge_store.merge_events(label, events.usable_events(batch))
    return edge_store.dated_edges()


def merge_crawl(
    spark: SparkSession, lines_table: str, store: str, quarantine: str
) -> DataFrame:
    """Merge a partial crawl's raw lines into an edge store, replacing the crawled adjacency lists.

    Invalid lines are written to a per-crawl folder under QUARANTINE. Returns each pair's ``status``.
    """
    edge_store = EdgeStore.existing(spark, store)
    label = f"crawl-{compute_run_digest(spark, 'crawl', [lines_table])}"
    raw_lines = read_table(spark, lines_table, "edge_lines")
    publisher = OutputPublisher(spark, "crawl", [lines_table])
    publisher.publish(
        f"{quarantine}/{label}", lines.get_invalid_edge_lines(raw_lines).write.parquet
    )
    diff = materialize(
        events.compare_crawl(edge_store.edges(), lines.parse_edges(raw_lines))
    ).df
    changes = diff.where("status IN ('added', 'removed')")
    edge_store.override(
        label, changes.selectExpr("src", "dst", "status = 'added' AS following")
    )
    return diff.toDF("follower", "followee", "status")
