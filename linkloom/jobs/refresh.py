"""Tables derived from an edge store, and the jobs that refresh them incrementally.

Each write is labelled with the edge store version it reflects. A refresh reads only the changes
since that version, so it is idempotent and safe to rerun after an interruption.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull

from linkloom.functions.aggregates import total
from linkloom.jobs.edge_store import EdgeStore
from linkloom.operators import distances
from linkloom.operators.degrees import follower_counts
from linkloom.operators.edges import vertices
from linkloom.operators.pagerank import pagerank
from linkloom.operators.triangles import list_triangles, triangles_containing_edges
from linkloom.plans.lineage import materialize
from linkloom.plans.rows import create_small_df
from linkloom.sources.stored_table import StoredTable


def counts_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, path, "id long, followers long", ["id"])


def distances_table(spark: SparkSession, path: str, source: int) -> StoredTable:
    """Return the table of distances to the accounts reachable from ``source``."""
    return StoredTable(spark, f"{path}/from-{source}", "id long, dist long", ["id"])


def ranks_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, path, "id long, rank double", ["id"])


def triangles_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the single-row table that stores the number of cycles of three distinct accounts."""
    return StoredTable(spark, path, "triangles long", key=[])


def upstream_version_label(upstream: StoredTable) -> str:
    return f"upto-{upstream.version}"


def get_synced_version(derived: StoredTable) -> int:
    """Return the upstream version that ``derived`` was last synced to, or 0 for a new table."""
    return int(derived.last_label.removeprefix("upto-")) if derived.version else 0


def sync_counts(edge_store: EdgeStore, counts: StoredTable) -> DataFrame:
    """Merge edge changes into the follower counts and return ``gained`` and ``lost`` per ``id``."""
    label = upstream_version_label(edge_store.table)
    if not counts.version:
        counts.replace(label, follower_counts(edge_store.edges()))
        return counts.read().selectExpr("id", "followers AS gained", "0L AS lost")
    deltas = materialize(
        edge_store.changes_after(get_synced_version(counts))
        .groupBy(col("dst").alias("id"))
        .agg(
            expr("count_if(change > 0) AS gained"), expr("count_if(change < 0) AS lost")
        )
    )
    updates = deltas.df.join(counts.read(matching=deltas), "id", "left").selectExpr(
        "id", "coalesce(followers, 0) + gained - lost AS followers"
    )
    counts.upsert(label, updates, delete_where=col("followers") == 0)
    return deltas.df


def refresh_counts(spark: SparkSession, store: str, output: str) -> DataFrame:
    """Refresh the stored follower counts and report each account's gains and losses."""
    counts = counts_table(spark, output)
    before = counts.read().selectExpr("id", "followers AS followers_before")
    deltas = sync_counts(EdgeStore.existing(spark, store), counts)
    after = counts.read().selectExpr("id", "followers AS followers_after")
    combined = before.unionByName(deltas, allowMissingColumns=True)
    combined = combined.unionByName(after, allowMissingColumns=True)
    return combined.groupBy("id").agg(
        *(total(name).alias(name) for name in combined.columns[1:])
    )


def refresh_distances(
    spark: SparkSession, source: int, store: str, output: str
) -> DataFrame:
    """Refresh the stored hop distances from a source and report the old and new values."""
    edge_store = EdgeStore.existing(spark, store)
    table = distances_table(spark, output, source)
    label = upstream_version_label(edge_store.table)
    synced_version = get_synced_version(table)
    before = table.read()
    edges = materialize(edge_store.edges()).df
    if not synced_version:
        new_distances = distances.shortest_distances(edges, source).where("dist > 0")
        table.replace(
            label,
            new_distances.union(
                create_small_df(spark, [(source, 0)], "id long, dist long")
            ),
        )
    elif not table.has(label):
        changes = materialize(edge_store.changes_after(synced_version)).df
        new_distances = distances.refresh_distances(edges, before, changes)
        updates = new_distances.join(before.toDF("id", "was"), "id", "full").where(
            "NOT dist <=> was"
        )
        table.upsert(label, updates, delete_where=isnull("dist"))
        edges = edges.union(changes.select("src", "dst"))
    return (
        vertices(edges)
        .join(before.toDF("id", "dist_before"), "id", "left")
        .join(table.read().toDF("id", "dist_after"), "id", "left")
    )


def refresh_triangles(spark: SparkSession, store: str, output: str) -> DataFrame:
    """Refresh the stored triangle count, searching only for triangles with a changed edge."""
    edge_store = EdgeStore.existing(spark, store)
    table = triangles_table(spark, output)
    before = table.read().agg(total("triangles")).first()[0]
    added = removed = 0
    if not table.version:
        added = list_triangles(edge_store.edges()).count()
    elif not table.has(upstream_version_label(edge_store.table)):
        synced_version = get_synced_version(table)
        changes = materialize(edge_store.changes_after(synced_version)).df
        added = triangles_containing_edges(
            edge_store.edges(), changes.where("change > 0")
        ).count()
        removed = triangles_containing_edges(
            edge_store.edges(synced_version), changes.where("change < 0")
        ).count()
    after = before + added - removed
    table.replace(
        upstream_version_label(edge_store.table),
        create_small_df(spark, [(after,)], "triangles long"),
    )
    schema = "triangles_before long, formed long, broken long, triangles_after long"
    return create_small_df(spark, [(before, added, removed, after)], schema)


def refresh_ranks(
    spark: SparkSession,
    store: str,
    output: str,
    first_iterations: int = 10,
    later_iterations: int = 5,
) -> DataFrame:
    """Recompute and overwrite PageRank, warm-starting from the stored ranks if available."""
    edge_store = EdgeStore.existing(spark, store)
    table = ranks_table(spark, output)
    label = upstream_version_label(edge_store.table)
    saved_ranks = table.read()
    if not table.has(label):
        initial_ranks, iterations = (
            (saved_ranks, later_iterations)
            if table.version
            else (None, first_iterations)
        )
        table.replace(
            label,
            pagerank(
                materialize(edge_store.edges()).df, iterations, start=initial_ranks
            ),
        )
    joined = table.read().join(saved_ranks.toDF("id", "saved_rank"), "id", "left")
    return joined.select("id", "saved_rank", "rank")
