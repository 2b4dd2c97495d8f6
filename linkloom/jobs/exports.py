"""Jobs that export tables for downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators.adjacency import neighbor_pages
from linkloom.operators.edges import reverse_edges, simple_edges
from linkloom.operators.events import follow_intervals, usable_events
from linkloom.operators.pagerank import pagerank
from linkloom.operators.triangles import triangles_per_account
from linkloom.plans.lineage import materialize
from linkloom.sources.publishing import OutputPublisher, compute_run_digest
from linkloom.sources.stored_table import StoredTable
from linkloom.sources.warehouse import STORAGE_COLUMN_NAMES, read_edge_table, read_table

INFLUENCE_SCHEMA = "account_id long, followers long, followees long, mutuals long, triangles long, pagerank double"


def export_follower_pages(
    spark: SparkSession, edges_table: str, output: str, page_size: int = 500
) -> DataFrame:
    """Export each account's distinct followers in fixed-size pages, sorted in ascending order."""
    publisher = OutputPublisher(
        spark, "follower-pages", [edges_table], page_size=page_size
    )

    def write(folder: str) -> None:
        reversed_edges = materialize(
            reverse_edges(simple_edges(read_edge_table(spark, edges_table)))
        )
        pages = neighbor_pages(reversed_edges.df, page_size)
        pages.toDF("account_id", "page_no", "followers").write.parquet(folder)

    publisher.publish(output, write)
    return spark.read.parquet(output)


def export_follow_history(
    spark: SparkSession, edges_table: str, events_table: str, output: str
) -> DataFrame:
    """Export follows as validity intervals to support point-in-time graph queries."""
    publisher = OutputPublisher(spark, "follow-history", [edges_table, events_table])
    edges = read_edge_table(spark, edges_table).distinct()
    events = usable_events(read_table(spark, events_table, "follow_events"))

    def write(folder: str) -> None:
        follow_intervals(edges, events).withColumnsRenamed(
            STORAGE_COLUMN_NAMES
        ).write.parquet(folder)

    publisher.publish(output, write)
    return spark.read.parquet(output)


def publish_influence(
    spark: SparkSession,
    accounts_table: str,
    edges_table: str,
    output: str,
    iterations: int = 10,
) -> DataFrame:
    """Publish a new table version with each listed account's degrees, triangles and PageRank."""
    run_digest = compute_run_digest(
        spark, "influence", [accounts_table, edges_table], iterations=iterations
    )
    table = influence_table(spark, output)
    # Include the version in the label so that an earlier input can be republished.
    if table.last_label != f"{run_digest}-{table.version}":
        label = f"{run_digest}-{table.version + 1}"
        edges = materialize(simple_edges(read_edge_table(spark, edges_table))).df
        metrics = triangles_per_account(edges).join(pagerank(edges, iterations), "id")
        renamed = metrics.withColumnsRenamed({"id": "account_id", "rank": "pagerank"})
        account_metrics = read_table(spark, accounts_table, "accounts").join(
            renamed, "account_id", "left"
        )
        table.replace(
            label,
            account_metrics.fillna(
                0, ["followers", "followees", "mutuals", "triangles"]
            ),
        )
    return table.read()


def influence_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, path, INFLUENCE_SCHEMA, ["account_id"])
