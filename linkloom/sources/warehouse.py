"""Read the follower network's Parquet tables with explicit schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from linkloom.sources import lines

STORAGE_COLUMN_NAMES = {"src": "follower", "dst": "followee"}

SCHEMAS = {
    "follow_edges": "follower long, followee long",
    "follow_events": (
        "event_id long, follower long, followee long, change_kind string, "
        "event_time timestamp, logged_at timestamp"
    ),
    "accounts": "account_id long",
    "search_sources": "account_id long",
    "account_pairs": "pair_id long, src long, dst long",
    "edge_lines": "line_id long, file_name string, line_text string",
    "adjacency_lines": "line_id long, line_text string",
    "count_lines": "line_id long, line_text string",
    "centroid_lines": "line_id long, model_name string, line_text string",
}


@dataclass(frozen=True)
class Warehouse:
    """A folder with one ``<name>.parquet`` file or folder for each table in ``SCHEMAS``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), name)

    def edges(self) -> DataFrame:
        """Read the main crawl as ``src`` and ``dst``, dropping rows with a null id."""
        return read_edge_table(self.spark, self.path("follow_edges"))

    def crawled_edges(self) -> DataFrame:
        """Parse the valid lines of the later crawl into ``src`` and ``dst``."""
        return lines.parse_edges(self.table("edge_lines").select(lines.LINE_COLUMN))

    def adjacency(self) -> DataFrame:
        """Parse the valid adjacency lines into ``id`` and ``neighbors``."""
        return lines.parse_adjacency(
            self.table("adjacency_lines").select(lines.LINE_COLUMN)
        )

    def counts(self) -> DataFrame:
        """Parse the valid count lines into ``line_id``, ``id`` and ``followers``."""
        return lines.parse_counts(self.table("count_lines"))

    def centroids(self) -> DataFrame:
        """Parse each saved model's valid lines into ``model_name``, ``centroid`` and ``mse``."""
        return lines.parse_centroids(self.table("centroid_lines").drop("line_id"))

    def accounts(self) -> DataFrame:
        """Read the node list as ``id``."""
        return self.table("accounts").toDF("id")

    def sources(self) -> DataFrame:
        """Read the source accounts for graph searches as ``id``. May contain duplicates."""
        return self.table("search_sources").toDF("id")

    def pairs(self) -> DataFrame:
        """Read the account pairs with non-null endpoints as ``pair_id``, ``src`` and ``dst``."""
        return self.table("account_pairs").where("src IS NOT NULL AND dst IS NOT NULL")


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet files with the schema of the warehouse table ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_edge_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``follower``/``followee`` Parquet table as edges, dropping rows with a null id."""
    edges = read_table(spark, path, "follow_edges").toDF("src", "dst")
    return edges.where("src IS NOT NULL AND dst IS NOT NULL")
