"""Partition a graph into shards that downstream jobs can read independently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linkloom.operators.edges import simple_edges
from linkloom.operators.sharding import balanced_shards
from linkloom.plans.joins import lookup_join
from linkloom.plans.lineage import materialize
from linkloom.sources.publishing import OutputPublisher
from linkloom.sources.warehouse import STORAGE_COLUMN_NAMES, read_edge_table

ACCOUNT_COLUMNS = ("account_id", "shard_no", "contacts", "local_contacts")
EDGE_SCHEMA = "follower long, followee long, shard_no int"


def shard_graph(
    spark: SparkSession,
    edges_table: str,
    output: str,
    shards: int = 8,
    slack_percent: int = 5,
) -> DataFrame:
    """Partition the graph into balanced shards that co-locate connected accounts.

    OUTPUT/accounts contains each account's shard assignment. OUTPUT/edges contains the deduplicated
    edges, excluding self-loops, partitioned by the follower's shard.
    """
    publisher = OutputPublisher(
        spark, "shards", [edges_table], shards=shards, slack=slack_percent
    )
    edges = read_edge_table(spark, edges_table)

    def write_accounts(folder: str) -> None:
        balanced_shards(edges, shards, slack_percent).toDF(
            *ACCOUNT_COLUMNS
        ).write.parquet(folder)

    publisher.publish(f"{output}/accounts", write_accounts)
    accounts = spark.read.parquet(f"{output}/accounts")

    def write_edges(folder: str) -> None:
        shard_lookup = accounts.selectExpr("account_id AS src", "shard_no")
        sharded_edges = lookup_join(
            materialize(simple_edges(edges)).df,
            shard_lookup,
            "src",
            shard_lookup.count(),
        )
        sorted_edges = sharded_edges.sortWithinPartitions("shard_no", "src", "dst")
        sorted_edges.withColumnsRenamed(STORAGE_COLUMN_NAMES).write.partitionBy(
            "shard_no"
        ).parquet(folder)

    publisher.publish(f"{output}/edges", write_edges)
    return accounts


def read_shard(spark: SparkSession, output: str, shard_no: int) -> DataFrame:
    """Read the edges of one shard that ``shard_graph`` wrote to ``output``."""
    edges = spark.read.schema(EDGE_SCHEMA).parquet(f"{output}/edges")
    return edges.where(col("shard_no") == shard_no).drop("shard_no").toDF("src", "dst")
