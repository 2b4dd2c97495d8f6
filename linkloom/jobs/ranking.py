"""Run PageRank on edge files or on a synthetic graph with known ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators.edges import CHAIN_SINK, chain_graph
from linkloom.operators.pagerank import all_places, pagerank
from linkloom.sources.readers import read_edges


def rank_chains(spark: SparkSession, k: int) -> DataFrame:
    """Generate k chains of k vertices, run k PageRank iterations and sort the vertices by rank."""
    return all_places(pagerank(chain_graph(spark, k), k, sink_id=CHAIN_SINK)).orderBy(
        "place"
    )


def rank_accounts(
    spark: SparkSession,
    edge_folder: str,
    iterations: int = 10,
    damping: float = 1.0,
    sink_id: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run PageRank on edge files and return the accounts sorted by rank."""
    ranks = pagerank(
        read_edges(spark, edge_folder, strict), iterations, damping, sink_id
    )
    return all_places(ranks).orderBy("place")
