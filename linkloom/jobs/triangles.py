"""Two-hop paths and triangles from edge files. ``max_id`` keeps edges with both ids below it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators import paths, triangles
from linkloom.operators.edges import filter_max_id
from linkloom.operators.paths import ClosingJoinType
from linkloom.plans.sizing import Strategy
from linkloom.sources.publishing import OutputPublisher, require_folder
from linkloom.sources.readers import read_edges
from linkloom.sources.writers import write_pairs


def count_two_hop_paths(
    spark: SparkSession,
    edge_folder: str,
    max_id: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Compute the exact number of two-hop paths without enumerating them."""
    return paths.two_hop_cardinality(
        filter_max_id(read_edges(spark, edge_folder, strict), max_id)
    )


def store_two_hop_paths(
    spark: SparkSession,
    edge_folder: str,
    output: str,
    max_id: int | None = None,
    strategy: Strategy = "auto",
    strict: bool = False,
) -> DataFrame:
    """Write every two-hop path as a start,end line (stage one of the two-stage walk count)."""
    publisher = OutputPublisher(
        spark, "two-hop-paths", [edge_folder], max_id=max_id, strict=strict
    )
    edges = filter_max_id(read_edges(spark, edge_folder, strict), max_id)
    publisher.publish(
        output, lambda folder: write_pairs(paths.two_hop_paths(edges, strategy), folder)
    )
    return read_edges(spark, output)


def close_two_hop_paths(
    spark: SparkSession,
    edge_folder: str,
    path_folder: str,
    max_id: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Count the stored paths and the closed walks they form with the edges (stage two)."""
    stored_paths = _read_paths(spark, path_folder)
    edges = filter_max_id(read_edges(spark, edge_folder, strict), max_id)
    return paths.count_closed_paths(stored_paths, edges).withColumnRenamed(
        "paths", "stored_paths"
    )


def store_closed_paths(
    spark: SparkSession,
    edge_folder: str,
    output: str,
    stored_paths: str | None = None,
    max_id: int | None = None,
    closing: ClosingJoinType = "inner",
    strategy: Strategy = "auto",
    strict: bool = False,
) -> DataFrame:
    """Write the two-hop paths that have a closing edge as start,end lines.

    If stored_paths is set, candidate paths are read from that folder. Otherwise all closed paths
    are computed directly from the edges, without enumerating the open ones.
    """
    inputs = [edge_folder, *filter(None, [stored_paths])]
    settings = {"max_id": max_id, "closing": closing, "strict": strict}
    publisher = OutputPublisher(spark, "closed-paths", inputs, **settings)
    edges = filter_max_id(read_edges(spark, edge_folder, strict), max_id)

    def write(folder: str) -> None:
        if stored_paths:
            closed_paths = paths.close_paths(
                _read_paths(spark, stored_paths), edges, closing, strategy
            )
        else:
            closed_paths = triangles.closed_two_hop_paths(edges, closing)
        write_pairs(closed_paths, folder)

    publisher.publish(output, write)
    return read_edges(spark, output)


def count_triangles(
    spark: SparkSession,
    edge_folder: str,
    max_id: int | None = None,
    closing: ClosingJoinType = "inner",
    strategy: Strategy = "auto",
    simple: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Count closed walks of length three and directed triangles.

    With closing "semi", a path is counted once even if its closing edge has duplicates.
    """
    edges = read_edges(spark, edge_folder, strict)
    return triangles.triangle_count(edges, max_id, closing, strategy, simple)


def _read_paths(spark: SparkSession, folder: str) -> DataFrame:
    if not require_folder(spark, folder).is_complete():
        raise ValueError(f"{folder} does not hold completely written paths")
    return read_edges(spark, folder, strict=True)
