"""Edge table transformations: filtering, reversing, deduplicating and merging directions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    when,
)

CHAIN_SINK = 0


def filter_max_id(edges: DataFrame, max_id: int | None) -> DataFrame:
    """Return edges with both ids strictly below ``max_id``, or all edges if it is ``None``."""
    if max_id is None:
        return edges
    return edges.where((col("src") < max_id) & (col("dst") < max_id))


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Transpose the graph by swapping ``src`` and ``dst``."""
    return edges.select(col("dst").alias("src"), col("src").alias("dst"))


def drop_self_loops(edges: DataFrame) -> DataFrame:
    return edges.where(col("src") != col("dst"))


def unify_id_types(edges: DataFrame) -> DataFrame:
    """Cast ``src`` and ``dst`` to the wider of their two types."""
    common_type = edges.select(coalesce("src", "dst")).schema[0].dataType
    return edges.select(col("src").cast(common_type), col("dst").cast(common_type))


def simple_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate the edges."""
    return drop_self_loops(edges).select("src", "dst").distinct()


def vertices(edges: DataFrame) -> DataFrame:
    """Return each distinct vertex ``id`` that appears as ``src`` or ``dst``."""
    return edges.select(explode(array("src", "dst")).alias("id")).distinct()


def with_reversed_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, with ``backward`` flagging the reversed row."""
    return edges.selectExpr(
        "stack(2, src, dst, false, dst, src, true) AS (src, dst, backward)"
    )


def ties(edges: DataFrame, weight: Column | None = None) -> DataFrame:
    """Aggregate edges into one row per connected pair of accounts, with ``src <= dst``.

    ``forth`` counts edges from ``src`` to ``dst`` and ``back`` counts the reverse edges. If
    ``weight`` is given, both sum it instead. Self-loops count toward ``forth``.
    """
    edge_weight = lit(1) if weight is None else weight
    is_forward = col("src") <= col("dst")
    canonical_edges = edges.select(
        least("src", "dst").alias("src"),
        greatest("src", "dst").alias("dst"),
        when(is_forward, edge_weight).otherwise(0).alias("forth"),
        when(is_forward, 0).otherwise(edge_weight).alias("back"),
    )
    return canonical_edges.groupBy("src", "dst").agg(
        F.sum("forth").alias("forth"), F.sum("back").alias("back")
    )


def mutual_follows(edges: DataFrame) -> DataFrame:
    """Return one row per pair of accounts that follow each other, with ``src < dst``."""
    return ties(edges).where("forth > 0 AND back > 0").select("src", "dst")


def reconcile_vertices(edges: DataFrame, listed_vertices: DataFrame) -> DataFrame:
    """Return each id's ``status``: ``linked``, ``unlisted``, or ``isolated`` if it has no edges."""
    endpoints = edges.select(
        explode(array("src", "dst")).alias("id"), lit(False).alias("listed")
    )
    all_ids = endpoints.unionByName(
        listed_vertices.select("id", lit(True).alias("listed"))
    )
    status = when(bool_and("listed"), "isolated").when(bool_or("listed"), "linked")
    return all_ids.groupBy("id").agg(status.otherwise("unlisted").alias("status"))


def chain_graph(spark: SparkSession, k: int) -> DataFrame:
    """Build ``k`` chains of ``k`` vertices, numbered from 1. Each chain ends in ``CHAIN_SINK``."""
    if k < 0:
        raise ValueError("k must not be negative")
    vertex = col("id")
    successor = when(vertex % k == 0, CHAIN_SINK).otherwise(vertex + 1)
    return spark.range(1, k * k + 1).select(vertex.alias("src"), successor.alias("dst"))
