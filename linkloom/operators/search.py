"""Frontier expansion loop shared by all graph searches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from linkloom.functions.formatting import UNREACHABLE_DISTANCE
from linkloom.operators.edge_index import EdgeIndex
from linkloom.plans import buckets, pruning, sizing
from linkloom.plans.lineage import Snapshot
from linkloom.session import fixed_shuffle_conf, temporary_settings

# Compact the stored frontiers above this count, so that deep searches read few files.
_MAX_FRONTIERS = 30
# Each hop writes one file per bucket and reads all earlier files, so small buckets are inefficient.
_MIN_ROWS_PER_BUCKET = 250_000
_SETTINGS = buckets.READ_SETTINGS | pruning.READ_SETTINGS


def propagate_min_distances(
    edges: EdgeIndex,
    seeds: DataFrame,
    lanes: Sequence[str] = (),
    carry: Sequence[Column] = (),
    max_hops: int | None = None,
    step: int = 1,
) -> Snapshot:
    """Propagate ``dist`` plus ``step`` along the edges until no vertex's distance decreases.

    ``seeds`` must contain ``id``, ``dist``, the edges' layer columns and the ``lanes`` columns.
    Each combination of layer and lane values is an independent search, and all searches advance
    together. ``carry`` holds named aggregates over the messages a vertex receives in one hop;
    ``seeds`` must also have a column for each of them.

    Each hop expands and writes only the vertices that just improved, and shuffles only those and
    their candidate distances. The edges and visited rows are bucketed and are not shuffled.

    The result contains every distance update. If the seeds are true distances, that is one row per
    reached vertex; otherwise take the minimum per vertex. Incremented distances always stay below
    ``UNREACHABLE_DISTANCE``.
    """
    spark = seeds.sparkSession
    search_columns = [*edges.layers, *lanes]
    receiver_key = [*search_columns, col("dst").alias("id")]
    key = [*search_columns, "id"]
    min_dist = (F.min("dist") + step).alias("dist")
    can_expand = col("dist") < UNREACHABLE_DISTANCE - step if step else lit(True)
    # With a hop limit, even a large number of lanes may reach only a small part of the graph.
    num_full_lanes = (
        seeds.select(*lanes).distinct().count() if lanes and max_hops is None else 1
    )
    bucket_spec = buckets.BucketSpec(
        _estimate_visited_buckets(spark, edges, num_full_lanes), key
    )
    visited = buckets.BucketedLog(spark, bucket_spec)
    hops = 0
    with fixed_shuffle_conf(spark, bucket_spec.count), temporary_settings(
        spark, _SETTINGS
    ):
        casts = {"id": col("id").cast(edges.id_type), "dist": col("dist").cast("long")}
        frontier = visited.append(bucket_spec.partitioned(seeds.withColumns(casts)))
        while frontier.rows and (max_hops is None or hops < max_hops):
            if len(visited.parts) > _MAX_FRONTIERS:
                visited.compact()
            messages = edges.send(frontier.df.where(can_expand), frontier.rows)
            candidates = messages.groupBy(*receiver_key).agg(min_dist, *carry)
            frontier = visited.append(
                _filter_improving_candidates(candidates, visited.whole().df, key)
            )
            hops += 1
    return visited.whole()


def _estimate_visited_buckets(spark: SparkSession, edges: EdgeIndex, lanes: int) -> int:
    """Estimate the buckets needed for one message per edge and for all lanes to visit every vertex."""
    rows = max(edges.edge_count, edges.vertex_count * lanes * 2 ** len(edges.layers), 1)
    min_bucket_rows = min(_MIN_ROWS_PER_BUCKET, sizing.MAX_ROWS_PER_TASK)
    return min(
        sizing.estimate_task_count(spark, rows), math.ceil(rows / min_bucket_rows)
    )


def _filter_improving_candidates(
    candidates: DataFrame, visited: DataFrame, key: Sequence[str]
) -> DataFrame:
    same_vertex = " AND ".join(f"offer.{column} = rival.{column}" for column in key)
    is_dominated = expr(f"{same_vertex} AND rival.dist <= offer.dist")
    return candidates.alias("offer").join(
        visited.hint("merge").alias("rival"), is_dominated, "left_anti"
    )
