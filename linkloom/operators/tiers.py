"""Follower count summaries: quantiles, near-optimal tiers, and edge counts between tiers."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    posexplode,
    when,
)

from linkloom.functions.centroids import NO_TIER, follower_tier
from linkloom.operators.degrees import follower_counts
from linkloom.operators.kmeans import value_histogram
from linkloom.plans.joins import lookup_join
from linkloom.plans.lineage import materialize
from linkloom.plans.rows import count_copies, create_small_df

TIERS_SCHEMA = "k int, cluster_no int, lowest long, highest long, members long, centroid double, sse double"

_QUANTILE_SKETCH_SIZE = 32_768
_RANGES_SPLIT_PER_PASS = 16
_PIECES_PER_RANGE = 64
# With at most this fraction of the SSE inside ranges, the result is within 1.17x of the optimum.
_WITHIN_RANGE_ERROR_TOLERANCE = 0.005


class _Range(NamedTuple):
    lowest: int
    highest: int
    members: int
    centroid: float
    sse: float


def estimate_quantiles(
    df: DataFrame, column: str, per_milles: Sequence[int]
) -> DataFrame:
    """Estimate an integer column's ``value`` at each ``per_mille``, with about 0.01% rank error."""
    values = df.select(col(column).cast("long").alias("value"))
    sketch_df = values.agg(
        kll_sketch_agg_bigint("value", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        F.count("value").alias("points"),
    )
    ranks = lit([per_mille / 1000 for per_mille in per_milles])
    quantiles = when(col("points") > 0, kll_sketch_get_quantile_bigint("sketch", ranks))
    return sketch_df.select(posexplode(quantiles).alias("position", "value")).select(
        get(lit(list(per_milles)), "position").alias("per_mille"), "value"
    )


def best_tiers(df: DataFrame, column: str, ks: Sequence[int]) -> DataFrame:
    """For each k, cluster an integer column into k value ranges with near-minimal squared error.

    Spark aggregates the points into narrow ranges and splits those with the highest SSE until the
    within-range error is negligible. Dynamic programming then merges these few ranges optimally,
    so unlike k-means the result does not depend on initialization. A k greater than the number of
    distinct values produces no rows.
    """
    histogram = materialize(
        value_histogram(df, column), lowest=F.min("value"), highest=F.max("value")
    )
    valid_ks = [k for k in ks if k <= histogram.rows]
    if not valid_ks:
        return create_small_df(df.sparkSession, [], TIERS_SCHEMA)
    ranges = _refine_ranges(
        histogram.df, [(histogram.metrics["lowest"], histogram.metrics["highest"])]
    )
    while True:
        starts, between_sse = _merge_ranges_optimally(sorted(ranges), max(valid_ks))
        within_sse = sum(r.sse for r in ranges)
        if (
            max(valid_ks) in starts
            and within_sse <= _WITHIN_RANGE_ERROR_TOLERANCE * between_sse
        ):
            break
        ranges.sort(key=lambda r: (r.highest > r.lowest, r.sse), reverse=True)
        to_split = [(r.lowest, r.highest) for r in ranges[:_RANGES_SPLIT_PER_PASS]]
        ranges[:_RANGES_SPLIT_PER_PASS] = _refine_ranges(histogram.df, to_split)
    stack_args = ", ".join(
        f"{k}, array({', '.join(f'{s}L' for s in starts[k])})" for k in valid_ks
    )
    binned = (
        histogram.df.selectExpr(
            "*", f"stack({len(valid_ks)}, {stack_args}) AS (k, starts)"
        )
        .withColumn(
            "cluster_no", expr("size(filter(starts, start -> start <= value)) - 1")
        )
        .withColumn("start", get("starts", "cluster_no"))
    )
    return _summarise_ranges(binned, "k", "cluster_no")


def tier_mixing(edges: DataFrame, centroids: Sequence[float]) -> DataFrame:
    """Return the count and share of edges from each ``follower_tier`` to each ``followee_tier``."""
    tier = follower_tier("followers", centroids)
    tiers = materialize(follower_counts(edges).select("id", tier.alias("tier")))
    edge_counts = count_copies(edges).where(lit(bool(centroids)))
    # Pre-aggregate so that the second join sees at most one row per follower and tier.
    per_follower = (
        lookup_join(
            edge_counts, tiers.df.toDF("dst", "followee_tier"), "dst", tiers.rows
        )
        .groupBy("src", "followee_tier")
        .agg(F.sum("copies").alias("edges"))
    )
    mixing = (
        per_follower.join(tiers.df.toDF("src", "follower_tier"), "src", "left")
        .fillna(NO_TIER, ["follower_tier"])
        .groupBy("follower_tier", "followee_tier")
        .agg(F.sum("edges").alias("edges"))
    )
    total_outgoing = F.sum("edges").over(Window.partitionBy("follower_tier"))
    return mixing.withColumn("edge_share", col("edges") / total_outgoing)


def _refine_ranges(
    histogram: DataFrame, intervals: Sequence[tuple[int, int]]
) -> list[_Range]:
    """Split each interval into equal-width bins and summarise the non-empty ones."""
    value, starts = col("value"), []
    for lower, upper in intervals:
        width = (upper - lower) // _PIECES_PER_RANGE + 1
        # Cast to decimal because the difference of two 64-bit values can overflow.
        offset = (value.cast("decimal(20)") - lower) % width
        starts.append(when(value.between(lower, upper), (value - offset).cast("long")))
    binned = histogram.withColumn("start", coalesce(*starts)).where("start IS NOT NULL")
    return [_Range(*row) for row in _summarise_ranges(binned).collect()]


def _summarise_ranges(binned: DataFrame, *keys: str) -> DataFrame:
    """Compute the ``_Range`` fields per ``start``, using offsets from it to preserve precision."""
    offset = col("value").cast("decimal(20)") - col("start")
    points = col("points")
    count = F.sum(points)
    sum_x, sum_sq = (F.sum(F.pow(offset, power) * points) for power in (1, 2))
    summary = binned.groupBy(*keys, "start").agg(
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
        count.alias("members"),
        (col("start") + sum_x / count).alias("centroid"),
        when(F.count("*") > 1, F.abs(sum_sq - sum_x * sum_x / count))
        .otherwise(0)
        .alias("sse"),
    )
    return summary.drop("start")


def _merge_ranges_optimally(
    ranges: Sequence[_Range], max_k: int
) -> tuple[dict[int, list[int]], float]:
    """Merge ascending ``ranges`` into k contiguous clusters with minimal SSE, for k <= ``max_k``.

    Returns the lower bounds of the clusters for each k, and the SSE added by merging at ``max_k``.
    """
    num_ranges = len(ranges)
    weights = np.array([r.members for r in ranges], dtype=float)
    means = np.array([r.centroid for r in ranges])
    min_sse = np.full((max_k + 1, num_ranges + 1), np.inf)
    min_sse[0, 0] = 0.0
    last_start = np.zeros((max_k + 1, num_ranges + 1), dtype=int)
    for end in range(1, num_ranges + 1):
        diff = means[:end] - means[end - 1]
        count, sum_x, sum_sq = (
            np.cumsum((weights[:end] * diff**p)[::-1])[::-1] for p in range(3)
        )
        costs = min_sse[:-1, :end] + (sum_sq - sum_x * sum_x / count)
        min_sse[1:, end], last_start[1:, end] = costs.min(axis=1), costs.argmin(axis=1)
    starts = {}
    for k in range(1, min(max_k, num_ranges) + 1):
        boundaries = [num_ranges]
        for num_clusters in range(k, 0, -1):
            boundaries.insert(0, last_start[num_clusters, boundaries[0]])
        starts[k] = [ranges[i].lowest for i in boundaries[:-1]]
    return starts, min_sse[max_k, num_ranges]
