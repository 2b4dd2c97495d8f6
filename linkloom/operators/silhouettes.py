"""Exact silhouette scores (Rousseeuw, 1987) for 1-D clusterings, without pairwise comparisons.

Each cluster is a contiguous range of values, so a point's intra-cluster distances follow from
prefix sums, and its mean distance to another cluster equals its distance to that cluster's mean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    min_by,
    octet_length,
    try_divide,
    when,
)

from linkloom.functions.aggregates import max_or_zero
from linkloom.operators.kmeans import ModelTable, value_histogram
from linkloom.plans.joins import lookup_join
from linkloom.plans.lineage import materialize
from linkloom.plans.ordering import OrderedRows

_CLUSTER_KEY = ["model_name", "cluster_no"]
_DECIMAL_BYTES = 16


def silhouettes(points: DataFrame, column: str, models: ModelTable) -> DataFrame:
    """Compute the size (``members``) and mean ``silhouette`` of each model's non-empty clusters.

    A point in a singleton cluster scores 0. The silhouette is null if all points share one
    cluster. The integer ``column`` is summed as a decimal to keep differences between sums exact.
    """
    value = col("value").cast("decimal(20)")
    weighted_value = value * col("points")
    histogram = OrderedRows.of(value_histogram(points, column), [], ["value"])
    prefix_sums = histogram.sum_before(
        points_before=col("points"), sum_before=weighted_value
    ).df
    assignments = materialize(models.assign(prefix_sums).drop("old_centroid")).df

    cluster_window = Window.partitionBy("model_name").orderBy("cluster_no")
    adjacent_stats = {
        f"{side}_{name}": shift(name).over(cluster_window)
        for side, shift in (("lower", lag), ("upper", lead))
        for name in ("members", "sum")
    }
    cluster_stats = assignments.groupBy(*_CLUSTER_KEY).agg(
        F.sum("points").alias("members"),
        F.sum(weighted_value).alias("sum"),
        F.min("points_before").alias("points_below"),
        min_by("sum_before", "value").alias("sum_below"),
    )
    max_value_bytes = max_or_zero(octet_length("model_name")) + _DECIMAL_BYTES
    clusters = materialize(
        cluster_stats.withColumns(adjacent_stats), widest_value=max_value_bytes
    )

    intra_dist_sum = value * expr(
        "2 * (points_before - points_below) - members"
    ) + expr("sum - 2 * (sum_before - sum_below)")
    intra_dist = try_divide(intra_dist_sum.cast("double"), col("members") - 1)
    inter_dist = least(
        *(
            F.abs(value * col(f"{side}_members") - col(f"{side}_sum")).cast("double")
            / col(f"{side}_members")
            for side in ("lower", "upper")
        )
    )
    score = when(
        inter_dist.isNotNull(),
        coalesce((inter_dist - intra_dist) / greatest(intra_dist, inter_dist), lit(0)),
    )
    return (
        lookup_join(
            assignments, clusters.df, _CLUSTER_KEY, clusters.rows, **clusters.metrics
        )
        .groupBy(*_CLUSTER_KEY, "members")
        .agg((F.sum(score * col("points")) / col("members")).alias("silhouette"))
    )
