"""K-means clustering of accounts into roles (e.g. celebrity, lurker) on three contact counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, log1p, when

from linkloom.functions.aggregates import total
from linkloom.functions.centroids import argmin
from linkloom.functions.literals import double_sql
from linkloom.plans.lineage import materialize

FEATURES = ("followers", "followees", "mutuals")
CONVERGENCE_TOLERANCE = 0.005

Centroid = tuple[float, ...]


def fit_roles(accounts: DataFrame, k: int) -> list[Centroid]:
    """Fit k-means on ln(1 + count) features and return up to ``k`` non-empty clusters' centroids.

    Accounts with identical counts are grouped first, so each iteration is one small aggregation.
    Centroids are initialized, and empty clusters reseeded, at the point contributing most error.
    The fit converges when an update reassigns at most a ``CONVERGENCE_TOLERANCE`` fraction of the
    accounts. The algorithm is deterministic.
    """
    points = materialize(accounts.groupBy(*FEATURES).count(), accounts=total("count"))
    num_clusters = min(k, points.rows)
    weight = col("count")
    means = [F.sum(log1p(feature) * weight) / F.sum(weight) for feature in FEATURES]
    centroids: list[Centroid] = []
    prev_centroids: list[Centroid] = []
    while num_clusters:
        while len(centroids) < num_clusters:
            centroids.append(_find_worst_fit_point(points.df, centroids))
            prev_centroids = []
        num_reassigned = total(
            when(~col("role_no").eqNullSafe(nearest_role(prev_centroids)), weight)
        )
        assigned = points.df.withColumn("role_no", nearest_role(centroids))
        role_stats = sorted(
            assigned.groupBy("role_no").agg(num_reassigned, *means).collect()
        )
        converged = (
            sum(row[1] for row in role_stats)
            <= CONVERGENCE_TOLERANCE * points.metrics["accounts"]
        )
        if prev_centroids and converged:
            break
        prev_centroids = centroids
        centroids = [tuple(row[2:]) for row in role_stats]
    return prev_centroids


def nearest_role(centroids: Sequence[Centroid]) -> Column:
    """Return the index of the centroid nearest to each row's ``FEATURES``."""
    return argmin(map(_squared_distance, centroids))


def _squared_distance(centre: Centroid) -> str:
    coordinates = zip(FEATURES, centre, strict=True)
    return " + ".join(
        f"pow(log1p({name}) - {double_sql(value)}, 2)" for name, value in coordinates
    )


def _find_worst_fit_point(points: DataFrame, centroids: Sequence[Centroid]) -> Centroid:
    distance = expr(
        f"array_min(array({', '.join(map(_squared_distance, centroids)) or 1}))"
    )
    points_by_error = points.orderBy((distance * col("count")).desc(), *FEATURES)
    return tuple(points_by_error.select(*map(log1p, FEATURES)).first())
