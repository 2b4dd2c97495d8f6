"""One-dimensional k-means that recovers from empty clusters.

The points are first reduced to a materialized histogram. Each iteration is then a single
aggregation over it that returns k rows per model, so multiple models are updated in the same pass.
"""

from __future__ import annotations

import math
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    lit,
    sequence,
    size,
    sort_array,
)

from linkloom.functions.aggregates import max_or_zero, total
from linkloom.functions.centroids import nearest_cluster, nearest_cluster_in_array
from linkloom.functions.hashing import uniform_hash
from linkloom.functions.literals import double_array_sql
from linkloom.plans.lineage import materialize
from linkloom.plans.rows import create_small_df
from linkloom.plans.sizing import fits_broadcast

# Fitting stops after this many iterations, or once the score changes by at most the tolerance.
# The first iteration has no previous score, so it is compared with a placeholder.
MAX_ITERATIONS = 11
SCORE_TOLERANCE = 7
PLACEHOLDER_SCORE = 10


@dataclass(frozen=True, order=True)
class Cluster:
    """Cluster statistics. ``mse`` is relative to the previous centroid, not the updated mean."""

    centroid: float
    mse: float
    members: int = 0


@dataclass(frozen=True)
class Model:
    """The non-empty clusters after a given iteration, sorted by centroid."""

    clusters: tuple[Cluster, ...]
    iteration: int = 0

    @property
    def centroids(self) -> list[float]:
        return [cluster.centroid for cluster in self.clusters]

    @property
    def score(self) -> int:
        """The sum of the truncated cluster MSEs, which may exceed 64 bits."""
        return sum(
            math.floor(min(cluster.mse, sys.float_info.max))
            for cluster in self.clusters
        )

    @property
    def worst(self) -> int:
        """The index of the cluster with the highest MSE. Ties go to the highest index."""
        return max(range(len(self.clusters)), key=lambda i: (self.clusters[i].mse, i))

    def split_worst(self, lowest: float, highest: float) -> list[float]:
        """Return the centroids, replacing the highest-MSE one with the midpoints to its neighbours.

        The first and last centroids use themselves in place of the missing neighbour. If there is
        only one centroid, ``lowest`` and ``highest`` are used as its neighbours.
        """
        centroids, worst_idx = self.centroids, self.worst
        neighbours = centroids[max(worst_idx - 1, 0) : worst_idx + 2]
        if len(centroids) == 1:
            neighbours = [lowest, highest]
        worst_centroid = centroids.pop(worst_idx)
        return sorted(
            {
                *centroids,
                (neighbours[0] + worst_centroid) / 2,
                (worst_centroid + neighbours[-1]) / 2,
            }
        )


@dataclass(frozen=True)
class ModelTable:
    """A DataFrame with one row of sorted ``centroids`` per ``model_name``, plus size statistics."""

    df: DataFrame
    longest: int
    size_bytes: int

    @classmethod
    def saved(cls, centroids_df: DataFrame) -> ModelTable:
        """Build from ``model_name`` and ``centroid`` rows without collecting them to the driver."""
        sorted_centroids = sort_array(collect_list("centroid")).alias("centroids")
        snapshot = materialize(
            centroids_df.select("model_name", "centroid")
            .distinct()
            .groupBy("model_name")
            .agg(sorted_centroids),
            longest=max_or_zero(size("centroids")),
            size_bytes=total(expr("8L * size(centroids) + octet_length(model_name)")),
        )
        return cls(snapshot.df, **snapshot.metrics)

    @classmethod
    def listed(
        cls, spark: SparkSession, models: Mapping[str, Sequence[float]]
    ) -> ModelTable:
        df = create_small_df(
            spark, models.items(), "model_name string, centroids array<double>"
        )
        size_bytes = sum(
            8 * len(centroids) + len(name.encode())
            for name, centroids in models.items()
        )
        return cls(df, max(map(len, models.values())), size_bytes)

    def assign(self, histogram: DataFrame) -> DataFrame:
        """Assign each histogram ``value`` to its nearest cluster in every model.

        Each row is returned once per model, with ``cluster_no`` and ``old_centroid`` added. If the
        models are too large to broadcast, the join is salted and they are replicated per ``tile``.
        """
        spark = histogram.sparkSession
        can_broadcast = fits_broadcast(spark, self.size_bytes)
        num_tiles = 1 if can_broadcast else spark.sparkContext.defaultParallelism
        models = self.df.selectExpr(
            "*", f"explode(sequence(0, {num_tiles - 1})) AS tile"
        )
        return (
            histogram.selectExpr("*", f"pmod(hash(value), {num_tiles}) AS tile")
            .join(models.hint("broadcast" if can_broadcast else "merge"), "tile")
            .withColumn(
                "cluster_no",
                nearest_cluster_in_array("value", "centroids", self.longest),
            )
            .withColumn("old_centroid", get("centroids", "cluster_no"))
            .drop("tile", "centroids")
        )


@dataclass(frozen=True)
class _FitState:
    centroids: Sequence[float]
    iteration: int
    previous_score: int


class KMeans:
    """Fits models with ``k`` clusters to the non-null values of one numeric column.

    With ``repair``, a model with fewer than ``k`` clusters splits its highest-MSE cluster before
    the next iteration. ``tolerance=None`` disables early stopping, which is useful when the errors
    are too small to affect the integer score.
    """

    def __init__(
        self,
        points: DataFrame,
        column: str,
        k: int,
        max_iterations: int = MAX_ITERATIONS,
        tolerance: int | None = SCORE_TOLERANCE,
        repair: bool = True,
    ) -> None:
        if k < 1 or max_iterations < 1:
            raise ValueError("k and max_iterations must be positive")
        self._k = k
        self._max_iterations = max_iterations
        self._tolerance = tolerance
        self._repair = repair
        self._histogram = materialize(
            value_histogram(points, column),
            lowest=F.min("value"),
            highest=F.max("value"),
        )

    def fit(self, start_centroids: Sequence[float] | None = None) -> Iterator[Model]:
        """Yield each iteration's model. By default, start at the midpoints of k equal-width bands."""
        if self._histogram.rows:
            if start_centroids is None:
                width = self._histogram.metrics["highest"] / self._k
                start_centroids = [(band + 0.5) * width for band in range(self._k)]
            run = _FitState(sorted(set(start_centroids)), 0, PLACEHOLDER_SCORE)
            yield from (model for _, model in self._advance({"": run}))

    def resume(self, saved_models: Mapping[str, Model]) -> Iterator[tuple[str, Model]]:
        """Resume fitting the saved models, yielding ``(name, model)`` after each iteration."""
        if self._histogram.rows:
            yield from self._advance(
                {name: self._next_run(model) for name, model in saved_models.items()}
            )

    def _advance(self, runs: dict[str, _FitState]) -> Iterator[tuple[str, Model]]:
        while runs:
            centroids = {name: run.centroids for name, run in runs.items()}
            models = ModelTable.listed(self._histogram.df.sparkSession, centroids)
            updated_df = update_centroids(self._histogram.df, models)
            clusters_by_model = _group_clusters(
                updated_df.drop("cluster_no", "old_centroid").collect()
            )
            for name, clusters in clusters_by_model.items():
                run = runs.pop(name)
                model = Model(clusters, run.iteration)
                yield name, model
                if not self._is_finished(model, run.previous_score):
                    runs[name] = self._next_run(model)

    def _is_finished(self, model: Model, previous_score: int) -> bool:
        if model.iteration + 1 >= self._max_iterations:
            return True
        return (
            self._tolerance is not None
            and abs(model.score - previous_score) <= self._tolerance
        )

    def _next_run(self, model: Model) -> _FitState:
        centroids = model.centroids
        if self._repair and len(centroids) < self._k:
            centroids = model.split_worst(**self._histogram.metrics)
        return _FitState(centroids, model.iteration + 1, model.score)


def value_histogram(points: DataFrame, column: str) -> DataFrame:
    """Return each distinct non-null ``value`` of a column, with its row count as ``points``."""
    values = points.select(col(column).alias("value")).where("value IS NOT NULL")
    return values.groupBy("value").agg(count("*").alias("points"))


def initial_centroids(points: DataFrame, column: str, k: int, seed: int) -> DataFrame:
    """Sample one centroid from each of ``k`` equal-width bands between 0 and the column maximum."""
    width_df = points.agg((F.max(column) / k).alias("width")).where("width > 0")
    return sample_band_centroids(width_df, k, seed)


def sample_band_centroids(width_df: DataFrame, k: int, seed: int) -> DataFrame:
    """Sample one centroid from each of ``k`` bands starting at 0, given a one-row ``width`` table."""
    band, width = col("cluster_no"), col("width")
    return width_df.withColumn(
        "cluster_no", explode(sequence(lit(0), lit(k - 1)))
    ).select(
        band,
        (band * width).alias("band_low"),
        ((band + 1) * width).alias("band_high"),
        ((band + uniform_hash(seed, band)) * width).alias("centroid"),
    )


def assign_clusters(
    points: DataFrame, column: str, centroids: Iterable[float]
) -> DataFrame:
    """Add the nearest ``centroid`` and its index ``cluster_no`` to each point.

    The result is empty if there are no centroids.
    """
    sorted_centroids = sorted(set(centroids))
    assigned = points.withColumn(
        "cluster_no", nearest_cluster(column, sorted_centroids)
    )
    centroid = get(expr(double_array_sql(sorted_centroids)), "cluster_no")
    return assigned.withColumn("centroid", centroid).where(lit(bool(sorted_centroids)))


def update_centroids(histogram: DataFrame, models: ModelTable) -> DataFrame:
    """Run one k-means iteration for all ``models`` in a single pass over the histogram.

    Returns one row per ``old_centroid`` that has ``members``, with their mean as ``centroid`` and
    their mean squared distance from the old centroid as ``mse``.
    """
    value = col("value").cast("double")
    weight = col("points")
    error = value - col("old_centroid")
    return (
        models.assign(histogram)
        .groupBy("model_name", "cluster_no", "old_centroid")
        .agg(
            (F.sum(value * weight) / F.sum(weight)).alias("centroid"),
            (F.sum(error * error * weight) / F.sum(weight)).alias("mse"),
            F.sum(weight).alias("members"),
        )
    )


def load_models(clusters_df: DataFrame) -> dict[str, Model]:
    """Load models from rows of ``model_name``, ``centroid`` and ``mse``.

    Centroids are deduplicated within each model, keeping the highest MSE.
    """
    deduped_df = clusters_df.groupBy("model_name", "centroid").agg(F.max("mse"))
    return {
        name: Model(clusters)
        for name, clusters in _group_clusters(deduped_df.collect()).items()
    }


def load_model(clusters_df: DataFrame) -> Model:
    """Load one model from rows of ``centroid`` and ``mse``. Empty input gives an empty model."""
    return load_models(clusters_df.withColumn("model_name", lit(""))).get("", Model(()))


def _group_clusters(rows: Iterable[Sequence]) -> dict[str, tuple[Cluster, ...]]:
    clusters_by_model = defaultdict(list)
    for name, *values in rows:
        clusters_by_model[name].append(Cluster(*values))
    return {
        name: tuple(sorted(clusters))
        for name, clusters in sorted(clusters_by_model.items())
    }
