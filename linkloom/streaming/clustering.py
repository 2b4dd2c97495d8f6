"""Streaming k-means on follower counts, updated as new count files arrive."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators import kmeans
from linkloom.plans.lineage import Snapshot
from linkloom.plans.rows import create_small_df
from linkloom.sources.lines import parse_counts
from linkloom.sources.readers import read_centroids
from linkloom.sources.stored_table import StoredTable
from linkloom.streaming.runner import StreamingJob

MODEL_SCHEMA = "cluster_no int, centroid double, mse double, weight double"


class DecayedCluster(NamedTuple):
    """The mean, variance and decayed count of the points assigned to a cluster."""

    centroid: float
    mse: float
    weight: float

    def merged(self, other: DecayedCluster) -> DecayedCluster:
        weight = self.weight + other.weight
        alpha = other.weight / weight
        delta = other.centroid - self.centroid
        mse = (
            (1 - alpha) * self.mse
            + alpha * other.mse
            + alpha * (1 - alpha) * delta * delta
        )
        return DecayedCluster(self.centroid + alpha * delta, mse, weight)


def track_clusters(
    stream: StreamingJob,
    count_folder: str,
    model_folder: str,
    k: int = 4,
    decay: float = 0.8,
) -> DataFrame:
    """Maintain k clusters in STATE/model, initialized from a saved model and updated per batch.

    Uses mini-batch k-means, multiplying the weight of earlier points by decay on each batch. A
    cluster whose weight falls below 1 is dropped and replaced by splitting the highest-MSE cluster.
    """
    if k < 1 or not 0 <= decay <= 1:
        raise ValueError("k must be positive, and decay must lie from 0 to 1")
    table = StoredTable(
        stream.spark, stream.path("model"), MODEL_SCHEMA, ["cluster_no"]
    )

    def save_model(label: str, clusters: Sequence[DecayedCluster]) -> None:
        rows = [(cluster_no, *cluster) for cluster_no, cluster in enumerate(clusters)]
        table.replace(label, create_small_df(stream.spark, rows, MODEL_SCHEMA))

    def update_model(label: str, batch: Snapshot) -> None:
        if batch.rows and not table.has(label):
            clusters = sorted(
                DecayedCluster(*row)
                for row in table.read().drop("cluster_no").collect()
            )
            save_model(label, update_clusters(clusters, batch.df, k, decay))

    initial_model = kmeans.load_model(read_centroids(stream.spark, model_folder))
    save_model(
        "saved-model",
        [DecayedCluster(c.centroid, c.mse, 0.0) for c in initial_model.clusters],
    )
    stream.run(
        stream.handling("model", parse_counts(stream.lines(count_folder)), update_model)
    )
    return table.read()


def update_clusters(
    clusters: Sequence[DecayedCluster], counts: DataFrame, k: int, decay: float
) -> list[DecayedCluster]:
    """Decay the weights, run one k-means pass and return the clusters sorted by centroid.

    Missing or dropped clusters are replaced by splitting. ``counts`` must not be empty.
    """
    decayed = [cluster._replace(weight=cluster.weight * decay) for cluster in clusters]
    decayed = _split_worst_clusters(decayed, k, counts)
    model = kmeans.ModelTable.listed(
        counts.sparkSession, {"": [c.centroid for c in decayed]}
    )
    histogram = kmeans.value_histogram(counts, "followers")
    for stats in kmeans.update_centroids(histogram, model).collect():
        variance = max(stats.mse - (stats.centroid - stats.old_centroid) ** 2, 0.0)
        batch_cluster = DecayedCluster(stats.centroid, variance, stats.members)
        decayed[stats.cluster_no] = decayed[stats.cluster_no].merged(batch_cluster)
    return _split_worst_clusters(
        sorted(cluster for cluster in decayed if cluster.weight >= 1), k, counts
    )


def _split_worst_clusters(
    clusters: list[DecayedCluster], k: int, counts: DataFrame
) -> list[DecayedCluster]:
    """Repeatedly split the highest-MSE cluster until there are ``k`` clusters.

    Each child gets half of the parent's weight and half of its standard deviation.
    """
    if len(clusters) >= k:
        return clusters
    min_count, max_count = counts.agg(F.min("followers"), F.max("followers")).first()
    clusters = clusters or [DecayedCluster((min_count + max_count) / 2, 0.0, 0.0)]
    for _ in range(k - len(clusters)):
        model = kmeans.Model(tuple(kmeans.Cluster(c.centroid, c.mse) for c in clusters))
        parent = clusters.pop(model.worst)
        by_centroid = {cluster.centroid: cluster for cluster in clusters}
        clusters = [
            by_centroid.get(
                centroid, DecayedCluster(centroid, parent.mse / 4, parent.weight / 2)
            )
            for centroid in model.split_worst(min_count, max_count)
        ]
    return clusters
