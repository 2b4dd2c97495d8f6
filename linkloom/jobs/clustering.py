"""Clustering follower counts, with models saved as centroid,error lines."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import astuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from linkloom.jobs.counts import count_followers
from linkloom.operators import kmeans, roles, tiers
from linkloom.operators.degrees import count_contacts
from linkloom.operators.edges import ties
from linkloom.operators.kmeans import KMeans, Model
from linkloom.plans.lineage import materialize
from linkloom.plans.rows import create_small_df
from linkloom.sources import readers, writers
from linkloom.sources.publishing import OutputPublisher, require_folder
from linkloom.sources.warehouse import read_edge_table

# Width of the bands from which initial centroids are sampled: a quarter of 564512, the maximum
# expected follower count.
BAND_WIDTH = 141128.0

MODELS_SCHEMA = (
    "model_name string, round_no int, cluster_no int, "
    "centroid double, mse double, members long, score long"
)


def cluster_counts(
    spark: SparkSession,
    count_folder: str,
    output: str,
    k: int,
    start: list[float] | None = None,
    band_width: float = BAND_WIDTH,
    seed: int = 0,
    strict: bool = False,
) -> DataFrame:
    """Run k-means on id,count files and save each iteration's model to OUTPUT/iteration-N.

    Initial centroids default to one random sample from each of k bands.
    """
    if start is None:
        width_df = create_small_df(spark, [(float(band_width),)], "width double")
        start = [
            row.centroid
            for row in kmeans.sample_band_centroids(width_df, k, seed).collect()
        ]
    publisher = OutputPublisher(
        spark, "kmeans", [count_folder], k=k, start=start, strict=strict
    )
    estimator = KMeans(readers.read_counts(spark, count_folder, strict), "followers", k)
    history = []
    for model in estimator.fit(start):
        _publish_model(spark, publisher, model, f"{output}/iteration-{model.iteration}")
        history.append(("", model))
    return models_to_df(spark, history).drop("model_name")


def resume_clustering(
    spark: SparkSession,
    count_folder: str,
    models: str,
    output: str,
    k: int,
    strict: bool = False,
) -> DataFrame:
    """Resume the k-means runs saved under MODELS, one subfolder per run."""
    parent = require_folder(spark, models)
    folders = {name: (parent / name).path for name in parent.subfolders()}
    return resume_models(spark, count_folder, folders, output, k, strict)


def resume_models(
    spark: SparkSession,
    count_folder: str,
    model_folders: Mapping[str, str],
    output: str,
    k: int,
    strict: bool = False,
) -> DataFrame:
    """Resume training with each saved model as iteration 0, and return the final models.

    Each subsequent model is saved to OUTPUT/model-NAME/iteration-N.
    """
    inputs = [count_folder, *model_folders.values()]
    publisher = OutputPublisher(spark, "kmeans-resume", inputs, k=k, strict=strict)
    centroids = create_small_df(
        spark, [], "centroid double, mse double, model_name string"
    )
    for name, folder in model_folders.items():
        centroids = centroids.union(
            readers.read_centroids(spark, folder).select("*", lit(name))
        )
    estimator = KMeans(readers.read_counts(spark, count_folder, strict), "followers", k)
    latest_models = {}
    for name, model in estimator.resume(kmeans.load_models(centroids)):
        path = f"{output}/model-{quote(name, safe='')}/iteration-{model.iteration}"
        _publish_model(spark, publisher, model, path)
        latest_models[name] = model
    return models_to_df(spark, latest_models.items())


def score_counts(
    spark: SparkSession, count_folder: str, model_folder: str, strict: bool = False
) -> DataFrame:
    """Assign each record in id,count files to the nearest centroid of a saved model."""
    return score_with_saved_model(
        readers.read_counts(spark, count_folder, strict), model_folder
    )


def score_with_saved_model(counts: DataFrame, model_folder: str) -> DataFrame:
    """Score ``followers`` with a saved model, adding ``cluster_no`` and ``centroid`` columns."""
    model = kmeans.load_model(readers.read_centroids(counts.sparkSession, model_folder))
    return kmeans.assign_clusters(counts, "followers", model.centroids)


def edges_to_tiers(
    spark: SparkSession, edge_folder: str, output: str, k: int, strict: bool = False
) -> DataFrame:
    """Build OUTPUT/counts, OUTPUT/model and the OUTPUT/tiers table from edge files."""
    publisher = OutputPublisher(spark, "tiers", [edge_folder], k=k, strict=strict)
    counts = count_followers(spark, edge_folder, f"{output}/counts", strict)

    def write_model(folder: str) -> None:
        history = list(KMeans(counts, "followers", k).fit())
        _write_model(spark, history[-1] if history else Model(()), folder)

    def write_tiers(folder: str) -> None:
        scored = score_with_saved_model(counts, f"{output}/model")
        scored.toDF("account_id", "followers", "tier", "centroid").write.parquet(folder)

    publisher.publish(f"{output}/model", write_model)
    publisher.publish(f"{output}/tiers", write_tiers)
    return spark.read.parquet(f"{output}/tiers")


def choose_k(
    spark: SparkSession,
    count_folder: str,
    output: str,
    max_k: int = 8,
    strict: bool = False,
) -> DataFrame:
    """Fit a near-optimal model to id,count files for K = 2..MAX_K, saving each to OUTPUT/k-K."""
    publisher = OutputPublisher(
        spark, "choose-k", [count_folder], max_k=max_k, strict=strict
    )
    counts = readers.read_counts(spark, count_folder, strict)
    return save_best_tiers(counts, publisher, output, max_k)


def save_best_tiers(
    counts: DataFrame, publisher: OutputPublisher, output: str, max_k: int
) -> DataFrame:
    """Fit the ``choose_k`` models on the ``followers`` column and publish them."""
    clusters = tiers.best_tiers(counts, "followers", range(2, max_k + 1))
    centroids = clusters.selectExpr(
        "concat('k-', k) AS model_name", "centroid", "sse / members AS mse"
    )
    for name, model in kmeans.load_models(centroids).items():
        _publish_model(counts.sparkSession, publisher, model, f"{output}/{name}")
    return clusters


def cluster_roles(
    spark: SparkSession, edges_table: str, output: str, k: int = 4
) -> DataFrame:
    """Cluster accounts into roles by follower, followee and mutual counts, and save the centroids."""
    publisher = OutputPublisher(spark, "roles", [edges_table], k=k)
    contacts = count_contacts(ties(read_edge_table(spark, edges_table)))
    accounts = materialize(contacts.select("id", *roles.FEATURES)).df
    centroids = roles.fit_roles(accounts, k)
    schema = ", ".join(
        ["role_no int", *(f"log1p_{name} double" for name in roles.FEATURES)]
    )
    centroids_df = create_small_df(
        spark,
        [(role_no, *centroid) for role_no, centroid in enumerate(centroids)],
        schema,
    )
    publisher.publish(output, centroids_df.write.parquet)
    return accounts.withColumn("role_no", roles.nearest_role(centroids))


def models_to_df(spark: SparkSession, models: Iterable[tuple[str, Model]]) -> DataFrame:
    """Convert named models to one row per cluster; ``round_no`` is the iteration number.

    ``score`` is null if it overflows a 64-bit integer.
    """
    rows = []
    for name, model in models:
        score = model.score if model.score.bit_length() < 64 else None
        for cluster_no, cluster in enumerate(model.clusters):
            rows.append((name, model.iteration, cluster_no, *astuple(cluster), score))
    return create_small_df(spark, rows, MODELS_SCHEMA)


def _publish_model(
    spark: SparkSession, publisher: OutputPublisher, model: Model, path: str
) -> None:
    publisher.publish(path, lambda folder: _write_model(spark, model, folder))


def _write_model(spark: SparkSession, model: Model, path: str) -> None:
    writers.write_centroids(spark, [(c.centroid, c.mse) for c in model.clusters], path)
