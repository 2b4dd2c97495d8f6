"""Reports on clustering accounts by follower count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linkloom.jobs import clustering
from linkloom.operators import kmeans, tiers
from linkloom.operators.degrees import follower_counts
from linkloom.operators.silhouettes import silhouettes
from linkloom.plans.lineage import scratch_path
from linkloom.queries.sql_parts import (
    CENTROIDS_CTE,
    DEGREES_CTE,
    EDGES_CTE,
    POINTS_CTE,
    assign_tier_sql,
)
from linkloom.sources.publishing import OutputPublisher
from linkloom.sources.warehouse import Warehouse


def initial_centroids(
    spark: SparkSession, warehouse: str, k: int = 4, seed: int = 0
) -> DataFrame:
    """Sample one initial centroid from each of k equal-width follower count bins."""
    return kmeans.initial_centroids(
        Warehouse(spark, warehouse).counts(), "followers", k, seed
    )


def update_centroids(spark: SparkSession, warehouse: str) -> DataFrame:
    """Run one k-means iteration per saved model on current counts; return centroids and MSE."""
    tables = Warehouse(spark, warehouse)
    models = kmeans.ModelTable.saved(tables.centroids())
    return kmeans.update_centroids(
        kmeans.value_histogram(tables.counts(), "followers"), models
    )


UPDATE_CENTROIDS_SQL = f"""
WITH {POINTS_CTE}, {CENTROIDS_CTE}, joined AS (
    SELECT model_name, cluster_no, centroid AS old_centroid, followers FROM points, centroids
    QUALIFY row_number() OVER (
        PARTITION BY model_name, line_id ORDER BY abs(followers - centroid), centroid) = 1)
SELECT model_name, cluster_no, old_centroid, avg(followers) AS centroid,
       avg((followers - old_centroid) ** 2) AS mse, count(*) AS members
FROM joined GROUP BY ALL"""


def cluster_silhouettes(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return per-cluster silhouette scores (-1 to 1) for each saved model on current counts."""
    tables = Warehouse(spark, warehouse)
    return silhouettes(
        tables.counts(), "followers", kmeans.ModelTable.saved(tables.centroids())
    )


CLUSTER_SILHOUETTES_SQL = f"""
WITH {POINTS_CTE}, {CENTROIDS_CTE}, placed AS (
    SELECT model_name, cluster_no, x, n
    FROM (SELECT followers::HUGEINT AS x, count(*) AS n FROM points GROUP BY x), centroids
    QUALIFY row_number() OVER (PARTITION BY model_name, x ORDER BY abs(x - centroid), centroid) = 1
), apart AS (
    SELECT p.*, p.cluster_no = q.cluster_no AS own,
           sum(abs(p.x - q.x) * q.n) / nullif(sum(q.n) - own::INT, 0) AS mean
    FROM placed p JOIN placed q USING (model_name)
    GROUP BY p.model_name, p.cluster_no, p.x, p.n, q.cluster_no
), compared AS (
    SELECT model_name, cluster_no, x, n,
           min(mean) FILTER (own) AS a, min(mean) FILTER (NOT own) AS b
    FROM apart GROUP BY ALL)
SELECT model_name, cluster_no, sum(n)::BIGINT AS members,
       sum(n * if(a IS NULL, 0 * b, (b - a) / greatest(a, b))) / sum(n) AS silhouette
FROM compared GROUP BY ALL"""


def kmeans_history(spark: SparkSession, warehouse: str, k: int = 4) -> DataFrame:
    """Fit k-means to the crawl's follower counts and return the model from each iteration.

    Centroids are initialized at the bin midpoints.
    """
    return _fit_history(Warehouse(spark, warehouse), k, None)


def kmeans_repair(spark: SparkSession, warehouse: str, k: int = 4) -> DataFrame:
    """Return the k-means history, initializing from oversized bins to force empty-cluster repair."""
    bin_midpoints = [
        (bin_index + 0.5) * clustering.BAND_WIDTH for bin_index in range(k)
    ]
    return _fit_history(Warehouse(spark, warehouse), k, bin_midpoints)


def kmeans_choose_k(spark: SparkSession, warehouse: str, max_k: int = 8) -> DataFrame:
    """Fit near-optimal clusterings of ``count_lines`` for k = 2..``max_k`` to select k by error."""
    tables = Warehouse(spark, warehouse)
    publisher = OutputPublisher(
        spark, "choose-k", [tables.path("count_lines")], max_k=max_k
    )
    return clustering.save_best_tiers(
        tables.counts(), publisher, scratch_path(spark), max_k
    )


def approx_follower_quantiles(spark: SparkSession, warehouse: str) -> DataFrame:
    """Estimate quantiles of ``count_lines`` to assess skew and choose initial centroids."""
    counts_df = Warehouse(spark, warehouse).counts()
    quantiles_df = tiers.estimate_quantiles(
        counts_df, "followers", [250, 500, 750, 900, 990, 999]
    )
    return quantiles_df.toDF("per_mille", "followers")


def tier_mixing(
    spark: SparkSession, warehouse: str, model_name: str = "current"
) -> DataFrame:
    """Return edge counts and shares between the follower tiers of a saved model."""
    tables = Warehouse(spark, warehouse)
    model = kmeans.load_model(tables.centroids().where(col("model_name") == model_name))
    return tiers.tier_mixing(tables.edges(), model.centroids)


TIER_MIXING_SQL = f"""
WITH {EDGES_CTE}, {DEGREES_CTE}, {CENTROIDS_CTE},
tiers AS (SELECT id, {assign_tier_sql("in_degree")} AS tier FROM degrees)
SELECT a.tier AS follower_tier, b.tier AS followee_tier, count(*) AS edges,
       count(*) / sum(count(*)) OVER (PARTITION BY a.tier) AS edge_share
FROM edges JOIN tiers a ON a.id = src JOIN tiers b ON b.id = dst
WHERE b.tier IS NOT NULL GROUP BY a.tier, b.tier"""


def account_role_clusters(spark: SparkSession, warehouse: str) -> DataFrame:
    """Cluster accounts into four roles by follower, followee and mutual follow counts."""
    edges_path = Warehouse(spark, warehouse).path("follow_edges")
    roles_df = clustering.cluster_roles(spark, edges_path, scratch_path(spark))
    return roles_df.withColumnRenamed("id", "account_id")


def _fit_history(tables: Warehouse, k: int, start: list[float] | None) -> DataFrame:
    models = kmeans.KMeans(follower_counts(tables.edges()), "followers", k).fit(start)
    unnamed_models = [("", model) for model in models]
    return clustering.models_to_df(tables.spark, unnamed_models).drop("model_name")
