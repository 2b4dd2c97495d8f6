import random
from collections import defaultdict
from dataclasses import astuple
from statistics import fmean

import numpy as np
import pytest

from linkloom.jobs.clustering import models_to_df
from linkloom.operators import kmeans, roles, tiers
from linkloom.operators.kmeans import Cluster, KMeans, Model, ModelTable
from linkloom.operators.silhouettes import silhouettes
from linkloom.plans.rows import create_small_df
from tests import brute_force
from tests.comparing import rows
from tests.samples import LARGEST_ID, SMALLEST_ID


@pytest.fixture
def points_of(spark):
    return lambda values: create_small_df(
        spark, [(value,) for value in values], "x long"
    )


def generate_heavy_tailed_counts(seed, size):
    rng = random.Random(seed)
    return [int(rng.paretovariate(0.7)) - 2 for _ in range(size)]


@pytest.mark.parametrize(
    ("values", "start", "scores", "last"),
    [
        ([1, 2, 3, 100, 110, 120], [0, 50], [3670, 66, 66], [2, 110]),
        ([1, 2, 3, 10, 11, 12], [0, 10], [5], [2, 11]),
        (
            [0, 20, 40, 60, 100, 104],
            [30, 100, 1000],
            [508, 406, 270, 270],
            [20, 60, 102],
        ),
        ([0, 30, 70, 100], [0, 50, 100, 1000], [400, 50, 0, 0], [0, 30, 70, 100]),
        ([0, 100, None], [10, 1000], [4100, 1250, 0, 0], [0, 100]),
    ],
    ids=[
        "plain",
        "stops at once",
        "repair at an end",
        "repair in the middle",
        "lone centroid",
    ],
)
def test_fit_produces_expected_scores_and_centroids(
    points_of, values, start, scores, last
):
    models = list(KMeans(points_of(values), "x", len(start)).fit(start))
    assert [model.score for model in models] == scores
    assert models[-1].centroids == last


def test_every_iteration_matches_brute_force(points_of):
    values = generate_heavy_tailed_counts(1, 2000)
    initial_centroids = [0.0, 1.0, 1.0, 1e9]
    actual = [
        (model.iteration, cluster_no, *astuple(cluster), model.score)
        for model in KMeans(points_of(values), "x", 4).fit(initial_centroids)
        for cluster_no, cluster in enumerate(model.clusters)
    ]
    assert actual[-1][0] == kmeans.MAX_ITERATIONS - 1
    np.testing.assert_allclose(
        actual, brute_force.kmeans(values, initial_centroids, 4), rtol=1e-12
    )


def test_repair_and_convergence_check_can_be_disabled(points_of):
    estimator = KMeans(
        points_of([1, 3]), "x", 2, max_iterations=3, tolerance=None, repair=False
    )
    assert [model.centroids for model in estimator.fit([0, 100])] == [[2], [2], [2]]


def test_split_breaks_error_ties_by_larger_centroid():
    model = Model((Cluster(0, 5), Cluster(10, 5), Cluster(30, 1)))
    assert model.split_worst(0, 30) == [0, 5, 20, 30]


def test_assignment_breaks_ties_by_smaller_distinct_centroid(points_of):
    assignments = kmeans.assign_clusters(points_of([5, 6, -9]), "x", [10.0, 0.0, 0.0])
    assert rows(assignments) == [(-9, 0, 0.0), (5, 0, 0.0), (6, 1, 10.0)]
    assert rows(kmeans.assign_clusters(points_of([5]), "x", [])) == []


def test_load_models_deduplicates_centroids(spark):
    centroid_rows = [("a", 5.0, 1.0), ("a", 5.0, 7.0), ("A", 1.0, 2.0)]
    centroids_df = create_small_df(
        spark, centroid_rows, "model_name string, centroid double, mse double"
    )
    assert kmeans.load_models(centroids_df) == {
        "a": Model((Cluster(5, 7),)),
        "A": Model((Cluster(1, 2),)),
    }


def test_int64_score_overflow_does_not_stop_training(spark, points_of):
    saved_model = Model(
        tuple(Cluster(centroid, 1) for centroid in (10, 300, 9000, 200_000))
    )
    estimator = KMeans(points_of([n * n * 10**9 for n in range(1, 41)]), "x", 4)
    *_, final_model = estimator.resume({"wild": saved_model})
    actual = rows(
        models_to_df(spark, [final_model]).select(
            "cluster_no", "round_no", "members", "score"
        )
    )
    assert actual == [
        (cluster_no, 9, size, None) for cluster_no, size in enumerate((18, 9, 7, 6))
    ]


def test_updates_model_table_with_many_centroids(spark, points_of, as_if_large):
    model_name_expr = "if(id > 0, 'many', 'one') AS model_name"
    centroids_df = spark.range(12_001).selectExpr(
        model_name_expr, "id * 4D AS centroid"
    )
    values = [-5, 6, 7, 7, 9, 47_998, 10**6]
    histogram = kmeans.value_histogram(points_of(values), "x")
    updated_df = kmeans.update_centroids(histogram, ModelTable.saved(centroids_df))
    expected_sizes = [
        ("many", 0, 2),
        ("many", 1, 3),
        ("many", 11_998, 1),
        ("many", 11_999, 1),
    ]
    assert rows(updated_df.select("model_name", "cluster_no", "members")) == [
        *expected_sizes,
        ("one", 0, 7),
    ]
    assignments = kmeans.assign_clusters(points_of(values), "x", range(4, 404, 4))
    assert [row[1] for row in rows(assignments)] == [0, 0, 1, 1, 1, 99, 99]


@pytest.mark.parametrize("shift", [0, 10**15])
def test_silhouettes_match_pairwise_reference(spark, points_of, as_if_large, shift):
    values = [value + shift for value in [*generate_heavy_tailed_counts(7, 150), 10**9]]
    centroids = [float(centroid + shift) for centroid in (-50, 0, 4, 90, 10**8, 10**9)]
    clusters = defaultdict(list)
    for value in values:
        clusters[min(range(6), key=lambda n: abs(value - centroids[n]))].append(value)

    def compute_silhouette(x, cluster):
        inter_cluster_distances = (
            fmean(abs(x - y) for y in other)
            for other in clusters.values()
            if other is not cluster
        )
        a = sum(abs(x - y) for y in cluster) / max(len(cluster) - 1, 1)
        b = min(inter_cluster_distances)
        return (b - a) / max(a, b) if len(cluster) > 1 else 0

    expected = [
        (
            "six",
            cluster_no,
            len(cluster),
            pytest.approx(
                fmean(compute_silhouette(x, cluster) for x in cluster), abs=1e-12
            ),
        )
        for cluster_no, cluster in sorted(clusters.items())
    ]
    centroid_rows = [("one", 3.0), *(("six", centroid) for centroid in centroids)]
    models = ModelTable.saved(
        create_small_df(spark, centroid_rows, "model_name string, centroid double")
    )
    assert rows(silhouettes(points_of(values), "x", models)) == [
        ("one", 0, 151, None),
        *expected,
    ]


def test_initial_centroids_are_within_bands_and_deterministic_per_seed(points_of):
    def sample_centroids(values, seed):
        return rows(kmeans.initial_centroids(points_of(values), "x", 4, seed))

    bands = sample_centroids([-3, 10, 7], 0)
    assert [band[:3] for band in bands] == [
        (n, 2.5 * n, 2.5 * n + 2.5) for n in range(4)
    ]
    assert all(low <= centroid < high for _, low, high, centroid in bands)
    assert bands == sample_centroids([7, 10, -3], 0) != sample_centroids([7, 10, -3], 1)
    assert sample_centroids([0, -1], 0) == []


def test_quantiles_are_input_values_within_rank_tolerance(points_of):
    values = np.array(generate_heavy_tailed_counts(2, 200_000) + [LARGEST_ID - 1] * 400)
    quantiles = rows(
        tiers.estimate_quantiles(points_of(values.tolist()), "x", [250, 900, 990, 999])
    )
    assert [per_mille for per_mille, _ in quantiles] == [250, 900, 990, 999]
    for per_mille, value in quantiles:
        assert value in values
        assert np.mean(values < value) <= per_mille / 1000 + 0.0005
        assert np.mean(values <= value) >= per_mille / 1000 - 0.0005


@pytest.mark.parametrize(
    "values",
    [
        generate_heavy_tailed_counts(3, 500),
        [SMALLEST_ID, LARGEST_ID, *(10**12 + n * n for n in range(40))],
        [n * 10**13 + step for n in range(8) for step in (0, 1, 5)],
        [4, 4, 5, 9],
    ],
    ids=["heavy tail", "extreme scales", "tight and far apart", "few values"],
)
def test_best_tiers_are_nearly_optimal(points_of, values):
    actual = rows(tiers.best_tiers(points_of(values), "x", [3, 5, 8]))
    assert {row[0] for row in actual} == {k for k in (3, 5, 8) if k <= len(set(values))}
    for k in {row[0] for row in actual}:
        tier_stats = [row[2:] for row in actual if row[0] == k]
        members_by_tier = [
            sorted(v for v in values if low <= v <= high)
            for low, high, *_ in tier_stats
        ]
        assert len(tier_stats) == k and [
            v for tier in members_by_tier for v in tier
        ] == sorted(values)
        for tier, members in zip(tier_stats, members_by_tier):
            assert tier[:3] == (members[0], members[-1], len(members))
            assert tier[3:] == pytest.approx(
                (sum(members) / len(members), brute_force.sse(members))
            )
        assert sum(tier[4] for tier in tier_stats) <= 1.17 * brute_force.min_sse(
            values, k
        )


@pytest.mark.parametrize(
    "counts",
    [
        list(
            zip(
                generate_heavy_tailed_counts(4, 400),
                generate_heavy_tailed_counts(5, 400),
                generate_heavy_tailed_counts(6, 400),
            )
        ),
        [(1, 1, 1)] * 50 + [(1, 1, 0), (1, 2, 0), (9000, 1, 0)],
        [(1, 0, 0), (0, 1, 0), (0, 1, 0)],
    ],
    ids=["heavy tail", "just four points", "two points"],
)
def test_nearly_all_accounts_are_assigned_to_nearest_role_centroid(spark, counts):
    counts = [tuple(map(abs, row)) for row in counts]
    accounts = create_small_df(
        spark, counts, "followers long, followees long, mutuals long"
    )
    actual = np.array(
        rows(
            accounts.withColumn(
                "role", roles.nearest_role(roles.fit_roles(accounts, 4))
            )
        )
    )
    points = np.log1p(actual[:, :3])
    labels = actual[:, 3]
    assert set(labels) == set(range(min(4, len(set(counts)))))
    centroids = np.array(
        [points[labels == role].mean(axis=0) for role in sorted(set(labels))]
    )
    nearest_labels = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    assert np.mean(nearest_labels == labels) >= 0.98
