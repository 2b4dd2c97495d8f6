import math

import numpy as np
import pyarrow as pa
import pytest

from linkloom.llm import codebook, neighbours, queries
from linkloom.llm.dimension_scan import (
    Vectors,
    compute_pruning_thresholds,
    prune_candidate_pairs,
)
from linkloom.llm.neighbours import build_index, search
from linkloom.plans.rows import create_small_df
from tests.comparing import iter_plan_metrics, rows
from tests.llm.samples import read_table_rows, add_conflicting_columns


def table(spark, records):
    return create_small_df(spark, records, "vec_id long, embedding array<double>")


def brute_force_knn(vectors, query_ids, k):
    expected = []
    for query_id in query_ids:
        scores = [
            (-np.dot(vectors[query_id], v), vec_id)
            for vec_id, v in vectors.items()
            if vec_id != query_id
        ]
        expected += [
            (query_id, rank, vec_id, -s)
            for rank, (s, vec_id) in enumerate(sorted(scores)[:k], start=1)
        ]
    return expected


def assert_recall(actual, vectors, query_ids, k):
    ground_truth = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_knn(vectors, query_ids, k)
    }
    assert [row[:2] for row in actual] == [
        (query_id, i + 1) for query_id in query_ids for i in range(k)
    ]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    for query_id, _, vec_id, score in actual:
        assert score == pytest.approx(
            np.dot(vectors[query_id], vectors[vec_id]), rel=1e-12
        )
    assert len(
        ground_truth & {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    ) >= 0.92 * len(ground_truth)


def test_pruning_drops_most_candidates_with_high_recall():
    points = np.random.default_rng(0).normal(size=(3050, 64))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    first_three_blocks = Vectors(
        np.arange(3050), points, np.split(points, 4, axis=1)[:3]
    )
    query_vectors = first_three_blocks[:50]
    candidates = first_three_blocks[50:]
    retained = np.zeros((50, 3000), bool)
    retained[
        prune_candidate_pairs(
            query_vectors,
            np.full(50, 0.3),
            candidates,
            compute_pruning_thresholds([16] * 4, 0.005),
        )
    ] = True
    assert (
        retained.mean() < 0.2
        and retained[points[:50] @ points[50:].T >= 0.3].mean() > 0.985
    )


def test_recall_with_varying_norms_and_skewed_inverted_list(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(neighbours, "QUERIES_PER_TASK", 30)
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 40))[rng.integers(20, size=3000)] + rng.normal(
        size=(3000, 40)
    )
    points *= rng.lognormal(0, 0.5, size=(3000, 1))
    points[::3] = points[0] * 2
    vectors = dict(enumerate(points.tolist()))
    vectors_df = table(spark, vectors.items())
    index = build_index(vectors_df, shard_rows=200)
    assert max(count for _, count in rows(index.rows.groupBy("shard").count())) < 300
    actual = rows(search(index, vectors_df.where("vec_id % 40 = 0"), 10))
    assert_recall(actual, vectors, range(0, 3000, 40), 10)


def generate_clustered_vectors(count):
    """Generate single-precision vectors in tight clusters of about 50, within 12 broad clusters."""
    rng = np.random.default_rng(count)
    centroids = rng.normal(size=(12, 32))[rng.integers(12, size=count // 50)]
    centroids += 0.5 * rng.normal(size=centroids.shape)
    points = centroids[rng.integers(len(centroids), size=count)] + 0.1 * rng.normal(
        size=(count, 32)
    )
    return dict(
        enumerate(codebook.normalize_rows(points).astype(np.float32).astype(float))
    )


def test_list_count_grows_with_data_and_shuffle_scales_near_linearly(
    spark, monkeypatch
):
    monkeypatch.setattr(codebook, "LISTS_PER_REGION", 8)
    monkeypatch.setattr(neighbours, "QUERIES_PER_TASK", 50)
    list_counts, shuffle_bytes = [], []
    for count in (1500, 6000):
        vectors = generate_clustered_vectors(count)
        records = [(vec_id, vector.tolist()) for vec_id, vector in vectors.items()]
        vectors_df = create_small_df(
            spark, records, "vec_id long, embedding array<float>"
        )
        index = build_index(vectors_df, shard_rows=100)
        assert dict(index.rows.dtypes)["vector"] == "array<float>"
        assert len(index.codebook.regions) >= 5 and index.list_offsets[-1] == count
        actual_df = search(index, vectors_df.where("vec_id % 20 = 0"), 10)
        shuffle_bytes.append(
            sum(
                metrics.get("shuffleBytesWritten", 0)
                for _, metrics in iter_plan_metrics(actual_df)
            )
        )
        list_counts.append(len(index.codebook))
        assert_recall(rows(actual_df), vectors, range(0, count, 20), 10)
    assert 1.7 < list_counts[1] / list_counts[0] < 2.3
    assert shuffle_bytes[1] / shuffle_bytes[0] < 6


@pytest.mark.parametrize("compared, least_agreement", [(1024, 1), (40, 0.95)])
def test_nearby_regions_contain_nearest_centroids(
    monkeypatch, compared, least_agreement
):
    monkeypatch.setattr(codebook, "MIN_COMPARED_LISTS", compared)
    rng = np.random.default_rng(0)
    regions = codebook.normalize_rows(rng.normal(size=(30, 24)))
    region_ids = np.sort(rng.integers(1, 30, size=600))
    centroids = codebook.normalize_rows(
        regions[region_ids] + 0.1 * rng.normal(size=(600, 24))
    )
    quantizer = codebook.Codebook(
        regions, centroids, np.searchsorted(region_ids, np.arange(31))
    )
    quantizer = quantizer.only(np.arange(0, 600, 2))
    points = centroids + 0.05 * rng.normal(size=(600, 24))
    ranked = quantizer.ranked([pa.record_batch({"vector": points.tolist()})], 3)
    expected = np.argsort(-(points @ quantizer.centroids.T), axis=1)[:, :3]
    assert (
        np.vstack([nearest for _, nearest in ranked]) == expected
    ).mean() >= least_agreement


def test_small_edge_case_input_returns_all_valid_vectors_in_order(spark):
    valid_vectors = {0: [1, 0], 1: [2, 1], 2: [2, 1], 3: [-1, 3], 4: [0, 5], 5: [3, 0]}
    records = [
        *list(valid_vectors.items())[:5],
        (5, [3]),
        (2, [2, 1]),
        (4, [9, 9]),
        (None, [1, 1]),
    ]
    records += enumerate(
        [None, [], [0, 0], [1, None], [math.nan, 1], [1, math.inf]], start=6
    )
    vectors_df = add_conflicting_columns(
        table(spark, records), "id vector list shard score"
    )
    assert rows(search(build_index(vectors_df), vectors_df, 20)) == brute_force_knn(
        valid_vectors, valid_vectors, 20
    )


def test_search_is_empty_without_vectors_queries_or_candidates(spark):
    empty_df = table(spark, [])
    single_row_df = table(spark, [(0, [1, 2])])
    for vectors_df, queries_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert rows(search(build_index(vectors_df), queries_df, 3)) == []


def test_query_meets_recall_target(spark, warehouse):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_table_rows(warehouse, "embeddings")
    }
    actual = rows(queries.nearest_embeddings(spark, warehouse))
    assert_recall(
        actual, vectors, sorted(vec_id for vec_id in vectors if vec_id % 20 == 0), 20
    )
