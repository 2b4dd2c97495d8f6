"""The centroids of a vector index's lists, in two levels so that they can grow with the data.

A few *regions* are fitted to a small sample. The lists of each region are then fitted by tasks, and
a vector is compared only with the lists of the regions nearest to it. So no step compares a
vector with all lists, and no task holds the whole sample.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from linkloom.functions.hashing import uniform_hash
from linkloom.llm import arrays
from linkloom.plans.lineage import Snapshot

MAX_CODEBOOK_BYTES = 128 * 1024**2
SAMPLE_ROWS_PER_LIST = 32
LISTS_PER_REGION = 256
MIN_COMPARED_LISTS = 1024

_COMPARED_PER_WANTED = 4
_LIST_OVERHEAD_BYTES = 32
_KMEANS_STEPS = 10
_SCORES_PER_STEP = 2**20


@dataclass(frozen=True)
class Codebook:
    """Directions of regions and of lists. ``bounds`` tells where each region's lists begin."""

    regions: np.ndarray
    centroids: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.centroids)

    def only(self, lists: np.ndarray) -> Codebook:
        """Keep these ascending ``lists``, and number them anew."""
        bounds = np.searchsorted(lists, self.bounds)
        return replace(self, centroids=self.centroids[lists], bounds=bounds)

    def ranked(
        self, batches: Iterable[pa.RecordBatch], count: int
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        """Pieces of the batches, each with the ``count`` nearest lists of every ``vector``."""
        count = min(count, len(self))
        compared = max(MIN_COMPARED_LISTS, _COMPARED_PER_WANTED * count)
        step = max(1, _SCORES_PER_STEP // (compared + len(self.regions)))
        for batch in slice_batches(batches, step):
            points = normalize_rows(as_matrix(batch["vector"], self.regions.shape[1]))
            scores, lists = self._compare(points, compared)
            if count == 1:
                best = scores.argmax(axis=1, keepdims=True)
            else:
                best = np.argsort(-scores, axis=1, kind="stable")[:, :count]
            yield batch, np.take_along_axis(lists, best, axis=1)

    def _compare(
        self, points: np.ndarray, enough: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Each point's scores and lists, from as many of its nearest regions as hold ``enough``."""
        sizes = np.diff(self.bounds)
        order = np.argsort(-(points @ self.regions.T), axis=1, kind="stable")
        starts = np.empty_like(order)
        np.put_along_axis(
            starts, order, np.cumsum(sizes[order], axis=1) - sizes[order], axis=1
        )
        near = starts < enough
        scores = np.full((len(points), (starts + sizes)[near].max()), -np.inf)
        lists = np.zeros(scores.shape, np.int64)
        for region in np.flatnonzero(near.any(axis=0)):
            rows = np.flatnonzero(near[:, region])
            own = np.arange(self.bounds[region], self.bounds[region + 1])
            cells = rows[:, None], starts[rows, region, None] + np.arange(len(own))
            scores[cells], lists[cells] = points[rows] @ self.centroids[own].T, own
        return scores, lists


def fit_codebook(vectors: Snapshot, width: int, seed: int) -> Codebook:
    """About as many lists as the root of the number of rows, which have ``id`` and ``vector``.

    Each is fitted to about ``SAMPLE_ROWS_PER_LIST`` vectors. The number of lists stops growing at
    ``MAX_CODEBOOK_BYTES``, which 64 dimensions reach with some 200 billion vectors. A crowded
    region is fitted in parts of about ``LISTS_PER_REGION`` lists, and copies share one centroid in
    each part. No vectors give no lists.
    """
    lists = min(
        math.isqrt(vectors.rows),
        MAX_CODEBOOK_BYTES // (4 * width + _LIST_OVERHEAD_BYTES),
    )
    if not lists:
        return Codebook(
            np.empty((0, width)), np.empty((0, width)), np.zeros(1, np.int64)
        )
    wanted = math.ceil(lists / LISTS_PER_REGION)
    few = sample(vectors, SAMPLE_ROWS_PER_LIST * wanted, seed).toArrow().sort_by("id")
    points = normalize_rows(as_matrix(few["vector"], width))
    regions = _kmeans(points, wanted, seed)
    held = np.bincount(_nearest_centroids(points, regions), minlength=len(regions))
    parts = np.maximum(1, held * wanted // len(points))
    rows_per_list = min(SAMPLE_ROWS_PER_LIST, vectors.rows / lists)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            region = _nearest_centroids(as_matrix(batch["vector"], width), regions)
            part = batch["draw"].to_numpy() % parts[region]
            placed = batch.drop_columns("draw").append_column(
                "region", pa.array(region)
            )
            yield placed.append_column("part", pa.array(part))

    def fit(part: pa.Table) -> pa.Table:
        own = normalize_rows(as_matrix(part.sort_by("id")["vector"], width))
        centroids = _kmeans(own, math.ceil(len(own) / rows_per_list), seed).astype(
            np.float32
        )
        flat = pa.ListArray.from_arrays([0, centroids.size], centroids.ravel())
        return (
            part.select(["region", "part"]).slice(0, 1).append_column("centroids", flat)
        )

    fitted = (
        sample(vectors, SAMPLE_ROWS_PER_LIST * lists, seed)
        .withColumn("draw", xxhash64("id"))
        .mapInArrow(place, f"{vectors.df.schema.toDDL()}, region long, part long")
        .groupBy("region", "part")
        .applyInArrow(fit, "region long, part long, centroids array<float>")
        .toArrow()
        .sort_by([("region", "ascending"), ("part", "ascending")])
    )
    counts = pc.list_value_length(fitted["centroids"]).to_numpy() // width
    owners = np.repeat(fitted["region"].to_numpy(), counts)
    centroids = pc.list_flatten(fitted["centroids"]).to_numpy().reshape(-1, width)
    return Codebook(
        regions, centroids, np.searchsorted(owners, np.arange(len(regions) + 1))
    )


def sample(rows: Snapshot, size: int, seed: int) -> DataFrame:
    """About ``size`` of the rows, chosen by their ``id``."""
    return rows.df.where(uniform_hash(seed, "id") * rows.rows < size)


def slice_batches(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, len(batch), rows):
            yield batch[first : first + rows]


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` doubles; missing ones are 0, and further ones meet only 0."""
    fitted = pc.list_slice(vectors, 0, width, return_fixed_size_list=True)
    values = pc.list_flatten(fitted).fill_null(0).to_numpy()
    return values.astype(np.float64, copy=False).reshape(-1, width)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.divide(matrix, norms, out=np.zeros_like(matrix), where=norms > 0)


def _kmeans(points: np.ndarray, count: int, seed: int) -> np.ndarray:
    """Spherical k-means; a centroid that loses all its points stays where it was."""
    centroids = np.random.default_rng(seed).permutation(np.unique(points, axis=0))[
        :count
    ]
    for _ in range(_KMEANS_STEPS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _nearest_centroids(points, centroids), points)
        centroids = np.where(
            sums.any(axis=1, keepdims=True), normalize_rows(sums), centroids
        )
    return centroids


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    steps = arrays.blocks(np.full(len(points), len(centroids)), _SCORES_PER_STEP)
    return np.concatenate(
        [(points[step] @ centroids.T).argmax(axis=1) for step in steps]
    )
