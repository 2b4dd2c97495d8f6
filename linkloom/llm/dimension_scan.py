"""Scan one shard of a vector index, pruning candidates early based on their first dimensions.

After a random rotation, the fraction of a squared distance in the first d of D dimensions follows a
Beta(d/2, (D-d)/2) distribution. A candidate is pruned once its partial distance is too large for it
to plausibly enter the top k (Gao and Long, 2023). Distances are computed between unit vectors, and
each candidate's norm determines its distance threshold.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from linkloom.llm import arrays

_VALUES_PER_BATCH = 2**22
_CANDIDATES_PER_BATCH = 512
_ROUNDING_TOLERANCE = 1e-5
_NO_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Vectors:
    """A batch of original vectors and their rotated unit vectors, split into column blocks."""

    ids: np.ndarray
    originals: np.ndarray
    blocks: Sequence[np.ndarray]

    def __getitem__(self, rows: np.ndarray | slice) -> Vectors:
        return Vectors(
            self.ids[rows], self.originals[rows], [block[rows] for block in self.blocks]
        )


class TopKCandidates:
    """Running top ``k`` candidates per query, ordered by descending score, then ascending id."""

    def __init__(self, num_queries: int, k: int) -> None:
        self.scores = np.full((num_queries, k), -np.inf)
        self.ids = np.full((num_queries, k), _NO_ID)

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        kth_scores = self.scores[query_idx, -1]
        is_better = (scores > kth_scores) | (scores == kth_scores) & (
            ids < self.ids[query_idx, -1]
        )
        updated_rows = np.unique(query_idx[is_better])
        k = self.scores.shape[1]
        query_idx = np.concatenate((np.repeat(updated_rows, k), query_idx[is_better]))
        ids = np.concatenate((self.ids[updated_rows].ravel(), ids[is_better]))
        scores = np.concatenate((self.scores[updated_rows].ravel(), scores[is_better]))
        order = np.lexsort((ids, -scores, query_idx))
        top_idx = order[
            np.searchsorted(query_idx[order], updated_rows)[:, None] + np.arange(k)
        ]
        self.ids[updated_rows], self.scores[updated_rows] = (
            ids[top_idx],
            scores[top_idx],
        )

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, candidate id and score of every filled slot."""
        is_filled = self.scores > -np.inf
        return np.nonzero(is_filled)[0], self.ids[is_filled], self.scores[is_filled]


def compute_pruning_thresholds(
    widths: Sequence[int], significance: float
) -> list[float]:
    """Return the ``1 - significance`` quantile of the squared-distance fraction after each block."""
    grid = np.linspace(0, 1, 4098)[1:-1]
    thresholds = []
    for dims in np.cumsum(widths)[:-1]:
        log_pdf = (dims / 2 - 1) * np.log(grid) + (
            (sum(widths) - dims) / 2 - 1
        ) * np.log1p(-grid)
        cdf = np.cumsum(np.exp(log_pdf - log_pdf.max()))
        thresholds.append(
            float(np.append(grid, 1)[np.sum(cdf <= (1 - significance) * cdf[-1])])
        )
    return [*thresholds, 1.0]


def scan_lists(
    queries: Vectors,
    min_scores: np.ndarray,
    probes: tuple[np.ndarray, np.ndarray],
    shard: Vectors,
    list_ids: np.ndarray,
    k: int,
    thresholds: Sequence[float],
) -> TopKCandidates:
    """Search a shard's inverted lists for ``probes``, which pair query indices with list ids.

    A candidate must reach both its query's minimum score and its current k-th best in this shard.
    """
    top_k = TopKCandidates(len(queries.ids), k)
    for list_id in np.intersect1d(list_ids, probes[1]):
        query_rows = probes[0][probes[1] == list_id]
        members = np.flatnonzero(list_ids == list_id)
        for batch in arrays.blocks(np.ones_like(members), _CANDIDATES_PER_BATCH):
            candidates = shard[members[batch]]
            batch_size = max(1, _VALUES_PER_BATCH // candidates.originals.size)
            for rows in np.split(
                query_rows, range(batch_size, len(query_rows), batch_size)
            ):
                cutoffs = np.maximum(min_scores[rows], top_k.scores[rows, -1])
                query_idx, candidate_idx = prune_candidate_pairs(
                    queries[rows], cutoffs, candidates, thresholds
                )
                products = (
                    queries.originals[rows[query_idx]]
                    * candidates.originals[candidate_idx]
                )
                top_k.offer(
                    rows[query_idx], candidates.ids[candidate_idx], products.sum(axis=1)
                )
    return top_k


def prune_candidate_pairs(
    queries: Vectors,
    min_scores: np.ndarray,
    candidates: Vectors,
    thresholds: Sequence[float],
) -> tuple[np.ndarray, np.ndarray]:
    """Return query and candidate indices of pairs whose inner product may reach ``min_scores``."""
    query_norms, norms = (
        np.linalg.norm(side.originals, axis=1) for side in (queries, candidates)
    )
    max_dist = 2 - np.outer(2 * min_scores / query_norms, 1 / norms)
    query_block = queries.blocks[0]
    candidate_block = candidates.blocks[0]
    partial_dist = (
        (query_block**2).sum(axis=1)[:, None]
        + (candidate_block**2).sum(axis=1)
        - 2 * query_block @ candidate_block.T
    )
    active = partial_dist <= thresholds[0] * max_dist + _ROUNDING_TOLERANCE
    active &= queries.ids[:, None] != candidates.ids
    (query_idx, candidate_idx), partial_dist, max_dist = (
        np.nonzero(active),
        partial_dist[active],
        max_dist[active],
    )
    for query_block, candidate_block, threshold in zip(
        queries.blocks[1:], candidates.blocks[1:], thresholds[1:]
    ):
        diff = query_block.take(query_idx, axis=0) - candidate_block.take(
            candidate_idx, axis=0
        )
        partial_dist = partial_dist + np.einsum("nd,nd->n", diff, diff)
        active = np.flatnonzero(
            partial_dist <= threshold * max_dist + _ROUNDING_TOLERANCE
        )
        query_idx = query_idx[active]
        candidate_idx = candidate_idx[active]
        partial_dist = partial_dist[active]
        max_dist = max_dist[active]
    return query_idx, candidate_idx
