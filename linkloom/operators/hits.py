"""HITS (Kleinberg, 1999): mutually reinforcing hub and authority scores for the follow graph."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from linkloom.functions.aggregates import total
from linkloom.operators.edges import drop_self_loops
from linkloom.operators.link_matrix import Columns, LinkMatrix
from linkloom.plans.lineage import STEPS_PER_SNAPSHOT, materialize

_SCORES = ("hub_score", "authority_score")


def hubs_and_authorities(edges: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute ``hub_score`` and ``authority_score`` per vertex, each normalized to sum to 1.

    Hub scores are initialized uniformly. Each iteration sets a vertex's authority score to the sum
    of its followers' hub scores, then its hub score to the sum of its followees' new authority
    scores. Duplicate edges and self-loops are ignored. Normalization commutes with both sums, so it
    is deferred by one step, until the total is known.
    """
    if iterations < 1:
        raise ValueError("iterations must be positive")
    with LinkMatrix(drop_self_loops(edges), repeats=False) as matrix:
        state, checkpoint = matrix.step(None, _init_hub_scores), materialize
        for iteration in range(1, iterations):
            state = matrix.step(matrix.step(state, _update_authority_scores), _hubs)
            if iteration % STEPS_PER_SNAPSHOT == 0:
                snapshot = checkpoint(state)
                state, checkpoint = snapshot.df, snapshot.succeeded_by
        state = matrix.step(
            state,
            lambda own: _update_authority_scores(own)
            | {"authority_score": _normalize_scores(own)},
        )
        raw_scores = matrix.rows(
            state, lambda own: own | {"hub_score": _normalize_scores(own)}, *_SCORES
        )
        scores = checkpoint(raw_scores, **{score: total(score) for score in _SCORES})
    return scores.df.withColumns(
        {score: col(score) / scores.metrics[score] for score in _SCORES}
    )


def _init_hub_scores(own: Columns) -> Columns:
    return {"to_followees": np.ones(len(own["id"])), "total": len(own["id"])}


def _update_authority_scores(own: Columns) -> Columns:
    return {
        "to_followers": _normalize_scores(own),
        "total": _normalize_scores(own).sum(),
    }


def _hubs(own: Columns) -> Columns:
    return {
        "to_followees": _normalize_scores(own),
        "total": _normalize_scores(own).sum(),
    }


def _normalize_scores(own: Columns) -> np.ndarray:
    return own["incoming"] / own["total"]
