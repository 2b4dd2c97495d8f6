"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, 2001).

Each item has binary features, and each adjacent pair has one of a few relation types, which selects
its transition scores. Computation is vectorised across all chains in a batch and, during training,
across the chunks of a long chain.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np

from linkloom.llm.arrays import PackedSequences, lengths_to_offsets, scan

MIN_FEATURE_COUNT = 2

_NUM_ITERATIONS = 120
_LEARNING_RATE = 0.2
_ADAM_BETAS = 0.9, 0.99


@dataclass(frozen=True)
class Chains:
    """Concatenated items of all chains. Each item's relation links it to the previous item."""

    lengths: np.ndarray
    features: Sequence[Sequence[str]]
    relations: np.ndarray


@dataclass(frozen=True)
class Crf:
    """A trained binary CRF.

    ``weights`` score label 1 relative to label 0. ``transitions`` is indexed by relation, previous
    label and current label.
    """

    weights: Mapping[str, float]
    transitions: np.ndarray

    def decode(self, chains: Chains) -> np.ndarray:
        """Return each chain's most probable labels using Viterbi decoding. Ties go to label 0."""
        packed = PackedSequences(chains.lengths)
        scores = [
            sum(self.weights.get(name, 0.0) for name in item)
            for item in chains.features
        ]
        best_scores = _to_label_scores(np.array(scores)[packed.order])
        pair_scores = self.transitions[chains.relations[packed.order]]
        for prev, curr in packed.steps:
            pair_scores[curr] += best_scores[prev, :, None]
            best_scores[curr] += pair_scores[curr].max(axis=1)
        backpointers = pair_scores.argmax(axis=1)
        labels = best_scores.argmax(axis=1)
        for prev, curr in reversed(packed.steps):
            labels[prev] = np.where(
                labels[curr], backpointers[curr, 1], backpointers[curr, 0]
            )
        return packed.restored(labels).astype(bool)


def fit_crf(
    chains: Chains, labels: np.ndarray, relations: int, penalty: float = 1.0
) -> Crf:
    """Maximise the conditional log-likelihood of ``labels`` with an L2 ``penalty``, using Adam."""
    feature_counts = Counter(chain.from_iterable(chains.features))
    names = sorted(
        name for name, count in feature_counts.items() if count >= MIN_FEATURE_COUNT
    )
    objective = _Likelihood(chains, labels, names, relations)
    params = np.zeros(len(names) + 4 * relations)
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, _NUM_ITERATIONS + 1):
        gradient = (
            objective.gradient(*np.split(params, [len(names)])) - penalty * params
        )
        first_moment += (1 - _ADAM_BETAS[0]) * (gradient - first_moment)
        second_moment += (1 - _ADAM_BETAS[1]) * (gradient**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - _ADAM_BETAS[1] ** step)) * (
            1 - _ADAM_BETAS[0] ** step
        )
        params += _LEARNING_RATE * first_moment / np.maximum(scale, 1e-12)
    weights, transitions = np.split(params, [len(names)])
    return Crf(dict(zip(names, weights.tolist())), transitions.reshape(-1, 2, 2))


class _Likelihood:
    def __init__(
        self, chains: Chains, labels: np.ndarray, names: list[str], relations: int
    ) -> None:
        vocab = {name: index for index, name in enumerate(names)}
        feature_ids = [
            [vocab[name] for name in item if name in vocab] for item in chains.features
        ]
        self._items = np.repeat(
            np.arange(len(feature_ids)), np.fromiter(map(len, feature_ids), np.intp)
        )
        self._columns = np.fromiter(chain.from_iterable(feature_ids), np.intp)
        self._lengths = chains.lengths
        self._relations = chains.relations
        self._labels = labels.astype(np.intp)
        self._before = np.arange(len(feature_ids)) - 1
        self._before[lengths_to_offsets(chains.lengths)[:-1][chains.lengths > 0]] = -1
        self._in_relation = np.eye(relations)[self._relations].T * (self._before >= 0)

    def gradient(self, weights: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        """Return observed minus expected counts, using the forward-backward algorithm."""
        scores = np.bincount(self._items, weights[self._columns], len(self._labels))
        unary = np.exp(_to_label_scores(scores) - np.maximum(scores, 0)[:, None])
        potentials = np.exp(transitions.reshape(-1, 2, 2))[self._relations]
        potentials[self._before < 0] = 1
        potentials *= unary[:, None, :]
        forward = _compute_messages(potentials, self._lengths)
        # A chain's first potential ignores the previous label, so nothing leaks between chains.
        backward = _compute_messages(
            np.roll(potentials, -1, axis=0).mT[::-1], self._lengths[::-1]
        )[::-1]

        residuals = self._labels - _normalize_rows(forward * backward)[:, 1]
        joint = forward[self._before, :, None] * potentials * backward[:, None, :]
        observed = np.eye(4)[2 * self._labels[self._before] + self._labels]
        transition_grad = self._in_relation @ (
            observed - _normalize_rows(joint.reshape(-1, 4))
        )
        weight_grad = np.bincount(self._columns, residuals[self._items], len(weights))
        return np.concatenate((weight_grad, transition_grad.ravel()))


def _compute_messages(potentials: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute the normalized message at each chain position from the 2x2 ``potentials``."""

    def propagate(message: np.ndarray, potential: np.ndarray) -> np.ndarray:
        unnormalized = message[0] * potential[:2] + message[1] * potential[2:]
        return unnormalized / (unnormalized[0] + unnormalized[1])

    return scan(propagate, np.ones(2), potentials.reshape(-1, 4).T.copy(), lengths).T


def _to_label_scores(scores: np.ndarray) -> np.ndarray:
    return np.stack((np.zeros(len(scores)), scores), axis=1)


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / (rows @ np.ones((rows.shape[1], 1)))
