"""Probabilistic automata for credential formats, inferred by merging prefix-tree states.

Implements ALERGIA (Carrasco and Oncina, 1994). Random characters would make every prefix-tree path
unique, so edges are labelled with character classes, while each state counts individual characters.
A fixed prefix thus keeps its own states, and the random part merges into a loop. Length is modelled
only through each state's smoothed termination probability, so no length is ruled out.

The tree is expanded lazily as merges inspect it, so long examples cost time but no extra memory.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import accumulate, islice

import numpy as np

# The credential alphabet, grouped by character class.
CHAR_CLASSES = (
    string.digits,
    string.ascii_lowercase[:6],
    string.ascii_lowercase[6:],
    string.ascii_uppercase[:6],
    string.ascii_uppercase[6:],
    *"+/_.=-",
)
SIGNIFICANCE = 0.01

_NUM_ASCII_CODES = 128
_END_CODE = 0
_PSEUDO_COUNT = 0.5
# Below this many ranges, scoring them individually is faster than vectorizing across them.
_SMALL_RANGE_COUNT = 64
_CLASS_BY_CODE = {
    ord(char): class_id for class_id, chars in enumerate(CHAR_CLASSES) for char in chars
}
_CLASS_MEMBERSHIP = np.array(
    [
        [chr(code) in chars for code in range(_NUM_ASCII_CODES)]
        for chars in CHAR_CLASSES
    ],
    float,
)


@dataclass(frozen=True)
class Automaton:
    """Log-probability and transition tables by state and ASCII code. Code 0 ends a string."""

    scores: np.ndarray
    successors: np.ndarray

    def log_likelihoods(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Score ASCII ranges of any length in ``data``; an unseen character class scores -inf."""
        return self.read(data, starts, lengths, np.zeros(len(starts)))[0]

    def read(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        background: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each range's log-likelihood and its maximum prefix log-likelihood ratio (LLR).

        ``background`` holds each range's per-character log-probability under the null model. A range
        drawn from that model reaches an LLR of x with probability at most e^-x, at any length.
        """
        totals = np.zeros(len(starts))
        max_llrs = np.zeros(len(starts))
        active = np.arange(len(starts))
        states, depth = np.zeros(len(active), np.intp), 0
        while len(active) >= _SMALL_RANGE_COUNT:
            still_active = depth < lengths[active]
            codes = np.where(
                still_active, data.take(starts[active] + depth, mode="clip"), _END_CODE
            )
            totals[active] += self.scores[states, codes]
            still_active &= np.isfinite(totals[active])
            active = active[still_active]
            states = self.successors[states, codes][still_active]
            depth += 1
            max_llrs[active] = np.maximum(
                max_llrs[active], totals[active] - depth * background[active]
            )
        successors = self.successors.tolist()
        for i, state in zip(active, states.tolist()):
            codes = np.append(
                data[starts[i] + depth : starts[i] + lengths[i]], np.uint8(_END_CODE)
            )
            path = accumulate(
                codes.tobytes(),
                lambda current, code: successors[current][code],
                initial=state,
            )
            log_probs = self.scores[np.fromiter(path, np.int32, len(codes)), codes]
            llrs = (
                totals[i]
                - depth * background[i]
                + np.cumsum(log_probs[:-1] - background[i])
            )
            totals[i], max_llrs[i] = totals[i] + log_probs.sum(), llrs.max(
                initial=max_llrs[i]
            )
        return totals, max_llrs


@dataclass(eq=False)
class _State:
    """A state that buffers example suffixes in ``rests`` until promoted to red (``settled``)."""

    counts: np.ndarray = field(
        default_factory=lambda: np.zeros(_NUM_ASCII_CODES, np.int64)
    )
    visits: int = 0
    children: dict[int, _State] = field(default_factory=dict)
    settled: bool = False
    rests: list[tuple[bytes, int]] = field(default_factory=list)
    passed_on: int = 0

    def frequencies(self) -> np.ndarray:
        return (
            np.concatenate((self.counts, _CLASS_MEMBERSHIP @ self.counts)) / self.visits
        )

    def add(self, example: bytes, offset: int) -> None:
        """Update counts along the suffix at ``offset``, stopping at the first non-red state."""
        state = self
        while True:
            code = example[offset]
            state.counts[code] += 1
            state.visits += 1
            if not state.settled:
                state.rests.append((example, offset))
            if not state.settled or code == _END_CODE:
                return
            state, offset = state._child(code), offset + 1

    def grown(self) -> dict[int, _State]:
        """Propagate pending suffixes to the child states and return the children."""
        for example, offset in islice(self.rests, self.passed_on, None):
            if example[offset] != _END_CODE:
                self._child(example[offset]).add(example, offset + 1)
        self.passed_on = len(self.rests)
        return self.children

    def settle(self) -> _State:
        self.grown()
        self.settled = True
        return self

    def _child(self, code: int) -> _State:
        edge = _CLASS_BY_CODE[code]
        return self.children.get(edge) or self.children.setdefault(edge, _State())


def infer_automaton(
    examples: Sequence[str], significance: float = SIGNIFICANCE
) -> Automaton:
    """Infer an automaton from one or more ``examples`` using only characters in ``CHAR_CLASSES``.

    Uses red-blue state merging: the most visited blue state (a non-red child of a red state) is
    merged into the most similar compatible red state, or promoted to red if there is none.
    """
    red_states = [_State().settle()]
    for example in examples:
        red_states[0].add(example.encode() + bytes([_END_CODE]), 0)
    while fringe := [
        (state, edge)
        for state in red_states
        for edge, child in state.children.items()
        if not child.settled
    ]:
        parent, edge = max(fringe, key=lambda pair: pair[0].children[pair[1]].visits)
        state = parent.children[edge]
        candidates = [
            other for other in red_states if _are_compatible(other, state, significance)
        ]
        if candidates:
            parent.children[edge] = min(
                candidates, key=lambda other: _state_distance(other, state)
            )
            for suffix in state.rests:
                parent.children[edge].add(*suffix)
        else:
            red_states.append(state.settle())

    _add_fallback(red_states)
    successors = np.zeros((len(red_states), _NUM_ASCII_CODES), np.intp)
    for row, state in zip(successors, red_states):
        for edge, child in state.children.items():
            row[_CLASS_MEMBERSHIP[edge] > 0] = red_states.index(child)
    scores = np.array([_smoothed_scores(state) for state in red_states])
    return Automaton(scores, successors)


def _state_distance(a: _State, b: _State) -> float:
    return np.abs(a.frequencies() - b.frequencies()).max()


def _are_compatible(red_state: _State, blue_state: _State, significance: float) -> bool:
    """Apply Hoeffding's test to the two states and every pair reached via the same classes."""
    scale = math.sqrt(math.log(2 / significance) / 2)
    pairs = [(red_state, blue_state)]
    while pairs:
        a, b = pairs.pop()
        bound = scale * (a.visits**-0.5 + b.visits**-0.5)
        if bound < 1:
            if _state_distance(a, b) > bound:
                return False
            pairs += [
                (a.children[e], b.children[e])
                for e in a.grown().keys() & b.grown().keys()
            ]
    return True


def _add_fallback(states: list[_State]) -> None:
    """Add a fallback state that loops over all observed characters, for undersampled states.

    A state is undersampled if all of its examples end there, or if it observed some character only
    once, which suggests that others were missed.
    """
    fallback = _State(sum(state.counts for state in states))
    fallback.children = dict.fromkeys(
        np.flatnonzero(_CLASS_MEMBERSHIP @ fallback.counts).tolist(), fallback
    )
    for state in states:
        if not state.children or 1 in np.delete(state.counts, _END_CODE):
            state.counts = (
                state.counts + _PSEUDO_COUNT * fallback.counts / fallback.counts.sum()
            )
            state.children = fallback.children | state.children
    states.append(fallback)


def _smoothed_scores(state: _State) -> np.ndarray:
    """Return log-probabilities smoothed within each character class. Every state can terminate."""
    smoothed = state.counts + _PSEUDO_COUNT
    expected = smoothed * (
        ((_CLASS_MEMBERSHIP @ state.counts) / (_CLASS_MEMBERSHIP @ smoothed))
        @ _CLASS_MEMBERSHIP
    )
    expected[_END_CODE] = smoothed[_END_CODE]
    return np.log(
        expected / expected.sum(),
        out=np.full(_NUM_ASCII_CODES, -np.inf),
        where=expected > 0,
    )
