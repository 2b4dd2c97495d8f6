"""K-core decomposition. Duplicate edges and self-loops are ignored.

Each vertex's estimate starts at its undirected degree and is repeatedly lowered to the h-index of
its neighbours' estimates, which converges to the core number (Montresor, De Pellegrini and
Miorandi, 2013). The h-index is computed from a histogram, so a hub's neighbours are never collected
in one place. Edges stay in the blocks of a ``LinkMatrix``, and each iteration shuffles only arrays
of small integers.

A decrease from p to c affects only vertices with an estimate in (c, p], and the decreases that it
triggers stay within such ranges. Vertices with any other estimate have therefore converged. They
are removed from the graph, and their contribution to their neighbours is kept as fixed counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from linkloom.operators.block import Block
from linkloom.operators.edges import with_reversed_edges, drop_self_loops
from linkloom.operators.link_matrix import LinkMatrix, split_local_state
from linkloom.operators.parcels import (
    LOCAL_STATE,
    Columns,
    Message,
    messages_to_rows,
    split,
)
from linkloom.plans.lineage import STEPS_PER_SNAPSHOT, Snapshot, materialize

# The h-index is computed by counting for estimates up to this value, and by sorting above it.
_MOST_COUNTERS = 32
# The graph is rebuilt once at most this fraction of its vertices has yet to converge.
_UNSETTLED_SHARE = 0.25


def core_numbers(edges: DataFrame) -> DataFrame:
    """Return each vertex's ``core``: the largest k for which it belongs to the k-core."""
    active_edges = with_reversed_edges(drop_self_loops(edges))
    estimates = None
    fixed = None
    converged = []
    while True:
        with LinkMatrix(active_edges, estimates, repeats=False) as matrix:
            initial_state = (
                None
                if estimates is None
                else matrix.dealt(estimates).union(matrix.dealt(fixed))
            )
            state, open_levels = _refine_core_estimates(matrix, initial_state)
            schema = f"id {matrix.id_type}, core int"
            estimate_rows = matrix.listed(
                split_local_state(state.df)[1], _values, schema
            )
            estimates, is_active = materialize(estimate_rows).df, col("core").isin(
                open_levels
            )
            if open_levels:
                active_edges, fixed = _without_settled(matrix, state, open_levels)
        state.discard()
        if not open_levels:
            return reduce(DataFrame.union, converged, estimates)
        converged.append(estimates.where(~is_active))
        estimates = estimates.where(is_active)


def _refine_core_estimates(
    matrix: LinkMatrix, given: DataFrame | None
) -> tuple[Snapshot, list[int]]:
    """Iterate until most vertices converge, then return the state and the unconverged levels."""
    state = materialize(matrix.advance(given, _run_first_pass))
    while True:
        next_state = state.df
        for _ in range(STEPS_PER_SNAPSHOT):
            next_state = matrix.advance(next_state, _run_next_pass)
        state = state.succeeded_by(next_state)
        estimates = messages_to_rows(
            split_local_state(state.df)[1], "core long, previous long"
        )
        # With m edges an h-index is at most sqrt(2m), so there are few levels to collect.
        levels = _count_unsettled_by_level(
            estimates.groupBy("core").agg(F.max("previous"), count("*")).collect()
        )
        if sum(levels.values()) <= _UNSETTLED_SHARE * matrix.vertex_count:
            return state, list(levels)


def _count_unsettled_by_level(levels: list[Row]) -> dict[int, int]:
    """Count the vertices at each level that the last iteration's decreases may still affect."""
    active_counts, max_previous = {}, 0
    for core, previous, vertex_count in sorted(levels):
        if core <= max_previous:
            active_counts[core] = vertex_count
        max_previous = max(max_previous, previous)
    return active_counts


def _run_first_pass(block: Block) -> Iterator[Message]:
    """Initialize the estimates and the histogram of converged neighbours, and send the estimates.

    A histogram has three rows: vertex index, estimate, and number of neighbours with that estimate.
    """
    core = block.layout["out_degree"].astype(np.int64)
    local_state = block.own
    fixed = np.empty((3, 0), np.int64)
    if "core" in local_state:
        core[block.places(local_state["id"])[0]] = local_state["core"]
    if "listener" in local_state:
        fixed = np.stack(
            [
                block.places(local_state["listener"])[0],
                local_state["value"],
                local_state["contacts"],
            ]
        )
    return _send_core_estimates(block, core, core, fixed)


def _run_next_pass(block: Block) -> Iterator[Message]:
    previous = block.own["core"]
    fixed = block.own["fixed"]
    local_idx, slot = block.edges("plain")
    neighbour_core = block.told("plain", "core").take(slot)
    multiplicity = block.layout.get("plain_copies", local_idx)
    histogram = np.hstack([fixed, _get_hub_histogram(block)])
    support = _count_support(
        previous, local_idx, neighbour_core, multiplicity
    ) + _count_support(previous, *histogram)
    needs_update = support < previous
    edge_idx = np.flatnonzero(needs_update.take(local_idx))
    edge_histogram = np.stack(
        [
            row[edge_idx].astype(np.int64)
            for row in (local_idx, neighbour_core, multiplicity)
        ]
    )
    histogram = np.hstack([edge_histogram, histogram[:, needs_update[histogram[0]]]])
    histogram[1] = np.minimum(histogram[1], previous[histogram[0]])
    core = previous.copy()
    use_counting = previous[histogram[0]] <= _MOST_COUNTERS
    for mask, h_index in (
        (use_counting, _h_index_by_counting),
        (~use_counting, _h_index_by_sorting),
    ):
        if mask.any():
            account, value, contacts = histogram[:, mask]
            unique_accounts, account = np.unique(account, return_inverse=True)
            core[unique_accounts] = h_index(account, value, contacts)
    return _send_core_estimates(block, core, previous, fixed)


def _count_support(
    core: np.ndarray, account: np.ndarray, value: np.ndarray, contacts: np.ndarray
) -> np.ndarray:
    return np.bincount(account, contacts * (value >= core.take(account)), len(core))


def _h_index_by_counting(
    account: np.ndarray, value: np.ndarray, contacts: np.ndarray
) -> np.ndarray:
    num_accounts = account.max() + 1
    num_levels = value.max() + 1
    counts = np.bincount(
        value * num_accounts + account, contacts, num_levels * num_accounts
    )
    count_at_least = counts.reshape(num_levels, num_accounts)[:0:-1].cumsum(axis=0)
    return (count_at_least >= np.arange(num_levels - 1, 0, -1)[:, None]).sum(axis=0)


def _h_index_by_sorting(
    account: np.ndarray, value: np.ndarray, contacts: np.ndarray
) -> np.ndarray:
    order = np.argsort(account * (value.max() + 1) - value)
    account = account[order]
    value = value[order]
    contacts = contacts[order]
    group_starts = np.flatnonzero(np.diff(account, prepend=-1))
    running_total = contacts.cumsum()
    count_at_least = running_total - (running_total - contacts)[group_starts][account]
    return np.maximum.reduceat(np.minimum(value, count_at_least), group_starts)


def _send_core_estimates(
    block: Block, core: np.ndarray, previous: np.ndarray, fixed: np.ndarray
) -> Iterator[Message]:
    """Send each vertex's estimate to its neighbours. Hubs receive only a per-block histogram."""
    max_core = int(core.max())
    core = core.astype(np.min_scalar_type(max_core))
    yield LOCAL_STATE, {"core": core, "previous": previous, "fixed": fixed}
    yield from block.tell_slots("plain", "core", core)
    local_idx, slot = block.edges("hub")
    if len(local_idx):
        keys, key_idx = np.unique(
            slot.astype(np.int64) * (max_core + 1) + core[local_idx],
            return_inverse=True,
        )
        counts = np.bincount(key_idx, block.layout["hub_copies"]).astype(np.int64)
        (slot, value), boundaries = (
            np.divmod(keys, max_core + 1),
            block.layout["hub_cuts"],
        )
        histogram = {
            "next_hub": np.diff(slot, prepend=-1),
            "hub_value": value,
            "hub_contacts": counts,
        }
        yield from split(histogram, np.searchsorted(slot, boundaries))


def _get_hub_histogram(block: Block) -> np.ndarray:
    if "next_hub" not in block.own:
        return np.empty((3, 0), np.int64)
    hub_idx = block.layout["hub_far"][block.own["next_hub"].cumsum() - 1]
    return np.stack([hub_idx, block.own["hub_value"], block.own["hub_contacts"]])


def _values(block: Block) -> Iterator[Columns]:
    yield {"id": block.ids, "core": block.own["core"]}


def _without_settled(
    matrix: LinkMatrix, state: Snapshot, open_levels: list[int]
) -> tuple[DataFrame, DataFrame]:
    """Return the edges among unconverged vertices and a histogram of their converged neighbours."""

    def send_estimates(block: Block) -> Iterator[Message]:
        yield block.number, {"fixed": block.own["fixed"]}
        yield from block.announce(np.ones(len(block.ids), bool), core=block.own["core"])

    def emit_edges_and_counts(block: Block) -> Iterator[Columns]:
        fixed = block.own["fixed"]
        is_active = np.isin(block.own["core"], open_levels)
        account, value, contacts = fixed[:, is_active[fixed[0]]]
        yield {"src": block.ids[account], "value": value, "contacts": contacts}
        for endpoints in block.announced("core"):
            src_active, dst_active = (
                np.isin(endpoints[f"{endpoint}_core"], open_levels)
                for endpoint in ("src", "dst")
            )
            active_idx = np.flatnonzero(src_active & dst_active)
            converged_idx = np.flatnonzero(src_active & ~dst_active)
            yield {
                "src": endpoints["src_id"][active_idx],
                "dst": endpoints["dst_id"][active_idx],
            }
            ones = np.ones(len(converged_idx), np.int64)
            yield {
                "src": endpoints["src_id"][converged_idx],
                "value": endpoints["dst_core"][converged_idx],
                "contacts": ones,
            }

    schema = f"src {matrix.id_type}, dst {matrix.id_type}, value long, contacts long"
    messages = matrix.advance(split_local_state(state.df)[1], send_estimates)
    edges_and_counts = materialize(
        matrix.listed(messages, emit_edges_and_counts, schema)
    ).df
    counts = (
        edges_and_counts.where("dst IS NULL").groupBy("src", "value").sum("contacts")
    )
    return edges_and_counts.select("src", "dst").dropna(), counts.toDF(
        "listener", "value", "contacts"
    )
