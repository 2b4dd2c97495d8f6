"""Helpers for storing id lists within a block and sending each once to every requesting block."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from linkloom.operators.parcels import BlockPartitioner, Columns, Message, split

_ENTRIES_PER_BATCH = 1_000_000


class RaggedLists:
    """One list per distinct owner, with the given ``sizes``, stored contiguously in ``members``."""

    def __init__(
        self, owners: np.ndarray, sizes: np.ndarray, members: np.ndarray
    ) -> None:
        order = np.argsort(owners, kind="stable")
        self.owners, self.members = owners[order], members
        # Append an empty list as a sentinel for missing owners.
        self._starts = np.append((sizes.cumsum() - sizes)[order], 0)
        self._sizes = np.append(sizes[order], 0)

    def find(self, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset in ``members`` and the size of each owner's list."""
        indices = self._places(owners)
        return self._starts[indices], self._sizes[indices]

    def sent(
        self, owners: np.ndarray, requesters: np.ndarray, partitioner: BlockPartitioner
    ) -> Iterator[Message]:
        """Yield messages that send each owner's list to its requester's block."""
        stride = len(self._sizes)
        keys = np.sort(partitioner.of(requesters) * stride + self._places(owners))
        block_ids, indices = np.divmod(keys[run_start_mask(keys)], stride)
        block_ids = block_ids[indices < stride - 1]
        indices = indices[indices < stride - 1]
        for target_block, chunk in split(
            {"place": indices}, block_ids.searchsorted(range(1, partitioner.count))
        ):
            starts = self._starts[chunk["place"]]
            sizes = self._sizes[chunk["place"]]
            members = self.members[expand_ranges(starts, sizes)[1]]
            yield target_block, {
                "owners": self.owners[chunk["place"]],
                "sizes": sizes,
                "members": members,
            }

    def _places(self, owners: np.ndarray) -> np.ndarray:
        unique_owners, inverse = np.unique(owners, return_inverse=True)
        indices, found = lookup_sorted(self.owners, unique_owners)
        return np.where(found, indices, len(self.owners))[inverse]


def group_by_owner(owners: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, ...]:
    """Build ``RaggedLists`` arguments from (owner, member) pairs already sorted by owner."""
    starts = np.flatnonzero(run_start_mask(owners))
    return owners[starts], np.diff(starts, append=len(owners)), members


def get_received_lists(block_data: Columns, ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return ``RaggedLists`` arguments for a block's received lists, typed like ``ids`` if empty."""
    if "owners" not in block_data:
        return group_by_owner(ids[:0], ids[:0])
    return block_data["owners"], block_data["sizes"], block_data["members"]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    return np.append(True, values[1:] != values[:-1])[: len(values)]


def distinct_pair_indices(major: np.ndarray, minor: np.ndarray) -> np.ndarray:
    """Return one index per distinct pair, in ascending (``major``, ``minor``) order."""
    major_codes, minor_codes = (
        np.unique(ids, return_inverse=True)[1] for ids in (major, minor)
    )
    keys = major_codes * len(minor_codes) + minor_codes
    order = np.argsort(keys)
    return order[run_start_mask(keys[order])]


def factorize_ids(*arrays: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted unique ids, followed by each of ``arrays`` encoded as indices into them."""
    ids, codes = np.unique(np.concatenate(arrays), return_inverse=True)
    return ids, *np.split(codes, np.cumsum([len(array) for array in arrays[:-1]]))


def lookup_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search ``sorted_values`` for ``queries``, returning indices and a mask of matches."""
    indices = np.searchsorted(sorted_values[:-1], queries)
    return indices, (
        sorted_values[indices] == queries
        if len(sorted_values)
        else np.zeros(len(queries), bool)
    )


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into parallel arrays of range ids and element indices."""
    range_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - sizes.cumsum() + sizes)[range_ids],
    )


def iter_group_batches(group_ids: np.ndarray, costs: np.ndarray) -> Iterator[slice]:
    """Yield slices of whole groups, each with a bounded total cost excluding its last group."""
    starts = np.flatnonzero(run_start_mask(group_ids))
    batch_starts = starts[
        run_start_mask((costs.cumsum() - costs)[starts] // _ENTRIES_PER_BATCH)
    ]
    return (slice(*bounds) for bounds in pairwise([*batch_starts, len(group_ids)]))
