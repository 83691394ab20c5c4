"""Best-fit bin packing with a segment tree over the bins' free capacity.

Based on Ding et al., "Fewer Truncations Improve Language Modeling" (2024). The tree has one leaf
per free capacity value rather than per bin, so a search takes O(log capacity) regardless of the
number of open bins.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np


class FreeCapacityTree:
    """Index of bins by free capacity. A node is marked if any leaf in its subtree has a bin."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._marked = bytearray(2 * self._leaves)
        self._bins: dict[int, list[int]] = defaultdict(list)

    def add(self, bin_id: int, free_capacity: int) -> None:
        """Insert a bin with the given free capacity."""
        self._bins[free_capacity].append(bin_id)
        node = self._leaves + free_capacity
        marked = self._marked
        while node and not marked[node]:
            marked[node] = True
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Pop the fullest bin that fits `length` and return its ID and free capacity, or None."""
        node, marked = self._leaves + length, self._marked
        if not marked[node]:
            while node > 1 and (node & 1 or not marked[node + 1]):
                node >>= 1
            if node == 1:
                return None
            node += 1
            while node < self._leaves:
                node = 2 * node if marked[2 * node] else 2 * node + 1
        free_capacity = node - self._leaves
        bin_id = self._bins[free_capacity].pop()
        if not self._bins[free_capacity]:
            marked[node] = False
            while node > 1 and not marked[node ^ 1]:
                node >>= 1
                marked[node] = False
        return bin_id, free_capacity


def best_fit(
    lengths: np.ndarray, capacity: int, bin_loads: np.ndarray | None = None
) -> np.ndarray:
    """Assign each item, in order, to the fullest bin that fits it and return the bin IDs.

    `bin_loads` holds the used capacity of any existing bins. New bins are numbered after them.
    """
    if len(lengths) and not 0 <= lengths.min() <= lengths.max() <= capacity:
        raise ValueError(
            f"Every length must lie between 0 and the capacity of {capacity}."
        )
    free_capacities = capacity - (
        np.empty(0, np.int64) if bin_loads is None else bin_loads
    )
    tree = FreeCapacityTree(capacity)
    num_bins = len(free_capacities)
    assignments = []
    for bin_id, free_capacity in zip(
        np.flatnonzero(free_capacities).tolist(),
        free_capacities[free_capacities > 0].tolist(),
    ):
        tree.add(bin_id, free_capacity)
    for length in lengths.tolist():
        bin_id, free_capacity = tree.take(length) or (num_bins, capacity)
        num_bins += bin_id == num_bins
        if free_capacity > length:
            tree.add(bin_id, free_capacity - length)
        assignments.append(bin_id)
    return np.array(assignments, np.int32)


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int, bin_loads: np.ndarray | None = None
) -> np.ndarray:
    """Run `best_fit` with the longest items first. Items of equal length keep their order."""
    order = np.argsort(-lengths, kind="stable")
    bin_ids = np.empty(len(lengths), np.int32)
    bin_ids[order] = best_fit(lengths[order], capacity, bin_loads)
    return bin_ids


def offsets_in_bins(lengths: np.ndarray, bin_ids: np.ndarray) -> np.ndarray:
    """Return each item's start offset within its bin, with items concatenated in input order."""
    order = np.argsort(bin_ids, kind="stable")
    starts = np.cumsum(lengths[order]) - lengths[order]
    offsets = np.empty(len(lengths), np.int64)
    offsets[order] = starts - starts[np.searchsorted(bin_ids[order], bin_ids[order])]
    return offsets
