"""Grouping genetic algorithm operators for bin packing, run on a single island (subpopulation).

Based on Falkenauer, "A Hybrid Grouping Genetic Algorithm for Bin Packing" (1996). Genes are whole
bins, so a child inherits groups of items that fit well together. A packing is an array mapping
each item to its bin; bins are numbered consecutively from 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from serieslake.llm.best_fit import best_fit, best_fit_decreasing

# Maximum number of bins injected per crossover and removed per mutation.
_INJECTED_BINS = 6
_DISSOLVED_BINS = 8
# Maximum relative noise applied to lengths when sorting items for the initial population.
_ORDER_NOISE = 0.1


@dataclass
class Island:
    """Evolves packings of items with the given `lengths`, which must all be positive."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Seed with best-fit decreasing, so no result is worse than it, and randomized variants."""
        packings = [best_fit_decreasing(self.lengths, self.capacity)]
        while len(packings) < population_size and not self.is_optimal(packings[-1]):
            noise = self.random.uniform(
                1 - _ORDER_NOISE, 1 + _ORDER_NOISE, len(self.lengths)
            )
            order = np.argsort(-self.lengths * noise)
            packings.append(
                best_fit(self.lengths[order], self.capacity)[np.argsort(order)]
            )
        return packings

    def evolve(
        self, packings: list[np.ndarray], size: int, num_children: int
    ) -> list[np.ndarray]:
        """Run steady-state evolution and return the `size` best distinct packings, best first."""
        population = {self.cost(packing): packing for packing in packings}
        for _ in range(num_children):
            ranking = sorted(population)[:size]
            population = {cost: population[cost] for cost in ranking}
            if self.is_optimal(population[ranking[0]]):
                break
            rank_a, rank_b, donor_rank = self.random.integers(len(ranking), size=3)
            parents = (
                population[ranking[min(rank_a, rank_b)]],
                population[ranking[donor_rank]],
            )
            child = self.mutate(self.cross(*parents))
            population[self.cost(child)] = child
        return [population[cost] for cost in sorted(population)[:size]]

    def cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Perform crossover by injecting well-filled donor bins into the receiver.

        Receiver bins that now contain duplicates are removed, and their other items are reinserted
        by best fit. Selection favours donor bins with items from underfilled receiver bins.
        """
        loads = self.fills(receiver)
        donor_loads = self.fills(donor)
        is_well_filled = donor_loads >= np.median(donor_loads)
        receiver_slack = np.bincount(donor, self.capacity - loads[receiver])
        is_injected = self._pick(
            is_well_filled * (receiver_slack + 0.01), _INJECTED_BINS
        )[donor]
        has_duplicate = np.bincount(receiver[is_injected], minlength=len(loads)) > 0
        child = np.where(is_injected, len(loads) + donor, receiver)
        return self._refit(child, displaced=has_duplicate[receiver] & ~is_injected)

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Remove a few bins, sampled by free capacity, and reinsert their items by best fit."""
        is_removed = self._pick(
            self.capacity - self.fills(packing) + 0.01, _DISSOLVED_BINS
        )
        return self._refit(packing, displaced=is_removed[packing])

    def fills(self, packing: np.ndarray) -> np.ndarray:
        """Return the load (total item length) of each bin."""
        return np.bincount(packing, self.lengths).astype(np.int64)

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Rank by fewest bins, then most uneven loads, as a near-empty bin is easier to remove."""
        loads = self.fills(packing)
        return len(loads), -int(loads @ loads)

    def is_optimal(self, packing: np.ndarray) -> bool:
        """Check if the bin count meets the bound set by total length or items over half a bin."""
        length_bound = -(-int(self.lengths.sum()) // self.capacity)
        return packing.max() < max(
            length_bound, np.count_nonzero(2 * self.lengths > self.capacity)
        )

    def _pick(self, weights: np.ndarray, max_samples: int) -> np.ndarray:
        """Return a mask of up to `max_samples` indices, sampled in proportion to their weights."""
        cum_weights = np.cumsum(weights)
        samples = self.random.uniform(
            0, cum_weights[-1], self.random.integers(1, max_samples + 1)
        )
        indices = np.searchsorted(cum_weights[:-1], samples, side="right")
        return np.bincount(indices, minlength=len(weights)) > 0

    def _refit(self, packing: np.ndarray, displaced: np.ndarray) -> np.ndarray:
        loads = np.bincount(packing, self.lengths * ~displaced).astype(np.int64)
        repacked = (np.cumsum(loads > 0, dtype=np.int32) - 1)[packing]
        lengths = self.lengths[displaced]
        repacked[displaced] = best_fit_decreasing(
            lengths, self.capacity, loads[loads > 0]
        )
        return repacked
