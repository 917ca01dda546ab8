"""A single island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing is an array that maps each item to its bin. The genes are the bins, so offspring inherit
whole bins rather than individual item assignments.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

UNPLACED = -1
# Maximum bins injected per crossover, and the number of underfilled bins removed per mutation.
MAX_INJECTED = 12
N_DISSOLVED = 6
# Relative standard deviation of the noise applied to item lengths when sorting.
ORDER_NOISE = 0.05


@dataclass(frozen=True)
class Island:
    """The item lengths, bin capacity and random number generator of one island."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def first_population(self, population_size: int) -> list[np.ndarray]:
        """Build the initial population using best fit with increasingly noisy item orders.

        The first packing is plain best-fit decreasing, so the result is never worse than that.
        """
        empty_packing = np.full(len(self.lengths), UNPLACED)
        return [
            self.best_fit(empty_packing, ORDER_NOISE * i**2)
            for i in range(population_size)
        ]

    def evolve(
        self, packings: Iterable[np.ndarray], population_size: int, n_offspring: int
    ) -> list[np.ndarray]:
        """Evolve the top `population_size` packings, evicting the worst; return them best first."""
        population = dict(self.ranked(packings)[:population_size])
        for _ in range(n_offspring):
            costs = sorted(population)
            recipient_idx, donor_idx = self.random.integers(
                len(costs), size=(2, 2)
            ).min(axis=1)
            child = self.crossover(
                population[costs[recipient_idx]], population[costs[donor_idx]]
            )
            population[self.cost(child)] = child
            if len(population) > population_size:
                del population[max(population)]
        return [population[cost] for cost in sorted(population)]

    def ranked(
        self, packings: Iterable[np.ndarray]
    ) -> list[tuple[tuple[int, int], np.ndarray]]:
        """Return (cost, packing) pairs, best first, breaking ties independently of input order."""
        scored_packings = ((self.cost(packing), packing) for packing in packings)
        return sorted(scored_packings, key=lambda pair: (pair[0], pair[1].tobytes()))

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Score by bin count, then favour uneven loads, as near-empty bins are easier to remove."""
        loads = self.loads(packing)
        return len(loads), -int(loads @ loads)

    def loads(self, packing: np.ndarray) -> np.ndarray:
        """Return the total item length in each bin."""
        return np.bincount(packing - UNPLACED, self.lengths)[1:].astype(np.int64)

    def crossover(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled donor bins into the recipient and best-fit the displaced items.

        Recipient bins that contain an injected item are removed, as are some of the emptiest bins
        as a mutation. Donor bins are sampled from the fuller half, weighted by the free space in
        the recipient bins that hold their items.
        """
        free_space = self.capacity - self.loads(recipient)
        donor_loads = self.loads(donor)
        is_well_filled = donor_loads >= np.median(donor_loads)
        injection_weights = np.bincount(donor, free_space[recipient]) * is_well_filled
        is_injected = self._draw(
            injection_weights, self.random.integers(1, MAX_INJECTED + 1)
        )[donor]
        is_removed = self._draw(free_space**2, N_DISSOLVED)
        is_removed[recipient[is_injected]] = True
        child = np.where(is_removed[recipient], UNPLACED, recipient)
        child[is_injected] = len(free_space) + donor[is_injected]
        return self.best_fit(child, ORDER_NOISE * self.random.integers(2))

    def best_fit(self, partial_packing: np.ndarray, noise: float = 0.0) -> np.ndarray:
        """Assign each unplaced item, longest first, to the bin where it fits most tightly."""
        is_used = np.bincount(partial_packing - UNPLACED) > 0
        is_used[0] = False
        packing = (np.cumsum(is_used) + UNPLACED)[partial_packing - UNPLACED]
        items = np.flatnonzero(packing == UNPLACED)
        noisy_lengths = self.lengths[items] * (
            1 + noise * self.random.standard_normal(len(items))
        )
        items = items[np.argsort(-noisy_lengths, kind="stable")]

        # Encode each open bin as one integer, free space * radix + bin ID, for binary search.
        radix = len(self.lengths)
        free_space = self.capacity - self.loads(packing)
        candidate_bins = np.flatnonzero(
            free_space >= self.lengths[items].min(initial=self.capacity)
        )
        open_bins = np.sort(
            free_space[candidate_bins] * radix + candidate_bins
        ).tolist()
        n_bins = len(free_space)
        assignments = []
        for scaled_length in (self.lengths[items] * radix).tolist():
            idx = bisect_left(open_bins, scaled_length)
            if idx < len(open_bins):
                encoded_bin = open_bins.pop(idx)
            else:
                encoded_bin = self.capacity * radix + n_bins
                n_bins = n_bins + 1
            assignments.append(encoded_bin % radix)
            insort(open_bins, encoded_bin - scaled_length)
        packing[items] = assignments
        return packing

    def _draw(self, weights: np.ndarray, n_samples: int) -> np.ndarray:
        """Return a mask of up to `n_samples` indices, sampled by weight without replacement."""
        sampling_keys = weights / self.random.standard_exponential(len(weights))
        cutoff_idx = max(len(sampling_keys) - n_samples, 0)
        return (
            sampling_keys >= np.partition(sampling_keys, cutoff_idx)[cutoff_idx]
        ) & (weights > 0)
