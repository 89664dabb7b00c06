"""One island of a grouping genetic algorithm for bin packing, based on Falkenauer (1996).

Each gene is a whole bin. A packing is stored as the bin index of each item, with contiguous indices starting at 0.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

BIN_DTYPE = np.dtype("<i4")

_INJECTED_BINS = 4
_EMPTIED_BINS = 4
_PERTURBED_BINS = 24


@dataclass
class Island:
    """A bin packing instance with its own random number generator, so that each island searches independently."""

    sizes: np.ndarray
    capacity: int
    random: np.random.Generator

    def found(self, population: int) -> list[np.ndarray]:
        """Create the initial population from best-fit decreasing and variants with slightly perturbed item orders."""
        unassigned = np.full(len(self.sizes), -1, BIN_DTYPE)
        return [
            self._best_fit(unassigned, disorder=0.01 * variant)
            for variant in range(population)
        ]

    def evolve(
        self, packings: list[np.ndarray], population: int, children: int
    ) -> list[np.ndarray]:
        """Return the evolved population, sorted by cost. Each child replaces its first parent if it is no worse."""
        packings = sorted(packings, key=self.cost)[:population]
        costs = [self.cost(packing) for packing in packings]
        lower_bound = self.fewest_possible()
        for _ in range(children):
            if min(costs)[0] == lower_bound:
                break
            parent_idx = min(
                self.random.integers(len(packings), size=2), key=costs.__getitem__
            )
            child = self._child(
                packings[parent_idx],
                donor=packings[self.random.integers(len(packings))],
            )
            if (cost := self.cost(child)) <= costs[parent_idx]:
                packings[parent_idx], costs[parent_idx] = child, cost
        return sorted(packings, key=self.cost)

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return the bin count and the negated sum of squared loads. Lower is better.

        Ties on bin count favour uneven loads, which are closer to emptying a bin.
        """
        loads = self._loads(packing)
        return len(loads), -int(loads @ loads)

    def fewest_possible(self) -> int:
        """Return a lower bound on the bin count, from the total size and the number of items over half a bin."""
        return int(
            max(
                -(-self.sizes.sum() // self.capacity),
                (2 * self.sizes > self.capacity).sum(),
            )
        )

    def _child(self, parent: np.ndarray, donor: np.ndarray) -> np.ndarray:
        loads = self._loads(parent)
        # Crossover: inject donor bins that are fuller than the parent's bin for at least one of their items.
        improved_items = np.flatnonzero(self._loads(donor)[donor] > loads[parent])
        is_injected = np.isin(donor, donor[self._some(improved_items, _INJECTED_BINS)])
        # Remove the parent's bins that now contain duplicates, leaving their other items unassigned.
        is_removed = np.zeros(len(loads), bool)
        is_removed[parent[is_injected]] = True
        # Mutation: also remove a sample of the least loaded bins and a sample of all bins with spare capacity.
        open_bins = np.flatnonzero(loads < self.capacity)
        least_loaded = open_bins[
            np.argsort(loads[open_bins], kind="stable")[:_PERTURBED_BINS]
        ]
        is_removed[self._some(least_loaded, _EMPTIED_BINS)] = True
        is_removed[self._some(open_bins, _PERTURBED_BINS)] = True
        child = np.where(
            is_injected, len(loads) + donor, np.where(is_removed[parent], -1, parent)
        )
        return self._best_fit(child, disorder=0.05 * self.random.random())

    def _best_fit(self, packing: np.ndarray, disorder: float) -> np.ndarray:
        """Pack the unassigned items by best-fit decreasing, with ``disorder`` adding noise to the sort order."""
        packing, is_assigned = packing.astype(BIN_DTYPE), packing >= 0
        loads = np.bincount(packing[is_assigned], self.sizes[is_assigned]).astype(
            np.int64
        )
        packing[is_assigned] = (np.cumsum(loads > 0) - 1)[packing[is_assigned]]
        residuals = self.capacity - loads[loads > 0]
        # Keep open bins sorted as ``residual * stride + bin_idx`` so that binary search finds the best fit.
        n_bins, stride = len(residuals), len(packing)
        open_bins = np.sort(
            (residuals * stride + np.arange(n_bins))[residuals > 0]
        ).tolist()
        items = np.flatnonzero(~is_assigned)
        items = items[
            np.argsort(
                -self.sizes[items] * self.random.normal(1, disorder, len(items)),
                kind="stable",
            )
        ]
        for item, size in zip(items.tolist(), self.sizes[items].tolist()):
            best_fit_pos = bisect_left(open_bins, size * stride)
            if best_fit_pos < len(open_bins):
                residual, bin_idx = divmod(open_bins.pop(best_fit_pos), stride)
            else:
                residual = self.capacity
                bin_idx = n_bins
                n_bins = n_bins + 1
            packing[item] = bin_idx
            if residual > size:
                insort(open_bins, (residual - size) * stride + bin_idx)
        return packing

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing, self.sizes).astype(np.int64)

    def _some(self, values: np.ndarray, max_samples: int) -> np.ndarray:
        return (
            self.random.choice(values, self.random.integers(max_samples + 1))
            if len(values)
            else values
        )
