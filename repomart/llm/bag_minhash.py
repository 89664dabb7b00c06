"""BagMinHash signatures (Ertl, 2018) and exact weighted Jaccard similarity for bags (multisets) of word shingles.

A shingle's weight is its occurrence count. Each unit of weight generates points from a Poisson process seeded only
by the shingle and the unit, and each point is assigned to a random signature component. Each component keeps the
point with the earliest arrival time. Two bags match on a component if and only if the earliest point of their union
comes from a shared unit, which happens with probability equal to their weighted Jaccard similarity.

The processes are hierarchical to keep high-weight shingles cheap: one process covers each of the weight ranges
(0, 1], (1, 2], (2, 4], (4, 8] and so on, and additional random bits assign each of its points to a single unit.
A process terminates once its arrival time exceeds that of every component in its bag's signature.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash

from repomart.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    parent_indices,
    concat_ranges,
    run_offsets,
    window_hashes,
)
from repomart.llm.text import SPACE, lower_case_words

_WORD_CHARACTERS = ~SPACE
_LOW_HALF = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class ShingleBags:
    """Sorted shingle hashes for each text in a batch, including duplicates, with per-text offsets in ``bounds``."""

    shingles: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> Self:
        """Shingle lowercased, whitespace-delimited words. A text of fewer than ``width`` words yields one shingle."""
        words = lower_case_words(texts, _WORD_CHARACTERS)
        padding = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
        padded_offsets = lengths_to_offsets(words.counts + padding)
        padded_hashes = np.insert(
            words.hashes(), np.repeat(words.bounds[1:], padding), 0
        )
        shingles, starts = window_hashes(padded_hashes, padded_offsets, width)
        bags = cls(shingles, np.searchsorted(starts, padded_offsets))
        for bag in bags._each():
            bag.sort()
        return bags

    @property
    def sizes(self) -> np.ndarray:
        """The total weight of each bag."""
        return np.diff(self.bounds)

    def fingerprints(self) -> list[bytes]:
        """Return a 128-bit content hash of each bag."""
        return [xxhash.xxh3_128_digest(bag.tobytes()) for bag in self._each()]

    def signatures(self, length: int) -> np.ndarray:
        """Compute the signature matrix, with one row of ``length`` independent components per bag."""
        offsets = self._runs()
        weights = np.diff(offsets)
        n_ranges = np.frexp(weights - 1)[1] + 1
        shingle_idx = parent_indices(lengths_to_offsets(n_ranges))
        levels = concat_ranges(0, n_ranges)
        range_starts = (1 << levels) >> 1
        seeds = mix64(self.shingles[offsets[shingle_idx]] + levels.astype(np.uint64))
        bag_idx = parent_indices(self.bounds)[offsets[shingle_idx]]
        units = np.maximum(range_starts, 1)
        return _sample_earliest_points(
            bag_idx,
            seeds,
            units,
            weights[shingle_idx] - range_starts,
            (len(self.sizes), length),
        )

    def classes(self, threshold: float) -> np.ndarray:
        """Label each bag with the lowest bag index in its connected component.

        Two bags are linked if their exact weighted Jaccard similarity is at least ``threshold``.
        """
        bitsets, sizes = self._shared_units(), self.sizes
        labels = np.arange(len(sizes))
        for i in range(1, len(sizes)):
            overlap = np.bitwise_count(bitsets[:i] & bitsets[i]).sum(
                axis=1, dtype=np.int64
            )
            neighbor_labels = labels[:i][
                overlap / np.maximum(sizes[:i] + sizes[i] - overlap, 1) >= threshold
            ]
            if len(neighbor_labels):
                labels[np.isin(labels, neighbor_labels)] = labels[i] = (
                    neighbor_labels.min()
                )
        return labels

    def _each(self) -> list[np.ndarray]:
        return np.split(self.shingles, self.bounds[1:-1])

    def _runs(self) -> np.ndarray:
        """Return the offsets that delimit runs of identical shingles within each bag."""
        return run_offsets(
            self.shingles + parent_indices(self.bounds).astype(np.uint64) * GOLDEN_GAMMA
        )

    def _shared_units(self) -> np.ndarray:
        """Return a bitset per bag of the units (n-th occurrence of a shingle) that it shares with another bag."""
        units = (
            self.shingles
            + concat_ranges(0, np.diff(self._runs())).astype(np.uint64) * GOLDEN_GAMMA
        )
        unit_ids = pa.array(units).dictionary_encode().indices.to_numpy()
        is_shared = np.bincount(unit_ids) > 1
        bit_idx = (np.cumsum(is_shared) - 1)[unit_ids][is_shared[unit_ids]]
        bitsets = np.zeros(
            (len(self.sizes), np.count_nonzero(is_shared) // 64 + 1), np.uint64
        )
        bag_idx = parent_indices(self.bounds)[is_shared[unit_ids]]
        np.bitwise_or.at(
            bitsets, (bag_idx, bit_idx // 64), 1 << (bit_idx % 64).astype(np.uint64)
        )
        return bitsets


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature. Keys are salted by band index to keep different bands distinct."""
    keys = np.arange(n_bands, dtype=np.uint64) * GOLDEN_GAMMA
    for components in np.split(signatures, signatures.shape[1] // n_bands, axis=1):
        keys = mix64(keys + components)
    return keys.view(np.int64)


def _sample_earliest_points(
    bag_idx: np.ndarray,
    seeds: np.ndarray,
    units: np.ndarray,
    units_in_bag: np.ndarray,
    shape: tuple[int, int],
) -> np.ndarray:
    """Simulate all Poisson processes in vectorized steps and return the ID of each component's earliest point.

    A point packs its arrival time in the high 32 bits and its ID in the low 32 bits, so a minimum preserves both.
    """
    min_points = np.full(shape, np.iinfo(np.uint64).max)
    elapsed = np.zeros(len(bag_idx), np.float32)
    n_drawn = 0
    while len(bag_idx):
        # Grow the batch size, since small bags have few processes that each need many points.
        batch_size = 1 + n_drawn // 4
        random_bits = mix64(
            seeds
            + np.arange(n_drawn + 1, n_drawn + batch_size + 1, dtype=np.uint64)[:, None]
            * GOLDEN_GAMMA
        )
        interarrivals = (
            -np.log1p((random_bits >> 32).view(np.int64) * -(2.0**-32)) / units
        ).astype(np.float32)
        interarrivals[0] += elapsed
        times, point_ids = (
            np.cumsum(interarrivals, axis=0) if batch_size > 1 else interarrivals
        ), random_bits & _LOW_HALF
        points = times.view(np.uint32).astype(np.uint64) << 32 | point_ids
        last_points = points[-1].copy()

        partial_idx = np.flatnonzero(units_in_bag < units)
        unit_idx = mix64(random_bits[:, partial_idx]).view(np.int64) & (
            units[partial_idx] - 1
        )
        points[:, partial_idx] = np.where(
            unit_idx < units_in_bag[partial_idx],
            points[:, partial_idx],
            np.iinfo(np.uint64).max,
        )
        component_idx = (point_ids * shape[1] >> 32).view(np.int64)
        np.minimum.at(
            min_points.ravel(),
            (bag_idx * shape[1] + component_idx).ravel(),
            points.ravel(),
        )

        active_idx = np.flatnonzero(
            last_points <= (min_points.max(axis=1) | _LOW_HALF)[bag_idx]
        )
        bag_idx, seeds, units, units_in_bag, elapsed = (
            arr[active_idx] for arr in (bag_idx, seeds, units, units_in_bag, times[-1])
        )
        n_drawn += batch_size
    return min_points & _LOW_HALF
