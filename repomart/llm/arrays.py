"""Vectorized helpers for flattened ragged arrays, where list ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to uint64 values. The mapping is bijective and platform-independent."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate(
        ([0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)])
    )


def histograms(
    list_indices: np.ndarray, values: np.ndarray, n_lists: int, n_values: int
) -> np.ndarray:
    """Return a matrix of value counts with one row per list."""
    return np.bincount(
        list_indices * n_values + values, minlength=n_lists * n_values
    ).reshape(n_lists, n_values)


def window_hashes(
    values: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each sliding window of ``width`` 64-bit hashes within a list. Returns the hashes and window starts."""
    n_windows = max(len(values) - width + 1, 0)
    rolling_hashes = np.zeros(n_windows, np.uint64)
    for shift in range(width):
        rolling_hashes = (
            rolling_hashes * GOLDEN_GAMMA + values[shift : shift + n_windows]
        )
    starts = concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))
    return mix64(rolling_hashes[starts]), starts
