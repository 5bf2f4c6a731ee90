"""Sliding-window hashes and exact window ids, implemented in NumPy."""

import numpy as np

# Odd 64-bit multipliers: the golden ratio, and the first constant of SplitMix64.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values."""
    mixed = values * _GOLDEN_GAMMA
    mixed ^= mixed >> np.uint64(29)
    mixed *= _SPLITMIX_MULTIPLIER
    return mixed


def window_hashes(values: np.ndarray, width: int, covered: int = 1) -> np.ndarray:
    """Compute a 64-bit hash of every window of ``width`` elements, in O(log width) passes.

    Each of the uint64 ``values`` represents the ``covered`` elements starting at its position.
    """
    while covered < width:
        step = min(covered, width - covered)
        values = mix64(values[:-step]) + values[step:]
        covered += step
    return mix64(values)


def exact_window_ids(ids: np.ndarray, width: int) -> np.ndarray:
    """Assign an id to every window of ``width`` elements, equal if and only if the windows are."""
    ids, covered = ids.astype(np.int64), 1
    while covered < width:
        step = min(covered, width - covered)
        ids = np.unique(ids[:-step] << 32 | ids[step:], return_inverse=True)[1]
        covered += step
    return ids


def window_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the minimum in every window of ``width`` hashes.

    Only the high 32 bits are compared, and ties go to the first position.
    """
    minima = hashes & ~_LOW_32_MASK
    minima |= np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return minima.astype(np.uint32)
