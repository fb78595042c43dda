"""NumPy utilities for ragged arrays: many short segments concatenated into one flat array."""

import numpy as np

# SplitMix64 constants: the increment and the finalizer multipliers.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers with a bijective mixer in which every input bit affects all 64 output bits."""
    values = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    return values ^ (values >> np.uint64(31))


def salt_hashes(hashes: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Salt hashes so that equal hashes stay equal only if their salts, such as row numbers, also match."""
    return hashes + salts.astype(np.uint64) * GOLDEN_GAMMA


def segment_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return the position of each element within its segment."""
    offsets = segment_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive stop indices of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def coverage_mask(starts: np.ndarray, stops: np.ndarray, length: int) -> np.ndarray:
    """Return a boolean mask of size ``length`` marking the positions covered by at least one range."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        stops, minlength=length + 1
    )
    return np.cumsum(deltas[:length]) > 0


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    return np.unique(values, return_counts=True)


def find_in_sorted(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in the ascending array ``sorted_keys``, or ``len(sorted_keys)`` if absent."""
    indices = np.searchsorted(sorted_keys, values)
    if len(sorted_keys):
        indices[sorted_keys.take(indices, mode="clip") != values] = len(sorted_keys)
    return indices
