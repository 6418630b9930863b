"""NumPy utilities for ragged arrays, stored as flat values plus offsets. All ranges are half-open."""

import numpy as np

# The golden-ratio increment and the two multipliers of the SplitMix64 generator.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

LOW_32_MASK = 0xFFFFFFFF


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive elements with equal keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def split_ranges(
    starts: np.ndarray, ends: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split ranges evenly into parts of at most ``max_length``. Return each part's range index, start and end."""
    n_parts = -((starts - ends) // max_length)
    range_idx = parent_indices(lengths_to_offsets(n_parts))
    part_idx = expand_ranges(np.zeros_like(n_parts), n_parts)
    start = starts[range_idx]
    length = (ends - starts)[range_idx]
    n_parts = n_parts[range_idx]
    return (
        range_idx,
        start + length * part_idx // n_parts,
        start + length * (part_idx + 1) // n_parts,
    )


def coverage_depth(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Count the ranges covering each of ``size`` positions."""
    return np.cumsum(
        np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    )[:size]


def sliding_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    for multiplier in _MIX_MULTIPLIERS:
        values = values ^ (values >> 31)
        values *= multiplier
    return values


def range_hashes(
    values: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
) -> np.ndarray:
    """Compute a position-independent 64-bit polynomial hash of each range of unsigned values."""
    prefix_sums = _powers(_HASH_BASE, len(values) + 1)
    prefix_sums[1:] *= values + np.uint64(1)
    np.cumsum(prefix_sums, out=prefix_sums)
    return mix64(
        (prefix_sums[ends] - prefix_sums[starts])
        * _powers(pow(_HASH_BASE, -1, 1 << 64), len(prefix_sums))[starts]
    )


def ngram_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Hash each n-gram of ``length`` consecutive values."""
    return range_hashes(
        values, slice(max(len(values) - length + 1, 0)), slice(length, None)
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))
