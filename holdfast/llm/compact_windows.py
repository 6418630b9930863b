"""Compact windows (Feng and Deng, 2021): represent the min-hashes of all passages of a text as a few intervals.

In the Cartesian tree of a text's token hashes, each node is the minimum of its subtree's range. Every passage
within that range that contains the node has it as its min-hash, so one window represents them all. Subtrees
shorter than a passage are pruned, which leaves about two windows per passage length.
"""

from typing import NamedTuple

import numpy as np

from holdfast.llm.arrays import LOW_32_MASK, expand_ranges, mix64, lengths_to_offsets

FALLBACK_HASH_BIT = np.uint64(1 << 63)


class CompactWindows(NamedTuple):
    """Passages starting in ``[low, high)`` share the min-hash ``signature``, located at position ``centre``."""

    signature: np.ndarray
    centre: np.ndarray
    low: np.ndarray
    high: np.ndarray


def compact_windows(
    tokens: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int, hashes: int
) -> CompactWindows:
    """Compute the windows for all passages of ``length`` tokens in the given ranges, using ``hashes`` hash functions.

    For each hash function, every passage belongs to exactly one window. Ties go to the leftmost token,
    and tokens with ``FALLBACK_HASH_BIT`` set rank after all others.
    """
    positions = np.arange(len(tokens), dtype=np.uint64)
    token_keys = tokens >> 32 << 32
    occurrences = np.sort(token_keys | positions)
    fixed_bits = (tokens & FALLBACK_HASH_BIT) | positions
    windows = []
    for seed in mix64(np.arange(1, hashes + 1, dtype=np.uint64)):
        ranks = np.append(
            (mix64(token_keys ^ seed) >> 33 << 32) | fixed_bits, np.uint64(0)
        )
        left, centre, right = _build_cartesian_tree(
            ranks, token_keys, occurrences, starts, ends, length
        )
        low = np.maximum(left, centre - length + 1)
        high = np.minimum(centre, right - length) + 1
        windows.append(
            np.array([mix64(tokens[centre] ^ seed).view(np.int64), centre, low, high])[
                :, low < high
            ]
        )
    return CompactWindows(*np.concatenate(windows, axis=1))


def sliding_overlap(
    left_tokens: np.ndarray, right_tokens: np.ndarray, length: int
) -> np.ndarray:
    """Return the multiset intersection size of two sequences for each sliding window of ``length`` tokens.

    Tokens must be small integers. Each occurrence emits one event on entering the window and one on exiting it.
    Sweeping the events token by token gives the changes in the minimum of that token's two counts.
    """
    n_tokens = len(left_tokens)
    shift = (n_tokens + length).bit_length() + 2
    positions = np.arange(n_tokens)
    events = [
        (tokens << shift)
        | ((positions + is_exit * length) << 2)
        | (side << 1)
        | is_exit
        for side, tokens in enumerate((left_tokens, right_tokens))
        for is_exit in (0, 1)
    ]
    events = np.sort(np.concatenate(events))
    count_deltas = 1 - 2 * (events & 1)
    is_right = (events >> 1) & 1
    overlap = np.minimum(
        np.cumsum(count_deltas * is_right), np.cumsum(count_deltas * (1 - is_right))
    )
    overlap_deltas = np.bincount(
        (events & ((1 << shift) - 1)) >> 2,
        np.diff(overlap, prepend=0),
        n_tokens + length,
    )
    return np.cumsum(overlap_deltas)[length - 1 : -1].astype(np.int64)


def _build_cartesian_tree(
    ranks: np.ndarray,
    token_keys: np.ndarray,
    occurrences: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    length: int,
) -> np.ndarray:
    """Return each node's range and position, building the trees of all texts together, level by level.

    Each range is split at all occurrences of its minimum token at once, so repetitive text does not deepen the tree.
    """
    nodes = [np.zeros((3, 0), np.int64)]
    while (fits_passage := right - left >= length).any():
        left = np.sort(left[fits_passage])
        right = np.sort(right[fits_passage])
        root = (
            np.minimum.reduceat(
                ranks[: right[-1] + 1], np.column_stack([left, right]).ravel()
            )[::2]
            & LOW_32_MASK
        )
        first = np.searchsorted(occurrences, token_keys[root] | root)
        counts = (
            np.searchsorted(occurrences, token_keys[root] | right.astype(np.uint64))
            - first
        )
        centre = (occurrences[expand_ranges(first, counts)] & LOW_32_MASK).astype(
            np.int64
        )
        offsets = lengths_to_offsets(counts)
        subrange_starts = np.roll(centre, 1) + 1
        subrange_starts[offsets[:-1]] = left
        nodes.append(np.array([subrange_starts, centre, np.repeat(right, counts)]))
        left = np.concatenate([subrange_starts, centre[offsets[1:] - 1] + 1])
        right = np.concatenate([centre, right])
    return np.concatenate(nodes, axis=1)
