"""Linear-time suffix array construction with GSACA (Baier, 2016), without recursion or alphabet renaming.

The longest Lyndon prefix of a suffix ends where the next smaller suffix starts. Phase 1 sorts the suffixes into
groups with equal Lyndon prefixes and computes each suffix's previous smaller suffix. Phase 2 follows those pointers
to induce the order within each group.
"""

from collections import Counter, defaultdict

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order."""
    size = len(symbols)
    symbol_order = np.argsort(symbols, kind="stable")
    # The empty suffix sorts to position 0. A group's id is its first position in the order.
    order = np.concatenate([[size], symbol_order])
    initial_group_ids = np.append(
        np.searchsorted(symbols[symbol_order], symbols) + 1, 0
    )
    group_ids, prev_smaller = _build_lyndon_groups(order, initial_group_ids)
    return np.array(_induce_suffix_order(group_ids, prev_smaller)[1:], np.int64)


def _build_lyndon_groups(
    symbol_order: np.ndarray, initial_group_ids: np.ndarray
) -> tuple[list[int], list[int]]:
    """Return each suffix's final group id and its previous smaller suffix (-1 if there is none).

    Groups are processed in descending order. A processed group's prefix extends the prefix of each member's previous
    smaller suffix, which therefore moves into a new group at the end of its old one.
    """
    order = symbol_order.tolist()
    positions = np.argsort(symbol_order).tolist()
    group_ids = initial_group_ids.tolist()
    group_sizes = np.bincount(initial_group_ids, minlength=len(order)).tolist()
    prev_smaller = [-1] * len(order)

    def move_to_new_groups(suffixes: list[int]) -> None:
        for suffix in suffixes:
            old_group = group_ids[suffix]
            group_sizes[old_group] -= 1
            last_pos = old_group + group_sizes[old_group]
            current_pos = positions[suffix]
            displaced = order[last_pos]
            order[current_pos], order[last_pos] = displaced, suffix
            positions[displaced], positions[suffix] = current_pos, last_pos
        for suffix in suffixes:
            group_ids[suffix] += group_sizes[group_ids[suffix]]
        for suffix in suffixes:
            group_sizes[group_ids[suffix]] += 1

    end = len(order)
    while end > 1:
        start, parents = group_ids[order[end - 1]], []
        for suffix in sorted(order[start:end]):
            prev = suffix - 1
            while prev >= 0 and group_ids[prev] >= start:
                prev = prev_smaller[prev]
            if prev >= 0:
                prev_smaller[suffix] = prev
                parents.append(prev)
        if len(parents) < 2 or len(set(parents)) == len(parents):
            move_to_new_groups(parents)
        else:
            for bucket in _group_by_repeat_count(parents):
                move_to_new_groups(bucket)
        end = start
    return group_ids, prev_smaller


def _group_by_repeat_count(parents: list[int]) -> list[list[int]]:
    """Bucket suffixes by how often the processed prefix follows them, highest count first, as those sort highest."""
    buckets = defaultdict(list)
    for parent, count in Counter(parents).items():
        buckets[count].append(parent)
    return [buckets[count] for count in sorted(buckets, reverse=True)]


def _induce_suffix_order(group_ids: list[int], prev_smaller: list[int]) -> list[int]:
    """Scan upward from the empty suffix, appending to their groups the suffixes whose Lyndon prefix ends at each."""
    order = [len(group_ids) - 1] * len(group_ids)
    next_slot = list(range(len(group_ids)))
    for suffix in order:
        prev = suffix - 1
        while prev >= 0 and (group_id := group_ids[prev]):
            order[next_slot[group_id]] = prev
            next_slot[group_id] += 1
            group_ids[prev] = 0
            prev = prev_smaller[prev]
    return order
