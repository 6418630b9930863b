"""Segment words into SentencePiece BPE pieces using a lattice of all vocabulary matches.

The words are concatenated and indexed by a suffix array. Binary search finds each piece's range of occurrences.
These form the lattice edges, which are sorted by position and relaxed from left to right.

A BPE score is a merge rank, not a log probability, so the highest-scoring path is not the model's encoding. The
encoding is the unique path on which all adjacent pieces are compatible, meaning they remain separate when encoded
together. An edge is therefore relaxed only if it is compatible with the incoming edge at its start position.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from holdfast.llm.arrays import (
    coverage_depth,
    expand_ranges,
    mix64,
    parent_indices,
    run_offsets,
)

_NO_MERGE_PRIORITY = np.iinfo(np.int32).max
_MEMO_BITS = 18
# Relaxation is vectorized across segments for this many leading characters of each segment.
_MIN_VECTORIZED_WORDS = 256


@dataclass(frozen=True)
class MergeRules:
    """The pieces reachable through BPE merges and their merge histories, indexed by piece id.

    Before merge step s, a piece's first symbol has ``heads[id, s]`` characters and its last has ``tails[id, s]``.
    The step's priority is ``steps[id, s]``; lower values merge first. Out-of-vocabulary characters map to ``unknown``.
    """

    spellings: np.ndarray
    ids: np.ndarray
    priorities: np.ndarray
    steps: np.ndarray
    heads: np.ndarray
    tails: np.ndarray
    unknown: int

    @classmethod
    def of(
        cls, vocab: Mapping[str, int], scores: np.ndarray, unk_id: int
    ) -> "MergeRules":
        priorities = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
        priorities[unk_id] = _NO_MERGE_PRIORITY
        priority_by_piece = dict(zip(vocab, priorities[list(vocab.values())].tolist()))
        histories = {
            piece: history
            for piece in sorted(vocab)
            if (history := _merge_history(piece, priority_by_piece))
        }

        table = np.ones((len(scores), max(map(len, histories)), 3), np.int32)
        table[:, :, 0] = _NO_MERGE_PRIORITY
        for piece, history in histories.items():
            table[vocab[piece]] = history + history[-1:] * (
                table.shape[1] - len(history)
            )
        steps = table[:, :, 0].copy()
        heads = table[:, :, 1].astype(np.int16)
        tails = table[:, :, 2].astype(np.int16)
        reachable_ids = np.array([vocab[piece] for piece in histories], np.int32)
        return cls(
            np.array(list(histories)),
            reachable_ids,
            priorities,
            steps,
            heads,
            tails,
            unk_id,
        )

    @property
    def longest(self) -> int:
        return self.steps.shape[1]

    @property
    def sizes(self) -> np.ndarray:
        return self.heads[:, -1]


class Lattice:
    """All piece matches in a batch of words. ``pieces[position, size]`` is a piece id, or the unknown id if none."""

    def __init__(self, rules: MergeRules, code_points: np.ndarray, offsets: np.ndarray):
        self.rules = rules
        self.sizes = rules.sizes.astype(np.int64)
        start, piece = _occurrences(rules, code_points)
        within_word = (
            start + self.sizes[piece] <= offsets[1:][parent_indices(offsets)][start]
        )
        start = start[within_word]
        piece = piece[within_word]
        self.pieces = np.full(
            (len(code_points), rules.longest + 2), rules.unknown, np.int32
        )
        self.pieces[start, self.sizes[piece]] = piece
        oov_positions = np.flatnonzero(self.pieces[:, 1] == rules.unknown)
        self.start = np.concatenate([start, oov_positions])
        self.piece = np.concatenate([piece, np.full(len(oov_positions), rules.unknown)])
        self.verdicts = np.full(1 << _MEMO_BITS, -1)

    def path(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and id of each piece in the encoding, in order."""
        n_chars = len(self.pieces)
        # Positions that no edge spans split the lattice into independent segments, which are relaxed in one batch.
        is_boundary = (
            coverage_depth(
                self.start + 1, self.start + self.sizes[self.piece], n_chars + 1
            )
            == 0
        )
        boundaries = np.flatnonzero(is_boundary)
        rel_pos = expand_ranges(
            np.zeros(len(boundaries) - 1, np.int64), np.diff(boundaries)
        )
        rel_pos = rel_pos.astype(np.min_scalar_type(rel_pos.max(initial=0)))[self.start]
        order = np.argsort(rel_pos, kind="stable")
        starts = self.start[order]
        pieces = self.piece[order]
        offsets = run_offsets(rel_pos[order])[: _MIN_VECTORIZED_WORDS + 1]
        incoming = np.zeros(n_chars + 1, np.int64)
        for low, high in zip(offsets, offsets[1:]):
            start, piece = starts[low:high], pieces[low:high]
            relaxed = (
                self._stay_apart(incoming[start], piece, start) if low else slice(None)
            )
            incoming[(start + self.sizes[piece])[relaxed]] = piece[relaxed]
        self._relax_singly(starts[offsets[-1] :], pieces[offsets[-1] :], incoming)

        on_path = np.zeros(n_chars + 1, bool)
        end = boundaries[1:]
        while len(end):
            on_path[end] = True
            end = end - self.sizes[incoming[end]]
            end = end[~is_boundary[end]]
        end = np.flatnonzero(on_path)
        return end - self.sizes[incoming[end]], incoming[end]

    def _relax_singly(
        self, starts: np.ndarray, pieces: np.ndarray, incoming: np.ndarray
    ) -> None:
        """Relax the remaining edges of the few very long segments one by one, as NumPy call overhead would dominate."""
        sizes = memoryview(self.sizes)
        incoming = memoryview(incoming)
        cache = {}
        for start, piece in zip(memoryview(starts), memoryview(pieces)):
            if (pair := (incoming[start], piece)) not in cache:
                (cache[pair],) = self._stay_apart(*np.array([*pair, start])[:, None])
            if cache[pair]:
                incoming[start + sizes[piece]] = piece

    def _stay_apart(
        self, left: np.ndarray, right: np.ndarray, boundary: np.ndarray
    ) -> np.ndarray:
        """Check pair compatibility, memoizing ``_replay`` in a direct-mapped cache of pairs and their results."""
        pairs = left * len(self.sizes) + right
        slots = (mix64(pairs.view(np.uint64)) >> (64 - _MEMO_BITS)).view(np.int64)
        entries = self.verdicts[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pairs)):
            unique_pairs, first, inverse = np.unique(
                pairs[misses], return_index=True, return_inverse=True
            )
            first = misses[first]
            entries[misses] = (
                2 * unique_pairs
                + self._replay(left[first], right[first], boundary[first])
            )[inverse]
            self.verdicts[slots[misses]] = entries[misses]
        return entries & 1 == 1

    def _replay(
        self, left: np.ndarray, right: np.ndarray, boundary: np.ndarray
    ) -> np.ndarray:
        """Replay the merges of adjacent pieces in order. Return true where no cross-boundary merge takes precedence."""
        rules = self.rules
        is_compatible = np.ones(len(left), bool)
        active = np.arange(len(left))
        left_step = right_step = np.zeros(len(left), np.int64)
        while len(active):
            left_rank = rules.steps[left[active], left_step]
            right_rank = rules.steps[right[active], right_step]
            tail = rules.tails[left[active], left_step]
            head = rules.heads[right[active], right_step]
            cross_rank = rules.priorities[
                self.pieces[
                    boundary[active] - tail, np.minimum(tail + head, rules.longest + 1)
                ]
            ]
            # Priority ties go to the leftmost merge.
            merged = (cross_rank < left_rank) & (cross_rank <= right_rank)
            left_first = left_rank <= right_rank
            is_compatible[active[merged]] = False
            pending = ~merged & (np.minimum(left_rank, right_rank) < _NO_MERGE_PRIORITY)
            left_step = (left_step + left_first)[pending]
            right_step = (right_step + ~left_first)[pending]
            active = active[pending]
        return is_compatible


def _merge_history(
    piece: str, priority_by_piece: Mapping[str, int]
) -> list[tuple[int, int, int]]:
    """Return each merge's priority and the first and last symbol lengths before it; empty for unreachable pieces."""
    symbols, history = list(piece), []
    while len(symbols) > 1:
        priorities = [
            priority_by_piece.get(left + right, _NO_MERGE_PRIORITY)
            for left, right in zip(symbols, symbols[1:])
        ]
        if (priority := min(priorities)) == _NO_MERGE_PRIORITY:
            return []
        history.append((priority, len(symbols[0]), len(symbols[-1])))
        merge_idx = priorities.index(priority)
        symbols[merge_idx : merge_idx + 2] = [
            symbols[merge_idx] + symbols[merge_idx + 1]
        ]
    return [*history, (_NO_MERGE_PRIORITY, len(piece), len(piece))]


def _occurrences(
    rules: MergeRules, code_points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and piece id of every vocabulary match."""
    suffix_array = _build_partial_suffix_array(code_points, rules.longest)
    prefixes = sliding_window_view(
        np.pad(code_points, (0, rules.longest)), rules.longest
    )[suffix_array]
    prefixes = prefixes.view(f"U{rules.longest}").ravel()
    low = np.searchsorted(prefixes, rules.spellings)
    high = np.searchsorted(
        prefixes,
        np.strings.ljust(rules.spellings, rules.longest, chr(0x10FFFF)),
        side="right",
    )
    return suffix_array[expand_ranges(low, high - low)], np.repeat(
        rules.ids, high - low
    )


def _build_partial_suffix_array(
    code_points: np.ndarray, prefix_length: int
) -> np.ndarray:
    """Build a suffix array sorted on at least the first ``prefix_length`` characters, using prefix doubling."""
    ranks = code_points.astype(np.int64) + 1
    ranked_length = 1
    while ranked_length < prefix_length:
        if ranks.max(initial=0) >= 1 << 31:
            ranks = np.unique(ranks, return_inverse=True)[1] + 1
        ranks = (
            ranks * (ranks.max(initial=0) + 1)
            + np.pad(ranks, (0, ranked_length))[ranked_length:]
        )
        ranked_length *= 2
    return np.argsort(ranks)
