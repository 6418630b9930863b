"""Query planning for Hamming-distance search using the general pigeonhole principle (Qin et al., 2018).

Split the 64 bits into m partitions and assign them thresholds, each at least -1, that sum to ``distance - m + 1``.
Two fingerprints within ``distance`` are then within the threshold on at least one partition. Any such allocation is
exact, so each fingerprint uses the one with the lowest estimated cost; -1 lets it skip an unselective partition.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np

FINGERPRINT_BITS = 64

# Maximum width in bits of the partition slices for which exact counts are kept.
_SLICE_BITS = 11


def bit_matrix(fingerprints: np.ndarray) -> np.ndarray:
    """Unpack each fingerprint into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        fingerprints.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, FINGERPRINT_BITS)


def partition_correlated_bits(
    agreement: np.ndarray, num_partitions: int
) -> list[list[int]]:
    """Split the bits into evenly sized partitions, greedily grouping the most correlated bits.

    ``agreement`` holds, for each pair of bits, how much more often they are equal than different. Redundant bits thus
    end up in the same partitions, which get low thresholds, keeping the other partitions selective.
    """
    correlation = np.abs(agreement) * (1 - np.eye(FINGERPRINT_BITS))
    unassigned = list(range(FINGERPRINT_BITS))
    partitions = []
    for slots in np.array_split(np.arange(FINGERPRINT_BITS), num_partitions):
        partition = [
            unassigned.pop(
                int(correlation[np.ix_(unassigned, unassigned)].sum(axis=1).argmax())
            )
        ]
        while len(partition) < len(slots):
            partition.append(
                unassigned.pop(
                    int(correlation[np.ix_(unassigned, partition)].sum(axis=1).argmax())
                )
            )
        partitions.append(partition)
    return partitions


def slice_counts(fingerprints: np.ndarray, partitions: list[list[int]]) -> np.ndarray:
    """Return a histogram of each slice's values, one row per slice in partition order."""
    slices = [
        bits for partition in partitions for bits in _split_into_slices(partition)
    ]
    return np.array(
        [
            np.bincount(_extract_bits(fingerprints, bits), minlength=1 << _SLICE_BITS)
            for bits in slices
        ]
    )


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost thresholds, shaped (partitions, fingerprints), by dynamic programming over partitions.

    ``costs[p, u, f]`` is the cost of threshold ``u - 1`` on partition p for fingerprint f. The units u range from 0 to
    ``distance + 1`` and must sum to ``distance + 1`` across partitions.
    """
    num_partitions, num_levels, num_fingerprints = costs.shape
    min_costs, backpointers = costs[0], []
    for cost in costs[1:]:
        options = [
            min_costs[total::-1] + cost[: total + 1] for total in range(num_levels)
        ]
        backpointers.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    units = np.full((num_partitions, num_fingerprints), num_levels - 1)
    for partition_idx in range(num_partitions - 1, 0, -1):
        units[partition_idx] = backpointers[partition_idx - 1][
            units[0], np.arange(num_fingerprints)
        ]
        units[0] -= units[partition_idx]
    return units - 1


@dataclass(frozen=True)
class ProbePlan:
    """Bit partitions and, per slice, the fraction of fingerprints at each Hamming distance from each value."""

    partitions: list[list[int]]
    shares: list[np.ndarray]
    population: int
    distance: int

    @classmethod
    def from_counts(
        cls, partitions: list[list[int]], counts: np.ndarray, distance: int
    ) -> "ProbePlan":
        population = int(counts[0].sum())
        values = np.arange(1 << _SLICE_BITS)
        slices = [
            bits for partition in partitions for bits in _split_into_slices(partition)
        ]
        fractions = [
            np.array(
                [
                    histogram[
                        values ^ _flip_masks(range(len(bits)), radius)[:, None]
                    ].sum(axis=0)
                    for radius in range(distance + 1)
                ]
            )
            / max(population, 1)
            for bits, histogram in zip(slices, counts)
        ]
        return cls(partitions, fractions, population, distance)

    @property
    def masks(self) -> list[int]:
        """The bitmask of each partition, as a signed integer."""
        return [int(_flip_masks(bits, len(bits))[0]) for bits in self.partitions]

    def costs(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate costs for ``allocate_thresholds`` as probes plus expected candidates, assuming independent slices."""
        radii = range(self.distance + 1)
        fractions = iter(self.shares)
        costs = np.zeros((len(self.partitions), self.distance + 2, len(fingerprints)))
        for cost, partition in zip(costs, self.partitions):
            expected_counts = [self.population, *[0] * self.distance]
            for bits in _split_into_slices(partition):
                fraction = next(fractions)[:, _extract_bits(fingerprints, bits)]
                expected_counts = [
                    sum(
                        expected_counts[radius - k] * fraction[k]
                        for k in range(radius + 1)
                    )
                    for radius in radii
                ]
            cost[1:] = np.cumsum(
                [
                    expected_counts[radius] + comb(len(partition), radius)
                    for radius in radii
                ],
                axis=0,
            )
        return costs

    def probes(
        self, fingerprints: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the buckets to probe as (partition index, bucket keys, query fingerprint for each key)."""
        thresholds = allocate_thresholds(self.costs(fingerprints))
        for partition_idx, (bits, mask) in enumerate(zip(self.partitions, self.masks)):
            for radius in range(thresholds[partition_idx].max(initial=-1) + 1):
                queries = fingerprints[thresholds[partition_idx] >= radius]
                flips = _flip_masks(bits, radius)
                yield partition_idx, (
                    (queries[:, None] & mask) ^ flips
                ).ravel(), np.repeat(queries, len(flips))


def _split_into_slices(partition: list[int]) -> list[list[int]]:
    return [
        partition[start : start + _SLICE_BITS]
        for start in range(0, len(partition), _SLICE_BITS)
    ]


def _extract_bits(fingerprints: np.ndarray, bits: list[int]) -> np.ndarray:
    return sum(
        ((fingerprints >> bit) & 1) << position for position, bit in enumerate(bits)
    )


def _flip_masks(bits: range | list[int], count: int) -> np.ndarray:
    """Return every mask with exactly ``count`` of the given bits set."""
    return np.array(
        [sum(1 << bit for bit in subset) for subset in combinations(bits, count)],
        np.uint64,
    ).view(np.int64)
