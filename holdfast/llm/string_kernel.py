"""Gap-weighted subsequence kernel (Lodhi et al., 2002) and its Nystrom approximation.

The kernel measures the similarity of two words by their common character subsequences. Each skipped character
multiplies an occurrence's weight by a decay factor, so a word with one insertion or deletion stays close to the
original.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from holdfast.llm.arrays import expand_ranges, lengths_to_offsets, parent_indices
from holdfast.llm.texts import chunk_slices, to_code_points

# Number of hash bits used to identify a subsequence (feature hashing).
BUCKET_BITS = 22
BUCKETS = 1 << BUCKET_BITS

# An odd multiplier from xxHash32.
_ROLLING_HASH_BASE = 0x9E3779B1
_CHUNK_CHARACTERS = 1 << 14
_CHUNK_MATCHES = 1 << 18


@dataclass(frozen=True)
class SubsequenceKernel:
    """Kernel over common subsequences of ``length`` characters that skip at most ``max_gaps`` in either word.

    The start and end of a word count as characters. Words longer than ``full_weight`` characters are scaled down to
    approximately the norm of a word of that length.
    """

    length: int = 4
    max_gaps: int = 2
    decay: float = 0.7
    full_weight: int = 12

    def embed(self, words: list[str], weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the words' feature vectors."""
        vector = np.zeros(BUCKETS, np.float32)
        for word_idx, occurrences in self._occurrences(words):
            word_weights = weights[word_idx].astype(np.float32)
            for buckets, values in occurrences:
                np.add.at(vector, buckets, values * word_weights)
        return vector

    def project(self, words: list[str], vector: np.ndarray) -> np.ndarray:
        """Return each word's inner product with a vector from ``embed``.

        This equals the weighted sum of the word's kernel values with all the embedded words.
        """
        products = np.zeros(len(words))
        for word_idx, occurrences in self._occurrences(words):
            position_scores = sum(
                vector.take(buckets) * values for buckets, values in occurrences
            )
            products[word_idx[0] : word_idx[-1] + 1] = np.bincount(
                word_idx - word_idx[0], position_scores
            )
        return products

    def matrix(self, words: list[str], landmarks: list[str]) -> np.ndarray:
        """Compute the kernel matrix between words and landmarks using an inverted index of landmark subsequences."""
        landmark_idx, landmark_buckets, landmark_values = map(
            np.concatenate, zip(*self._entries(landmarks))
        )
        order = np.argsort(landmark_buckets)
        bucket_offsets = lengths_to_offsets(
            np.bincount(landmark_buckets, minlength=BUCKETS)
        )
        matrix = np.zeros(len(words) * len(landmarks))
        for word_idx, buckets, values in self._entries(words):
            match_counts = bucket_offsets[buckets + 1] - bucket_offsets[buckets]
            for chunk in chunk_slices(match_counts, _CHUNK_MATCHES):
                match_idx = order[
                    expand_ranges(bucket_offsets[buckets[chunk]], match_counts[chunk])
                ]
                flat_idx = (
                    np.repeat(word_idx[chunk] * len(landmarks), match_counts[chunk])
                    + landmark_idx[match_idx]
                )
                np.add.at(
                    matrix,
                    flat_idx,
                    np.repeat(values[chunk], match_counts[chunk])
                    * landmark_values[match_idx],
                )
        return matrix.reshape(len(words), len(landmarks))

    def _entries(
        self, words: list[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the words' sparse feature vectors in chunks of (word index, bucket, value) arrays.

        Occurrences of the same subsequence in a word are summed first. Otherwise, comparing two repetitive words
        would produce the Cartesian product of their occurrences.
        """
        for word_idx, occurrences in self._occurrences(words):
            buckets, values = map(np.concatenate, zip(*occurrences))
            flat_idx = np.tile(word_idx, len(occurrences)) * BUCKETS + buckets
            flat_idx, inverse_idx = np.unique(flat_idx[values > 0], return_inverse=True)
            yield *np.divmod(flat_idx, BUCKETS), np.bincount(
                inverse_idx, values[values > 0]
            )

    def _occurrences(
        self, words: list[str]
    ) -> Iterator[tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]]:
        """For each chunk, yield every character's word index and the subsequence starting there for each gap pattern.

        Subsequences are represented by their bucket and weight. The weight is 0 if they cross a word boundary.
        """
        for chunk in chunk_slices(
            np.fromiter(map(len, words), np.int64, len(words)) + 2, _CHUNK_CHARACTERS
        ):
            code_points, offsets = to_code_points(
                [f" {word} " for word in words[chunk]]
            )
            word_idx, n_chars = parent_indices(offsets), len(code_points)
            remaining_chars, max_span = (
                offsets[1:][word_idx] - np.arange(n_chars),
                self.length + self.max_gaps,
            )
            scale = np.sqrt(
                np.minimum((self.full_weight + 2) / np.diff(offsets), 1),
                dtype=np.float32,
            )[word_idx]
            weights = [
                scale
                * (remaining_chars > last_offset)
                * self.decay ** (last_offset + 1 - self.length)
                for last_offset in range(max_span)
            ]
            code_points, prefixes = np.pad(code_points, (0, max_span)), [
                (0, code_points * _ROLLING_HASH_BASE)
            ]
            for length in range(2, self.length + 1):
                prefixes = [
                    (
                        last_offset,
                        (
                            (hashes ^ (hashes >> 15))
                            + code_points[last_offset : last_offset + n_chars]
                        )
                        * _ROLLING_HASH_BASE,
                    )
                    for prev_offset, hashes in prefixes
                    for last_offset in range(prev_offset + 1, length + self.max_gaps)
                ]
            yield word_idx + chunk.start, [
                (hashes >> (32 - BUCKET_BITS), weights[last_offset])
                for last_offset, hashes in prefixes
            ]


@dataclass(frozen=True)
class Nystrom:
    """Feature map onto the span of a set of landmark words. Inner products of the features approximate the kernel."""

    kernel: SubsequenceKernel
    landmarks: list[str]
    whitening: np.ndarray

    @classmethod
    def of(cls, kernel: SubsequenceKernel, landmarks: list[str]) -> "Nystrom":
        eigenvalues, eigenvectors = np.linalg.eigh(kernel.matrix(landmarks, landmarks))
        above_tolerance = eigenvalues > 1e-6 * eigenvalues.max()
        return cls(
            kernel,
            landmarks,
            eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance]),
        )

    def features(self, words: list[str]) -> np.ndarray:
        return self.kernel.matrix(words, self.landmarks) @ self.whitening

    def vector(self, weights: np.ndarray) -> np.ndarray:
        """Return the vector for which ``project`` computes ``features(words) @ weights``.

        The cost of that projection does not depend on the number of landmarks.
        """
        return self.kernel.embed(self.landmarks, self.whitening @ weights)
