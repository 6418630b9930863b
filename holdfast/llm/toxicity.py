"""Toxicity classification using an SVM with a subsequence string kernel and Nystrom approximation.

The SVM classifies sentences. Two sentences are compared by the kernel between their most toxic words, so that a single
insult is not diluted by the surrounding words. A document's score is the maximum of its sentence scores.

Training rows may be single sentences or whole documents. Every sentence of a clean row is labelled clean. In a toxic
row, a sentence is labelled toxic if it contains a word whose subsequences are rare outside toxic rows; the row's
highest-scoring sentence is always labelled toxic.
"""

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast.llm.arrays import parent_indices, run_offsets, sigmoid
from holdfast.llm.sampling import SampleLimits, collect_labelled_sample
from holdfast.llm.string_kernel import BUCKETS, Nystrom, SubsequenceKernel
from holdfast.llm.tasks import share, with_computed_columns
from holdfast.llm.texts import Words, to_binary_array, decode_utf8

# Larger batches have a lower proportion of distinct words to score.
_BATCH_BYTES = 1 << 23
# A subsequence is a toxicity marker if this fraction of its rows is toxic; and the prior odds of being a marker.
_MARK_PURITY, _MARK_ODDS = 0.97, 2e-4
# A word is toxic if more than this fraction of its subsequences are markers.
_OFFENDING_SHARE = 0.25

_NOT_ALPHANUMERIC = re.compile(r"[\W_]+")
_SENTENCE_END = re.compile(r"[.!?]\W*$|\n")


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters. ``cost`` is the SVM penalty C. Each pass adds hard negatives mined from the clean sentences."""

    sample: SampleLimits = SampleLimits(documents=2000, text_bytes=5_000_000)
    kernel: SubsequenceKernel = SubsequenceKernel()
    landmarks: int = 512
    cost: float = 1.0
    passes: int = 3
    examples_per_pass: int = 2000


@dataclass(frozen=True)
class Sentences:
    """Texts tokenized into sentences of word ids.

    Every text has at least one sentence, and every sentence at least one word, which may be empty. Words are
    lowercased and stripped of punctuation, and consecutive single letters are merged into one word.
    """

    vocabulary: list[str]
    words: np.ndarray
    word_offsets: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Sentences":
        spans = Words.of(texts)
        sizes = spans.ends - spans.starts
        is_single_char = sizes - (spans.data[spans.ends - 1] < ord("0")) <= 1
        is_start = np.zeros(len(spans.raw) + 1, bool)
        is_start[spans.starts[~(is_single_char & np.roll(sizes == 1, 1))]] = is_start[
            spans.borders
        ] = True
        starts = np.flatnonzero(is_start)

        tokens = to_binary_array(spans.raw, starts).dictionary_encode()
        raw_vocab = decode_utf8(tokens.dictionary)
        tokens = tokens.indices.to_numpy()
        words = pa.array(
            [_NOT_ALPHANUMERIC.sub("", token.lower()) for token in raw_vocab],
            pa.string(),
        )
        words = words.dictionary_encode()
        is_start = np.append(
            True,
            np.array([bool(_SENTENCE_END.search(token)) for token in raw_vocab], bool)[
                tokens
            ],
        )
        is_start[first_words := np.searchsorted(starts, spans.borders)] = True
        word_offsets = np.flatnonzero(is_start)
        offsets = np.searchsorted(word_offsets, first_words)
        return cls(
            words.dictionary.to_pylist(),
            words.indices.to_numpy()[tokens],
            word_offsets,
            offsets,
        )

    def worst_words(self, scores: np.ndarray) -> np.ndarray:
        """Return the id of each sentence's highest-scoring word, given ``scores`` for the vocabulary."""
        return self.words[_segment_argmax(scores[self.words], self.word_offsets)]

    def spelled(self, word_ids: np.ndarray) -> list[str]:
        return [self.vocabulary[word_id] for word_id in word_ids]


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted SVM: the margin is ``kernel.project(words, vector) + bias`` and the score ``sigmoid(slope * margin)``."""

    kernel: SubsequenceKernel
    vector: np.ndarray
    bias: float
    slope: float

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        sentences = Sentences.of(texts)
        margins = self.kernel.project(sentences.vocabulary, self.vector) + self.bias
        margins = np.maximum.reduceat(
            margins[sentences.words], sentences.word_offsets[:-1]
        )
        starts = sentences.offsets[:-1]
        return sigmoid(
            self.slope * np.maximum.reduceat(margins, starts)
        ), np.add.reduceat(margins > 0, starts)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> ToxicityModel:
    """Fit a model on a sample, bounded by ``settings.sample``, of the documents that have a ``label`` in ``labels``.

    Unless both classes are present, the model gives every text the same score: the positive rate, smoothed with
    pseudocounts of one toxic and two clean rows.
    """
    return fit_sentences(
        *collect_labelled_sample(docs, labels, settings.sample), settings
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1, above 0.5 if any sentence is toxic) and ``n_toxic_sentences`` to every row.

    The score depends only on the full ``text``, so identical texts get the same score. A null or empty text is
    treated as one empty sentence.
    """
    get_model = share(docs.sparkSession, model)
    schema = "score double, n_toxic_sentences long"
    return with_computed_columns(
        docs, lambda texts: get_model().score(texts), schema, chunk_size=_BATCH_BYTES
    )


def fit_sentences(
    texts: pa.Array, toxic: np.ndarray, settings: TrainingSettings = TrainingSettings()
) -> ToxicityModel:
    """Fit a toxicity model on in-memory texts. See ``fit_toxicity``."""
    kernel = settings.kernel
    sentences = Sentences.of(texts)
    if toxic.all() or not toxic.any():
        return _constant_model(kernel, toxic)
    scores = _score_word_toxicity(sentences, toxic, kernel)
    is_clean = ~toxic[parent_indices(sentences.offsets)]
    top_word_ids = sentences.worst_words(scores)
    is_flagged = scores[top_word_ids] > _OFFENDING_SHARE
    is_flagged[_segment_argmax(scores[top_word_ids], sentences.offsets)] = True

    # Sentences with the same highest-scoring word are deduplicated into one example, whose weight grows with the count.
    insults = Counter(
        sentences.spelled(top_word_ids[is_flagged & ~is_clean])
    ).most_common(settings.examples_per_pass)
    positives = {
        **_augment_with_insertions(insults[: settings.landmarks // 8]),
        **dict(insults),
    }
    negatives = Counter()
    for _ in range(settings.passes):
        word_ids, counts = np.unique(
            sentences.worst_words(scores)[is_clean], return_counts=True
        )
        hard_neg_idx = np.argsort(-scores[word_ids], kind="stable")[
            : settings.examples_per_pass
        ]
        negatives |= Counter(
            dict(zip(sentences.spelled(word_ids[hard_neg_idx]), counts[hard_neg_idx]))
        )
        landmarks = [
            word for word, _ in insults[: settings.landmarks // 2]
        ] + sentences.spelled(word_ids[hard_neg_idx])
        nystrom = Nystrom.of(kernel, landmarks[: settings.landmarks])

        labels = np.repeat([1.0, -1.0], [len(positives), len(negatives)])
        costs = settings.cost * np.sqrt([*positives.values(), *negatives.values()])
        weights, bias = fit_svm(
            nystrom.features([*positives, *negatives]), labels, costs
        )
        vector = nystrom.vector(weights)
        scores = kernel.project(sentences.vocabulary, vector)
    # Set the slope so that a margin of 1 maps to the Platt scaling target for a toxic row.
    return ToxicityModel(kernel, vector, bias, np.log(toxic.sum() + 1))


def fit_svm(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias of a linear SVM with squared hinge loss, using damped Newton steps (Chapelle, 2007)."""
    signed_features = (
        np.column_stack([features, np.ones(len(labels))]) * labels[:, None]
    )
    weights, penalty = np.zeros(signed_features.shape[1]), np.append(
        np.ones(features.shape[1]), 1e-6
    )

    def loss(weights: np.ndarray) -> float:
        return (
            penalty @ weights**2
            + costs @ np.maximum(1 - signed_features @ weights, 0) ** 2
        )

    while True:
        is_support_vector = signed_features @ weights < 1
        sqrt_costs = np.sqrt(costs[is_support_vector])
        weighted = signed_features[is_support_vector] * sqrt_costs[:, None]
        step = (
            np.linalg.solve(
                weighted.T @ weighted + np.diag(penalty), weighted.T @ sqrt_costs
            )
            - weights
        )
        prev_weights, weights = weights, min(
            (weights + step / 2**halvings for halvings in range(8)), key=loss
        )
        if loss(weights) >= 0.999 * loss(prev_weights):
            return weights[:-1], weights[-1]


def _constant_model(kernel: SubsequenceKernel, toxic: np.ndarray) -> ToxicityModel:
    return ToxicityModel(
        kernel,
        np.zeros(BUCKETS, np.float32),
        np.log((toxic.sum() + 1) / ((~toxic).sum() + 2)),
        1,
    )


def _score_word_toxicity(
    sentences: Sentences, toxic: np.ndarray, kernel: SubsequenceKernel
) -> np.ndarray:
    """Score each word by the fraction of its subsequences that are markers, discounted if it occurs in clean rows."""
    vocab_size = len(sentences.vocabulary)
    row_word_keys = np.sort(
        parent_indices(sentences.word_offsets[sentences.offsets]) * vocab_size
        + sentences.words
    )
    row_ids, word_ids = np.divmod(
        row_word_keys[run_offsets(row_word_keys)[:-1]], vocab_size
    )
    # Duplicate rows have no rare words. Downweight them, or every word of a heavily duplicated row looks like a marker.
    rarity = np.bincount(row_ids, 1 / np.bincount(word_ids)[word_ids]) / np.bincount(
        row_ids
    )
    weights = np.minimum(rarity / np.median(rarity), 1)[row_ids]
    toxic_freq, clean_freq = (
        np.bincount(word_ids, weights * (toxic[row_ids] == label))
        for label in (True, False)
    )

    base_rate = toxic_freq.sum() / weights.sum()
    evidence = toxic_freq * np.log(_MARK_PURITY / base_rate) + clean_freq * np.log(
        (1 - _MARK_PURITY) / (1 - base_rate)
    )
    odds = (
        np.exp(np.clip(kernel.embed(sentences.vocabulary, evidence), -60, 60))
        * _MARK_ODDS
    )
    marker_sum, total = (
        kernel.project(sentences.vocabulary, vec)
        for vec in (odds / (1 + odds), np.ones_like(odds))
    )
    return marker_sum / (total + 1) * sigmoid(2 * evidence)


def _augment_with_insertions(word_counts: list[tuple[str, int]]) -> dict[str, float]:
    """Return weighted variants with ``_`` inserted at each inner position, so the margin covers such obfuscations."""
    return {
        f"{word[:pos]}_{word[pos:]}": count / len(word) ** 2
        for word, count in word_counts
        for pos in range(1, len(word))
    }


def _segment_argmax(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of the first maximum in each segment. Segments must be non-empty."""
    max_idx = np.flatnonzero(
        values == np.repeat(np.maximum.reduceat(values, offsets[:-1]), np.diff(offsets))
    )
    return max_idx[np.searchsorted(max_idx, offsets[:-1])]
