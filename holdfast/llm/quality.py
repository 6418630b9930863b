"""Document quality classifier using attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018).

Each document is a bag of passages, labelled only at the bag level. A small network embeds each passage, gated
attention assigns passage weights, and the attention-pooled embedding is classified. The encoder, attention and
classifier are trained jointly, so attention concentrates on the passages that determine the document's label.
"""

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast.llm.arrays import (
    expand_ranges,
    lengths_to_offsets,
    parent_indices,
    sigmoid,
    split_ranges,
)
from holdfast.llm.sampling import SampleLimits, collect_labelled_sample
from holdfast.llm.tasks import CHUNK_BYTES, share, with_computed_columns
from holdfast.llm.texts import Words, chunk_slices, lengths, to_list_array

PASSAGE_WORDS = 64

# Byte classes that are counted separately. All remaining bytes below 128 form one additional class.
_BYTE_CLASSES = (
    *(
        group.encode()
        for group in (
            string.ascii_lowercase,
            string.ascii_uppercase,
            string.digits,
            " ",
            "\n",
        )
    ),
    *(char.encode() for char in string.punctuation),
    bytes(range(128, 256)),
)
_MAX_WORD_LENGTH = 16
_WORD_BUCKETS = 64


@dataclass(frozen=True)
class TrainingSettings:
    """Network dimensions and Adam hyperparameters. ``batch`` is the number of documents per minibatch."""

    sample: SampleLimits = SampleLimits()
    code_size: int = 24
    attention_size: int = 12
    steps: int = 600
    batch: int = 64
    learning_rate: float = 0.01
    weight_penalty: float = 0.002
    seed: int = 0


class Network(NamedTuple):
    encoder: np.ndarray
    encoder_bias: np.ndarray
    signal: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class Activations(NamedTuple):
    codes: np.ndarray
    signal: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    score: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    centre: np.ndarray
    scale: np.ndarray
    network: Network

    def score(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        features, offsets = extract_passage_features(texts)
        activations = forward(
            self.network, (features - self.centre) / self.scale, offsets
        )
        return activations.score, to_list_array(
            activations.attention.astype(np.float32), offsets
        )


def fit_quality(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> QualityModel:
    """Train on a sample of the documents that have a ``label`` in ``labels``, bounded by ``settings.sample``.

    If either class is missing, the model predicts a constant score: the positive rate with add-one smoothing.
    """
    texts, is_positive = collect_labelled_sample(docs, labels, settings.sample)
    feature_chunks = [
        extract_passage_features(texts[chunk])
        for chunk in [slice(0), *chunk_slices(lengths(texts), CHUNK_BYTES)]
    ]
    features = np.concatenate([features for features, _ in feature_chunks])
    offsets = lengths_to_offsets(
        np.concatenate([np.diff(offsets) for _, offsets in feature_chunks])
    )

    rng = np.random.default_rng(settings.seed)
    network = _init_network(features.shape[1], settings, rng)
    network.output_bias[:] = np.log(
        (is_positive.sum() + 1) / ((~is_positive).sum() + 1)
    )
    if is_positive.all() or not is_positive.any():
        return QualityModel(
            np.zeros(1),
            np.ones(1),
            network._replace(output=np.zeros(settings.code_size)),
        )
    # The floor on the scale avoids amplifying features with near-zero variance in the sample.
    centre = features.mean(axis=0, dtype=float)
    scale = features.std(axis=0) + 0.1
    features -= centre
    features /= scale
    return QualityModel(
        centre,
        scale,
        _train_network(network, features, offsets, is_positive, settings, rng),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``attention`` (the weight of each passage) to every row.

    Scores depend only on the full ``text``, so identical texts get the same score. A null or empty text is treated
    as a single empty passage.
    """
    get_model = share(docs.sparkSession, model)
    return with_computed_columns(
        docs,
        lambda texts: get_model().score(texts),
        "score double, attention array<float>",
    )


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts evenly into passages and return one feature row per passage, plus each text's row offsets.

    Features are the relative frequencies of byte classes, word lengths and hashed words, the fractions of words that
    repeat the previous word or any earlier word in the passage, and the passage length relative to
    ``PASSAGE_WORDS``. All are square-root transformed.
    """
    words = Words.of(texts)
    text_idx, starts, ends = split_ranges(
        words.offsets[:-1], words.offsets[1:], PASSAGE_WORDS
    )
    passage_idx = parent_indices(lengths_to_offsets(ends - starts))
    n_passages = len(starts)
    hashes = (words.hashes() >> 32).astype(np.int64)

    def compute_frequencies(
        row_idx: np.ndarray, values: np.ndarray, n_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            row_idx * n_bins + values, minlength=n_passages * n_bins
        ).reshape(n_passages, n_bins)
        return counts / counts.sum(axis=1, keepdims=True)

    byte_to_class = np.zeros(256, np.uint8)
    for class_id, members in enumerate(_BYTE_CLASSES, 1):
        byte_to_class[list(members)] = class_id
    byte_lengths = words.ends[ends - 1] - words.starts[starts]
    class_ids = byte_to_class.take(
        words.raw.take(expand_ranges(words.starts[starts], byte_lengths))
    )
    passage_word_keys = (passage_idx << 32) | hashes
    columns = [
        compute_frequencies(
            parent_indices(lengths_to_offsets(byte_lengths)),
            class_ids,
            len(_BYTE_CLASSES) + 1,
        ),
        compute_frequencies(
            passage_idx,
            np.minimum(words.ends - words.starts, _MAX_WORD_LENGTH) - 1,
            _MAX_WORD_LENGTH,
        ),
        compute_frequencies(passage_idx, hashes % _WORD_BUCKETS, _WORD_BUCKETS),
        *(
            compute_frequencies(passage_idx, np.diff(keys, prepend=-1) == 0, 2)[:, 1:]
            for keys in (passage_word_keys, np.sort(passage_word_keys))
        ),
        (ends - starts)[:, None] / PASSAGE_WORDS,
    ]
    features = np.sqrt(np.hstack(columns), dtype=np.float32)
    passages_per_text = np.bincount(text_idx, minlength=len(texts))
    return np.insert(
        features,
        lengths_to_offsets(passages_per_text)[:-1][passages_per_text == 0],
        0,
        axis=0,
    ), lengths_to_offsets(np.maximum(passages_per_text, 1))


def forward(network: Network, features: np.ndarray, offsets: np.ndarray) -> Activations:
    """Run the forward pass. Each bag must contain at least one passage."""
    starts = offsets[:-1]
    bag_idx = parent_indices(offsets)
    embeddings = np.maximum(features @ network.encoder + network.encoder_bias, 0)
    signal = np.tanh(embeddings @ network.signal)
    gate = sigmoid(embeddings @ network.gate)
    logits = (signal * gate) @ network.attention
    attention = np.exp(logits - np.maximum.reduceat(logits, starts)[bag_idx])
    attention /= np.add.reduceat(attention, starts)[bag_idx]
    pooled = np.add.reduceat(attention[:, None] * embeddings, starts)
    return Activations(
        embeddings,
        signal,
        gate,
        attention,
        pooled,
        sigmoid(pooled @ network.output + network.output_bias),
    )


def compute_gradients(
    network: Network, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> Network:
    """Compute the gradients of the mean cross-entropy loss over the bags."""
    embeddings, signal, gate, attention, pooled, score = forward(
        network, features, offsets
    )
    bag_idx = parent_indices(offsets)
    error = (score - labels) / len(labels)
    grad_logits = (
        error[bag_idx] * attention * ((embeddings - pooled[bag_idx]) @ network.output)
    )
    grad_product = np.outer(grad_logits, network.attention)
    grad_signal = grad_product * gate * (1 - signal**2)
    grad_gate = grad_product * signal * gate * (1 - gate)
    grad_embeddings = np.outer(error[bag_idx] * attention, network.output)
    grad_embeddings += grad_signal @ network.signal.T + grad_gate @ network.gate.T
    grad_embeddings *= embeddings > 0
    return Network(
        encoder=features.T @ grad_embeddings,
        encoder_bias=grad_embeddings.sum(axis=0),
        signal=embeddings.T @ grad_signal,
        gate=embeddings.T @ grad_gate,
        attention=grad_logits @ (signal * gate),
        output=error @ pooled,
        output_bias=error.sum(keepdims=True),
    )


def _init_network(
    n_features: int, settings: TrainingSettings, rng: np.random.Generator
) -> Network:
    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(scale=0.5 / np.sqrt(shape[0]), size=shape)

    embedding_dim = settings.code_size
    attention_dim = settings.attention_size
    attention_params = (
        init_weights(embedding_dim, attention_dim),
        init_weights(embedding_dim, attention_dim),
        init_weights(attention_dim),
    )
    return Network(
        init_weights(n_features, embedding_dim),
        np.zeros(embedding_dim),
        *attention_params,
        init_weights(embedding_dim),
        np.zeros(1)
    )


def _train_network(
    network: Network,
    features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    settings: TrainingSettings,
    rng: np.random.Generator,
) -> Network:
    """Train the network in place with Adam, decaying the learning rate linearly to zero."""
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, settings.steps + 1):
        bag_idx = rng.integers(len(labels), size=settings.batch)
        bag_sizes = offsets[bag_idx + 1] - offsets[bag_idx]
        batch_features = features[expand_ranges(offsets[bag_idx], bag_sizes)].astype(
            float
        )
        grads = compute_gradients(
            network, batch_features, lengths_to_offsets(bag_sizes), labels[bag_idx]
        )
        learning_rate = settings.learning_rate * (1 - (step - 1) / settings.steps)
        for weights, grad, m, v in zip(network, grads, first_moments, second_moments):
            grad += settings.weight_penalty * weights
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            weights -= (
                learning_rate
                * m
                / (1 - 0.9**step)
                / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
            )
    return network
