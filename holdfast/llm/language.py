"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams in every labelled text. The model is a broadcast matrix of log probabilities (languages
by hash buckets). Each batch of texts is scored by multiplying its sparse n-gram matrix with the model.
"""

from collections import Counter, defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from holdfast.llm.tasks import (
    share,
    chunk_batch,
    unique_column_name,
    with_computed_columns,
)
from holdfast.llm.texts import to_code_points, decode_utf8

UNDETERMINED = "und"

# Odd multipliers from xxHash32, used for the rolling n-gram hash and the final bit mixing.
_ROLL, _SPREAD = 0x85EBCA77, 0x9E3779B1


@dataclass(frozen=True)
class CharNgrams:
    """N-grams of 1 to ``longest`` characters, hashed to ``2 ** bits`` buckets."""

    longest: int = 4
    bits: int = 17

    @property
    def buckets(self) -> int:
        return 1 << self.bits

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts in compressed sparse row (CSR) form: the bucket of every n-gram and each text's offset.

        Texts are lowercased, and runs of non-letter ASCII characters collapse to one space. N-grams that would
        cross a text boundary go to the sentinel bucket at index ``buckets``.
        """
        code_points, offsets = to_code_points(
            [f" {text.lower()} " for text in decode_utf8(texts)]
        )
        is_letter = (code_points > 127) | (code_points - ord("a") < 26)
        retained = is_letter | np.roll(is_letter, 1)
        retained[offsets[:-1]] = True
        retained = np.flatnonzero(retained)
        code_points = np.where(is_letter, code_points, ord(" "))[retained]
        offsets = np.searchsorted(retained, offsets)

        buckets = np.empty((len(code_points), self.longest), np.intp)
        hashes = np.zeros(len(code_points), np.uint32)
        for shift in range(self.longest):
            hashes = (hashes + np.roll(code_points, -shift)) * _ROLL
            buckets[:, shift] = ((hashes ^ (hashes >> 15)) * _SPREAD) >> (
                32 - self.bits
            )
        for shift in range(1, self.longest):
            buckets[np.maximum(offsets[1:] - shift, offsets[:-1]), shift:] = (
                self.buckets
            )
        return buckets.ravel(), offsets * self.longest


@dataclass(frozen=True)
class LanguageModel:
    grams: CharNgrams
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each text's most likely language and its posterior probability, or ``und`` and 0 for nulls."""
        label_idx = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        is_valid = texts.is_valid().to_numpy(zero_copy_only=False)
        if self.languages and is_valid.any():
            buckets, offsets = self.grams.of(texts.drop_null())
            log_likelihoods = [
                np.add.reduceat(row.take(buckets), offsets[:-1], dtype=float)
                for row in self.log_probabilities
            ]
            log_scores = np.column_stack(log_likelihoods) + self.log_priors
            label_idx[is_valid] = log_scores.argmax(axis=1)
            scores[is_valid] = 1 / np.exp(
                log_scores - log_scores.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return pa.array([*self.languages, UNDETERMINED]).take(label_idx), scores


def fit_language_model(
    labelled_docs: DataFrame,
    ngrams: CharNgrams = CharNgrams(),
    smoothing: float = 0.01,
    max_languages: int = 256,
) -> LanguageModel:
    """Train on all rows with a non-null ``lang`` and a ``text`` containing a letter. Rows are not deduplicated.

    ``smoothing`` is the probability mass spread uniformly over the buckets, so an unseen n-gram penalizes all
    languages equally. To bound the model size, more than ``max_languages`` labels raise a ``ValueError``.
    """
    labelled_docs = labelled_docs.select("lang", "text").filter(col("lang").isNotNull())
    labels = sorted(
        row.lang
        for row in labelled_docs.select("lang").distinct().take(max_languages + 1)
    )
    if len(labels) > max_languages:
        raise ValueError(f"There are more than {max_languages} different languages.")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ngram_counts = defaultdict(lambda: np.zeros(ngrams.buckets + 1, np.int64))
        doc_counts = Counter()
        for batch in batches:
            for language in batch["lang"].unique().to_pylist():
                for chunk in chunk_batch(
                    batch.filter(pc.equal(batch["lang"], language))
                ):
                    ngram_counts[language] += np.bincount(
                        ngrams.of(chunk["text"])[0], minlength=ngrams.buckets + 1
                    )
                    doc_counts[language] += len(chunk)
        for language, row in ngram_counts.items():
            # Reuse the sentinel bucket to store the document count.
            row[-1] = doc_counts[language]
            nonzero = np.flatnonzero(row)
            yield pa.record_batch(
                {"cell": labels.index(language) * len(row) + nonzero, "n": row[nonzero]}
            )

    partial_counts = labelled_docs.filter(_has_letter()).mapInArrow(
        count_ngrams, "cell long, n long"
    )
    cell_counts = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    count_matrix = np.zeros((len(labels), ngrams.buckets + 1))
    count_matrix.flat[cell_counts["cell"].to_numpy()] = cell_counts["n"].to_numpy()

    observed_idx = np.flatnonzero(count_matrix[:, -1])
    ngram_counts = count_matrix[observed_idx, :-1]
    doc_counts = count_matrix[observed_idx, -1]
    probabilities = (1 - smoothing) * ngram_counts / ngram_counts.sum(
        axis=1, keepdims=True
    ) + smoothing / ngrams.buckets
    log_probabilities = np.pad(np.log(probabilities), ((0, 0), (0, 1))).astype(
        np.float32
    )
    return LanguageModel(
        ngrams,
        tuple(labels[i] for i in observed_idx),
        np.log(doc_counts),
        log_probabilities,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, prefix: str = ""
) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its probability ``score``, based only on each row's full text.

    Texts that are null or contain no letters get ``und`` and 0, as do all texts if the model has no languages.
    Ties go to the language that sorts first. ``prefix`` is prepended to both column names.
    """
    get_model = share(docs.sparkSession, model)
    schema = f"{prefix}lang_pred string, {prefix}score double"
    return with_computed_columns(
        docs,
        lambda texts: get_model().predict(texts),
        schema,
        [when(_has_letter(), col("text"))],
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    wanted: Collection[str] | None = None,
    min_score: float = 0.65,
) -> DataFrame:
    """Keep rows predicted as a ``wanted`` language (default: any in the model) with at least ``min_score``."""
    prefix = unique_column_name(docs, "language")
    lang_col = f"{prefix}lang_pred"
    score_col = f"{prefix}score"
    wanted = sorted(set(model.languages if wanted is None else wanted) - {UNDETERMINED})
    predictions = identify_languages(docs, model, prefix)
    return predictions.filter(
        col(lang_col).isin(wanted) & (col(score_col) >= min_score)
    ).drop(lang_col, score_col)


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")
