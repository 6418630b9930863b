from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from holdfast.llm import queries
from holdfast.llm.string_kernel import Nystrom, SubsequenceKernel
from holdfast.llm.toxicity import fit_sentences, fit_svm, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    make_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

# Synthetic test data: insults and their obfuscated spellings.
INSULTS = ["nitwit", "blockhead", "scoundrel"]
OBFUSCATED_INSULTS = [
    "nitxwit",
    "niitwit",
    "n.i.t.w.i.t",
    "b l o c k h e a d",
    "blockkhead",
    "SCOUN-DREL!!",
    "scondrel",
]


@pytest.fixture(scope="module")
def model():
    labels = np.arange(300) % 5 == 0
    sentences = [
        f"{generate_text(i, 5)} {INSULTS[i % 3] * int(is_toxic)} {generate_text(500 + i, 5)}."
        for i, is_toxic in enumerate(labels)
    ]
    return fit_sentences(pa.array(sentences), labels)


def test_held_out_recall_and_false_positive_rate(spark, sample_data):
    source = str(sample_data / "sf0.1")
    labels = collect_by_doc_id(queries.read_table(spark, source, "labels"))
    predictions = collect_by_doc_id(queries.toxicity_scores(spark, source))
    confusion = Counter(
        (row["toxic"], predictions[doc_id]["predicted"])
        for doc_id, row in labels.items()
        if predictions[doc_id]["held_out"]
    )
    assert all(
        row["predicted"] == (row["score"] >= 0.5) for row in predictions.values()
    )
    assert confusion[1, 1] >= 0.9 * (confusion[1, 1] + confusion[1, 0])
    assert confusion[0, 1] <= 0.03 * (confusion[0, 1] + confusion[0, 0])


def test_detects_obfuscated_insults(model):
    scores, _ = model.score(
        pa.array(
            [
                f"{generate_text(1, 8)} {word} {generate_text(2, 8)}"
                for word in [*INSULTS, *OBFUSCATED_INSULTS, ""]
            ]
        )
    )
    assert (scores[:-1] > 0.5).all() and scores[-1] < 0.1


def test_kernel_counts_weighted_common_subsequences():
    kernel = SubsequenceKernel()
    words = ["banana", "bandana", "ana", "ñandú", "a", ""]

    def get_subsequence_weights(word):
        weights = Counter()
        for positions in combinations(range(len(word) + 2), kernel.length):
            if (
                gaps := positions[-1] - positions[0] + 1 - kernel.length
            ) <= kernel.max_gaps:
                weights["".join(f" {word} "[position] for position in positions)] += (
                    kernel.decay**gaps
                )
        return weights

    features = [get_subsequence_weights(word) for word in words]
    expected = [
        [
            sum(left[subsequence] * right[subsequence] for subsequence in left)
            for right in features
        ]
        for left in features
    ]
    assert kernel.matrix(words, words) == pytest.approx(np.array(expected), rel=1e-5)


def test_kernel_scales_to_long_repetitive_words():
    kernel = SubsequenceKernel()
    words = ["a" * 100_000, "ha" * 50_000, "aaah"]
    projections = [
        kernel.project(words, kernel.embed([word], np.ones(1))) for word in words
    ]
    assert kernel.matrix(words, words) == pytest.approx(np.array(projections), rel=0.05)


def test_nystrom_features_reproduce_kernel_against_landmarks():
    kernel = SubsequenceKernel()
    unseen_words = ["nitwits", "headlock"]
    nystrom = Nystrom.of(kernel, INSULTS)
    weights = np.array([1.0, -2.0, 0.5])
    inner_products = nystrom.features(unseen_words) @ nystrom.features(INSULTS).T
    assert inner_products == pytest.approx(
        kernel.matrix(unseen_words, INSULTS), abs=1e-4
    )
    assert kernel.project(unseen_words, nystrom.vector(weights)) == pytest.approx(
        nystrom.features(unseen_words) @ weights, 1e-4
    )


def test_svm_minimises_squared_hinge_loss():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(200, 3))
    costs = rng.random(200)
    labels = np.sign(features[:, 0] + rng.normal(0.5, 0.5, 200))
    weights, bias = fit_svm(features, labels, costs)
    dual_coefs = (
        costs * labels * np.maximum(1 - labels * (features @ weights + bias), 0)
    )
    assert [*(dual_coefs @ features), dual_coefs.sum()] == pytest.approx(
        [*weights, 0], abs=0.01
    )


def test_score_toxicity_handles_edge_cases(spark, model):
    long_text = generate_text(1, 200_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (21, f"{long_text} nitwit"),
        (22, "x" * 100_000),
    ]
    rows += [(None, "Nitwit, nitwit. Fine! Blockhead\nscoundrel")] * 2
    scored_df = score_toxicity(
        with_conflicting_columns(documents(spark, rows), "score"), model
    )
    assert scored_df.filter("score BETWEEN 0 AND 1").count() == len(rows)
    assert collect_sorted_rows(
        scored_df.filter("score >= 0.5"), "doc_id", "n_toxic_sentences"
    ) == [(None, 3), (None, 3), (21, 1)]
    assert score_toxicity(documents(spark, []), model).count() == 0


@pytest.mark.parametrize("texts", [["same text", "same text"], ["", None], ["?", "a"]])
def test_uninformative_features_produce_valid_scores(texts):
    scores, _ = fit_sentences(pa.array(texts), np.array([True, False])).score(
        pa.array(texts)
    )
    assert scores[0] == pytest.approx(scores[1]) and 0 <= scores[0] <= 1


def test_empty_training_set_predicts_non_toxic(spark):
    model = fit_toxicity(
        documents(spark, []), make_df(spark, [], doc_id="int64", label="int32")
    )
    assert model.score(pa.array(["nitwit", None]))[0] == pytest.approx([1 / 3, 1 / 3])
