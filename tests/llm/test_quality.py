import zlib

import numpy as np
import pyarrow as pa
import pytest

from holdfast.llm import queries
from holdfast.llm.quality import (
    Network,
    TrainingSettings,
    fit_quality,
    forward,
    compute_gradients,
    score_quality,
)
from holdfast.llm.sampling import SampleLimits, collect_labelled_sample
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    make_df,
    generate_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def labels(spark, rows):
    return make_df(spark, rows, doc_id="int64", label="int32")


def make_corrupted_text(seed: int, passage_index: int) -> str:
    """Generate six 64-word passages, corrupting the one at ``passage_index`` if that index is in range."""
    words = generate_words(seed, 6 * 64)
    return " ".join(
        word + "$$" * (pos // 64 == passage_index) for pos, word in enumerate(words)
    )


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(
        spark, [(seed, make_corrupted_text(seed, seed % 12)) for seed in range(240)]
    )
    return fit_quality(
        docs_df, labels(spark, [(seed, int(seed % 12 >= 6)) for seed in range(240)])
    )


def test_held_out_documents_are_classified(spark, sample):
    ground_truth = collect_by_doc_id(queries.read_table(spark, sample, "labels"))
    result = collect_by_doc_id(queries.quality_scores(spark, sample))
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in result.items()
    )
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in result.values())
    held_out_ids = [doc_id for doc_id in ground_truth if result[doc_id]["held_out"]]
    assert (
        np.mean(
            [
                result[doc_id]["predicted"] == ground_truth[doc_id]["quality"]
                for doc_id in held_out_ids
            ]
        )
        >= 0.97
    )


def test_attention_is_highest_on_corrupted_passage(model):
    scores, attention = model.score(
        pa.array([make_corrupted_text(1000 + i, i) for i in range(12)])
    )
    assert (scores[:6] < 0.1).all() and (scores[6:] > 0.9).all()
    assert [np.argmax(weights) for weights in attention.to_pylist()[:6]] == list(
        range(6)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(
        *(rng.normal(size=shape) for shape in [(5, 4), 4, (4, 3), (4, 3), 3, 4, 1])
    )
    features = rng.normal(size=(7, 5))
    offsets = np.array([0, 1, 4, 7])
    targets = np.array([True, False, True])
    direction = [rng.normal(size=weights.shape) for weights in network]

    def compute_loss(step):
        score = forward(
            Network(*(w + step * d for w, d in zip(network, direction))),
            features,
            offsets,
        ).score
        return -np.log(np.where(targets, score, 1 - score)).mean()

    directional_derivative = sum(
        (g * d).sum()
        for g, d in zip(
            compute_gradients(network, features, offsets, targets), direction
        )
    )
    assert directional_derivative == pytest.approx(
        (compute_loss(1e-6) - compute_loss(-1e-6)) / 2e-6, rel=1e-5
    )


def test_edge_case_rows(spark, model):
    long_text = generate_text(1, 100_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (21, f"{long_text} {make_corrupted_text(2, 5)}"),
        (None, "same"),
        (None, "same"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "score", "attention")
    scored = collect_sorted_rows(score_quality(docs_df, model), "doc_id", "score")
    assert len(scored) == len(rows) and all(0 <= score <= 1 for _, score in scored)
    assert scored[0][1] == pytest.approx(scored[1][1]) and dict(scored)[
        0
    ] == pytest.approx(dict(scored)[1])
    assert dict(scored)[21] < dict(scored)[20]
    assert score_quality(documents(spark, []), model).count() == 0


@pytest.mark.parametrize(
    "marks, expected", [([], 1 / 2), ([(1, 1), (2, None), (None, 0)], 2 / 3)]
)
def test_scores_are_constant_when_a_class_is_missing(spark, marks, expected):
    model = fit_quality(
        documents(spark, [(1, None), (2, "text")]),
        labels(spark, marks),
        TrainingSettings(steps=1),
    )
    assert model.score(pa.array(["any text", None]))[0] == pytest.approx([expected] * 2)


def test_labelled_sample_respects_limits_and_ignores_row_order(spark):
    rows = [(doc_id, f"{doc_id:03d}" * (1 + 4 * (doc_id % 2))) for doc_id in range(200)]
    label_rows = [(doc_id, doc_id % 2) for doc_id in range(200)]
    limits = SampleLimits(documents=10, text_bytes=70)
    texts, is_positive = collect_labelled_sample(
        documents(spark, rows), labels(spark, label_rows), limits
    )
    assert ((~is_positive).sum(), is_positive.sum()) == (10, 4)
    assert (
        collect_labelled_sample(
            documents(spark, rows[::-1] * 2), labels(spark, label_rows * 2), limits
        )[0]
        == texts
    )
