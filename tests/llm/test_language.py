import math
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from holdfast.llm import queries
from holdfast.llm.language import (
    CharNgrams,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    make_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import physical_plan, collect_sorted_rows

NORTH = "sk ø rn fj ell".split()
SOUTH = "ia ão ção lu ma".split()


def make_labelled_df(spark, rows):
    return make_df(spark, rows, lang="string", text="string")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        ("north", generate_text(1, 500, NORTH)),
        ("south", generate_text(2, 500, SOUTH)),
    ]
    return fit_language_model(
        make_labelled_df(
            spark, [*rows, (None, "unlabelled"), ("mute", None), ("digits", "123")]
        )
    )


def test_accuracy_on_held_out_documents(spark, sample):
    ground_truth = collect_by_doc_id(queries.read_table(spark, sample, "documents"))
    predictions = collect_by_doc_id(queries.document_languages(spark, sample))
    held_out = [
        doc_id for doc_id in ground_truth if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    assert predictions.keys() == ground_truth.keys()
    assert {doc_id for doc_id, row in predictions.items() if row["held_out"]} == set(
        held_out
    )
    assert sum(
        predictions[doc_id]["lang_pred"] == ground_truth[doc_id]["lang"]
        for doc_id in held_out
    ) >= 0.98 * len(held_out)


def test_score_equals_naive_bayes_posterior(spark):
    rows = [("x", "abab"), ("x", "ba"), ("y", "abba b")]
    featurizer = CharNgrams(longest=2)
    model = fit_language_model(make_labelled_df(spark, rows), featurizer, smoothing=0.5)

    def extract_ngrams(text):
        return [
            f" {text} "[start : start + n]
            for n in (1, 2)
            for start in range(len(text) + 3 - n)
        ]

    def joint_likelihood(language):
        texts = [text for label, text in rows if label == language]
        counts = Counter(ngram for text in texts for ngram in extract_ngrams(text))
        probs = [
            0.5 * counts[ngram] / counts.total() + 0.5 / featurizer.buckets
            for ngram in extract_ngrams("ab")
        ]
        return len(texts) * math.prod(probs)

    languages, scores = model.predict(pa.array(["bb", "AB!", "a"]))
    assert (languages[1].as_py(), scores[1]) == (
        "x",
        pytest.approx(
            joint_likelihood("x") / (joint_likelihood("x") + joint_likelihood("y"))
        ),
    )


def test_edge_case_rows(spark, model):
    rows = [(1, None), (2, ""), (3, "12 €?"), (None, "skø"), (4, "lu ma"), (4, "lu ma")]
    result = identify_languages(
        with_conflicting_columns(documents(spark, rows), "score", "lang_pred"), model
    )
    assert model.languages == ("north", "south")
    assert collect_sorted_rows(result.filter("score = 0"), "doc_id", "lang_pred") == [
        (1, "und"),
        (2, "und"),
        (3, "und"),
    ]
    assert collect_sorted_rows(result.filter("score > 0"), "doc_id", "lang_pred") == [
        (None, "north"),
        (4, "south"),
        (4, "south"),
    ]


def test_long_text_is_not_truncated(model):
    text = generate_text(3, 100_000, NORTH) + " " + generate_text(4, 200_000, SOUTH)
    assert model.predict(pa.array([text]))[0].to_pylist() == ["south"]


def test_tie_resolves_to_first_language_and_is_filtered_out(spark):
    model = fit_language_model(make_labelled_df(spark, [("b", "same"), ("a", "same")]))
    docs = documents(spark, [(1, "same")])
    assert collect_sorted_rows(
        identify_languages(docs, model), "lang_pred", "score"
    ) == [("a", 0.5)]
    assert filter_by_language(docs, model).count() == 0


def test_filter_preserves_columns_and_evaluates_udf_once(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [(1, "skø fjell"), (2, "luma ção"), (3, None)]),
        "score",
        "language_0",
    )
    filtered_df = filter_by_language(docs, model, wanted=["south"])
    assert filtered_df.collect() == docs.filter("doc_id = 2").collect()
    assert physical_plan(filter_by_language(docs, model)).count("ArrowEvalPython") == 1


def test_empty_tables(spark, model):
    assert identify_languages(documents(spark, []), model).count() == 0
    empty_model = fit_language_model(make_labelled_df(spark, []))
    assert collect_sorted_rows(
        identify_languages(documents(spark, [(1, "word")]), empty_model),
        "lang_pred",
        "score",
    ) == [("und", 0)]


def test_fit_raises_when_max_languages_exceeded(spark):
    with pytest.raises(ValueError, match="more than 1 "):
        fit_language_model(
            make_labelled_df(spark, [("a", "x"), ("b", "y")]), max_languages=1
        )
