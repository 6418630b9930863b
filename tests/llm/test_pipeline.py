import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from corpus_pipeline import STAGES, run
from holdfast import Store
from holdfast.llm.pieces import load_piece_model
from tests.llm.corpus import (
    collect_by_doc_id,
    make_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

COLUMNS = {
    "doc_id": "int64",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "int64",
}
LONG = generate_text(1, 50_000)
PASSAGE = generate_text(2, 70)
ITEM = generate_text(3, 20)


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    source_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        pa.table({"item_id": [1], "text": [ITEM]}), source_dir / "benchmark.parquet"
    )
    return str(source_dir)


def corpus(spark, rows):
    return make_df(
        spark,
        [(doc_id, text, "xx", None, len(text or "")) for doc_id, text in rows],
        **COLUMNS,
    )


def test_pipeline_applies_every_stage(spark, source, tmp_path):
    texts = [
        LONG,
        None,
        "12345",
        LONG + " more",
        f"{PASSAGE} {generate_text(4, 300)}",
        f"{generate_text(5, 300)}\n{PASSAGE}",
    ]
    texts += [PASSAGE, f"{generate_text(6, 100)} {ITEM}", generate_text(7, 10)]
    corpus(spark, enumerate(texts)).write.parquet(f"{source}/documents.parquet")
    result = collect_by_doc_id(run(spark, source, str(tmp_path)))
    store = Store(spark, tmp_path)

    ids_by_stage = [
        sorted(collect_by_doc_id(store.read(name).select("doc_id")))
        for name, _ in STAGES
    ]
    assert ids_by_stage == [
        [0, 3, 4, 5, 6, 7, 8],
        [0, 4, 5, 6, 7, 8],
        [0, 4, 5, 7, 8],
        [0, 4, 5, 8],
        [0, 4, 5, 8],
    ]
    assert all(
        store.read(name).dtypes == corpus(spark, []).dtypes for name, _ in STAGES[:-1]
    )
    expected = [texts[0], texts[4], generate_text(5, 300) + "\n", texts[8]]
    assert [(result[n]["text"], result[n]["n_chars"]) for n in ids_by_stage[-1]] == [
        (text, len(text)) for text in expected
    ]
    assert (
        load_piece_model()
        .decode(pa.array([result[n]["token_ids"] for n in ids_by_stage[-1]]))
        .to_pylist()
        == expected
    )


@pytest.mark.parametrize(
    "name, kept",
    [
        ("language_id", [None, 3, 3]),
        ("simhash_dedup", [None, 1, 3]),
        ("substring_dedup", [None, None, 1, 2, 3, 3]),
        ("decontamination", [None, None, 1, 2, 3, 3]),
        ("sentencepiece", [None, None, 1, 2, 3, 3]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, source, name, kept):
    docs_df = corpus(
        spark, [(1, None), (2, ""), (3, PASSAGE), (3, PASSAGE), (None, "no id")]
    )
    docs_df = with_conflicting_columns(
        docs_df.union(make_df(spark, [(None,) * 5], **COLUMNS)),
        "score",
        "spans",
        "spans_0",
        "fingerprint",
    )
    stage = dict(STAGES)[name]
    result = stage(spark, docs_df, source)
    assert result.dtypes[: len(docs_df.columns)] == docs_df.dtypes
    assert collect_sorted_rows(result, "doc_id", "key", "spans") == [
        (doc_id, "key", "spans") for doc_id in kept
    ]
    assert stage(spark, corpus(spark, []), source).count() == 0
