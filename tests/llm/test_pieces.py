import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from holdfast.llm import queries
from holdfast.llm.pieces import decode_pieces, encode_pieces, load_piece_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import physical_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


def test_sample_encoding_matches_sentencepiece_without_shuffle(
    spark, sample, sample_texts, library
):
    encoded_df = queries.piece_encoding(spark, sample)
    expected = zip(sample_texts, library.encode(list(sample_texts.values())))
    assert "Exchange" not in physical_plan(encoded_df)
    assert collect_sorted_rows(encoded_df) == sorted(
        (doc_id, len(ids), ids, True) for doc_id, ids in expected
    )


@settings(deadline=None, database=None, max_examples=60)
@given(texts=st.lists(st.text() | st.text(" ▁\n\x00-=aethé"), max_size=8))
def test_arbitrary_text_encoding_matches_sentencepiece(model, library, texts):
    ids = model.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert model.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


def test_concatenated_vocabulary_and_repeated_characters_match_sentencepiece(
    model, library
):
    pieces = [library.id_to_piece(piece_id) for piece_id in range(library.vocab_size())]
    texts = [
        "".join(random.Random(seed).sample(pieces, len(pieces))) for seed in range(2)
    ]
    texts += [
        texts[0].replace("▁", ""),
        *(f"x{char * run_length}x" for char in " -=a." for run_length in range(70)),
    ]
    texts += [
        "x" + "a" * 100_001,
        " " * 1000,
        "".join(random.Random(0).choices("aeint", k=20_000)),
    ]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_edge_case_rows_round_trip(spark, model, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "<s> <unk> <0x41>",
        generate_text(1, 200_000),
        "ab" * 10_000,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*enumerate(texts), (None, "same"), (None, "same")]),
        "token_ids",
        "lossless",
    )
    encoded_df = encode_pieces(docs_df, model, verify=True)
    for text, ids, lossless in collect_sorted_rows(
        encoded_df, "text", "token_ids", "lossless"
    ):
        assert lossless and ids == (None if text is None else library.encode(text))
    assert collect_sorted_rows(
        decode_pieces(encoded_df.drop("text"), model), "doc_id", "text"
    ) == collect_sorted_rows(docs_df, "doc_id", "text")


def test_verify_flags_lossy_encoding(spark, model):
    docs_df = spark.sql("SELECT explode(array('a▁b', cast(x'61ff' AS string))) AS text")
    assert collect_sorted_rows(
        encode_pieces(docs_df, model, verify=True), "lossless"
    ) == [(False,), (False,)]


def test_decodes_special_and_invalid_token_ids(spark, model, library):
    word_ids = library.encode("word")
    unknown_text = library.decode([0])
    rows = [
        (1, [1, *word_ids, 2]),
        (2, [*word_ids, None, -5, 10**6]),
        (3, [library.piece_to_id("<0xC3>")]),
        (4, []),
        (5, None),
    ]
    decoded_df = decode_pieces(
        make_df(spark, rows, doc_id="int64", token_ids=pa.list_(pa.int32())), model
    )
    assert collect_sorted_rows(decoded_df, "doc_id", "text") == [
        (1, "word"),
        (2, "word" + 3 * unknown_text),
        (3, "�"),
        (4, ""),
        (5, None),
    ]


def test_empty_input(spark, model):
    assert decode_pieces(encode_pieces(documents(spark, []), model), model).count() == 0
