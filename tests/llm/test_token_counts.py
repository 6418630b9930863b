import math
import os
from collections import Counter

import pytest
from tokenizers import Tokenizer

from holdfast.llm import queries
from holdfast.llm.token_counts import (
    count_tokens,
    compute_length_histogram,
    compute_length_quantiles,
    load_encoding,
    compute_truncation_totals,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import collect_sorted_rows


def reference_token_counts(texts) -> list[int]:
    """Count tokens independently with Hugging Face ``tokenizers``, using the same vocabulary."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer.encode_special_tokens = True
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def test_histogram_statistics_match_reference_token_counts(spark, sample, sample_texts):
    lengths = sorted(reference_token_counts(sample_texts.values()))
    histogram_df = queries.token_length_histogram(spark, sample)
    expected = [
        (
            limit,
            count,
            sum(n >= limit for n in lengths),
            sum(n for n in lengths if n >= limit),
            len(lengths),
            sum(lengths),
            pytest.approx(sum(n <= limit for n in lengths) / len(lengths)),
            sum(min(n, limit) for n in lengths),
        )
        for limit, count in Counter(lengths).items()
    ]
    assert collect_sorted_rows(histogram_df) == expected

    quantiles = [
        (step / 20, lengths[max(math.ceil(step * len(lengths) / 20) - 1, 0)])
        for step in range(21)
    ]
    assert (
        collect_sorted_rows(
            compute_length_quantiles(
                histogram_df, [probability for probability, _ in quantiles]
            )
        )
        == quantiles
    )
    retained_by_limit = {
        limit: sum(min(n, limit) for n in lengths)
        for limit in (0, 1, lengths[500], 8192, 10**9)
    }
    totals = [
        (limit, sum(n > limit for n in lengths), n_retained, sum(lengths) - n_retained)
        for limit, n_retained in retained_by_limit.items()
    ]
    assert (
        collect_sorted_rows(
            compute_truncation_totals(histogram_df, list(retained_by_limit))
        )
        == totals
    )


def test_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        *("a" + "\n" * run_length + " b" for run_length in (254, 255, 256, 257, 512)),
        "x " * 9000,
    ]
    rows = [
        *enumerate(texts),
        (None, "two words"),
        (None, "two words"),
        (99, " " * 2_000_000 + "x"),
    ]
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, rows), "n_tokens"), load_encoding()
    )
    expected = [
        (None, 2),
        (None, 2),
        *enumerate(reference_token_counts(texts)),
        (99, 2_000_000),
    ]
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == expected


def test_empty_input(spark):
    histogram_df = compute_length_histogram(documents(spark, []), load_encoding())
    assert collect_sorted_rows(histogram_df) == []
    assert collect_sorted_rows(compute_length_quantiles(histogram_df, [0.5])) == [
        (0.5, None)
    ]
    assert collect_sorted_rows(compute_truncation_totals(histogram_df, [8])) == [
        (8, 0, 0, 0)
    ]
