import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import queries
from holdfast.llm.repeats import Repeats, remove_repeated_bytes
from holdfast.llm.suffix_array import suffix_array
from holdfast.sources.store import Store
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    LARGE_SCALE_CONFIG,
    configured,
    physical_plan,
    collect_sorted_rows,
)


def brute_force_remove_repeats(
    texts: list[str | None], length: int
) -> list[tuple[list[dict], bytes]]:
    """Return each text's removed spans and remaining bytes by counting every ``length``-byte substring."""
    encoded = [(text or "").encode() for text in texts]
    hashes_by_doc = [
        [hash(data[start : start + length]) for start in range(len(data) - length + 1)]
        for data in encoded
    ]
    counts = Counter(
        substring_hash for hashes in hashes_by_doc for substring_hash in hashes
    )
    results = []
    for data, hashes in zip(encoded, hashes_by_doc):
        removed = np.zeros(len(data), bool)
        for start in (
            start
            for start, substring_hash in enumerate(hashes)
            if counts[substring_hash] > 1
        ):
            removed[start : start + length] = True
        spans = (
            np.flatnonzero(np.diff([False, *removed, False])).reshape(-1, 2).tolist()
        )
        remaining = np.frombuffer(data, np.uint8)[~removed].tobytes()
        results.append(
            ([{"start": start, "end": end} for start, end in spans], remaining)
        )
    return results


def assert_matches_brute_force(docs_df, repeats: Repeats) -> None:
    rows = (
        remove_repeated_bytes(docs_df, repeats)
        .select("text", "spans", "kept")
        .toArrow()
        .to_pylist()
    )
    assert len(rows) == docs_df.count()
    assert [(row["spans"], row["kept"]) for row in rows] == brute_force_remove_repeats(
        [row["text"] for row in rows], repeats.length
    )


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 4))
def test_suffix_array_is_sorted(symbols, repeats):
    symbols = symbols * repeats
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, np.uint64)).tolist() == expected


def test_sample_matches_brute_force(spark, sample, sample_texts):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for (doc_id, text), (spans, remaining) in zip(
            sample_texts.items(),
            brute_force_remove_repeats(list(sample_texts.values()), 400),
        )
    ]
    assert collect_sorted_rows(queries.suffix_array_dedup(spark, sample)) == sorted(
        expected
    )


@pytest.mark.parametrize(
    "repeats",
    [
        Repeats(16),
        Repeats(13),
        Repeats(8, shard_bytes=200),
        Repeats(24, shard_bytes=300),
    ],
)
def test_small_alphabet_texts_match_brute_force(spark, repeats):
    rng = random.Random(repeats.length)
    alphabet = "abcd" if repeats.length < 10 else ["a", "b", "aaaa", "abab"]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 90))) for _ in range(150)]
    assert_matches_brute_force(documents(spark, enumerate(texts)), repeats)


def test_frequent_passage_split_across_shards_matches_brute_force(spark):
    common = generate_text(0, 100)
    texts = [
        generate_text(n, 30)
        + common[n % 7 : 380 + n] * (n % 3 == 0)
        + generate_text(900 + n, 30)
        for n in range(240)
    ]
    assert_matches_brute_force(
        documents(spark, enumerate(texts)), Repeats(shard_bytes=4000)
    )


def test_duplicates_are_counted_and_removed_without_reshuffling_or_sorting_text(
    spark, monkeypatch
):
    plans, original_write = [], Store.write

    def spy_write(store, name, df):
        plans.append(physical_plan(df))
        return original_write(store, name, df)

    monkeypatch.setattr(Store, "write", spy_write)
    duplicate_text = generate_text(1, 90)
    unique_text = generate_text(2, 90)
    with configured(spark, LARGE_SCALE_CONFIG):
        result = remove_repeated_bytes(
            documents(spark, enumerate([duplicate_text, unique_text, duplicate_text]))
        )
        assert collect_sorted_rows(result, "doc_id", "kept") == [
            (0, b""),
            (1, unique_text.encode()),
            (2, b""),
        ]
        # In the last materialized step, only the segments still include the raw bytes.
        assert plans[-1].count("partial_first(data") == 1
        assert "SortMergeJoin" not in physical_plan(result)


def test_edge_case_rows(spark):
    long_text, unique_text, threshold_text, short_text = (
        generate_text(1, 60_000),
        generate_text(2, 90),
        *(generate_text(seed, 200, list("xyz"))[:400] for seed in (3, 4)),
    )
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[-700:],
        "a" * 400,
        "b" * 401,
        "cd" * 5000,
        f"é{threshold_text}é",
        f"ũ{threshold_text}è",
    ]
    texts += [
        f"1{short_text[1:]}1",
        f"2{short_text[1:]}2",
        unique_text[:250],
        unique_text[250:],
        unique_text,
    ]
    rows = [
        *enumerate(texts),
        (None, generate_text(5, 90)),
        (1, generate_text(6, 90)),
        (1, generate_text(6, 90)),
    ]
    assert_matches_brute_force(
        with_conflicting_columns(
            documents(spark, rows), "spans", "kept", "data", "copies"
        ),
        Repeats(),
    )


def test_empty_input(spark):
    assert remove_repeated_bytes(documents(spark, [])).count() == 0
