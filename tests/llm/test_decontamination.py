import hashlib
import random
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from holdfast.llm import queries
from holdfast.llm.decontamination import compute_benchmark_overlap, drop_contaminated
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    make_df,
    generate_words,
    generate_text,
    span_positions,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def benchmark(spark, rows):
    return make_df(spark, list(rows), item_id="int64", text="string")


def plain_words(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def brute_force_overlap(texts: dict, items: dict, window: int = 13) -> dict:
    """Return each document's word count, matched word positions and matched item IDs by checking every n-gram."""
    ngram_index, results = defaultdict(set), {}
    for item_id, words in zip(items, map(plain_words, items.values())):
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            ngram_index[tuple(words[start : start + window])].add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, words in zip(texts, map(plain_words, texts.values())):
        positions, matched_ids = set(), set()
        for start, end in (
            (start, start + size)
            for size in ngram_sizes
            for start in range(len(words) - size + 1)
        ):
            if item_ids := ngram_index.get(tuple(words[start:end])):
                positions.update(range(start, end))
                matched_ids |= item_ids
        results[doc_id] = len(words), positions, sorted(matched_ids)
    return results


def test_sample_contamination_matches_brute_force(spark, sample, sample_texts):
    items = {
        row["item_id"]: row["text"]
        for row in pq.read_table(f"{sample}/benchmark.parquet").to_pylist()
    }
    expected = []
    for doc_id, (n_words, positions, item_ids) in brute_force_overlap(
        sample_texts, items
    ).items():
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                n_words,
                len(positions),
                len(item_ids),
                digest,
                bool(positions) and 20 * len(positions) >= n_words,
            )
        )
    assert collect_sorted_rows(
        queries.benchmark_contamination(spark, sample)
    ) == sorted(expected)
    assert any(row[-1] for row in expected)


@pytest.mark.parametrize(
    "words, shortest, window",
    [("a b", 9, 13), ("a B, é É c-d 7", 0, 13), ("a b c", 3, 6)],
)
def test_small_vocabulary_overlap_matches_brute_force(spark, words, shortest, window):
    rng = random.Random(shortest)
    texts = {
        n: " ".join(rng.choices(words.split(), k=rng.randint(0, 80)))
        for n in range(120)
    }
    items = {n: " ".join(rng.choices(words.split(), k=shortest + n)) for n in range(20)}
    result = collect_by_doc_id(
        compute_benchmark_overlap(
            documents(spark, texts.items()), benchmark(spark, items.items()), window
        )
    )
    actual = {
        doc_id: (row["n_words"], span_positions(row["spans"]), row["item_ids"])
        for doc_id, row in result.items()
    }
    assert actual == brute_force_overlap(texts, items, window)


def test_edge_case_rows_and_contamination_threshold(spark):
    item = generate_text(1, 13)
    null_id_item = generate_text(2, 20)
    items = benchmark(
        spark, [(1, item), (1, item), (2, None), (3, "?!"), (None, null_id_item)]
    )
    clean = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, f"{item} {generate_text(3, 248)}"),
        (11, " ".join(generate_words(1, 12))),
    ]
    clean += [
        (12, f"{generate_text(4, 200_000)} {item}"),
        (20, "shares only its id"),
        (None, "no id"),
        (None, "no id"),
    ]
    contaminated = [
        (20, f"{item} {generate_text(3, 247)}"),
        (21, null_id_item),
        (21, null_id_item),
        (None, item),
    ]
    docs = with_conflicting_columns(
        documents(spark, clean + contaminated), "contaminated", "slot"
    )

    hits = collect_sorted_rows(
        compute_benchmark_overlap(docs, items).filter("n_hit > 0"),
        "doc_id",
        "n_hit",
        "item_ids",
    )
    assert hits == [
        (None, 13, [1]),
        (10, 13, [1]),
        (12, 13, [1]),
        (20, 13, [1]),
        (21, 20, []),
        (21, 20, []),
    ]
    filtered_df = drop_contaminated(docs, items)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == collect_sorted_rows(
        documents(spark, clean)
    )


def test_frequent_shared_phrase_does_not_cause_join_explosion(spark):
    # Pairwise matching would take 900 million comparisons for the shared prefix and 2.5 billion for the repeated word.
    prefix, size = generate_text(1, 12), 30_000
    items = [*((n, f"{prefix} item{n}") for n in range(size)), (size, "no " * 50_000)]
    texts = [
        *((n, f"{prefix} text{n}") for n in range(size)),
        (size, "no " * 50_000),
        (-1, f"so {prefix} item7"),
    ]
    matched_df = compute_benchmark_overlap(
        documents(spark, texts), benchmark(spark, items)
    ).filter("n_hit > 0")
    assert collect_sorted_rows(matched_df, "doc_id", "n_hit", "item_ids") == [
        (-1, 13, [7]),
        (size, 50_000, [size]),
    ]


def test_empty_tables(spark):
    assert (
        compute_benchmark_overlap(
            documents(spark, []), benchmark(spark, [(1, "an item")])
        ).count()
        == 0
    )
    overlap = compute_benchmark_overlap(
        documents(spark, [(1, "a b")]), benchmark(spark, [])
    )
    assert collect_sorted_rows(overlap) == [(1, 2, 0, [], [], False)]
