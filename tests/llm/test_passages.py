import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import queries
from holdfast.llm.arrays import mix64
from holdfast.llm.compact_windows import compact_windows, sliding_overlap
from holdfast.llm.passages import (
    PassageDedupSettings,
    _pack_windows_by_bucket,
    _find_duplicate_windows,
    _compute_windows,
    remove_repeated_passages,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_words,
    generate_text,
    span_positions,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def find_repeated_positions(texts: dict[int, str], length: int) -> dict[int, set[int]]:
    """Return each document's word positions within a ``length``-word sequence that also occurs in a lower-ID document."""
    first_doc_ids = {}
    positions = {doc_id: set() for doc_id in texts}
    for doc_id in sorted(texts):
        words = texts[doc_id].encode().lower().split()
        for start in range(len(words) - length + 1):
            if (
                first_doc_ids.setdefault(
                    hash(tuple(words[start : start + length])), doc_id
                )
                != doc_id
            ):
                positions[doc_id].update(range(start, start + length))
    return positions


def find_similar_passages(texts: dict[int, str]) -> list[tuple[int, int]]:
    """Return the (doc_id, start) of every passage with similarity of at least 0.8 to one in a lower-ID document.

    The threshold requires 41 of 46 shingles in common, so every pair of passages that could share that many is compared.
    """
    inverted_index = defaultdict(set)
    shingles_by_doc = {}
    matches = []

    def build_candidate_bags(
        shingles: list[int], other_shingles: set[int]
    ) -> dict[int, frozenset]:
        overlaps = np.convolve(
            [shingle in other_shingles for shingle in shingles], np.ones(46), "valid"
        )[: max(len(shingles) - 45, 0)]
        counts = {
            start: Counter(shingles[start : start + 46])
            for start in np.flatnonzero(overlaps >= 41)
        }
        return {
            start: frozenset((s, n) for s in bag for n in range(bag[s]))
            for start, bag in counts.items()
        }

    for doc_id in sorted(texts):
        words = texts[doc_id].encode().lower().split()
        shingles = shingles_by_doc[doc_id] = [
            hash(tuple(words[start : start + 5])) for start in range(len(words) - 4)
        ]
        for other_id, count in Counter(
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        ).items():
            if count >= 41:
                bags, other_bags = build_candidate_bags(
                    shingles, set(shingles_by_doc[other_id])
                ), set(
                    build_candidate_bags(
                        shingles_by_doc[other_id], set(shingles)
                    ).values()
                )
                similar_bags = {
                    bag
                    for bag in set(bags.values())
                    if bag in other_bags or any(len(bag & b) >= 41 for b in other_bags)
                }
                matches += [
                    (doc_id, start)
                    for start, bag in bags.items()
                    if bag in similar_bags
                ]
        for shingle in shingles:
            inverted_index[shingle].add(doc_id)
    return sorted(set(matches))


def make_template_variants(seed: int, substitutions: list[dict[int, str]]) -> list[str]:
    words = generate_words(seed, 50)
    return [
        " ".join(substitution.get(pos, word) for pos, word in enumerate(words))
        for substitution in substitutions
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 6), min_size=1, max_size=60),
    st.integers(1, 9),
    st.integers(0, 60),
)
def test_each_passage_belongs_to_window_of_its_min_hash_token(values, length, boundary):
    tokens = mix64(np.array(values, np.uint64) + 9) >> 1
    boundary = min(boundary, len(values))
    windows = compact_windows(
        tokens,
        np.array([0, boundary]),
        np.array([boundary, len(values)]),
        length,
        hashes=1,
    )
    hashes = mix64((tokens >> 32 << 32) ^ mix64(np.ones(1, np.uint64)))
    starts = [*range(boundary - length + 1), *range(boundary, len(values) - length + 1)]
    actual = sorted(
        (start, centre)
        for _, centre, low, high in zip(*windows)
        for start in range(low, high)
    )
    assert actual == [
        (start, start + hashes[start : start + length].argmin()) for start in starts
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 4), st.integers(0, 4)), min_size=1, max_size=40),
    st.integers(1, 9),
)
def test_overlap_counts_repeated_tokens(pairs, length):
    left, right = np.array(pairs).T
    passages = [slice(start, start + length) for start in range(len(pairs))]
    expected = [
        (Counter(left[passage]) & Counter(right[passage])).total()
        for passage in passages
    ]
    assert sliding_overlap(left, right, length).tolist() == expected


def test_sample_dedup_removes_repeats_and_preserves_unique_text(
    spark, sample, sample_texts
):
    result = collect_by_doc_id(queries.passage_dedup(spark, sample))
    repeated = find_repeated_positions(sample_texts, 50)
    shared = find_repeated_positions(sample_texts, 5)
    assert result.keys() == sample_texts.keys() and any(repeated.values())
    for doc_id, row in result.items():
        removed = span_positions(row["spans"])
        assert repeated[doc_id] <= removed and len(removed) == row["n_removed"]
        assert len(removed - shared[doc_id]) <= len(removed) / 20
        remaining_words = [
            word
            for pos, word in enumerate(sample_texts[doc_id].split())
            if pos not in removed
        ]
        assert row["text"].split() == remaining_words

    # Spans start and end on shared words, so up to five words at either end of a similar passage may remain.
    detected = [
        any(
            span["start"] <= start + 5 and start + 45 <= span["end"]
            for span in result[doc_id]["spans"]
        )
        for doc_id, start in find_similar_passages(sample_texts)
    ]
    assert np.mean(detected) >= 0.97


def test_detects_edited_passages_and_ignores_matches_below_threshold(spark):
    rows, expected = [], {}
    for case in range(120):
        words = generate_words(case, 80)
        edited = [
            [*words[:40], "changed", *words[41:]],
            [*words[:40], "inserted", *words[40:]],
            [*words[:40], *words[41:]],
            words[:49],
            [word if pos % 20 else "changed" for pos, word in enumerate(words)],
            random.Random(case).sample(words, 80),
        ][case % 6]
        rows += [
            (case, " ".join(words)),
            (
                1000 + case,
                " ".join([generate_text(1000 + case, 30), "<", *edited, ">"]),
            ),
        ]
        expected[1000 + case] = (
            set(range(31, 31 + len(edited))) if case % 6 < 3 else set()
        )
    result = collect_by_doc_id(remove_repeated_passages(documents(spark, rows)))
    actual = {doc_id: span_positions(row["spans"]) for doc_id, row in result.items()}
    assert all(
        positions <= expected.get(doc_id, set()) for doc_id, positions in actual.items()
    )
    assert sum(map(len, actual.values())) >= 0.97 * sum(map(len, expected.values()))


def test_detects_repeated_passage_composed_of_earlier_fragments(spark):
    rows = []
    for case in range(20):
        words = generate_words(case, 52)
        rows += [
            (case, " ".join([*words[:30], generate_text(100 + case, 30)])),
            (100 + case, " ".join(words[22:] * 2)),
        ]
        rows += [
            (200 + case, " ".join(words)),
            (300 + case, " ".join(["Before", *words])),
        ]
    result = remove_repeated_passages(
        documents(spark, [*rows, *rows[::4], *rows[1::4]])
    ).filter("size(spans) > 0")
    assert collect_sorted_rows(result, "doc_id", "text") == [
        (300 + case, "Before ") for case in range(20)
    ]


def test_detects_near_duplicates_when_earliest_candidates_are_dissimilar(spark):
    substitutions = [{15: "a", 35: "x"}, {15: "b", 35: "y"}, {15: "b", 35: "z"}]
    texts = []
    for case in range(20):
        dissimilar, earlier, later = make_template_variants(case, substitutions)
        words = later.split()
        partial_matches = [
            " ".join([*words[:30], generate_text(100 + case, 30)]),
            " ".join([generate_text(200 + case, 30), *words[22:]]),
        ]
        texts += [*partial_matches, dissimilar, earlier, later]
    result = remove_repeated_passages(documents(spark, enumerate(texts))).filter(
        "size(spans) > 0"
    )
    assert collect_sorted_rows(result, "doc_id", "text") == [
        (doc_id, "") for doc_id in range(4, 100, 5)
    ]


def test_near_duplicate_recall_with_many_template_variants(spark):
    rng, texts = random.Random(0), []
    for case in range(5):
        pairs = rng.sample(range(40 * 40), 80)
        texts += make_template_variants(
            case, [{15: f"a{pair // 40}", 35: f"b{pair % 40}"} for pair in pairs]
        )
    expected = find_similar_passages(dict(enumerate(texts)))
    assert len(set(texts)) == len(texts) > len(expected) > len(texts) / 2
    result = remove_repeated_passages(documents(spark, enumerate(texts))).filter(
        "size(spans) > 0"
    )
    assert collect_sorted_rows(result, "doc_id", "text") == [
        (doc_id, "") for doc_id, _ in expected
    ]


def test_short_overlap_with_earliest_candidate_does_not_mask_other_matches(spark):
    substitutions = [{0: "other"}, {25: "changed"}, {}]
    texts = [
        text
        for case in range(10)
        for text in make_template_variants(case, substitutions)
    ]
    result = remove_repeated_passages(documents(spark, enumerate(texts))).filter(
        "size(spans) > 0"
    )
    assert collect_sorted_rows(result, "doc_id", "text") == [
        (doc_id, "") for doc_id in range(2, 30, 3)
    ]


def test_keeps_only_first_occurrence_of_frequent_passage(spark):
    common = generate_text(0, 60)
    unique_texts = {
        doc_id: f"{generate_text(doc_id, 20)} d{doc_id}\n" for doc_id in range(1, 900)
    }
    rows = [
        (doc_id, text + common.replace("a", "A") * (doc_id % 3 == 0))
        for doc_id, text in unique_texts.items()
    ]
    result = remove_repeated_passages(documents(spark, [(0, common), *rows]))
    assert collect_sorted_rows(result, "doc_id", "text") == [
        (0, common),
        *unique_texts.items(),
    ]


def test_removes_all_exact_repeats_from_repetitive_texts(spark):
    rng = random.Random(0)
    fragments = ["la ", "lo ", "li ", "a b ", f"{generate_text(1, 30)} "]
    texts = {
        n: "".join(
            rng.choice(fragments) * rng.choice([1, 3, 20, 45, 70]) for _ in range(5)
        )
        for n in range(60)
    }
    result = collect_by_doc_id(
        remove_repeated_passages(documents(spark, texts.items()))
    )
    assert result[0]["text"] == texts[0]
    assert all(
        positions <= span_positions(result[n]["spans"])
        for n, positions in find_repeated_positions(texts, 50).items()
    )


def test_finds_duplicate_windows_across_batches_and_buckets(spark, monkeypatch):
    monkeypatch.setattr("holdfast.llm.passages._BUCKET_BYTES", 5000)
    rows = [
        (
            n,
            f"{generate_text(n, 80)} {generate_text(100 + n // 2, 60)} {generate_text(999, 60)}",
        )
        for n in range(40)
    ]
    texts_df = documents(spark, rows).selectExpr(
        "doc_id AS number", "text", "octet_length(text) AS bytes"
    )
    windows = collect_sorted_rows(
        pa.Table.from_batches(
            _compute_windows(PassageDedupSettings(), batch)
            for batch in texts_df.toArrow().to_batches()
        )
    )
    counts = Counter(signature for _, signature, *_ in windows)
    expected = [window for window in windows if counts[window[1]] > 1]
    assert 0 < len(expected) < len(windows)
    assert (
        collect_sorted_rows(_find_duplicate_windows(texts_df, PassageDedupSettings()))
        == expected
    )


def test_frequent_passage_windows_are_packed_into_one_equal_sized_row_per_bucket():
    batch = pa.record_batch(
        {"number": range(400), "text": [generate_text(0, 50)] * 400}
    )
    (packs,) = _pack_windows_by_bucket(PassageDedupSettings(), 20, iter([batch]))
    assert packs["bucket"].to_pylist() == list(range(20))
    assert len({len(pack) for pack in packs["pack"].to_pylist()}) == 1


def test_edge_case_rows(spark):
    long_text = generate_text(1, 100_000)
    doubled_text = f"{generate_text(2, 60)} {generate_text(2, 60)}"
    other_text = generate_text(3, 60)
    unchanged = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, long_text),
        (12, doubled_text),
        (13, other_text),
        (13, other_text),
        (14, "la " * 3000),
    ]
    unchanged += [(16, generate_text(4, 49)), (17, generate_text(4, 49))]
    rows = [
        *unchanged,
        (11, f"first\n{long_text}\t last"),
        (None, other_text),
        (15, "la " * 2000),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "spans", "cut_0", "windows"
    )
    result = remove_repeated_passages(docs_df)
    assert sorted(result.columns) == sorted(docs_df.columns)
    assert collect_sorted_rows(result, "doc_id", "text") == [
        (None, ""),
        *sorted([*unchanged, (11, "first\nlast"), (15, "")]),
    ]


def test_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
