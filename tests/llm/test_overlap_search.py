import random
from collections import Counter

import pyarrow as pa

from holdfast.llm import overlap_search
from holdfast.llm.tasks import DOCUMENT_KEY_TYPE, working_tables
from tests.support import physical_plan

LENGTH, NEEDED = 8, 6


def brute_force_match_positions(texts: dict[tuple, list[int]]) -> set[tuple]:
    """Return the (key, position) of every shingle inside a match by comparing all pairs of passages."""
    earlier_bags, positions = [], set()
    for key, text in sorted(texts.items()):
        bags = [
            Counter(text[start : start + LENGTH])
            for start in range(len(text) - LENGTH + 1)
        ]
        for start, bag in enumerate(bags):
            for other in earlier_bags:
                if (bag & other).total() >= NEEDED:
                    common = [
                        pos
                        for pos in range(start, start + LENGTH)
                        if text[pos] in other
                    ]
                    positions.update(
                        (key, pos) for pos in range(common[0], common[-1] + 1)
                    )
        earlier_bags += bags
    return positions


def test_search_with_small_tiles_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(overlap_search, "_TILE_ROWS", 8)
    rng = random.Random(0)
    padding = [0] * (LENGTH - 1)
    texts = {
        (i // 2, -i): rng.choices(range(1, 25), k=rng.randint(8, 20)) for i in range(90)
    }
    texts |= {(100 + i, 0): texts[0, 0] for i in range(3)}
    already_matched = {
        (key, pos)
        for key in list(texts)[::2]
        for pos in range(1, 12)
        if rng.random() < 0.9
    }
    runs = [
        (i, key, 0, text, [(key, pos) in already_matched for pos in range(len(text))])
        for i, (key, text) in enumerate(texts.items())
    ]
    regions = [
        (i, key, [*padding, *text, *padding])
        for i, (key, text) in enumerate(texts.items())
    ]
    with working_tables(spark) as materialize:
        schema = f"run long, key {DOCUMENT_KEY_TYPE}, start long, shingles array<int>, matched array<boolean>"
        runs = materialize(spark.createDataFrame(runs, schema))
        regions = materialize(
            spark.createDataFrame(
                regions, f"region long, key {DOCUMENT_KEY_TYPE}, shingles array<int>"
            )
        )
        matches = overlap_search.earlier_matches(
            runs, regions, LENGTH, NEEDED, materialize
        ).collect()
    actual = {
        (tuple(key), pos) for key, start, end in matches for pos in range(start, end)
    }
    expected = brute_force_match_positions(texts)
    assert 0.2 < len(expected) / sum(map(len, texts.values())) < 0.8
    assert expected - already_matched <= actual <= expected


def test_only_candidates_that_could_extend_a_match_are_fully_compared(monkeypatch):
    comparison_counts = []
    original_common_shingles = overlap_search._common_shingles

    def spy_common_shingles(probes, *args):
        comparison_counts.append(len(probes))
        return original_common_shingles(probes, *args)

    monkeypatch.setattr(overlap_search, "_common_shingles", spy_common_shingles)
    passage = list(range(1, LENGTH + 1))
    padding = [0] * (LENGTH - 1)
    texts = [[100 + i, *passage[1:-1], 900 + i] for i in range(500)]
    texts[200][0], texts[400][-1] = passage[0], passage[-1]
    candidates = [
        {"key": {"id": doc_id, "digest": 0}, "shingles": text + padding}
        for doc_id, text in enumerate(texts)
    ]
    probe = {"shingles": passage, "start": 0, "low": 0, "high": LENGTH}
    probes = [
        {"key": {"id": doc_id, "digest": 0}} | probe
        for doc_id in (0, 200, 201, 400, 401)
    ]
    (matches,) = overlap_search._find_matches(
        LENGTH,
        NEEDED,
        iter([pa.record_batch({"ours": [probes], "theirs": [candidates]})]),
    )
    spans = [
        (row["key"]["id"], row["start"], row["end"]) for row in matches.to_pylist()
    ]
    assert spans == [(200, 1, 7), (201, 0, 7), (400, 0, 7), (401, 0, 8)]
    assert sum(comparison_counts) == 8


def test_shingle_counting_avoids_sort_aggregate_for_distinct_doc_ids(
    spark, monkeypatch
):
    plans = []
    original_known_shingles = overlap_search._known_shingles

    def spy_known_shingles(probes_df, candidates_df):
        plans.append(
            physical_plan(known_df := original_known_shingles(probes_df, candidates_df))
        )
        return known_df

    monkeypatch.setattr(overlap_search, "_known_shingles", spy_known_shingles)
    text = list(range(1, LENGTH + 1))
    padding = [0] * (LENGTH - 1)
    texts = {(1, 9): text, (2, -9): [*text[:-1], 77]}
    runs = [(key[0], key, 0, text, [False] * LENGTH) for key, text in texts.items()]
    regions = [
        (key[0], key, [*padding, *text, *padding]) for key, text in texts.items()
    ]
    with working_tables(spark) as materialize:
        schema = f"run long, key {DOCUMENT_KEY_TYPE}, start long, shingles array<int>, matched array<boolean>"
        runs = materialize(spark.createDataFrame(runs, schema))
        regions = materialize(
            spark.createDataFrame(
                regions, f"region long, key {DOCUMENT_KEY_TYPE}, shingles array<int>"
            )
        )
        matches = (
            overlap_search.earlier_matches(runs, regions, LENGTH, NEEDED, materialize)
            .distinct()
            .collect()
        )
    assert matches == [((2, -9), 0, LENGTH - 1)]
    assert plans and not any("SortAggregate" in plan for plan in plans)
