import random
import re
from itertools import product

import numpy as np
import pytest
import xxhash

from holdfast.llm import queries
from holdfast.llm.components import connected_components
from holdfast.llm.pigeonhole import (
    ProbePlan,
    allocate_thresholds,
    partition_correlated_bits,
    slice_counts,
)
from holdfast.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    fingerprint_components,
    group_near_duplicates,
)
from holdfast.llm.tasks import working_tables
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_components(
    fingerprints: list[int], node_ids: list[int], max_distance: int = 3
) -> list[int]:
    """Return the smallest node ID in each fingerprint's connected component by comparing all pairs."""
    hashes = np.array([value % 2**64 for value in fingerprints], np.uint64)
    labels = np.array(node_ids)
    adjacency = np.bitwise_count(hashes[:, None] ^ hashes) <= max_distance
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, labels.max()).min(axis=1), labels
    ):
        labels = new_labels
    return labels.tolist()


def test_sample_matches_brute_force(spark, sample, sample_texts):
    fingerprints = [reference_fingerprint(text) for text in sample_texts.values()]
    expected = zip(
        sample_texts,
        (f"{value:016x}" for value in fingerprints),
        brute_force_components(fingerprints, list(sample_texts)),
    )
    assert collect_sorted_rows(queries.simhash_groups(spark, sample)) == sorted(
        expected
    )


@pytest.mark.parametrize(
    "settings",
    [SimHashSettings(tile_size=16), SimHashSettings(max_distance=2, partitions=5)],
)
def test_chains_and_skewed_buckets_match_brute_force(spark, settings):
    rng = random.Random(5)
    values = {0xABCDEF << 40 | rng.getrandbits(18) for _ in range(700)}
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(15):
            values.add(
                value := value
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            )
    values = np.array(sorted(values), np.uint64).view(np.int64).tolist()
    with working_tables(spark) as materialize:
        fingerprints_df = materialize(
            make_df(spark, [(value,) for value in values], fingerprint="int64")
        )
        components = dict(
            collect_sorted_rows(
                fingerprint_components(fingerprints_df, settings, materialize)
            )
        )
    assert [components.get(value, value) for value in values] == brute_force_components(
        values, values, settings.max_distance
    )


def test_long_path_forms_single_component(spark):
    path = random.Random(1).sample(range(60), 60)
    edges_df = make_df(
        spark,
        [(max(pair), min(pair)) for pair in zip(path, path[1:])],
        node="int64",
        parent="int64",
    )
    with working_tables(spark) as materialize:
        assert collect_sorted_rows(connected_components(edges_df, materialize)) == [
            (node, 0) for node in range(1, 60)
        ]


def test_thresholds_minimize_cost_while_keeping_search_exact():
    costs = np.random.default_rng(0).random((3, 5, 50)).cumsum(axis=1)
    for i, thresholds in enumerate(allocate_thresholds(costs).T):
        valid_allocations = [
            allocation
            for allocation in product(range(5), repeat=3)
            if sum(allocation) == 4
        ]
        assert tuple(thresholds + 1) == min(
            valid_allocations,
            key=lambda allocation: costs[range(3), allocation, i].sum(),
        )


def test_correlated_bits_share_a_partition():
    parity = np.arange(64) % 2
    partitions = partition_correlated_bits(parity[:, None] == parity, 2)
    assert sorted(map(sorted, partitions)) == [
        list(range(0, 64, 2)),
        list(range(1, 64, 2)),
    ]


def test_skewed_bit_partition_is_skipped():
    fingerprints = np.random.default_rng(0).integers(1 << 42, size=5000)
    partitions = [list(range(21)), list(range(21, 42)), list(range(42, 64))]
    plan = ProbePlan.from_counts(
        partitions, slice_counts(fingerprints, partitions), distance=3
    )
    assert (allocate_thresholds(plan.costs(fingerprints)).T == [1, 1, -1]).all()


def test_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "Two WORDS",
        "two\x0bwords",
        "x y x y",
        generate_text(1, 150_000),
        generate_text(1, 150_000) + " more",
    ]
    fingerprints = [reference_fingerprint(text) for text in texts]
    expected = list(
        zip(
            range(len(texts)),
            fingerprints,
            brute_force_components(fingerprints, list(range(len(texts)))),
        )
    )
    rows = [*enumerate(texts), (3, texts[3]), (None, "two words"), (None, "all alone")]
    expected += [
        expected[3],
        (None, fingerprints[7], 7),
        (None, reference_fingerprint("all alone"), None),
    ]
    groups_df = group_near_duplicates(
        with_conflicting_columns(documents(spark, rows), "fingerprint", "component_id")
    )
    actual = [
        (doc_id, value % 2**64, component)
        for doc_id, value, component in collect_sorted_rows(groups_df)
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert expected[-4][2] == len(texts) - 2


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    first, second, third = (generate_text(seed, 3000) for seed in range(3))
    rows = [
        (5, first + " more"),
        (2, first),
        (2, first),
        (None, first),
        (2, second),
        (None, third),
        (None, third),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "fingerprint", "leader")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, third),
        *sorted([(2, first), (2, second)]),
    ]


def test_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).count() == 0
