import math
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from holdfast.llm import queries
from holdfast.llm.top_k import TopKSettings, quantize, top_k
from tests.llm.corpus import make_df, with_conflicting_columns
from tests.support import collect_sorted_rows


def make_vectors_df(spark, rows):
    return make_df(spark, rows, vec_id="int64", vector=pa.list_(pa.int64()))


def brute_force_top_k(
    query_vectors: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    rows = []
    for query_id, query in query_vectors:
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        ]
        top_matches = sorted(pair for pair in scored if pair[1] != query_id)[:k]
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_matches, 1)
        ]
    return sorted(rows)


def test_sample_matches_brute_force(spark, sample):
    table = pq.read_table(f"{sample}/embeddings.parquet").to_pylist()
    rows = [
        (row["vec_id"], [math.floor(64 * value) for value in row["embedding"]])
        for row in table
    ]
    result = queries.nearest_vectors(spark, sample)
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert collect_sorted_rows(result) == brute_force_top_k(
        [row for row in rows if row[0] % 20 == 0], rows, 20
    )


@pytest.mark.parametrize("reach, bins", [(2, 3), (10**9, 4096)])
def test_handles_multiple_tiles_ties_and_scores_exceeding_double_precision(
    spark, reach, bins
):
    rng = random.Random(reach)
    rows = [
        (n, [rng.randint(-reach, reach) for _ in range(3)] if n % 3 else [reach, 1, 0])
        for n in range(150)
    ]
    result = top_k(
        make_vectors_df(spark, rows[::2]),
        make_vectors_df(spark, rows),
        7,
        TopKSettings(block_rows=40, bins=bins),
    )
    assert collect_sorted_rows(result) == brute_force_top_k(rows[::2], rows, 7)


def test_edge_case_rows_and_fewer_candidates_than_k(spark):
    valid_rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, [-3]),
        (3, []),
        (4, [0, 0]),
        (5, [2, 2, 9]),
    ]
    vectors_df = with_conflicting_columns(
        make_vectors_df(
            spark, [*valid_rows, (6, None), (7, [1, None]), (None, [1]), (8, [2**40])]
        ),
        "row",
        "score",
    )
    assert collect_sorted_rows(top_k(vectors_df, vectors_df, 20)) == brute_force_top_k(
        valid_rows, valid_rows, 20
    )


def test_quantize_floors_and_returns_null_for_non_finite_or_overflowing_values(spark):
    rows = [([-0.001, 0.999, math.nan, math.inf, -math.inf, None, 1e30],)]
    quantized_df = make_df(spark, rows, embedding=pa.list_(pa.float32())).select(
        quantize("embedding", 64)
    )
    assert quantized_df.first()[0] == [-1, 63, *[None] * 5]


def test_empty_inputs_and_single_vector_return_no_matches(spark):
    empty_df = make_vectors_df(spark, [])
    single_df = make_vectors_df(spark, [(1, [5])])
    assert [
        top_k(*inputs, 3).count()
        for inputs in (
            (empty_df, single_df),
            (single_df, empty_df),
            (single_df, single_df),
        )
    ] == [0, 0, 0]
