"""Exact top-k inner-product search by distributed histogram selection.

Queries and candidates are hash-partitioned into blocks, and each pair of blocks is a tile scored by one matrix product.
The score matrix is never stored or shuffled. Each pass sums the tile histograms per query and narrows the range of its
k-th score to one bin, until the range is a single value. A final pass emits the candidates at or above that threshold.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sqrt,
    transform,
    when,
    xxhash64,
)

from holdfast.llm.arrays import expand_ranges, run_offsets
from holdfast.llm.tasks import working_tables
from holdfast.llm.texts import lengths
from holdfast.sources.scratch import materialize

# Below this norm, scores and score differences fit in a long.
_MAX_NORM = 2.0**31 - 2.0**10
_EXCLUDED_SCORE = np.iinfo(np.int64).min
# A tile is scored in strips of query rows, each with about this many scores.
_STRIP_SCORES = 1 << 18

# Takes a strip's scores, the candidate ids and each query's low and high bounds; returns query indices and two columns.
Reducer = Callable[
    [np.ndarray, np.ndarray, np.ndarray, np.ndarray],
    tuple[np.ndarray, np.ndarray, np.ndarray],
]


@dataclass(frozen=True)
class TopKSettings:
    """Performance settings that do not affect results: rows per block and bins per histogram (at least 2)."""

    block_rows: int = 8192
    bins: int = 256


def quantize(vector: Column | str, scale: float) -> Column:
    """Map each component to ``floor(scale * x)``, or to null if it is null, non-finite or would overflow a long."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantize_component)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    settings: TopKSettings = TopKSettings(),
) -> DataFrame:
    """Return up to ``k`` highest inner products per query, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and an integer ``vector``. A candidate with the query's own id is skipped, and ties
    go to the smaller id. A row is dropped if its id, its vector or a component is null, or if its norm is about
    2 ** 31 or more, as its scores could overflow a long. Shorter vectors are treated as zero-padded. Duplicate
    candidates each get a rank, and duplicate queries each get their own results. If either input is empty, so is the
    result.
    """
    with working_tables(queries.sparkSession) as checkpoint:
        queries, candidates = checkpoint(_prepare_vectors(queries)), checkpoint(
            _prepare_vectors(candidates)
        )
        (n_queries, query_norm), (n_candidates, candidate_norm) = map(
            _count_and_max_norm, (queries, candidates)
        )
        tiles = _Tiles(
            candidates,
            ceil(n_queries / settings.block_rows),
            ceil(n_candidates / settings.block_rows),
        )

        # Bound the scores with the Cauchy-Schwarz inequality, allowing for rounding error in the norms.
        norm_bound = candidate_norm * (1 + 1e-9)
        score_bound = F.ceil(col("norm") * norm_bound)
        ranges = queries.select(
            "row",
            "vec_id",
            "vector",
            (-score_bound).alias("low"),
            score_bound.alias("high"),
        )
        max_width = 2 * ceil(query_norm * norm_bound)
        while max_width:
            ranges = checkpoint(_narrow_score_ranges(ranges, tiles, k, settings.bins))
            max_width //= settings.bins

        matches = tiles.reduce(
            ranges, lambda *args: _select_top_candidates(*args, k), "vec_id", "score"
        )
        rank = row_number().over(
            Window.partitionBy("row").orderBy(desc("score"), "vec_id")
        )
        return materialize(
            matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
                col("rank") <= k
            )
        )


@dataclass(frozen=True)
class _Tiles:
    candidates: DataFrame
    query_blocks: int
    candidate_blocks: int

    def reduce(self, ranges: DataFrame, reducer: Reducer, *columns: str) -> DataFrame:
        """Score every tile and return ``row``, ``query_id`` and the ``columns`` produced by ``reducer``."""
        schema = pa.schema(
            [(name, pa.int64()) for name in ("row", "query_id", *columns)]
        )

        def score_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
            batches = [
                pa.record_batch(list(strip), schema)
                for strip in _reduce_strips(queries, candidates, reducer)
            ]
            return pa.Table.from_batches(batches, schema)

        def replicate(rows: DataFrame, hash_col: str, explode_col: str) -> DataFrame:
            n_blocks = {
                "query_block": max(self.query_blocks, 1),
                "candidate_block": max(self.candidate_blocks, 1),
            }
            block_id = pmod(xxhash64("row"), lit(n_blocks[hash_col])).cast("int")
            other_block_ids = explode(sequence(lit(0), lit(n_blocks[explode_col] - 1)))
            return rows.select(
                "*", block_id.alias(hash_col), other_block_ids.alias(explode_col)
            )

        keys = ("query_block", "candidate_block")
        grouped = (
            replicate(ranges, *keys)
            .groupBy(*keys)
            .cogroup(replicate(self.candidates, *keys[::-1]).groupBy(*keys))
        )
        return grouped.applyInArrow(
            score_tile, ", ".join(f"{name} long" for name in schema.names)
        )


def _prepare_vectors(rows: DataFrame) -> DataFrame:
    """Drop invalid rows, and add ``norm`` and a ``row`` id that is stable only once materialized."""
    rows = rows.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    norm = sqrt(
        aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    valid_rows = rows.withColumn("norm", norm).filter(
        col("vec_id").isNotNull() & (col("norm") < _MAX_NORM)
    )
    return valid_rows.withColumn("row", monotonically_increasing_id())


def _count_and_max_norm(rows: DataFrame) -> tuple[int, float]:
    return tuple(rows.agg(count("*"), coalesce(F.max("norm"), lit(0.0))).first())


def _narrow_score_ranges(
    ranges: DataFrame, tiles: _Tiles, k: int, bins: int
) -> DataFrame:
    """Narrow each query's range to the bin containing its k-th score, or its lowest score if it has fewer than k."""
    partial = tiles.reduce(
        ranges,
        lambda scores, _, low, high: _histogram(scores, low, high, k, bins),
        "bin",
        "n",
    )
    histogram = partial.groupBy("row", "bin").agg(F.sum("n").alias("n"))
    n_above = F.sum("n").over(Window.partitionBy("row").orderBy(desc("bin"))) - col("n")
    top_bins = histogram.withColumn("above", n_above).filter(col("above") < k)
    kth_bins = top_bins.groupBy("row").agg(F.min("bin").alias("bin"))
    width = expr(f"(high - low) div {bins} + 1")
    low = col("low") + col("bin") * width
    return (
        ranges.join(kth_bins, "row")
        .withColumns({"low": low, "high": low + (width - 1)})
        .drop("bin")
    )


def _histogram(
    scores: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, bins: int
) -> tuple[np.ndarray, ...]:
    """Return (query index, bin, count) arrays, with an overflow bin for scores above the range.

    A bin is pruned if this tile alone has k scores above it, since it cannot contain the k-th score.
    """
    query_idx, cand_idx = np.nonzero(scores >= low[:, None])
    width = (high - low) // bins + 1
    keys = query_idx * (bins + 1) + np.minimum(
        (scores[query_idx, cand_idx] - low[query_idx]) // width[query_idx], bins
    )
    counts = np.bincount(keys, minlength=len(low) * (bins + 1)).reshape(
        len(low), bins + 1
    )
    n_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    query_idx, bin_idx = np.nonzero((counts > 0) & (n_above < k))
    return query_idx, bin_idx, counts[query_idx, bin_idx]


def _select_top_candidates(
    scores: np.ndarray, ids: np.ndarray, low: np.ndarray, high: np.ndarray, k: int
) -> tuple:
    """Return (query index, id, score) for each query's top k at or above its threshold. Ties go to smaller ids."""
    query_idx, cand_idx = np.nonzero(scores >= low[:, None])
    score = scores[query_idx, cand_idx]
    vec_id = ids[cand_idx]
    offsets = run_offsets(query_idx)
    top_idx = np.lexsort((vec_id, -score, query_idx))[
        expand_ranges(offsets[:-1], np.minimum(np.diff(offsets), k))
    ]
    return query_idx[top_idx], vec_id[top_idx], score[top_idx]


def _reduce_strips(
    queries: pa.Table, candidates: pa.Table, reducer: Reducer
) -> Iterator[tuple[np.ndarray, ...]]:
    if not len(queries) or not len(candidates):
        return
    row_ids, query_ids, low, high = (
        queries[name].to_numpy() for name in ("row", "vec_id", "low", "high")
    )
    candidate_ids = candidates["vec_id"].to_numpy()
    left = _to_matrix(queries["vector"].combine_chunks())
    right = _to_matrix(candidates["vector"].combine_chunks())
    n_dims = min(left.shape[1], right.shape[1])
    left = left[:, :n_dims]
    right = right[:, :n_dims].T
    # Matrix multiplication is much faster on doubles than on longs, and is exact if no sum can exceed 2 ** 53.
    if (
        n_dims * int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0))
        < 2**53
    ):
        left = left.astype(float)
        right = right.astype(float)
    strip_size = max(_STRIP_SCORES // len(candidate_ids), 1)
    for strip in (
        slice(start, start + strip_size) for start in range(0, len(row_ids), strip_size)
    ):
        scores = (left[strip] @ right).astype(np.int64)
        scores[query_ids[strip, None] == candidate_ids] = _EXCLUDED_SCORE
        query_idx, *columns = reducer(scores, candidate_ids, low[strip], high[strip])
        yield row_ids[strip][query_idx], query_ids[strip][query_idx], *columns


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    sizes = lengths(vectors)
    matrix = np.zeros((len(sizes), sizes.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix
