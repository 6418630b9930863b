"""Exact overlap search for earlier passages that contain all but a few of a passage's shingles.

Uses prefix filtering: if a match may miss up to ``slack`` shingles, it must contain one of any ``slack + 1`` of them.
Each passage is compared with every earlier occurrence of its rarest shingles, and is skipped if more than ``slack`` are
unseen. This has no false negatives, and avoids comparing passages that only partly overlap a common phrase with every
other occurrence of that phrase.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    flatten,
    inline,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from holdfast.llm.arrays import (
    LOW_32_MASK,
    expand_ranges,
    mix64,
    lengths_to_offsets,
    parent_indices,
    find_true_runs,
)
from holdfast.llm.tasks import (
    DOCUMENT_KEY_TYPE,
    WorkingTables,
    aggregate_by_key,
    chunk_batch,
)
from holdfast.llm.texts import (
    chunk_slices,
    extract_fields,
    flatten_lists,
    lengths,
    to_list_array,
)
from holdfast.operators.frames import union_all

# Approximate rows per tile on each side of the join between a shingle's probes and its candidates.
_TILE_ROWS = 2048
# A tile is replicated for each tile it joins with. About this many copies of each are on disk at a time.
_TILE_COPIES_PER_PASS = 2
# Exploded shingles take several times the space of their text, so they are counted in this many passes.
_TURNS = 3
_CHUNK_SHINGLES = 1 << 15
_CHUNK_PAIRS = 1 << 12
_CHUNK_ROWS = 1 << 13
_SKETCH_BITS = 512

_PROBE_SCHEMA = "shingle int, holders long, low long, high long"
_PASSAGE_SCHEMA = f"key {DOCUMENT_KEY_TYPE}, start long, shingles array<int>, probes array<struct<{_PROBE_SCHEMA}>>"
_MATCH_SCHEMA = f"key {DOCUMENT_KEY_TYPE}, start long, end long"


def earlier_matches(
    runs: DataFrame, regions: DataFrame, length: int, needed: int, store: WorkingTables
) -> DataFrame:
    """Return the shingle ranges (``start``, ``end``) where passages in ``runs`` match regions with a smaller ``key``.

    A passage has ``length`` shingles, and a match shares at least ``needed`` of them. Each ``run`` holds ``shingles``
    from position ``start`` and flags those already ``matched``; matches that cover nothing new may be omitted.
    Each ``region`` has ``shingles`` with a margin of ``length - 1`` on both sides. Both inputs must be materialized.
    """
    sort_key = _document_sort_key(runs, regions).alias("order")
    query_shingles = runs.select(
        "run", sort_key, posexplode("shingles").alias("place", "shingle")
    )
    without_margins = F.slice("shingles", length, F.size("shingles") - 2 * (length - 1))
    region_shingles = regions.select(
        "region", sort_key, posexplode(without_margins).alias("place", "shingle")
    )

    pass_filters = (
        pmod("shingle", lit(_TURNS)) == pass_idx for pass_idx in range(_TURNS)
    )
    parts = [
        store(
            _known_shingles(
                query_shingles.filter(in_pass), region_shingles.filter(in_pass)
            )
        )
        for in_pass in pass_filters
    ]
    known = (
        union_all(parts)
        .groupBy("run")
        .agg(flatten(collect_list("known")).alias("known"))
    )
    known = runs.join(known.filter(F.size("known") >= needed), "run")
    candidates = store(
        known.mapInArrow(partial(_with_probes, length, needed), _PASSAGE_SCHEMA)
    )

    # Deduplicate identical passages: search only for the earliest, since the others are full matches of it.
    passages = store(
        candidates.join(
            aggregate_by_key(candidates, "shingles", first=F.min("key")), "shingles"
        )
    )
    store.release(candidates, *parts)
    duplicates = passages.filter("key != first").select(
        "key", "start", (col("start") + length).alias("end")
    )
    probes = passages.filter("key = first").select(
        "key", sort_key, "start", "shingles", inline("probes")
    )
    tile_pairs = _join_tiles(
        *_build_tiles(probes, region_shingles, regions, length, store)
    )
    return union_all(
        [
            duplicates,
            *(
                store(
                    part.mapInArrow(
                        partial(_find_matches, length, needed), _MATCH_SCHEMA
                    )
                )
                for part in tile_pairs
            ),
        ]
    )


def _document_sort_key(*dfs: DataFrame) -> Column:
    """Return a column that sorts like ``key``: the id alone, or the full key if two documents share an id.

    Spark uses hash aggregation for the minimum of a number, but falls back to sort aggregation for a struct.
    """
    by_id = union_all([df.select("key.*") for df in dfs]).groupBy("id")
    duplicate_ids = by_id.agg(
        (F.min("digest") != F.max("digest")).alias("is_shared")
    ).filter("is_shared")
    return col("key.id" if duplicate_ids.isEmpty() else "key")


def _known_shingles(asked: DataFrame, held: DataFrame) -> DataFrame:
    """Return, per run, the position and frequency of each shingle that also occurs in an earlier document."""
    counts = aggregate_by_key(held, "shingle", first=F.min("order"), holders=count("*"))
    known = asked.join(counts, "shingle").filter("first < order")
    return known.groupBy("run").agg(
        collect_list(struct("place", "holders")).alias("known")
    )


def _with_probes(
    length: int, needed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the passages that could match, with their probe shingles. A match must contain at least one probe.

    A probe can stop early once its matches cover the passage from shingle ``low`` up to ``high``.
    """
    slack = length - needed
    for runs in (
        chunk
        for batch in batches
        for chunk in chunk_batch(batch, "shingles", _CHUNK_SHINGLES)
    ):
        (shingles, offsets), (known, known_offsets) = flatten_lists(
            runs["shingles"]
        ), flatten_lists(runs["known"])
        (known_positions, counts), frequencies = extract_fields(
            known, "place", "holders"
        ), np.zeros(len(shingles), np.int64)
        frequencies[offsets[parent_indices(known_offsets)] + known_positions] = counts
        starts = expand_ranges(offsets[:-1], np.diff(offsets) - length + 1)
        known_cumsum = lengths_to_offsets(frequencies > 0)
        starts = starts[known_cumsum[starts + length] - known_cumsum[starts] >= needed]
        positions = starts[:, None] + np.arange(length)

        # If only the ends of a passage are unmatched, a match must contain one of their shingles to add coverage.
        matched = runs["matched"].flatten().to_numpy(zero_copy_only=False)[positions]
        segment_ids = np.cumsum(~matched, axis=1)
        matched_middle = matched & (segment_ids == segment_ids[:, [length // 2]])
        probe_ends_only = matched_middle.sum(axis=1) >= needed
        costs = np.where(
            matched_middle & probe_ends_only[:, None], np.inf, frequencies[positions]
        )
        rarest = np.argsort(costs, axis=1, kind="stable")[:, : slack + 1]
        costs = np.take_along_axis(costs, rarest, axis=1)
        is_probe = (costs > 0) & np.isfinite(costs)

        passage_idx = np.nonzero(is_probe)[0]
        probe_positions = rarest[is_probe]
        has_probes = is_probe.any(axis=1)
        is_known = frequencies[positions] > 0
        low = is_known.argmax(axis=1)
        high = length - is_known[:, ::-1].argmax(axis=1)
        probes = {
            "shingle": shingles.take(positions[passage_idx, probe_positions]),
            "holders": frequencies[positions[passage_idx, probe_positions]],
            "low": np.where(
                probe_ends_only[passage_idx], probe_positions, low[passage_idx]
            ),
            "high": np.where(
                probe_ends_only[passage_idx], probe_positions + 1, high[passage_idx]
            ),
        }
        run_idx = parent_indices(offsets)[starts[has_probes]]
        yield pa.record_batch(
            {
                "key": runs["key"].take(run_idx),
                "start": runs["start"].to_numpy()[run_idx]
                + starts[has_probes]
                - offsets[run_idx],
                "shingles": to_list_array(
                    shingles.take(positions[has_probes].ravel()),
                    np.arange(len(run_idx) + 1) * length,
                ),
                "probes": to_list_array(
                    pa.record_batch(probes).to_struct_array(),
                    lengths_to_offsets(is_probe[has_probes].sum(axis=1)),
                ),
            }
        )


def _build_tiles(
    probes: DataFrame,
    held: DataFrame,
    regions: DataFrame,
    length: int,
    store: WorkingTables,
) -> list[DataFrame]:
    """Materialize per-shingle tiles of probes (``ours``) and of distinct surrounding contexts (``theirs``)."""
    probe_stats = aggregate_by_key(
        probes, "shingle", ours=count("*"), theirs=F.max("holders"), last=F.max("order")
    )
    # Materialize so that the shuffle of all region shingles is freed before the tiles are built.
    postings = store(
        held.join(probe_stats.hint("shuffle_hash"), "shingle")
        .filter("order < last")
        .drop("order", "ours", "last")
    )
    candidates = postings.join(regions.select("region", "key", "shingles"), "region")
    context = F.slice("shingles", col("place") + 1, 2 * length - 1).alias("shingles")
    candidates = store(
        candidates.groupBy("shingle", "theirs", context).agg(F.min("key").alias("key"))
    )
    store.release(postings)

    def group_into_tiles(df: DataFrame, side: str, *columns: str) -> DataFrame:
        tile_id = pmod(xxhash64("shingles"), F.ceil(col(side) / _TILE_ROWS)).alias(
            f"{side}_tile"
        )
        members = sort_array(collect_list(struct("key", "shingles", *columns)))
        return store(
            df.groupBy("shingle", tile_id).agg(
                members.alias(side), count("*").alias(f"{side}_rows")
            )
        )

    sides = [
        group_into_tiles(
            probes.join(probe_stats, "shingle"), "ours", "start", "low", "high"
        ),
        group_into_tiles(candidates, "theirs"),
    ]
    store.release(candidates)
    return sides


def _join_tiles(ours: DataFrame, theirs: DataFrame) -> list[DataFrame]:
    """Join probe tiles (``ours``) to candidate tiles (``theirs``) on shingle, split into parts to process sequentially.

    The pair count of a common shingle is quadratic in its frequency, but each part grows only linearly with the tiles.
    """

    def sum_sizes(df: DataFrame, size_expr: str) -> int:
        return df.agg(F.sum(expr(size_expr))).first()[0] or 1

    pairs = ours.join(theirs, "shingle")
    partition_cols = ("shingle", "ours_tile", "theirs_tile")
    replication_factor = sum_sizes(pairs, "ours_rows + theirs_rows") / (
        sum_sizes(ours, "ours_rows") + sum_sizes(theirs, "theirs_rows")
    )
    num_parts = ceil(replication_factor / _TILE_COPIES_PER_PASS)
    return [
        pairs.filter(
            pmod(xxhash64(*partition_cols), lit(num_parts)) == part
        ).repartition(*partition_cols)
        for part in range(num_parts)
    ]


def _find_matches(
    length: int, needed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare each probe with the earlier candidates in its tile, in growing steps, until its range is covered."""
    for tiles in (chunk for batch in batches for chunk in _chunk_tiles(batch)):
        (probes, probe_offsets), (candidates, offsets) = flatten_lists(
            tiles["ours"]
        ), flatten_lists(tiles["theirs"])
        ours = probes.field("shingles").flatten().to_numpy().reshape(-1, length)
        theirs = (
            candidates.field("shingles")
            .flatten()
            .to_numpy()
            .reshape(-1, 2 * length - 1)
        )
        probe_id, probe_digest = extract_fields(probes.field("key"), "id", "digest")
        candidate_id, candidate_digest = extract_fields(
            candidates.field("key"), "id", "digest"
        )
        start, low, high = extract_fields(probes, "start", "low", "high")
        occurrences = _occurrences(ours)
        probe_bits = _build_sketches(ours, occurrences)
        absent_bits = ~_build_sketches(theirs, _occurrences(theirs))

        # Candidates are sorted by tile and key, so a probe's sort position marks the end of its earlier candidates.
        tile_idx = parent_indices(probe_offsets)
        order = np.lexsort(
            [
                np.r_[probe_digest, candidate_digest],
                np.r_[probe_id, candidate_id],
                np.r_[tile_idx, parent_indices(offsets)],
            ]
        )
        cursor = offsets[tile_idx]
        stop = np.cumsum(order >= len(probes))[np.argsort(order)[: len(probes)]]

        first, end, step = (
            np.full(len(probes), length),
            np.zeros(len(probes), np.int64),
            1,
        )
        while len(
            active := np.flatnonzero((cursor < stop) & ((first > low) | (end < high)))
        ):
            counts = np.minimum(stop[active] - cursor[active], step)
            pair_chunks = _generate_candidate_pairs(
                probe_bits, absent_bits, active, cursor[active], counts, length - needed
            )
            for probe_idx, candidate_idx in _rebatch_pairs(
                _filter_extending_pairs(pairs, ours, theirs, first, end)
                for pairs in pair_chunks
            ):
                pair_idx, common = _common_shingles(
                    ours[probe_idx],
                    occurrences[probe_idx],
                    theirs[candidate_idx],
                    needed,
                )
                np.minimum.at(first, probe_idx[pair_idx], common.argmax(axis=1))
                np.maximum.at(
                    end, probe_idx[pair_idx], length - common[:, ::-1].argmax(axis=1)
                )
            cursor[active] += counts
            step = min(2 * step, _CHUNK_PAIRS)
        yield pa.record_batch(
            {"key": probes.field("key"), "start": start + first, "end": start + end}
        ).filter(end > 0)


def _chunk_tiles(tiles: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (
        tiles[chunk]
        for chunk in chunk_slices(
            lengths(tiles["ours"]) + lengths(tiles["theirs"]), _CHUNK_ROWS
        )
    )


def _generate_candidate_pairs(
    probe_bits: np.ndarray,
    absent_bits: np.ndarray,
    probes: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    slack: int,
) -> Iterator[np.ndarray]:
    """Pair each probe with the candidates in its range, one pair per column, pruning those the sketches rule out."""
    for chunk in chunk_slices(sizes, _CHUNK_PAIRS):
        pairs = np.array(
            [
                np.repeat(probes[chunk], sizes[chunk]),
                expand_ranges(starts[chunk], sizes[chunk]),
            ]
        )
        unmatched_bits = probe_bits.take(pairs[0], axis=0)
        unmatched_bits &= absent_bits.take(pairs[1], axis=0)
        # The uint8 sum can overflow, but that only causes false positives.
        yield pairs.compress(
            np.einsum("ij->i", np.bitwise_count(unmatched_bits)) <= slack, axis=1
        )


def _filter_extending_pairs(
    pairs: np.ndarray,
    ours: np.ndarray,
    theirs: np.ndarray,
    first: np.ndarray,
    end: np.ndarray,
) -> np.ndarray:
    """Keep pairs whose probe has no match yet, or whose candidate has a shingle from outside the matched range."""
    can_extend = end[pairs[0]] == 0
    matched = np.flatnonzero(~can_extend)
    length = ours.shape[1]
    probe_idx = pairs[0, matched]
    unmatched_counts = length - (end[probe_idx] - first[probe_idx])
    pair_idx = np.repeat(matched, unmatched_counts)
    positions = expand_ranges(end[probe_idx], unmatched_counts) % length
    is_equal = (
        theirs.take(pairs[1, pair_idx], axis=0)
        == ours[pairs[0, pair_idx], positions][:, None]
    )
    can_extend[pair_idx[np.flatnonzero(is_equal) // theirs.shape[1]]] = True
    return pairs.compress(can_extend, axis=1)


def _rebatch_pairs(chunks: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Coalesce small chunks of pairs, since comparing a few costs nearly as much as comparing hundreds."""
    buffer, size = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        if (size := size + chunk.shape[1]) >= _CHUNK_PAIRS:
            yield np.concatenate(buffer, axis=1)
            buffer, size = [], 0
    if size:
        yield np.concatenate(buffer, axis=1)


def _occurrences(rows: np.ndarray) -> np.ndarray:
    """Count the previous occurrences of each shingle within its row."""
    width = rows.shape[1]
    sorted_keys = np.sort((rows.astype(np.int64) << 32) | np.arange(width), axis=1)
    shingles = sorted_keys >> 32
    is_duplicate = np.zeros(rows.shape, bool)
    is_duplicate[:, 1:] = shingles[:, 1:] == shingles[:, :-1]
    starts, ends = find_true_runs(is_duplicate.ravel())
    duplicate_idx = expand_ranges(starts, ends - starts)
    counts = np.zeros(rows.shape, np.min_scalar_type(width))
    counts[duplicate_idx // width, sorted_keys.take(duplicate_idx) & LOW_32_MASK] = (
        expand_ranges(np.ones_like(starts), ends - starts)
    )
    return counts


def _build_sketches(rows: np.ndarray, occurrences: np.ndarray) -> np.ndarray:
    """Build a bitmap sketch per row. Each set bit missing from another row's sketch implies a missing shingle."""
    bits = np.zeros((len(rows), _SKETCH_BITS), bool)
    salts = mix64(np.arange(rows.shape[1], dtype=np.uint64))
    bit_idx = (rows ^ salts.astype(np.int32).take(occurrences)) & (_SKETCH_BITS - 1)
    bits.ravel()[bit_idx + _SKETCH_BITS * np.arange(len(rows))[:, None]] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def _common_shingles(
    ours: np.ndarray, occurrences: np.ndarray, theirs: np.ndarray, needed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices where a passage in ``theirs`` matches ``ours``, and masks of the shared shingles in ``ours``."""
    ours, occurrences, theirs = (
        np.ascontiguousarray(rows.T) for rows in (ours, occurrences, theirs)
    )
    counts = np.zeros_like(occurrences)
    common = np.zeros(ours.shape, bool)
    for start, incoming in enumerate(theirs, 1 - len(ours)):
        counts += (ours == incoming).view(np.uint8)
        if start >= 0:
            common |= (counts > 0) & (
                (counts > occurrences).view(np.uint8).sum(axis=0, dtype=counts.dtype)
                >= needed
            )
            counts -= (ours == theirs[start]).view(np.uint8)
    pair_idx = np.flatnonzero(common.any(axis=0))
    return pair_idx, common.T[pair_idx]
