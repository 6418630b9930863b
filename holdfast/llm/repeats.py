"""Exact substring deduplication using suffix arrays: remove every long byte sequence that occurs more than once.

A single suffix array would be several times the size of the corpus. Instead, substrings are sharded by their anchor
(a minimizer: the smallest hash of their byte n-grams), so identical substrings always land in the same shard.
Consecutive substrings usually share an anchor and are shuffled as one segment, and segments with a unique anchor are
not shuffled at all. Each shard builds a suffix array over 8-byte blocks aligned to the anchors, in which identical
substrings are adjacent.

Identical texts and segments are deduplicated and counted before the shuffle. If an anchor still has too much data
for one shard, its segments are resharded by a longer anchor, up to the full substring.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from math import gcd

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    expr,
    first,
    inline,
    lit,
    struct,
    zip_with,
)

from holdfast.llm.arrays import (
    expand_ranges,
    ngram_hashes,
    lengths_to_offsets,
    parent_indices,
    run_offsets,
    sliding_min,
    split_ranges,
    find_true_runs,
)
from holdfast.llm.suffix_array import suffix_array
from holdfast.llm.tasks import (
    CHUNK_BYTES,
    EMPTY_SPANS_SQL,
    Materializer,
    content_digest,
    join_by_key,
    merge_spans,
    filter_duplicated,
    chunk_batch,
    with_copy_numbers,
    working_tables,
)
from holdfast.llm.texts import chunk_slices, flatten_bytes, lengths
from holdfast.sources.scratch import materialize

# Maximum substrings per segment. Needed because periodic text has the same anchor throughout.
_SEGMENT_STRINGS = 2048


@dataclass(frozen=True)
class Repeats:
    """Settings for matching substrings of ``length`` bytes (at least 2). The other fields only affect performance.

    Longer anchors produce fewer chance matches but more segments. An anchor is split if its distinct segments
    exceed ``shard_bytes`` in total.
    """

    length: int = 400
    anchor_share: float = 0.32
    shard_bytes: int = 1 << 20

    @property
    def anchor_bytes(self) -> int:
        return max(round(self.length * self.anchor_share), 1)

    @property
    def block_bytes(self) -> int:
        return min(gcd(self.length, 8), self.length // 2)

    def with_longer_anchors(self) -> "Repeats":
        return replace(self, anchor_share=min(self.anchor_share + 0.5, 1.0))


def remove_repeated_bytes(docs: DataFrame, settings: Repeats = Repeats()) -> DataFrame:
    """Add ``spans`` (the maximal byte ranges covered by repeated substrings) and ``kept`` (the remaining bytes).

    A substring is repeated if it also starts at another position in any ``text``, even an overlapping one. All
    occurrences are removed, and substrings never cross document boundaries. Spans are zero-based UTF-8 byte offsets,
    and ``kept`` is binary because a span may split a multi-byte character. Null text is treated as empty, ids are
    ignored, and duplicate rows count as repeats of each other.
    """
    data = coalesce(col("text").cast("binary"), lit(b""))
    texts = docs.select(data.alias("data"), lit(1).alias("copies")).filter(
        F.length("data") >= settings.length
    )
    with working_tables(docs.sparkSession) as materializer:
        starts = _find_repeated_starts(
            texts.withColumn("key", content_digest(col("data"))), settings, materializer
        )
        spans = materialize(
            merge_spans(starts.withColumn("end", col("end") + (settings.length - 1)))
        )
    # Use a shuffle hash join, since a sort-merge join would spill a second copy of the texts.
    joined = join_by_key(docs, content_digest(data), spans.hint("shuffle_hash"), "left")
    joined = joined.withColumns(
        {"spans": coalesce("spans", expr(EMPTY_SPANS_SQL)), "kept": data}
    )
    return joined.withColumn("kept", _remove_spans(col("kept"), col("spans")))


def _deduplicate_with_counts(df: DataFrame, *group_cols: str) -> DataFrame:
    return df.groupBy("key", *group_cols).agg(
        first("data").alias("data"), F.sum("copies").alias("copies")
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes outside the spans, casting to string only because ``array_join`` rejects binary."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], F.length(data))
    gaps = zip_with(
        starts,
        ends,
        lambda start, end: data.substr(start + 1, end - start).cast("string"),
    )
    return array_join(gaps, "").cast("binary")


def _find_repeated_starts(
    texts: DataFrame, settings: Repeats, materializer: Materializer
) -> DataFrame:
    """Return the offset ranges (``start`` to ``end``) where repeated substrings begin, per ``key``.

    ``texts`` must have the columns ``key``, ``data`` and ``copies``.
    """
    distinct_texts = _deduplicate_with_counts(texts)
    anchor_runs = (
        distinct_texts.select("key", "data")
        .sortWithinPartitions("key")
        .mapInArrow(
            partial(_compute_anchor_runs, settings),
            "key binary, anchor long, start int, end int, copy int",
        )
    )
    runs_agg = collect_set(struct("anchor", "start", "end")).alias("cuts")
    candidate_runs = materializer(
        filter_duplicated(anchor_runs, "anchor").groupBy("key").agg(runs_agg)
    )

    segment_data = col("data").substr(
        col("start") + 1, col("end") - col("start") + (settings.length - 1)
    )
    segments = (
        distinct_texts.join(candidate_runs, "key")
        .select("key", "copies", "data", inline("cuts"))
        .withColumn("data", segment_data)
    )
    segments = segments.withColumnsRenamed({"key": "parent", "start": "offset"}).drop(
        "end"
    )
    segments = materializer(
        segments.withColumn("key", content_digest(col("data"))).withColumn(
            "bytes", F.length("data")
        )
    )

    matches = segments.select("key", "parent", "offset").join(
        _search_segments(segments, settings, materializer), "key"
    )
    matches = matches.selectExpr(
        "parent AS key", "offset + start AS start", "offset + end AS end"
    )
    return matches.unionByName(_duplicate_text_starts(texts, settings))


def _duplicate_text_starts(texts: DataFrame, settings: Repeats) -> DataFrame:
    """Return the full range of start offsets for each duplicated text, shuffling only keys and lengths."""
    copy_counts = texts.groupBy("key", F.length("data").alias("bytes")).agg(
        F.sum("copies").alias("copies")
    )
    end = col("bytes") - (settings.length - 1)
    return copy_counts.filter("copies > 1").select(
        "key", lit(0).alias("start"), end.alias("end")
    )


def _search_segments(
    segments: DataFrame, settings: Repeats, materializer: Materializer
) -> DataFrame:
    """Find the start offsets of repeated substrings in each distinct segment."""
    distinct_segments = _deduplicate_with_counts(segments, "anchor")
    bytes_per_anchor = (
        segments.select("anchor", "key", "bytes")
        .distinct()
        .groupBy("anchor")
        .agg(F.sum("bytes").alias("bytes"))
    )
    skewed_anchors = materializer(
        bytes_per_anchor.filter(col("bytes") > settings.shard_bytes).select("anchor")
    )

    def search_with_suffix_arrays(df: DataFrame) -> DataFrame:
        shards = df.repartition("anchor").sortWithinPartitions("anchor")
        return shards.mapInArrow(
            partial(_search_shards, settings), "key binary, start long, end long"
        )

    if settings.anchor_bytes == settings.length or skewed_anchors.isEmpty():
        return search_with_suffix_arrays(distinct_segments)
    skewed_segments = materializer(
        distinct_segments.join(skewed_anchors, "anchor", "left_semi").drop("anchor")
    )
    skewed_matches = _find_repeated_starts(
        skewed_segments, settings.with_longer_anchors(), materializer
    )
    return search_with_suffix_arrays(
        distinct_segments.join(skewed_anchors, "anchor", "left_anti")
    ).unionByName(skewed_matches)


def _compute_anchor_runs(
    settings: Repeats, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield runs of consecutive start offsets that share an anchor. A run is emitted twice if its anchor recurs."""
    window_size = settings.length - settings.anchor_bytes + 1

    def process_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = flatten_bytes(chunk["data"])
        hashes = ngram_hashes(data, settings.anchor_bytes).view(np.int64)
        minimizers = sliding_min(hashes, window_size)
        start_limits = offsets[1:] - settings.length + 1
        boundaries = np.unique(
            np.concatenate([run_offsets(minimizers), offsets[:-1], start_limits])
        )
        text_idx = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
        in_bounds = boundaries[:-1] < start_limits[text_idx]
        run_idx, start, end = split_ranges(
            boundaries[:-1][in_bounds], boundaries[1:][in_bounds], _SEGMENT_STRINGS
        )
        text_idx = text_idx[in_bounds][run_idx]
        anchors = minimizers[start]

        sorted_hashes = np.sort(hashes[hashes <= anchors.max()])
        is_repeated = (
            np.searchsorted(sorted_hashes, anchors, side="right")
            - np.searchsorted(sorted_hashes, anchors)
            > 1
        )
        bounds = {
            "start": (start - offsets[text_idx]).astype(np.int32),
            "end": (end - offsets[text_idx]).astype(np.int32),
        }
        runs = pa.record_batch(
            {"key": chunk["key"].take(text_idx), "anchor": anchors} | bounds
        )
        return runs.take(parent_indices(lengths_to_offsets(1 + is_repeated)))

    for batch in batches:
        yield from with_copy_numbers(
            [process_chunk(chunk) for chunk in chunk_batch(batch, "data")], "anchor"
        )


def _search_shards(
    settings: Repeats, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find repeats in segments sorted by anchor, processing a few complete anchor groups at a time."""
    for segments in _rebatch_by_anchor(batches):
        sizes = lengths(segments["data"])
        group_offsets = run_offsets(segments["anchor"].to_numpy())
        is_duplicate = segments["copies"].to_numpy() > 1
        full_ranges = {
            "key": segments["key"],
            "start": np.zeros_like(sizes),
            "end": sizes - settings.length + 1,
        }
        yield pa.record_batch(full_ranges).filter(is_duplicate)

        # Skip anchors whose segments are all duplicates; their full ranges were emitted above.
        segments = segments.filter(
            np.logical_or.reduceat(~is_duplicate, group_offsets[:-1])[
                parent_indices(group_offsets)
            ]
        )
        group_offsets = run_offsets(segments["anchor"].to_numpy())
        for shard in chunk_slices(
            np.diff(lengths_to_offsets(lengths(segments["data"]))[group_offsets]),
            CHUNK_BYTES,
        ):
            shard = segments[group_offsets[shard.start] : group_offsets[shard.stop]]
            data, offsets = flatten_bytes(shard["data"])
            is_repeat_start = _find_repeats_in_shard(
                data, offsets, shard["anchor"].to_numpy(), settings
            )
            # Insert a False sentinel after each segment so runs cannot cross segment boundaries.
            start, end = find_true_runs(np.insert(is_repeat_start, offsets[1:], False))
            padded_offsets = offsets + np.arange(len(offsets))
            segment_idx = np.searchsorted(padded_offsets, start, side="right") - 1
            bounds = {
                "start": start - padded_offsets[segment_idx],
                "end": end - padded_offsets[segment_idx],
            }
            yield pa.record_batch({"key": shard["key"].take(segment_idx)} | bounds)


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that all rows with the same anchor are in the same batch."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_group_start = run_offsets(batch["anchor"].to_numpy())[-2]
        pending = [batch[last_group_start:]]
        if last_group_start:
            yield batch[:last_group_start]
    yield from pending


def _find_repeats_in_shard(
    data: np.ndarray, offsets: np.ndarray, anchors: np.ndarray, settings: Repeats
) -> np.ndarray:
    """Return a boolean mask of the byte positions that start a substring repeated within these segments.

    Identical substrings have the same block alignment, so each consists of a core of whole blocks plus one block's
    worth of bytes split between its two ends. The suffix array groups identical cores, and the ends are then
    compared for each possible split.
    """
    block_size = settings.block_bytes
    n_core_blocks = settings.length // block_size - 1
    positions, segment_idx = _build_block_grid(data, offsets, anchors, settings)
    blocks = sliding_window_view(np.pad(data, block_size), block_size).view(
        f"<u{block_size}"
    )[:, 0]
    symbols = blocks[positions + block_size]

    suffixes = suffix_array(symbols)
    suffixes = suffixes[
        positions[suffixes] + n_core_blocks * block_size
        <= offsets[segment_idx[suffixes] + 1]
    ]
    cores = sliding_window_view(symbols, n_core_blocks)
    matches_previous = np.append(
        False, (cores[suffixes[1:]] == cores[suffixes[:-1]]).all(axis=1)
    )
    has_match = matches_previous | np.roll(matches_previous, -1)
    group_ids = np.cumsum(~matches_previous)[has_match]
    suffixes = suffixes[has_match]
    positions = positions[suffixes]
    segment_idx = segment_idx[suffixes]

    prev_blocks = blocks[positions]
    next_blocks = blocks[positions + settings.length]
    is_repeat_start = np.zeros(len(data), bool)
    for prefix_length in range(block_size):
        start = positions - prefix_length
        trailing_mask = blocks.dtype.type((1 << 8 * (block_size - prefix_length)) - 1)
        boundary_bytes = (prev_blocks & ~trailing_mask) | (next_blocks & trailing_mask)
        valid_idx = np.flatnonzero(
            (start >= offsets[segment_idx])
            & (start + settings.length <= offsets[segment_idx + 1])
        )
        valid_idx = valid_idx[
            np.lexsort((boundary_bytes[valid_idx], group_ids[valid_idx]))
        ]
        counts = np.diff(run_offsets(group_ids[valid_idx], boundary_bytes[valid_idx]))
        is_repeat_start[start[valid_idx[np.repeat(counts > 1, counts)]]] = True
    return is_repeat_start


def _build_block_grid(
    data: np.ndarray, offsets: np.ndarray, anchors: np.ndarray, settings: Repeats
) -> tuple:
    """Return each block's start offset and segment index. Segments are split once per distinct anchor alignment."""
    block_size = settings.block_bytes
    hashes = ngram_hashes(data, settings.anchor_bytes).view(np.int64)
    segment_idx = parent_indices(offsets)[: len(hashes)]
    anchor_positions = np.flatnonzero(hashes == anchors[segment_idx])
    segment_idx, alignment = np.divmod(
        np.unique(
            segment_idx[anchor_positions] * block_size
            + (anchor_positions - offsets[segment_idx[anchor_positions]]) % block_size
        ),
        block_size,
    )
    grid_starts = offsets[segment_idx] + alignment
    block_counts = (offsets[segment_idx + 1] - grid_starts) // block_size
    return np.repeat(grid_starts, block_counts) + block_size * expand_ranges(
        np.zeros_like(block_counts), block_counts
    ), np.repeat(segment_idx, block_counts)
