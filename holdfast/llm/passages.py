"""Substring deduplication: remove passages that are near-duplicates of a passage in an earlier document.

1. Compute compact windows over the distinct passages of each distinct text, and keep those with a duplicate signature.
2. Intersect each document's windows as intervals. Passages that collide under enough hashes form candidate regions.
3. Join each window of a region to the first window with its signature, so n occurrences give n pairs, not n squared.
4. Verify the passages aligned by each pair using the exact Jaccard similarity of their shingles.
5. A passage may match a later occurrence but not the first. So search the regions of all earlier documents for every
   passage that is still fully or partly unmatched; see ``overlap_search``.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    when,
)

from holdfast.llm.arrays import (
    coverage_depth,
    expand_ranges,
    ngram_hashes,
    lengths_to_offsets,
    parent_indices,
    run_offsets,
    sliding_min,
    split_ranges,
    find_true_runs,
)
from holdfast.llm.compact_windows import (
    FALLBACK_HASH_BIT,
    CompactWindows,
    compact_windows,
    sliding_overlap,
)
from holdfast.llm.overlap_search import earlier_matches
from holdfast.llm.tasks import (
    DOCUMENT_KEY_TYPE,
    WorkingTables,
    content_digest,
    document_key,
    join_by_key,
    merge_spans,
    aggregate_by_key,
    chunk_batch,
    unique_column_name,
    with_computed_columns,
    with_copy_numbers,
    working_tables,
)
from holdfast.llm.texts import (
    Words,
    to_binary_array,
    chunk_slices,
    extract_fields,
    flatten_lists,
    lengths,
    to_list_array,
)
from holdfast.sources.scratch import materialize

# Maximum candidate passages per region. Longer runs are split so that row size does not grow with document size.
_REGION_PASSAGES = 1024
# Windows are bucketed by signature, with one bucket per this many bytes of text.
_BUCKET_BYTES = 1 << 21
_CHUNK_BYTES = 1 << 20
_CHUNK_SHINGLES = 1 << 15

_WINDOW_SCHEMA = "signature long, centre int, low int, high int"
_RECORD_DTYPE = np.dtype(
    {
        "names": ["number", *CompactWindows._fields, "copy"],
        "formats": ["<i8"] * 2 + ["<i4"] * 4,
    }
)
_REGION_SCHEMA = f"key {DOCUMENT_KEY_TYPE}, base long, shingles array<int>, windows array<struct<{_WINDOW_SCHEMA}>>"
_VERIFICATION_SCHEMA = f"key {DOCUMENT_KEY_TYPE}, start long, end long, shingles array<int>, matched array<boolean>"


@dataclass(frozen=True)
class PassageDedupSettings:
    """Two passages of ``words`` words match if their shingle multisets reach the Jaccard ``similarity`` threshold.

    A passage becomes a candidate for verification if its MinHash collides under at least ``votes`` of ``hashes`` hash
    functions. With the defaults, recall is 98% at a similarity of 0.8 and 100% for exact duplicates.
    """

    words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 6
    votes: int = 3

    @property
    def shingles(self) -> int:
        return self.words - self.shingle_words + 1

    @property
    def overlap(self) -> int:
        """The minimum number of shingles two passages must share to match."""
        return sum(
            common / (2 * self.shingles - common) < self.similarity
            for common in range(self.shingles + 1)
        )


def remove_repeated_passages(
    docs: DataFrame,
    settings: PassageDedupSettings = PassageDedupSettings(),
    spans: str = "spans",
) -> DataFrame:
    """Remove passages from ``text`` that match an earlier document, keeping all rows and adding the removed ``spans``.

    Words are split on ASCII whitespace and compared with A to Z lowercased. Spans use zero-based word offsets, begin
    and end on shared words, and are at least one passage long. Whitespace following a span is removed with it.

    Documents are ordered by ``doc_id``, nulls last, with ties broken by a hash of the text. Rows with the same id and
    text count as one document and get the same result. Passages repeated only within a document are kept, and null,
    empty and short texts are unchanged.
    """
    cut_col = unique_column_name(docs, "cut")
    # Use a shuffle hash join, since sorting the texts would spill a second copy of them.
    removals = (
        _find_spans_to_remove(docs, settings)
        .withColumnRenamed("cut", cut_col)
        .hint("shuffle_hash")
    )
    df = join_by_key(docs, content_digest("text"), removals, "left")
    full_span = array(struct(lit(0).alias("start"), octet_length("text").alias("end")))
    is_duplicate = col(cut_col)["first"] != document_key()
    df = df.withColumn(
        spans, when(is_duplicate, full_span).otherwise(col(cut_col)["spans"])
    )
    affected_text = when(col(spans).isNotNull(), col("text"))
    schema = f"{cut_col} binary, {spans} array<struct<start: long, end: long>>"
    df = with_computed_columns(
        df, partial(_remove_spans, settings), schema, [affected_text, spans]
    )
    return df.withColumn("text", coalesce(col(cut_col).cast("string"), "text")).drop(
        cut_col
    )


def _find_spans_to_remove(docs: DataFrame, settings: PassageDedupSettings) -> DataFrame:
    """Return the ``first`` document and its ``spans`` for each text that is duplicated or has spans, keyed by digest."""
    keyed = docs.select(document_key().alias("key"), "text").filter(
        octet_length("text") >= 2 * settings.words - 1
    )
    texts = keyed.groupBy(content_digest("text").alias("digest")).agg(
        F.min("key").alias("key"),
        (F.min("key") != F.max("key")).alias("is_copied"),
        F.first("text").alias("text"),
    )
    with working_tables(docs.sparkSession) as store:
        texts = store(
            texts.withColumns(
                {"number": monotonically_increasing_id(), "bytes": octet_length("text")}
            )
        )
        regions = _materialize_regions(texts, settings, store)
        first_docs = store(texts.select("digest", "key", "is_copied"))
        store.release(texts)
        spans = _find_repeated_spans(regions, settings, store)
        removals = first_docs.join(spans, "key", "left").filter(
            "is_copied OR spans IS NOT NULL"
        )
        return materialize(
            removals.selectExpr("digest AS key", "struct(key AS first, spans) AS cut")
        )


def _materialize_regions(
    texts: DataFrame, settings: PassageDedupSettings, store: WorkingTables
) -> DataFrame:
    windows_agg = collect_list(struct(*CompactWindows._fields)).alias("windows")
    duplicate_windows = (
        _find_duplicate_windows(texts, settings).groupBy("number").agg(windows_agg)
    )
    duplicate_windows = store(
        duplicate_windows.filter(F.size("windows") >= settings.votes)
    )
    candidates = texts.join(duplicate_windows, "number")
    regions = candidates.select("key", "text", "windows").mapInArrow(
        partial(_build_candidate_regions, settings), _REGION_SCHEMA
    )
    regions = store(regions.withColumn("region", monotonically_increasing_id()))
    store.release(duplicate_windows)
    return regions


def _find_duplicate_windows(
    texts: DataFrame, settings: PassageDedupSettings
) -> DataFrame:
    """Return the windows with a duplicate signature. These are rare, so windows stay packed until they are filtered."""
    buckets = ceil((texts.agg(F.sum("bytes")).first()[0] or 1) / _BUCKET_BYTES)
    packs = texts.select("number", "text").mapInArrow(
        partial(_pack_windows_by_bucket, settings, buckets), "bucket long, pack binary"
    )
    return packs.groupBy("bucket").applyInArrow(
        _find_duplicates_in_bucket, f"number long, {_WINDOW_SCHEMA}"
    )


def _find_repeated_spans(
    regions: DataFrame, settings: PassageDedupSettings, store: WorkingTables
) -> DataFrame:
    pairs = store(_group_by_source_region(regions))
    results = _join_source_regions(regions, pairs, settings).mapInArrow(
        partial(_verify_batches, settings), _VERIFICATION_SCHEMA
    )
    results = store(results.withColumn("run", monotonically_increasing_id()))
    store.release(pairs)

    is_unresolved = F.size("shingles") > 0
    extra_matches = earlier_matches(
        results.filter(is_unresolved),
        regions,
        settings.shingles,
        settings.overlap,
        store,
    )
    matches = (
        results.filter(~is_unresolved)
        .select(extra_matches.columns)
        .unionByName(extra_matches)
    )
    merged = merge_spans(
        matches.withColumn("end", col("end") + (settings.shingle_words - 1))
    )
    long_spans = F.filter(
        "spans", lambda span: span["end"] - span["start"] >= settings.words
    )
    return merged.withColumn("spans", long_spans).filter(F.size("spans") > 0)


def _enumerate_passages(
    words: Words, shingles: np.ndarray, settings: PassageDedupSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word of each passage and of its canonical (first) occurrence in the same text."""
    counts = np.maximum(words.counts - settings.words + 1, 0)
    starts = expand_ranges(words.offsets[:-1], counts)
    text_idx = parent_indices(lengths_to_offsets(counts))
    passage_hashes = (
        ngram_hashes(shingles, settings.shingles)[starts].view(np.int64) ^ text_idx
    )
    order = np.argsort(passage_hashes)
    group_offsets = run_offsets(passage_hashes[order])
    canonical_starts = np.empty_like(starts)
    canonical_starts[order] = np.minimum.reduceat(starts[order], group_offsets[:-1])[
        parent_indices(group_offsets)
    ]
    return starts, canonical_starts


def _compute_windows(
    settings: PassageDedupSettings, chunk: pa.RecordBatch
) -> pa.RecordBatch:
    words = Words.of(chunk["text"])
    hashes = words.hashes()
    width = settings.shingle_words
    shingles = ngram_hashes(hashes, width)
    is_canonical = np.zeros(len(hashes), bool)
    is_canonical[_enumerate_passages(words, shingles, settings)[1]] = True
    low, high = find_true_runs(is_canonical)
    positions, offsets = expand_ranges(
        low, sizes := high - low + settings.shingles - 1
    ), lengths_to_offsets(sizes)

    # Deprioritize shingles of one repeated word, which would give every overlapping passage its own window.
    word_run_ids = np.cumsum(hashes != np.roll(hashes, 1))
    tokens = (shingles[positions] >> 1) | (
        word_run_ids[positions] == word_run_ids[positions + width - 1]
    ) * FALLBACK_HASH_BIT
    windows = compact_windows(
        tokens, offsets[:-1], offsets[1:], settings.shingles, settings.hashes
    )
    text_idx = words.text_of(positions[windows.centre])
    origin = words.offsets[text_idx] + windows.centre - positions[windows.centre]
    return pa.record_batch(
        {"number": chunk["number"].take(text_idx)} | _to_window_columns(windows, origin)
    )


def _pack_windows_by_bucket(
    settings: PassageDedupSettings, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialize the windows of each batch of texts into one row per bucket.

    Only the first window with a given signature must be co-located with those of other batches. The rest are known
    duplicates and are salted with their copy number, so that a common signature does not cause bucket skew.
    """
    for batch in batches:
        parts = [
            _compute_windows(settings, chunk)
            for chunk in chunk_batch(batch, size=_CHUNK_BYTES)
        ]
        if not any(map(len, parts)):
            continue
        windows = pa.Table.from_batches(with_copy_numbers(parts, "signature"))
        records = np.empty(len(windows), _RECORD_DTYPE)
        for name in _RECORD_DTYPE.names:
            records[name] = windows[name].to_numpy()
        bucket_ids = (records["signature"] + np.maximum(records["copy"], 1)) % buckets
        order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(buckets)), kind="stable"
        )
        offsets = run_offsets(bucket_ids[order])
        packs = to_binary_array(
            records.take(order).view(np.uint8), offsets * _RECORD_DTYPE.itemsize
        )
        yield pa.record_batch(
            {"bucket": bucket_ids[order[offsets[:-1]]], "pack": packs.cast(pa.binary())}
        )


def _find_duplicates_in_bucket(packs: pa.Table) -> pa.Table:
    records = np.frombuffer(b"".join(packs["pack"].to_pylist()), _RECORD_DTYPE)
    order = np.argsort(records["signature"])
    counts = np.diff(run_offsets(records["signature"][order]))
    is_duplicate = records["copy"] > 0
    is_duplicate[order[np.repeat(counts > 1, counts)]] = True
    return pa.table(
        {
            name: records[name][is_duplicate]
            for name in ("number", *CompactWindows._fields)
        }
    )


def _to_window_columns(
    windows: CompactWindows, origin: np.ndarray
) -> dict[str, np.ndarray]:
    """Return the ``_WINDOW_SCHEMA`` columns, with positions relative to the first word of each window's text."""
    positions = {
        name: (getattr(windows, name) - origin).astype(np.int32)
        for name in ("centre", "low", "high")
    }
    return {"signature": windows.signature} | positions


def _build_candidate_regions(
    settings: PassageDedupSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of passages covered by enough duplicate windows, along with those windows and their shingles.

    The shingles start at word ``base`` and have a margin on both sides, zero-padded outside the text, so that they
    contain any passage that a partner region aligns with one of the windows.
    """
    margin = settings.shingles - 1
    for chunk in (
        chunk for batch in batches for chunk in chunk_batch(batch, size=_CHUNK_BYTES)
    ):
        words, (windows, offsets) = Words.of(chunk["text"]), flatten_lists(
            chunk["windows"]
        )
        origin = words.offsets[parent_indices(offsets)]
        signature, *relative_positions = extract_fields(
            windows, *CompactWindows._fields
        )
        centre, low, high = (position + origin for position in relative_positions)
        votes = coverage_depth(low, high, len(words.starts))
        _, start, end = split_ranges(
            *find_true_runs(votes >= settings.votes), _REGION_PASSAGES
        )

        first_region = np.searchsorted(end, low, side="right")
        counts = np.searchsorted(start, high) - first_region
        window_idx = parent_indices(lengths_to_offsets(counts))
        region_idx = expand_ranges(first_region, counts)
        window_idx = window_idx[np.argsort(region_idx)]
        region_idx = np.sort(region_idx)
        low = np.maximum(low[window_idx], start[region_idx])
        high = np.minimum(high[window_idx], end[region_idx])
        clipped = pa.record_batch(
            _to_window_columns(
                CompactWindows(signature[window_idx], centre[window_idx], low, high),
                origin[window_idx],
            )
        )

        text_idx = words.text_of(start)
        sizes = end - start + 3 * margin
        positions = expand_ranges(start - margin, sizes)
        parent_idx = np.repeat(text_idx, sizes)
        in_bounds = (positions >= words.offsets[parent_idx]) & (
            positions <= words.offsets[parent_idx + 1] - settings.shingle_words
        )
        shingles = (
            ngram_hashes(words.hashes(), settings.shingle_words).take(
                positions, mode="clip"
            )
            >> 32
        )
        yield pa.record_batch(
            {
                "key": chunk["key"].take(text_idx),
                "base": start - margin - words.offsets[text_idx],
                "shingles": to_list_array(
                    shingles.astype(np.int32) * in_bounds, lengths_to_offsets(sizes)
                ),
                "windows": to_list_array(
                    clipped.to_struct_array(),
                    lengths_to_offsets(np.bincount(region_idx)),
                ),
            }
        )


def _group_by_source_region(regions: DataFrame) -> DataFrame:
    """Group each region's windows by ``source`` (the first region with their signature) and alignment ``shift``."""
    windows = regions.select("region", "key.*", inline("windows"))
    earliest = F.min(struct("id", "digest", "centre", "region"))
    sources = aggregate_by_key(
        windows,
        "signature",
        source=earliest["region"],
        source_centre=earliest["centre"],
    )
    shift = (col("source_centre") - col("centre")).alias("shift")
    pairs = windows.join(sources, "signature").groupBy("region", "source", shift)
    intervals = collect_list(struct("low", "high")).alias("windows")
    return pairs.agg(F.min("low").alias("low"), F.max("high").alias("high"), intervals)


def _join_source_regions(
    regions: DataFrame, pairs: DataFrame, settings: PassageDedupSettings
) -> DataFrame:
    """Add ``partners`` to each region: the windows and aligned source shingles for each source region and shift."""
    start = expr("int(low + shift - base) + 1")
    size = col("high") - col("low") + (settings.shingles - 1)
    partner = struct(
        "key.*", "low", "windows", F.slice("shingles", start, size).alias("shingles")
    )
    regions = regions.drop("windows")
    aligned = pairs.join(regions.withColumnRenamed("region", "source"), "source")
    return regions.join(
        aligned.groupBy("region").agg(collect_list(partner).alias("partners")), "region"
    )


def _verify_batches(
    settings: PassageDedupSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        partners, offsets = flatten_lists(batch["partners"])
        for chunk in chunk_slices(
            np.diff(lengths_to_offsets(lengths(partners.field("shingles")))[offsets]),
            _CHUNK_SHINGLES,
        ):
            yield _verify_regions(settings, batch[chunk])


def _verify_regions(
    settings: PassageDedupSettings, regions: pa.RecordBatch
) -> pa.RecordBatch:
    """Return the shingle ranges that match another document, plus the unresolved ranges with their ``shingles``."""
    length = settings.shingles
    shingles, region_offsets = flatten_lists(regions["shingles"])
    shingles = shingles.to_numpy().view(np.uint32)
    origin = region_offsets[:-1] - regions["base"].to_numpy()
    partners, partner_offsets = flatten_lists(regions["partners"])
    (*source_key, low), (source_shingles, offsets) = extract_fields(
        partners, "id", "digest", "low"
    ), flatten_lists(partners.field("shingles"))
    is_other_doc = np.not_equal(
        source_key,
        extract_fields(
            regions["key"].take(parent_indices(partner_offsets)), "id", "digest"
        ),
    ).any(axis=0)
    partner_idx = parent_indices(offsets)
    positions = expand_ranges(
        origin[parent_indices(partner_offsets)] + low, np.diff(offsets)
    )

    windows, window_offsets = flatten_lists(partners.field("windows"))
    shift = (offsets[:-1] - low)[parent_indices(window_offsets)]
    votes = coverage_depth(
        *(bound + shift for bound in extract_fields(windows, "low", "high")),
        len(positions),
    )
    shingle_keys = np.array(
        [shingles[positions], source_shingles.to_numpy().view(np.uint32)]
    ) | (partner_idx << 32)
    region_shingles, source_shingles = np.unique(
        shingle_keys.ravel(), return_inverse=True
    )[1].reshape(2, -1)
    overlap = sliding_overlap(region_shingles, source_shingles, length) * (votes > 0)

    starts, ends = find_true_runs(
        is_other_doc[partner_idx] & (overlap >= settings.overlap)
    )
    common = np.flatnonzero(np.isin(region_shingles, source_shingles))
    first = positions[common[np.searchsorted(common, starts)]]
    last = positions[common[np.searchsorted(common, ends + length - 1) - 1]]

    matched = coverage_depth(first, last + 1, len(shingles)) > 0
    is_candidate = (
        np.bincount(positions, votes * is_other_doc[partner_idx], len(shingles)) > 0
    )
    low, high = find_true_runs(
        is_candidate[: len(shingles) - length + 1] & ~sliding_min(matched, length)
    )
    unresolved_positions = expand_ranges(low, sizes := high - low + length - 1)
    list_offsets = lengths_to_offsets(np.concatenate([np.zeros_like(first), sizes]))
    list_columns = {
        "shingles": shingles[unresolved_positions].view(np.int32),
        "matched": matched[unresolved_positions],
    }
    list_columns = {
        name: to_list_array(values, list_offsets)
        for name, values in list_columns.items()
    }

    start = np.concatenate([first, low])
    end = np.concatenate([last + 1, low + sizes])
    region_idx = np.searchsorted(region_offsets, start, side="right") - 1
    span_columns = {
        "start": start - origin[region_idx],
        "end": end - origin[region_idx],
    }
    return pa.record_batch(
        {"key": regions["key"].take(region_idx), **span_columns, **list_columns}
    )


def _remove_spans(
    settings: PassageDedupSettings, texts: pa.Array, spans: pa.Array
) -> list[pa.Array]:
    """Remove passages within the spans and their duplicates in the same text; return the texts and the final spans."""
    words, (spans, offsets) = Words.of(texts), flatten_lists(spans)
    start, end = (
        bound + words.offsets[parent_indices(offsets)]
        for bound in extract_fields(spans, "start", "end")
    )
    last_start = np.maximum(
        np.minimum(end, words.offsets[parent_indices(offsets) + 1]) - settings.words,
        start - 1,
    )
    passage_starts, canonical_starts = _enumerate_passages(
        words, ngram_hashes(words.hashes(), settings.shingle_words), settings
    )
    removed = passage_starts[
        coverage_depth(start, last_start + 1, len(words.starts))[canonical_starts] > 0
    ]
    text_idx = words.text_of(removed)
    runs = run_offsets(
        text_idx, np.cumsum(np.diff(removed, prepend=0) > settings.words)
    )
    start = removed[runs[:-1]]
    end = removed[runs[1:] - 1] + settings.words
    text_idx = text_idx[runs[:-1]]

    separator_positions = words.borders[1:] - 1
    retained = np.ones(len(words.raw), bool)
    byte_end = np.minimum(
        np.append(words.starts, len(words.raw))[end], separator_positions[text_idx]
    )
    retained[expand_ranges(words.starts[start], byte_end - words.starts[start])] = (
        retained[separator_positions]
    ) = False
    retained = np.flatnonzero(retained)
    deduplicated = pc.if_else(
        texts.is_valid(),
        to_binary_array(words.raw[retained], np.searchsorted(retained, words.borders)),
        None,
    )
    spans = pa.StructArray.from_arrays(
        [start - words.offsets[text_idx], end - words.offsets[text_idx]],
        ["start", "end"],
    )
    return [
        deduplicated,
        to_list_array(spans, np.searchsorted(text_idx, np.arange(len(texts) + 1))),
    ]
