"""Benchmark decontamination by winnowing (Schleimer, Wilkerson and Aiken, 2003).

In every w consecutive k-grams, the one with the minimum hash is selected as a fingerprint, so two texts that share
w + k - 1 consecutive words also share a fingerprint within them. Document and benchmark fingerprints are joined, and
each match is expanded to its surrounding windows. A window is a hit if it also occurs in a benchmark item; windows are
compared by their words, so the result is exact. A phrase such as the opening of a question can be frequent on both
sides, so each match is expanded once rather than once per item with that fingerprint.

Each fingerprint stores the context words needed for the expansion, which avoids shuffling documents. Benchmark size
is not limited: only a fixed-size bitmap filter is broadcast, to drop non-matching fingerprints before the join.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_or,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
)

from holdfast.llm.arrays import (
    LOW_32_MASK,
    expand_ranges,
    ngram_hashes,
    mix64,
    lengths_to_offsets,
    run_offsets,
    sliding_min,
)
from holdfast.llm.tasks import (
    DOCUMENT_KEY_TYPE,
    EMPTY_SPANS_SQL,
    Materializer,
    document_key,
    join_by_key,
    merge_spans,
    share,
    chunk_batch,
    total_span_length,
    working_tables,
)
from holdfast.llm.texts import NOT_ALPHANUMERIC, Words, to_list_array
from holdfast.sources.scratch import materialize

# The filter has 2 ** 27 bits (16 MB) and remains effective up to tens of millions of benchmark fingerprints.
_FILTER_BITS = 27

_FINGERPRINT_SCHEMA = "slot long, position long, gram array<binary>, before array<binary>, after array<binary>"


@dataclass(frozen=True)
class Winnowing:
    """Detects every shared run of ``shortest`` words, with enough context to verify runs of up to ``longest``."""

    shortest: int
    longest: int

    @classmethod
    def tiers(cls, window_size: int) -> list["Winnowing"]:
        """Return one tier for full windows, plus one per power-of-two length range for shorter items."""
        min_lengths = [1 << power for power in range((window_size - 1).bit_length())]
        return [
            *(cls(length, min(2 * length, window_size) - 1) for length in min_lengths),
            cls(window_size, window_size),
        ]

    @property
    def gram_words(self) -> int:
        return self.shortest // 2 + 1

    def select(
        self, words: Words, word_hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and filter slot of each fingerprint. Ties go to the leftmost hash."""
        hashes = ngram_hashes(word_hashes, self.gram_words)
        ranks = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
        minima = sliding_min(ranks, self.shortest - self.gram_words + 1)
        minima = minima[
            expand_ranges(
                words.offsets[:-1], np.maximum(words.counts - self.shortest + 1, 0)
            )
        ]
        positions = (minima[run_offsets(minima)[:-1]] & LOW_32_MASK).astype(np.int64)
        return positions, (mix64(hashes[positions]) >> (64 - _FILTER_BITS)).astype(
            np.int64
        )

    def describe(
        self, words: Words, positions: np.ndarray, slots: np.ndarray
    ) -> dict[str, pa.Array | np.ndarray]:
        """Build the ``_FINGERPRINT_SCHEMA`` columns for the selected fingerprints."""
        text_idx = words.text_of(positions)
        context_size = self.longest - self.gram_words
        end = positions + self.gram_words

        def slice_words(starts: np.ndarray, ends: np.ndarray) -> pa.Array:
            return to_list_array(
                words.spellings(expand_ranges(starts, ends - starts)).cast("binary"),
                lengths_to_offsets(ends - starts),
            )

        return {
            "slot": slots,
            "position": positions - words.offsets[text_idx],
            "gram": slice_words(positions, end),
            "before": slice_words(
                np.maximum(positions - context_size, words.offsets[text_idx]), positions
            ),
            "after": slice_words(
                end, np.minimum(end + context_size, words.offsets[text_idx + 1])
            ),
        }


def compute_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = 13,
    min_hit_ratio: Fraction = Fraction(1, 20),
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``spans``, ``item_ids`` and ``contaminated`` for each input row.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of ASCII letters (case-insensitive), digits and non-ASCII
    characters. A word is a hit if it is in a run matching ``window_size`` consecutive words of an item, or an entire
    shorter item. ``spans`` are the maximal runs of hits (zero-based), and ``item_ids`` the sorted, distinct ids of the
    matched items. A document is contaminated if it has hits and they make up at least ``min_hit_ratio`` of its words.

    Null and empty texts have no words in either input. Items with a null id produce hits but are not listed.
    Duplicate documents are preserved, duplicate items count once, and an empty benchmark produces no hits.
    """
    with working_tables(docs.sparkSession) as materializer:
        matches = _find_matches(docs, benchmark, window_size, materializer)
        matched_items = (
            matches.hits.select("key", "window")
            .distinct()
            .join(matches.item_windows, "window")
        )
        matched_items = matched_items.groupBy("key").agg(
            sort_array(collect_set("item_id")).alias("item_ids")
        )
        flagged_docs = _flag_contaminated(matches, min_hit_ratio).join(
            matched_items, "key", "left"
        )
        item_ids = coalesce("item_ids", array()).alias("item_ids")
        return materialize(
            flagged_docs.select(
                "doc_id", "n_words", "n_hit", "spans", item_ids, "contaminated"
            )
        )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = 13,
    min_hit_ratio: Fraction = Fraction(1, 20),
) -> DataFrame:
    """Drop the rows that ``compute_benchmark_overlap`` would flag as contaminated, preserving all columns."""
    with working_tables(docs.sparkSession) as materializer:
        flagged_docs = _flag_contaminated(
            _find_matches(docs, benchmark, window_size, materializer), min_hit_ratio
        )
        # Materialize the keys so Spark knows their size and, if small, can broadcast them instead of shuffling texts.
        contaminated_keys = materialize(
            flagged_docs.filter("contaminated").select("key").distinct()
        )
    return join_by_key(docs, document_key(), contaminated_keys, "left_anti")


class _Matches(NamedTuple):
    """Result of matching documents against a benchmark.

    Attributes:
        docs: ``key``, ``doc_id`` and ``n_words`` of every input row.
        hits: Each occurrence of an item's ``window``, with the document ``key`` and word range ``start`` to ``end``.
        item_windows: Distinct pairs of ``window`` and ``item_id``.
    """

    docs: DataFrame
    hits: DataFrame
    item_windows: DataFrame


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, window_size: int, materializer: Materializer
) -> _Matches:
    item_fingerprints = materializer(_fingerprint_items(benchmark, window_size))
    lengths = [
        row.needed for row in item_fingerprints.select("needed").distinct().collect()
    ] or [window_size]
    tiers = [
        tier
        for tier in Winnowing.tiers(window_size)
        if any(tier.shortest <= n <= tier.longest for n in lengths)
    ]
    scanned = materializer(
        _scan_documents(
            docs,
            tiers,
            share(docs.sparkSession, _build_bitmap_filter(item_fingerprints)),
        )
    )

    item_windows = materializer(
        _expand_to_windows(item_fingerprints).select("window", "item_id").distinct()
    )
    item_ngrams = materializer(
        item_fingerprints.select("slot", "gram", "needed").distinct()
    )
    candidates = _expand_to_windows(scanned.join(item_ngrams, ["slot", "gram"])).select(
        "key", "start", "end", "window"
    )
    hits = materializer(candidates.join(item_windows, "window", "left_semi"))
    return _Matches(
        scanned.filter("slot IS NULL").select("key", "doc_id", "n_words"),
        hits,
        item_windows,
    )


def _flag_contaminated(matches: _Matches, min_hit_ratio: Fraction) -> DataFrame:
    """Return every document with its matched ``spans``, their word count ``n_hit`` and a ``contaminated`` flag."""
    spans = coalesce("spans", expr(EMPTY_SPANS_SQL))
    docs = matches.docs.join(merge_spans(matches.hits), "key", "left")
    docs = docs.withColumns({"n_hit": total_span_length(spans), "spans": spans})
    meets_threshold = (
        col("n_hit") * min_hit_ratio.denominator
        >= col("n_words") * min_hit_ratio.numerator
    )
    return docs.withColumn("contaminated", (col("n_hit") > 0) & meets_threshold)


def _fingerprint_items(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Compute the fingerprints of each item. ``needed`` is the match length, in words, required for a hit."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (chunk for batch in batches for chunk in chunk_batch(batch)):
            words = Words.of(chunk["text"], NOT_ALPHANUMERIC)
            hashes = words.hashes()
            match_lengths = np.minimum(words.counts, window_size)
            for tier in Winnowing.tiers(window_size):
                positions, slots = tier.select(words, hashes)
                item_idx = words.text_of(positions)
                in_tier = match_lengths[item_idx] <= tier.longest
                metadata = {
                    "item_id": chunk["item_id"].take(item_idx[in_tier]),
                    "needed": match_lengths[item_idx[in_tier]],
                }
                yield pa.record_batch(
                    metadata | tier.describe(words, positions[in_tier], slots[in_tier])
                )

    items = benchmark.select("item_id", "text").distinct()
    return items.mapInArrow(
        fingerprint_batches,
        f"item_id {items.dtypes[0][1]}, needed long, {_FINGERPRINT_SCHEMA}",
    )


def _build_bitmap_filter(item_fingerprints: DataFrame) -> np.ndarray:
    """Build a bitmap with one bit per slot, set if any item fingerprint maps to that slot."""
    bits = bit_or(expr("shiftleft(1L, int(slot % 64))")).alias("bits")
    nonzero_blocks = (
        item_fingerprints.groupBy(shiftright("slot", 6).alias("word"))
        .agg(bits)
        .toArrow()
    )
    bitmap = np.zeros(1 << (_FILTER_BITS - 6), np.int64)
    bitmap[nonzero_blocks["word"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
    return bitmap


def _scan_documents(
    docs: DataFrame, tiers: list[Winnowing], get_bitmap: Callable[[], np.ndarray]
) -> DataFrame:
    """Emit one row per document (null ``slot``) and one per fingerprint that passes the filter, in a single scan."""

    def fingerprint_chunk(chunk: pa.RecordBatch) -> Iterator[pa.Table]:
        words = Words.of(chunk["text"], NOT_ALPHANUMERIC)
        hashes = words.hashes()
        metadata = pa.table(
            {"key": chunk["key"], "doc_id": chunk["doc_id"], "n_words": words.counts}
        )
        yield metadata
        for tier in tiers:
            positions, slots = tier.select(words, hashes)
            in_filter = (get_bitmap()[slots >> 6] >> (slots & 63)) & 1 == 1
            doc_rows = metadata.take(words.text_of(positions[in_filter]))
            yield pa.table(
                dict(zip(doc_rows.column_names, doc_rows))
                | tier.describe(words, positions[in_filter], slots[in_filter])
            )

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk for batch in batches for chunk in chunk_batch(batch, size=1 << 19)
        ):
            yield from pa.concat_tables(
                fingerprint_chunk(chunk), promote_options="default"
            ).combine_chunks().to_batches()

    keyed_docs = docs.select(
        document_key().alias("key"), col("doc_id").cast("long"), "text"
    )
    return keyed_docs.mapInArrow(
        scan_batches,
        f"key {DOCUMENT_KEY_TYPE}, doc_id long, n_words long, {_FINGERPRINT_SCHEMA}",
    )


def _expand_to_windows(fingerprints: DataFrame) -> DataFrame:
    """Explode each fingerprint into every enclosing ``window`` of ``needed`` words, with its ``start`` and ``end``."""
    context_size = (col("needed") - size("gram")).cast("int")
    # A window takes ``lead`` context words from before the fingerprint and the rest from after it.
    min_lead = greatest(context_size - size("after"), lit(0))
    max_lead = least(context_size, size("before"))
    exploded = fingerprints.filter(min_lead <= max_lead).withColumn(
        "lead", explode(sequence(min_lead, max_lead))
    )
    context = concat("before", "gram", "after").cast("array<string>")
    start = col("position") - col("lead")
    words = F.slice(
        context, size("before") - col("lead") + 1, col("needed").cast("int")
    )
    return exploded.withColumns(
        {"start": start, "end": start + col("needed"), "window": array_join(words, " ")}
    )
