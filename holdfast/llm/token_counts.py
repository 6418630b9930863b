"""Exact token statistics from a histogram of document lengths.

Each text is tokenized once and only its length is kept. The histogram has one row per distinct length, and its suffix
sums give totals, quantiles and the effect of any context limit without rescanning the texts.
"""

import base64
import os
from collections.abc import Sequence
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, struct, when, zeroifnull

from holdfast.llm.tasks import share, with_computed_columns
from holdfast.llm.texts import decode_utf8
from holdfast.operators.frames import (
    cumulative_window,
    aggregate_to_rows,
    unbounded_window,
)
from holdfast.sources.scratch import materialize

# Pre-tokenization regex for byte-level BPE vocabularies. Consuming whitespace in blocks gives the same matches, but
# keeps a run of millions of whitespace characters from overflowing the regex engine's stack.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{256})*\s+(?!\S)|\s+"""

# Suffix sums are computed within bands of this many lengths, and then across the band totals.
_BAND = 4096


def load_encoding(ranks_file: str | None = None) -> tiktoken.Encoding:
    """Load a byte-level BPE encoding from a ranks file, by default the 50,000-token one in ``TOKENIZER_DIR``."""
    path = Path(
        ranks_file or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    )
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    return tiktoken.Encoding(
        path.stem, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def count_tokens(docs: DataFrame, encoding: tiktoken.Encoding) -> DataFrame:
    """Add ``n_tokens`` for the full ``text`` (0 if null or empty). Special tokens are encoded as ordinary text."""
    get_encoding = share(docs.sparkSession, encoding)

    def count_chunk_tokens(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [
                    len(get_encoding().encode_ordinary(text))
                    for text in decode_utf8(texts)
                ],
                pa.int64(),
            )
        ]

    return with_computed_columns(docs, count_chunk_tokens, "n_tokens long")


def compute_length_histogram(docs: DataFrame, encoding: tiktoken.Encoding) -> DataFrame:
    """Return one row per distinct length ``n_tokens``. Duplicate rows all count, and empty input gives no rows.

    ``n_docs`` counts the documents of that length. ``docs_at_least`` and ``tokens_at_least`` cover documents of that
    length or longer, and ``total_docs`` and ``total_tokens`` cover all documents. ``share_at_most`` is the fraction of
    documents that fit a context of that length, and ``truncated_tokens`` is the number of tokens remaining after
    truncating all documents to it.
    """
    counts = (
        count_tokens(docs.select("text"), encoding)
        .groupBy("n_tokens")
        .agg(count("*").alias("n_docs"))
    )
    counts = materialize(counts).withColumn("band", expr(f"n_tokens div {_BAND}"))
    metrics = {"docs": col("n_docs"), "tokens": col("n_docs") * col("n_tokens")}

    bands = counts.groupBy("band").agg(
        *(F.sum(metric).alias(name) for name, metric in metrics.items())
    )
    across_bands = Window.orderBy(desc("band"))
    within_band = Window.partitionBy("band").orderBy(desc("n_tokens"))
    bands = bands.select(
        "band",
        *(
            (F.sum(name).over(cumulative_window(across_bands)) - col(name)).alias(
                f"{name}_above"
            )
            for name in metrics
        ),
        *(
            F.sum(name).over(unbounded_window(across_bands)).alias(f"total_{name}")
            for name in metrics
        ),
    )
    suffix_sums = [
        (
            F.sum(metric).over(cumulative_window(within_band)) + col(f"{name}_above")
        ).alias(f"{name}_at_least")
        for name, metric in metrics.items()
    ]
    histogram = counts.join(bands, "band").select(
        "n_tokens", "n_docs", *suffix_sums, "total_docs", "total_tokens"
    )
    return histogram.selectExpr(
        "*",
        "(total_docs - docs_at_least + n_docs) / total_docs AS share_at_most",
        "total_tokens - tokens_at_least + n_tokens * docs_at_least AS truncated_tokens",
    )


def compute_length_quantiles(
    histogram: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Return the smallest ``n_tokens`` covering each fraction ``share`` of the documents, or null if there are none."""
    docs_at_most = col("total_docs") - col("docs_at_least") + col("n_docs")
    quantiles = [
        struct(
            lit(float(p)).alias("share"),
            F.min(
                when(
                    docs_at_most >= col("total_docs") * Decimal(str(p)), col("n_tokens")
                )
            ).alias("n_tokens"),
        )
        for p in probabilities
    ]
    return aggregate_to_rows(histogram, quantiles)


def compute_truncation_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count the documents truncated and the tokens kept and lost at each ``context_limit``."""
    totals = []
    for limit in limits:
        too_long = col("n_tokens") > limit
        docs, tokens = (
            zeroifnull(F.max(when(too_long, col(f"{name}_at_least"))))
            for name in ("docs", "tokens")
        )
        lost = tokens - docs * limit
        kept = zeroifnull(F.max("total_tokens")) - lost
        limit = lit(limit).cast("long").alias("context_limit")
        totals.append(
            struct(
                limit,
                docs.alias("docs_cut"),
                kept.alias("tokens_kept"),
                lost.alias("tokens_lost"),
            )
        )
    return aggregate_to_rows(histogram, totals)
