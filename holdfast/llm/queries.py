"""Predefined corpus queries. Each takes a SparkSession and a directory of Parquet tables, and reads its tables in full.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text)
and ``embeddings`` (vec_id, embedding). The classifier queries hold out one fold of documents from training and flag
it in the output, so accuracy can be evaluated from the result.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    array_sort,
    col,
    crc32,
    lower,
    lpad,
    octet_length,
    sha2,
    zeroifnull,
)

from holdfast.llm.decontamination import compute_benchmark_overlap
from holdfast.llm.language import fit_language_model, identify_languages
from holdfast.llm.passages import remove_repeated_passages
from holdfast.llm.pieces import encode_pieces, load_piece_model
from holdfast.llm.quality import fit_quality, score_quality
from holdfast.llm.repeats import remove_repeated_bytes
from holdfast.llm.simhash import group_near_duplicates
from holdfast.llm.tasks import total_span_length
from holdfast.llm.token_counts import compute_length_histogram, load_encoding
from holdfast.llm.top_k import quantize, top_k
from holdfast.llm.toxicity import fit_toxicity, score_toxicity
from holdfast.sources.exports import export_path


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(export_path(source, name))


def read_reference_sql(name: str) -> str:
    """Read a query's DuckDB reference SQL, stored next to this module for queries expressible in SQL."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language and its probability, training on 75% of the documents."""
    docs = read_table(spark, source, "documents")
    held_out = _in_fold(2, folds=4)
    predictions = identify_languages(
        docs.select("doc_id", "text"), fit_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def simhash_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(read_table(spark, source, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def passage_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and count the words removed."""
    deduplicated = remove_repeated_passages(
        read_table(spark, source, "documents").select("doc_id", "text")
    )
    n_removed = total_span_length("spans").alias("n_removed")
    return deduplicated.select(
        "doc_id", n_removed, _array_size_or_zero("spans", "n_spans"), "spans", "text"
    )


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th vector, quantizing components to steps of 1/64."""
    vectors = read_table(spark, source, "embeddings").select(
        "vec_id", quantize("embedding", 64).alias("vector")
    )
    return top_k(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def suffix_array_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Count the bytes of each document covered by repeated 400-byte substrings, and hash the remaining bytes."""
    return remove_repeated_bytes(
        read_table(spark, source, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("long").alias("n_bytes"),
        total_span_length("spans").alias("n_removed"),
        _array_size_or_zero("spans", "n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_length_histogram(spark: SparkSession, source: str) -> DataFrame:
    """Compute a histogram of document token counts, with totals, quantiles and retention at each context limit."""
    return compute_length_histogram(
        read_table(spark, source, "documents"), load_encoding()
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on 80% of the labels. Scores >= 0.3 pass."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    return _apply_threshold(
        score_quality(
            docs, fit_quality(docs, _read_training_labels(spark, source, "quality"))
        ),
        0.3,
    )


def piece_encoding(spark: SparkSession, source: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check that decoding restores the original text."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    encoded = encode_pieces(docs, load_piece_model(), verify=True)
    return encoded.select(
        "doc_id", _array_size_or_zero("token_ids", "n_tokens"), "token_ids", "lossless"
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Count the words in each document that overlap benchmark items, and hash the matching item ids."""
    overlap = compute_benchmark_overlap(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )
    item_ids_csv = array_join(array_sort(col("item_ids").cast("array<string>")), ",")
    digest = sha2(item_ids_csv, 256).alias("items_sha256")
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size_or_zero("item_ids", "n_items"),
        digest,
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity, training on 80% of the labels. Scores >= 0.5 are classified as toxic."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    return _apply_threshold(
        score_toxicity(
            docs, fit_toxicity(docs, _read_training_labels(spark, source, "toxic"))
        ),
        0.5,
    )


def _array_size_or_zero(array_col: str, alias: str) -> Column:
    return zeroifnull(array_size(array_col)).cast("long").alias(alias)


def _read_training_labels(
    spark: SparkSession, source: str, label_col: str
) -> DataFrame:
    labels = read_table(spark, source, "labels").filter(~_in_fold(0, folds=5))
    return labels.select("doc_id", col(label_col).alias("label"))


def _apply_threshold(scored_docs: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_docs.select(
        "doc_id", _in_fold(0, folds=5).alias("held_out"), "score", predicted
    )


def _in_fold(fold: int, folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` assigns a row to this fold. Rows with a null id belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)
