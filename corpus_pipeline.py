"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes the Spark session, the previous stage's output and the source table directory. All stages except
the last preserve their input columns. Every stage accepts null ids and duplicate rows, passes extra columns
through, and returns an empty DataFrame for empty input.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from holdfast.llm.decontamination import drop_contaminated
from holdfast.llm.language import fit_language_model, filter_by_language
from holdfast.llm.passages import remove_repeated_passages
from holdfast.llm.pieces import encode_pieces, load_piece_model
from holdfast.llm.queries import read_table
from holdfast.llm.simhash import drop_near_duplicates
from holdfast.llm.tasks import unique_column_name
from holdfast.session import build_session
from holdfast.sources.scratch import resolve_store


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be identified, including those with null text or no letters.

    The model is trained on documents with a ``lang`` label. If none are labelled, all documents are dropped.
    """
    return filter_by_language(docs, fit_language_model(docs))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of near duplicates. Texts without words form one group."""
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, update ``n_chars``, and drop documents left with no words.

    Null, empty and short texts are unchanged.
    """
    spans_col = unique_column_name(docs, "spans")
    cleaned_df = remove_repeated_passages(docs, spans=spans_col)
    is_changed = size(spans_col) > 0
    if "n_chars" in docs.columns:
        cleaned_df = cleaned_df.withColumn(
            "n_chars", when(is_changed, length("text")).otherwise(col("n_chars"))
        )
    return cleaned_df.filter(~is_changed | col("text").rlike(r"\S")).drop(spans_col)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% overlap with ``benchmark``. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids`` (null for null text) and ``lossless`` (whether the ids decode to the original text)."""
    return encode_pieces(docs, load_piece_model(), verify=True)


STAGES = [
    ("language_id", filter_languages),
    ("simhash_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("decontamination", decontaminate),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each output to ``target`` (or scratch space) and reading it back."""
    store = resolve_store(spark, target)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store.write(name, stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Filter, deduplicate, decontaminate and encode a corpus."
    )
    parser.add_argument(
        "source", help="folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("target", help="folder in which each stage's result is stored")
    arguments = parser.parse_args()
    print(
        run(build_session(), arguments.source, arguments.target).count(),
        "documents were encoded.",
    )
