"""Helpers for building small test corpora. All texts are synthetic, generated from random syllables."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ka lo mi ren tu sha vo ne pi dra gu bel fo zi wan é".split()

# Null, empty, whitespace-only and non-alphabetic texts, plus control and non-ASCII characters.
EDGE_CASE_TEXTS = [None, "", " \t\n", "12 34 !?", "\x00", "Ünï çödé 漢字 😀", "a b c"]


def generate_words(
    seed: int, num_words: int, syllables: list[str] = SYLLABLES
) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int, syllables: list[str] = SYLLABLES) -> str:
    return " ".join(generate_words(seed, num_words, syllables))


def make_df(
    spark: SparkSession, rows: list[tuple], **schema: pa.DataType | str
) -> DataFrame:
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(schema.items())
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` pairs."""
    return make_df(spark, list(rows), doc_id="int64", text="string")


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add the given columns and others likely to collide with temporary columns, each set to its own name."""
    names = ("key", "key_0", "computed_0", "start", "a.b", *names)
    return docs.selectExpr("*", *(f"'{name}' AS `{name}`" for name in names))


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}


def span_positions(spans: list[dict]) -> set[int]:
    return {
        position for span in spans for position in range(span["start"], span["end"])
    }
