"""Helpers for running vectorized code in Spark tasks, and DataFrame transformations shared by several operators."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from holdfast.llm.arrays import expand_ranges, run_offsets
from holdfast.llm.texts import chunk_slices, lengths
from holdfast.sources.scratch import temporary_store
from holdfast.sources.store import Store

Value = TypeVar("Value")
Materializer = Callable[[DataFrame], DataFrame]

# Text is processed in chunks of this size so that temporary arrays stay in the CPU cache.
CHUNK_BYTES = 1 << 17

DOCUMENT_KEY_TYPE = "struct<id: long, digest: long>"
EMPTY_SPANS_SQL = "cast(array() as array<struct<start: long, end: long>>)"

_STEP_CONFIG_KEYS = (
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.skewJoin.enabled",
    "spark.sql.adaptive.forceOptimizeSkewedJoin",
)


def share(spark: SparkSession, value: Value) -> Callable[[], Value]:
    """Broadcast a value of bounded size and return a getter that deserializes it once per task."""
    broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    cache = []

    def get_value() -> Value:
        if not cache:
            cache.append(pickle.loads(broadcast.value))
        return cache[0]

    return get_value


def with_computed_columns(
    df: DataFrame,
    compute: Callable[..., Sequence[pa.Array | np.ndarray]],
    schema: str,
    inputs: Sequence[Column | str] = ("text",),
    chunk_size: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to ``inputs``, replacing any columns of the same name.

    ``compute`` receives chunks of whole rows, sized by the length of the first input.
    """
    output_schema = StructType.fromDDL(schema)
    output_names = output_schema.names

    @arrow_udf(output_schema)
    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for chunk in chunk_slices(lengths(columns[0]), chunk_size):
                yield pa.StructArray.from_arrays(
                    compute(*(column[chunk] for column in columns)), output_names
                )

    # Wrap the UDF in explode so it runs once; with a plain projection, Spark would inline it into any filter.
    result_col = unique_column_name(df, "computed")
    df = df.withColumn(result_col, explode(array(compute_batches(struct(*inputs)))))
    return df.withColumns({name: col(result_col)[name] for name in output_names}).drop(
        result_col
    )


def chunk_batch(
    batch: pa.RecordBatch, column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split the batch into chunks of whole rows, sized by the length of the values in ``column``."""
    return (batch[chunk] for chunk in chunk_slices(lengths(batch[column]), size))


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing = {column.lower() for column in df.columns}
    return next(
        candidate
        for suffix in count()
        if (candidate := f"{prefix}_{suffix}") not in existing
    )


def document_key() -> Column:
    """Return a document key that tolerates null or duplicate ids. It sorts by id (nulls last), then by text hash."""
    doc_id = col("doc_id").cast("long")
    return struct(
        coalesce(doc_id, lit(2**63 - 1)).alias("id"),
        xxhash64(doc_id, "text").alias("digest"),
    )


def content_digest(data: Column | str) -> Column:
    """Return the first 128 bits of the SHA-256 hash, used to deduplicate texts. Null gives an empty digest."""
    return coalesce(unhex(substring(sha2(data, 256), 1, 32)), lit(b""))


def join_by_key(
    docs: DataFrame, key: Column, attributes: DataFrame, how: str
) -> DataFrame:
    """Join documents to ``attributes`` on its ``key`` column. Attributes replace document columns of the same name."""
    join_key = unique_column_name(docs, "key")
    attributes = attributes.withColumnRenamed("key", join_key)
    return (
        docs.drop(*attributes.columns)
        .withColumn(join_key, key)
        .join(attributes, join_key, how)
        .drop(join_key)
    )


class WorkingTables:
    """Callable that eagerly materializes a DataFrame and returns the stored table."""

    def __init__(self, store: Store):
        self._store = store
        self._numbers = count()
        self._names: dict[DataFrame, str] = {}

    def __call__(self, df: DataFrame) -> DataFrame:
        name = f"step-{next(self._numbers)}"
        materialized = self._store.write(name, df)
        self._names[materialized] = name
        return materialized

    def release(self, *tables: DataFrame) -> None:
        """Free the storage of tables materialized by this instance. They must not be read afterwards."""
        for table in tables:
            self._store.retire(self._names.pop(table))


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[WorkingTables]:
    """Yield a callable that materializes DataFrames to shared storage until they are released or the context exits.

    A materialized step is never recomputed, even after executor loss, so within the context each step's shuffle
    files are cleaned up as soon as it finishes. Skew join optimization is forced, even if it adds a shuffle.
    """
    original_conf = {key: spark.conf.get(key) for key in _STEP_CONFIG_KEYS}
    for key in _STEP_CONFIG_KEYS:
        spark.conf.set(key, "true")
    try:
        with temporary_store(spark) as store:
            yield WorkingTables(store)
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def aggregate_by_key(df: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Compute the named aggregates per ``key``, for joining back to rows whose keys may be skewed.

    Spark splits a hot key across tasks only if both sides of the join come directly from a shuffle, which an
    aggregation on the join key does not. Grouping by the key's hash as well forces a shuffle in between.
    """
    grouped = df.groupBy(xxhash64(key), key).agg(
        *(value.alias(name) for name, value in aggregates.items())
    )
    return grouped.select(key, *aggregates)


def with_copy_numbers(
    chunks: Sequence[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Add ``copy`` to the rows derived from one batch: 0 for a unique value, and 1, 2, ... for duplicates.

    This number is part of a shuffle key, so a retried task must see the same batches: materialize or sort the input.
    """
    table = pa.Table.from_batches(chunks)
    values = table[column].to_numpy()
    order = np.argsort(values, kind="stable")
    counts = np.diff(run_offsets(values[order]))
    copy_numbers = np.empty(len(values), np.int32)
    copy_numbers[order] = expand_ranges((counts > 1).astype(np.int64), counts)
    yield from table.append_column("copy", pa.array(copy_numbers)).to_batches()


def filter_duplicated(df: DataFrame, column: str) -> DataFrame:
    """Filter the output of ``with_copy_numbers`` to rows whose value occurs more than once in the whole table.

    Only the first occurrence in each batch needs comparing across batches. The rest are known duplicates and are
    salted by copy number, so no window partition has more than one row per batch, however skewed the values are.
    """
    window = Window.partitionBy(column, greatest("copy", lit(1)))
    counted = df.withColumn("meeting", F.count("*").over(window))
    return counted.filter((col("copy") > 0) | (col("meeting") > 1)).drop(
        "copy", "meeting"
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent (``start``, ``end``) intervals into a sorted ``spans`` array per ``key``."""
    window = Window.partitionBy("key").orderBy("start", "end")
    prev_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    marked = spans.withColumn(
        "opens", when(coalesce(col("start") > prev_end, lit(True)), col("start"))
    )
    start = F.max("opens").over(window.rowsBetween(Window.unboundedPreceding, 0))
    merged = (
        marked.select("key", start.alias("start"), "end")
        .groupBy("key", "start")
        .agg(F.max("end").alias("end"))
    )
    span = struct(
        col("start").cast("long").alias("start"), col("end").cast("long").alias("end")
    )
    return merged.groupBy("key").agg(sort_array(collect_list(span)).alias("spans"))


def total_span_length(spans: Column | str) -> Column:
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
