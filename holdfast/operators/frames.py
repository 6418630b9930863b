"""DataFrame helpers shared across operators: unions, small literal tables and per-customer windows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    inline,
    lit,
    pmod,
    shiftleft,
    shiftright,
    struct,
    unix_date,
    xxhash64,
)

from holdfast.functions.numbers import WORD_BITS, bit_mask

# Spark sorts on an eight-byte prefix of the first sort key and compares full rows only on a tie. Customer
# IDs tend to share that prefix, so per-customer sorts use a hash of the ID as the first key.
CUSTOMER_HASH = "customer_hash"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], *column_names: str
) -> DataFrame:
    """Create a small DataFrame from literals in the JVM, so reading it needs no Python worker."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in zip(column_names, row)))
        for row in rows
    ]
    return spark.range(1, numPartitions=1).select(inline(array(*structs)))


def aggregate_to_long(
    df: DataFrame, aggregates: Mapping[str, Column], name_col: str, value_col: str
) -> DataFrame:
    """Compute global aggregates in one pass and return one (``name_col``, ``value_col``) row for each."""
    structs = [
        struct(lit(name).alias(name_col), expr.alias(value_col))
        for name, expr in aggregates.items()
    ]
    return aggregate_to_rows(df, structs)


def aggregate_to_rows(df: DataFrame, aggregate_structs: Sequence[Column]) -> DataFrame:
    """Return one row per struct of aggregates, computed in one pass, even if the input is empty."""
    return df.agg(array(*aggregate_structs).alias("summaries")).select(
        inline("summaries")
    )


def bitmap_semi_join(
    df: DataFrame, keys_df: DataFrame, join_key: str, max_words: int = 2**19
) -> DataFrame:
    """Semi join on keys that match few rows, even if ``keys_df`` is too large to broadcast.

    A bitmap of key hashes, at most ``max_words`` 64-bit words long, drops most non-matching rows before the shuffle.
    """
    key_hash = xxhash64(join_key)
    word_index = pmod(shiftright(key_hash, 6), lit(max_words))
    mask = bit_mask(pmod(key_hash, lit(WORD_BITS)).cast("int"))
    bitmap = keys_df.groupBy(word_index.alias("bitmap_word")).agg(
        bit_or(mask).alias("bitmap_bits")
    )
    is_bit_set = (word_index == col("bitmap_word")) & (
        col("bitmap_bits").bitwiseAND(mask) != 0
    )
    return df.join(broadcast(bitmap), is_bit_set, "left_semi").join(
        keys_df, join_key, "left_semi"
    )


def cluster_by_customer(df: DataFrame) -> DataFrame:
    """Repartition by customer once, so downstream joins, windows and aggregations reuse the partitioning.

    Use only on data already aggregated to a calendar grain, such as one row per customer and month.
    """
    return df.repartition("customer_id").withColumn(
        CUSTOMER_HASH, F.hash("customer_id")
    )


def cluster_for_join(months: DataFrame) -> DataFrame:
    """Repartition for ``cluster_with_customers``. The hash does not compress, so it is added after the shuffle."""
    customer_hash = F.hash("customer_id")
    return months.repartition(customer_hash, "customer_id").withColumn(
        CUSTOMER_HASH, customer_hash
    )


def cluster_with_customers(
    months: DataFrame, customers: DataFrame, how: str = "inner"
) -> DataFrame:
    """Cluster monthly rows by customer and join them to ``customers``, with the hash as the first sort key.

    The output of ``cluster_for_join`` is not shuffled again.
    """
    clustered = months if CUSTOMER_HASH in months.columns else cluster_for_join(months)
    customers_with_hash = customers.withColumn(CUSTOMER_HASH, F.hash("customer_id"))
    return clustered.join(customers_with_hash, [CUSTOMER_HASH, "customer_id"], how)


def customer_window(*order_by: Column | str) -> WindowSpec:
    """Return a per-customer window with the given ordering, for use on a clustered DataFrame."""
    return Window.partitionBy(CUSTOMER_HASH, "customer_id").orderBy(*order_by)


def aggregate_by_customer(
    df: DataFrame, *aggregates: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate per customer and ``by``. A clustered DataFrame needs no further shuffle or sort."""
    hash_cols = [CUSTOMER_HASH] if CUSTOMER_HASH in df.columns else []
    return (
        df.groupBy(*hash_cols, "customer_id", *by).agg(*aggregates).drop(CUSTOMER_HASH)
    )


def aggregate_by_customer_and_date(
    df: DataFrame, date_col: str, *aggregates: Column
) -> DataFrame:
    """Aggregate per customer and date. Intended for expressions that need sort-based aggregation."""
    sort_prefix = shiftleft(F.hash("customer_id").cast("long"), 32) + unix_date(
        date_col
    )
    return (
        df.groupBy(sort_prefix.alias(CUSTOMER_HASH), "customer_id", date_col)
        .agg(*aggregates)
        .drop(CUSTOMER_HASH)
    )


def unbounded_window(window: WindowSpec) -> WindowSpec:
    """Set the frame to the entire partition, keeping the ordering so it can share a sort with other frames."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Set the frame to the current row and all preceding rows."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
