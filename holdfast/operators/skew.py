"""Skew-resistant row-level operations for tables in which one key holds many of the rows.

Most operators avoid skew by aggregating to a calendar grain first. These helpers are for operators
that must preserve every row.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
)

from holdfast.operators.frames import union_all
from holdfast.sources.scratch import materialize

SLICE = "slice"
POSITION = "position"


class RunningAggregate(NamedTuple):
    """A running aggregate of ``value``. ``aggregate`` must also merge its own partial results (sum, min, max)."""

    aggregate: Callable[[str], Column]
    value: Column


def build_hot_key_condition(
    df: DataFrame,
    key: str,
    min_rows: int = 10_000,
    max_keys: int = 1000,
    nulls: bool = True,
) -> Column:
    """Build a predicate matching the top ``max_keys`` keys that have roughly ``min_rows`` rows or more.

    Null keys also match if ``nulls`` is set. Hot keys are estimated eagerly from a sample, so the
    predicate may determine how a row is processed but must never affect the result.
    """
    min_sample_count = 10
    counts = (
        df.select(key)
        .dropna()
        .sample(min_sample_count / min_rows, seed=0)
        .groupBy(key)
        .count()
    )
    hot_keys = (
        counts.filter(col("count") >= min_sample_count)
        .orderBy(desc("count"))
        .limit(max_keys)
    )
    is_hot_key = col(key).isin([value for value, _ in hot_keys.collect()])
    return isnull(key) | is_hot_key if nulls else is_hot_key


def range_partition_into_slices(
    df: DataFrame, key: str, order_by: Sequence[Column]
) -> DataFrame:
    """Range-partition rows into evenly sized slices by ``key`` and ``order_by``.

    Adds ``slice`` and ``position``, both ascending within a key. A hot key spans multiple slices. Range
    boundaries are sampled, so the result is materialized eagerly: all readers must see the same boundaries.
    """
    sort_keys = [F.hash(key), col(key), *order_by]
    ordered = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return materialize(
        ordered.withColumns(
            {SLICE: spark_partition_id(), POSITION: monotonically_increasing_id()}
        )
    )


def with_preceding_aggregates(
    sliced: DataFrame, key: str, **aggregates: RunningAggregate
) -> DataFrame:
    """Add the named aggregates over all preceding rows of each key to ``range_partition_into_slices`` output.

    Equivalent to a window partitioned by the key, but no task processes more than one slice of a key:
    each slice after the first is seeded with a carry-over row holding the aggregates of the earlier slices.
    """
    rows = sliced.withColumns({name: spec.value for name, spec in aggregates.items()})

    def aggregate_preceding(window):
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: spec.aggregate(name).over(frame) for name, spec in aggregates.items()
        }

    across_slices = Window.partitionBy(F.hash(key), key).orderBy(SLICE)
    carryover_rows = (
        rows.groupBy(key, SLICE)
        .agg(*(spec.aggregate(name).alias(name) for name, spec in aggregates.items()))
        .withColumns(
            {
                **aggregate_preceding(across_slices),
                "continues": row_number().over(across_slices) > 1,
            }
        )
        .filter("continues")
        .drop("continues")
    )
    within_slice = Window.partitionBy(F.hash(key), key, SLICE).orderBy(
        asc_nulls_first(POSITION)
    )
    return (
        union_all([rows, carryover_rows])
        .withColumns(aggregate_preceding(within_slice))
        .filter(isnotnull(POSITION))
    )


def salted_join(
    skewed: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[Column | str],
    how: str = "inner",
    lanes: int = 4096,
) -> DataFrame:
    """Join ``skewed``, which may contain hot keys, to a ``lookup`` that has few rows per key.

    Each key is salted into up to ``lanes`` buckets by a hash of ``spread_by``, which should vary between
    rows of the same key. Lookup rows are replicated only to the salt buckets that their key uses.
    """
    salted = skewed.withColumn("lane", pmod(F.hash(*spread_by), lit(lanes)))
    salted_lookup = salted.select(*on, "lane").distinct().join(lookup, list(on))
    return salted.join(salted_lookup, [*on, "lane"], how).drop("lane")


def repeat_rows(
    df: DataFrame, count_column: str, block_size: int = 100_000
) -> DataFrame:
    """Repeat each row ``count_column`` times. Large counts are split into blocks across tasks before exploding."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_starts = sequence(lit(1), col(count_column), lit(block_size))
    blocks = df.filter(col(count_column) > 0).withColumn(
        "first_copy", explode(block_starts)
    )
    block_end = least(col("first_copy") + block_size - 1, col(count_column))
    return (
        blocks.repartition(num_partitions, *blocks.columns)
        .withColumn("copy", explode(sequence("first_copy", block_end)))
        .drop(count_column, "first_copy", "copy")
    )
