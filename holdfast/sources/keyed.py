"""Stored tables that support upserts and deletes by key."""

from collections.abc import Callable, Mapping, Sequence
from math import ceil
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from holdfast.sources.scratch import temporary_store
from holdfast.sources.store import Store

BUCKET = "bucket"

# Estimated uncompressed size of a hash bucket, which is how much data is rewritten when one key changes.
BUCKET_BYTES = 64 * 2**20


class KeyedTable:
    """A partitioned table in which an upsert rewrites only the affected partitions.

    Keys must not be null, and concurrent writers are not supported.

    Args:
        partition_by: A low-cardinality key column, such as a month. Defaults to a hash bucket of the first key column.
        derive: Transform applied just before each write to set columns that are cheaper to recompute than to shuffle.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        key: Sequence[str],
        partition_by: str = BUCKET,
        derive: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.store = store
        self.name = name
        self.key = list(key)
        self.partition_by = partition_by
        self.derive = derive

    def exists(self) -> bool:
        return self.store.has(self.name)

    def create(
        self,
        df: DataFrame,
        notes: Mapping[str, Any] | None = None,
        bucket_bytes: int = BUCKET_BYTES,
    ) -> None:
        """Create or replace the table from ``df``, whose estimated size determines the number of hash buckets."""
        num_buckets = None
        if self.partition_by == BUCKET:
            num_buckets = max(
                ceil(df.count() * df._jdf.schema().defaultSize() / bucket_bytes), 1
            )
        output_df = self._laid_out(self._with_partition(df, num_buckets))
        self.store.write(
            self.name,
            output_df,
            self.partition_by,
            {**(notes or {}), "buckets": num_buckets},
        )

    def read(self) -> DataFrame:
        return self.store.read(self.name).drop(BUCKET)

    def near(self, df: DataFrame) -> DataFrame:
        """Read only the table partitions that the rows of ``df`` map to."""
        partitions = self._partitions_of(self._with_partition(df))
        return self._read_partitions(partitions).drop(BUCKET)

    def merge(
        self,
        incoming_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Upsert ``merge_fn(existing_df, incoming_df)``, where ``existing_df`` covers at least the incoming keys."""
        with temporary_store(self.store.spark) as scratch:
            incoming_df = scratch.write("incoming", incoming_df)
            self.upsert(merge_fn(self.near(incoming_df), incoming_df))

    def upsert(self, df: DataFrame) -> None:
        """Insert ``df``, replacing all existing rows with matching keys. An empty ``df`` leaves the table untouched."""
        with temporary_store(self.store.spark) as scratch:
            self.apply(scratch.write("changes", df))

    def apply(self, df: DataFrame, deletions: DataFrame | None = None) -> None:
        """Upsert an already materialized ``df`` and delete the keys in ``deletions``."""
        df = self._with_partition(df)
        keys_df, upsert_parts = df.select(*self.key), self._partitions_of(df)
        delete_parts = set()
        if deletions is not None:
            keys_df = keys_df.unionByName(deletions.select(*self.key))
            delete_parts = (
                self._partitions_of(self._with_partition(deletions)) - upsert_parts
            )
        if not upsert_parts | delete_parts:
            return

        def read_unchanged(partitions: set[str]) -> DataFrame:
            return self._read_partitions(partitions).join(
                keys_df, self.key, "left_anti"
            )

        empty_parts = (
            delete_parts - self._partitions_of(read_unchanged(delete_parts))
            if delete_parts
            else set()
        )
        merged_df = df.unionByName(
            read_unchanged(upsert_parts | delete_parts), allowMissingColumns=True
        )
        self.store.write_partitions(
            self.name, self._laid_out(merged_df), self.partition_by
        )
        for partition in empty_parts:
            self.store.empty_partition(self.name, self.partition_by, partition)

    def _with_partition(
        self, df: DataFrame, num_buckets: int | None = None
    ) -> DataFrame:
        if self.partition_by != BUCKET:
            return df
        num_buckets = num_buckets or self.store.notes(self.name)["buckets"]
        return df.withColumn(BUCKET, pmod(xxhash64(self.key[0]), lit(num_buckets)))

    def _partition_name(self) -> Column:
        return col(self.partition_by).cast("string")

    def _partitions_of(self, df: DataFrame) -> set[str]:
        return {
            name for (name,) in df.select(self._partition_name()).distinct().collect()
        }

    def _read_partitions(self, partitions: set[str]) -> DataFrame:
        return self.store.read(self.name).filter(
            self._partition_name().isin(partitions)
        )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        if self.partition_by != BUCKET:
            # The partition column has low cardinality, so each task can write a file per partition without a shuffle.
            return self.derive(df.sortWithinPartitions(self.partition_by, *self.key))
        # Unlike repartition, the rebalance hint lets Spark split a large partition across several write tasks.
        return self.derive(df.hint("rebalance", self.partition_by))
