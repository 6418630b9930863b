"""Named Parquet tables under a root directory."""

import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any, Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast.sources.files import Location
from holdfast.threads import parallel_map


class MissingTableError(LookupError):
    """The table was never written, or its last write did not finish."""


class Store:
    """Reads and writes tables at ``<root>/<name>``.

    Each table is plain Parquet with a ``_table.json`` metadata file next to the data. That file is written
    last and replaced along with the data, so it acts as a commit marker. It also stores the schema,
    because an empty partitioned table has no data files to infer it from.

    An existing table is replaced by writing to a staging directory and renaming, so a failed write leaves it
    unchanged. Tables replaced from an earlier run are archived under ``<root>/_replaced`` rather than deleted.
    """

    # Snappy has no entropy coding, so it does not compress hexadecimal keys and barely compresses text.
    write_options: Mapping[str, str] = {"compression": "zstd"}

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._written: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def folder(self, name: str) -> "Store":
        """Return a store rooted at the subdirectory ``name``."""
        return Store(self.spark, self.path(name))

    def has(self, name: str) -> bool:
        """Return whether the table exists and was fully written."""
        try:
            self._record(name)
        except MissingTableError:
            return False
        return True

    def notes(self, name: str) -> dict[str, Any]:
        """Return the custom metadata saved with the table."""
        return self._record(name)["notes"]

    def read(self, name: str) -> DataFrame:
        schema = StructType.fromJson(self._record(name)["schema"])
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(name))
            .select(*schema.names)
        )

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """Create or replace the table from ``df`` and return the stored table."""
        if self._location(name).exists():
            with self.staging() as staging_store:
                staging_store.write(name, df, partition_by, notes)
                return self.publish(staging_store, name)
        writer = (
            df.write.partitionBy(partition_by) if partition_by else df.write
        ).options(**self.write_options)
        writer.parquet(self.path(name))
        self._write_record(name, df.schema, notes or {})
        self._written.add(name)
        return self.read(name)

    @contextmanager
    def staging(self) -> Iterator[Self]:
        """Yield a staging store under the root to ``publish`` from, and delete its directory when the block exits."""
        name = f"_staging-{uuid4().hex}"
        staging_dir = self._location(name)
        staging_dir.make_folder()
        try:
            yield type(self)(self.spark, self.path(name))
        finally:
            staging_dir.file_system.delete(staging_dir.path, True)

    def publish(self, staging_store: "Store", name: str) -> DataFrame:
        """Replace a table by moving it in from ``staging_store``, without rewriting its data."""
        self.retire(name)
        staging_store._location(name).move_to(self._location(name))
        self._written.add(name)
        return self.read(name)

    def retire(self, name: str) -> None:
        """Delete the table if this instance wrote it; otherwise archive it under ``_replaced``."""
        table_dir = self._location(name)
        if name in self._written:
            self._written.remove(name)
            table_dir.file_system.delete(table_dir.path, True)
        elif table_dir.exists():
            table_dir.move_to(
                self._location(f"_replaced/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}/{name}")
            )

    def write_all(
        self, tables: Mapping[str, DataFrame], notes: Mapping[str, Any] | None = None
    ) -> list[DataFrame]:
        """Write several tables in parallel."""
        return parallel_map(
            lambda name: self.write(name, tables[name], notes=notes), tables
        )

    def write_partitions(self, name: str, df: DataFrame, partition_by: str) -> None:
        """Overwrite only the partitions present in ``df``, and mark the table as ``revised`` in its metadata.

        Dynamic partition overwrite commits only after every task has succeeded, so ``df`` may be derived from
        the table itself and retried tasks can still read their input. New columns are null in other partitions.
        """
        metadata = self._record(name)
        schema = StructType.fromJson(metadata["schema"])
        new_fields = [field for field in df.schema if field.name not in schema.names]
        if new_fields or not metadata["notes"].get("revised"):
            self._write_record(
                name,
                StructType([*schema, *new_fields]),
                {**metadata["notes"], "revised": True},
            )
        writer = df.write.partitionBy(partition_by).options(
            partitionOverwriteMode="dynamic", **self.write_options
        )
        writer.parquet(self.path(name), mode="overwrite")

    def empty_partition(self, name: str, partition_by: str, value: str) -> None:
        """Truncate one partition, which the dynamic overwrite in ``write_partitions`` cannot do."""
        empty_df = self.read(name).drop(partition_by).limit(0)
        empty_df.write.parquet(
            f"{self.path(name)}/{partition_by}={value}", mode="overwrite"
        )

    def _location(self, name: str) -> Location:
        return Location(self.spark, self.path(name))

    def _record_file(self, name: str) -> Location:
        return self._location(f"{name}/_table.json")

    def _write_record(
        self, name: str, schema: StructType, notes: Mapping[str, Any]
    ) -> None:
        self._record_file(name).write_text(
            json.dumps({"schema": schema.jsonValue(), "notes": dict(notes)})
        )

    def _record(self, name: str) -> dict[str, Any]:
        metadata_file = self._record_file(name)
        try:
            return json.loads(
                metadata_file.read_text() if metadata_file.exists() else ""
            )
        except json.JSONDecodeError:
            raise MissingTableError(
                f"There is no finished table at {self.path(name)}."
            ) from None
