"""Scratch tables for intermediate results, kept on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from holdfast.sources.files import Location
from holdfast.sources.store import Store


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="holdfast-"))
    return sc.getCheckpointDir()


def create_scratch_store(spark: SparkSession) -> Store:
    """A store in a new folder below ``spark.checkpoint.dir``; the folder goes when the application ends."""
    root = f"{_get_checkpoint_dir(spark)}/holdfast-{uuid4().hex}"
    scratch_dir = Location(spark, root)
    scratch_dir.make_folder()
    scratch_dir.file_system.deleteOnExit(scratch_dir.path)
    return Store(spark, root)


def resolve_store(spark: SparkSession, target: str | None) -> Store:
    """Return the store at ``target``, or a new scratch store if no target is given."""
    return Store(spark, target) if target else create_scratch_store(spark)


@contextmanager
def temporary_store(spark: SparkSession) -> Iterator[Store]:
    """Yield a scratch store and delete its directory when the block exits."""
    store = create_scratch_store(spark)
    scratch_dir = Location(spark, store.root)
    try:
        yield store
    finally:
        scratch_dir.file_system.delete(scratch_dir.path, True)
        scratch_dir.file_system.cancelDeleteOnExit(scratch_dir.path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so that multiple consumers do not recompute it."""
    return create_scratch_store(rows.sparkSession).write("rows", rows)
