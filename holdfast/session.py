"""SparkSession creation and tuning."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from math import ceil

from pyspark.sql import SparkSession

STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Capturing Python call sites doubles the time it takes to build a query plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A build or a micro-batch generates more classes than the default 100-entry codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when one side's partitions are all within this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Listing a few years of monthly partitions is faster on the driver than in a separate Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
}

# A usage row takes about 8 bytes in Parquet, 16 in a shuffle and 100 in a sort, so these limits give 2M rows per task.
TASK_INPUT_BYTES = 16 * 2**20
_BYTE_LIMITS = {
    "spark.sql.files.maxPartitionBytes": TASK_INPUT_BYTES,
    "spark.sql.files.openCostInBytes": TASK_INPUT_BYTES // 32,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_INPUT_BYTES,
}
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session. ``config`` overrides any default, and ``spark-submit`` overrides the SQL defaults."""
    builder = SparkSession.builder.appName("holdfast").config(
        map={**STARTUP_DEFAULTS, **(config or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in SQL_DEFAULTS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


@contextmanager
def sized_for(spark: SparkSession, input_bytes: int) -> Iterator[None]:
    """Temporarily cap partition size and scale the partition count with the Parquet input to avoid sort spills.

    Settings that already produce smaller tasks are left unchanged. Overridden settings are restored on exit.
    """
    overrides = {
        key: limit
        for key, limit in _BYTE_LIMITS.items()
        if _parse_bytes(spark.conf.get(key)) > limit
    }
    num_partitions = ceil(input_bytes / TASK_INPUT_BYTES)
    if num_partitions > int(
        spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    ):
        overrides[_INITIAL_PARTITIONS_KEY] = num_partitions
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _parse_bytes(size: str) -> int:
    number, unit = re.match(r"(\d+)([kmgtp]?)", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
