"""Helpers for building small inputs and comparing results."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from holdfast import Models, Settings
from holdfast.queries.definitions import build_sql_definition
from holdfast.settings import DEFAULT_SETTINGS
from holdfast.sources.exports import CUSTOMERS, EVENTS, SCHEMAS, USAGE, export_path
from tests.exports import make_export_table


def make_export_df(spark: SparkSession, name: str, rows) -> DataFrame:
    return spark.createDataFrame(make_export_table(name, rows), SCHEMAS[name])


def make_models(
    spark: SparkSession,
    customers=(),
    events=(),
    usage=(),
    settings: Settings = DEFAULT_SETTINGS,
) -> Models:
    return Models(
        spark,
        settings=settings,
        raw_customers=make_export_df(spark, CUSTOMERS, customers),
        raw_events=make_export_df(spark, EVENTS, events),
        raw_usage=make_export_df(spark, USAGE, usage),
    )


def run_sql(source: str, statement: str) -> pa.Table:
    """Run DuckDB SQL over the exports in the source directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(export_path(source, name)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def run_sql_definition(source: str, name: str) -> pa.Table:
    """Run the named query's reference SQL definition in DuckDB."""
    return run_sql(source, build_sql_definition(name))


def collect_sorted_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first. Doubles are compared last, as they may differ in the last bit."""
    if isinstance(table, DataFrame):
        table = table.select(*columns or ["*"]).toArrow()
    elif columns:
        table = table.select(columns)
    sort_indices = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.schema[i].type),
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices]
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def _column_types(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _column_types(actual) == _column_types(
        expected
    ), f"{actual.schema} differs from {expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def list_data_files(directory: str | Path) -> set[str]:
    """List the Parquet part files under a directory recursively. Every write produces new file names."""
    return {
        str(path.relative_to(directory))
        for path in Path(directory).rglob("part-*.parquet")
    }


def count_rows_added(directory: str | Path, previous_files: set[str]) -> int:
    """Count the rows in files added to a directory since an earlier ``list_data_files`` snapshot."""
    return sum(
        pq.read_metadata(Path(directory, file)).num_rows
        for file in list_data_files(directory) - previous_files
    )


def count_rows_scanned(df: DataFrame) -> int:
    """Execute a DataFrame and count the rows output by its scans. Requires adaptive execution to be disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan")
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


# Each partition of a stateful stream has its own state store, which is slow to open and commit.
FEW_STATE_STORES_CONFIG = {"spark.sql.shuffle.partitions": "2"}

# Disable automatic broadcast joins and partition coalescing so small inputs run like large ones.
LARGE_SCALE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
