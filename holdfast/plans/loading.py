"""Load the full CSV exports into the raw tables that all other jobs read."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from holdfast.operators.audit import profile_columns
from holdfast.operators.frames import union_all
from holdfast.sources.csv_files import read_csv
from holdfast.sources.exports import FEEDS, SCHEMAS
from holdfast.sources.store import Store


def load_csv_exports(
    spark: SparkSession, csv_dir: str, target_dir: str, line_breaks: bool = True
) -> DataFrame:
    """Load ``<csv_dir>/<export>.csv`` into ``<target_dir>/<export>.parquet`` and profile the written tables.

    All three exports are parsed before any table is replaced, so a malformed record leaves the previous
    load intact. Pass ``line_breaks=False`` if there are no multiline fields; Spark can then split large files.
    """
    exports = {
        name: read_csv(spark, f"{csv_dir}/{name}.csv", SCHEMAS[name], line_breaks)
        for name in FEEDS
    }
    store = Store(spark, target_dir)
    with store.staging() as staged:
        staged.write_all({f"{name}.parquet": df for name, df in exports.items()})
        return profile_tables(
            {name: store.publish(staged, f"{name}.parquet") for name in FEEDS}
        )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run ``profile_columns`` on each table, returning one row per table and column."""
    return union_all(
        profile_columns(table).select(lit(name).alias("table_name"), "*")
        for name, table in tables.items()
    )
