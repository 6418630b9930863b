"""Data quality checks. Each returns its violations, so an empty result means the check passed."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    when,
    xxhash64,
)

from holdfast.functions.dates import truncate_to_month
from holdfast.operators.skew import salted_join, repeat_rows
from holdfast.sources.scratch import materialize


def count_rows_by(rows: DataFrame, *columns: str) -> DataFrame:
    """Count rows as ``n_rows``, grouped by ``columns``. Null keys are included."""
    return rows.groupBy(*columns).agg(count("*").alias("n_rows"))


def repeated_values(rows: DataFrame, column: str) -> DataFrame:
    """Return the duplicate non-null values of ``column`` with their row counts."""
    return count_rows_by(rows.filter(isnotnull(column)), column).filter(
        col("n_rows") > 1
    )


def repeated_long_values(rows: DataFrame, column: str) -> DataFrame:
    """Find duplicates like ``repeated_values``, optimized for materialized rows with long keys.

    Only values with a duplicate hash are shuffled in full. The hash counts are computed eagerly.
    """
    hashed_values = rows.select(column, xxhash64(column).alias("value_hash")).filter(
        isnotnull(column)
    )
    duplicate_hashes = materialize(
        repeated_values(hashed_values, "value_hash").select("value_hash")
    )
    candidates = (
        hashed_values.limit(0)
        if duplicate_hashes.isEmpty()
        else hashed_values.join(duplicate_hashes, "value_hash", "left_semi")
    )
    return repeated_values(candidates, column)


def find_null_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null value in ``columns``, with the null column's name in ``column_name``."""
    any_null = isnull(columns[0])
    for column in columns[1:]:
        any_null |= isnull(column)
    null_columns = array_compact(
        array(*(when(isnull(column), column) for column in columns))
    )
    return rows.filter(any_null).withColumn("column_name", explode(null_columns))


def find_invalid_values(
    rows: DataFrame, column: str, allowed: Iterable[str]
) -> DataFrame:
    """Return the non-null values of ``column`` that have no exact match in ``allowed``."""
    return count_rows_by(rows.filter(~col(column).isin(*allowed)), column)


def find_orphan_keys(child: DataFrame, parent: DataFrame, column: str) -> DataFrame:
    """Return the non-null values of ``column`` in ``child`` that are missing from ``parent``."""
    return count_rows_by(child.filter(isnotnull(column)), column).join(
        parent, column, "left_anti"
    )


def find_duplicate_usage_months(usage: DataFrame) -> DataFrame:
    """Return customer-months with more than one staged row, including those with null keys."""
    return count_rows_by(usage, "customer_id", "usage_month").filter(col("n_rows") > 1)


def count_usage_by_month(usage: DataFrame, customers: DataFrame) -> DataFrame:
    """Count staged rows per customer and month, and add the signup date. Pre-aggregating avoids join skew."""
    counts = count_rows_by(usage, "customer_id", "usage_month")
    return counts.join(
        customers.select("customer_id", "signup_date"), "customer_id", "left"
    )


def is_before_signup_month() -> Column:
    return col("usage_month") < truncate_to_month("signup_date")


def find_usage_before_signup(usage: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row for each staged usage row dated before the customer's signup month."""
    return repeat_rows(
        count_usage_by_month(usage, customers).filter(is_before_signup_month()),
        "n_rows",
    )


def find_events_before_signup(events: DataFrame, customers: DataFrame) -> DataFrame:
    """Return staged events dated before the customer's signup date."""
    event_dates = events.select("event_id", "customer_id", "event_date")
    signups = customers.select("customer_id", "signup_date")
    return (
        salted_join(
            event_dates, signups, ["customer_id"], spread_by=["event_id", "event_date"]
        )
        .filter(col("event_date") < col("signup_date"))
        .select(*event_dates.columns, "signup_date")
    )
