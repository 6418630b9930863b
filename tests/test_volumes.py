"""Tests for the shuffle and write volumes of large jobs, and that task count, not task size, scales with input."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, make_date, nullif, pmod, when

from holdfast import Models, Store, session
from holdfast.operators import checks, usage
from holdfast.operators.frames import CUSTOMER_HASH, bitmap_semi_join
from holdfast.operators.skew import build_hot_key_condition
from holdfast.plans.warehouse import build_warehouse
from holdfast.queries.catalog import get_query_catalog
from holdfast.sources.exports import get_exports_size_bytes
from tests.support import (
    LARGE_SCALE_CONFIG,
    assert_same_rows,
    configured,
    physical_plan,
)

INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


class WriteIntercepted(Exception):
    """Raised to abort a job when it reaches the write under test."""


@pytest.fixture
def plan_of_write(monkeypatch):
    """Provide a helper that runs a job up to a table's write, checks the split size and returns the physical plan."""

    def run_until_write(table_name, job, *job_args):
        captured_writes, original_write = [], Store.write

        def intercept_write(store, name, rows, *args, **kwargs):
            if store.path(name).endswith(f"/{table_name}"):
                captured_writes.append(
                    (
                        rows.sparkSession.conf.get(MAX_PARTITION_BYTES_KEY),
                        physical_plan(rows),
                    )
                )
                raise WriteIntercepted("reached the write")
            return original_write(store, name, rows, *args, **kwargs)

        monkeypatch.setattr(Store, "write", intercept_write)
        with pytest.raises(Exception, match="reached the write"):
            job(*job_args)
        split_bytes, plan = captured_writes[0]
        assert split_bytes == str(session.TASK_INPUT_BYTES)
        return plan

    return run_until_write


@pytest.fixture
def flooded(spark):
    """Return synthetic staged usage with one hot key, duplicate readings, and nulls in every key and counter."""

    def random_int_or_null(seed, upper_bound):
        return nullif(pmod(F.hash("id", lit(seed)), lit(upper_bound)), lit(0))

    return spark.range(90_000).select(
        when(col("id") % 15 > 0, "flood")
        .otherwise(random_int_or_null(0, 400).cast("string"))
        .alias("customer_id"),
        make_date(lit(2024), random_int_or_null(1, 7), lit(1)).alias("usage_month"),
        random_int_or_null(2, 4).alias("monthly_logins"),
        random_int_or_null(2, 4).isNull().alias("is_login_gap"),
        random_int_or_null(3, 3).alias("active_users"),
        random_int_or_null(4, 3).alias("support_tickets"),
    )


def test_sized_for_scales_partitions_and_restores_config(spark, messy_source):
    isolated_spark = spark.newSession()
    isolated_spark.conf.set(MAX_PARTITION_BYTES_KEY, "1m")
    original_conf = isolated_spark.conf.getAll
    for num_tasks in (300, 3000):
        with session.sized_for(
            isolated_spark, num_tasks * session.TASK_INPUT_BYTES
        ), session.sized_for(isolated_spark, 1):
            assert (
                isolated_spark.conf.get(INITIAL_PARTITIONS_KEY),
                isolated_spark.conf.get(MAX_PARTITION_BYTES_KEY),
            ) == (str(num_tasks), "1m")
    assert isolated_spark.conf.getAll == original_conf
    assert get_exports_size_bytes(spark, messy_source) > 0


def test_clustered_dedupe_matches_plain_dedupe_on_skewed_data(flooded):
    hot_keys = {
        key
        for (key,) in flooded.filter(build_hot_key_condition(flooded, "customer_id"))
        .select("customer_id")
        .distinct()
        .collect()
    }
    assert hot_keys == {"flood", None}
    assert_same_rows(
        usage.dedupe_and_cluster_readings(flooded).drop(CUSTOMER_HASH),
        usage.dedupe_readings(flooded),
    )


def test_stored_md5_key_takes_close_to_16_bytes(spark, tmp_path):
    Store(spark, tmp_path).write(
        "keys",
        spark.range(50_000, numPartitions=1).selectExpr("md5(string(id)) AS key"),
    )
    (file,) = tmp_path.rglob("part-*.parquet")
    assert file.stat().st_size < 22 * pq.read_metadata(file).num_rows


def test_resumed_build_shuffles_usage_once(
    spark, messy_source, tmp_path, plan_of_write
):
    def resume_build():
        build_warehouse(
            spark,
            messy_source,
            str(tmp_path),
            resume=True,
            marts=["fact_customer_month"],
        )

    with configured(spark, LARGE_SCALE_CONFIG):
        assert (
            plan_of_write("int_customer_month_usage", resume_build).count("Exchange")
            == 2
        )


@pytest.mark.parametrize("words", [1, 1024])
def test_bitmap_semi_join_matches_left_semi_join(spark, flooded, words):
    keys_df = spark.range(90).selectExpr("string(nullif(id % 60, 7)) AS customer_id")
    with configured(spark, LARGE_SCALE_CONFIG):
        assert_same_rows(
            bitmap_semi_join(flooded, keys_df, "customer_id", words),
            flooded.join(keys_df, "customer_id", "left_semi"),
        )


@pytest.mark.parametrize("distinct", [150, 1000])
@pytest.mark.parametrize("hashes_collide", [False, True])
def test_duplicate_detection_is_exact_for_long_keys(
    spark, monkeypatch, distinct, hashes_collide
):
    if hashes_collide:
        monkeypatch.setattr(F, "xxhash64", length)
    keys_df = spark.range(200).selectExpr(
        f"if(id < 5, null, md5(string(id % {distinct}))) AS key"
    )
    assert_same_rows(
        checks.repeated_long_values(keys_df, "key"),
        checks.repeated_values(keys_df, "key"),
    )


def test_analyses_from_marts_limits_task_size(spark, messy_source, plan_of_write):
    assert plan_of_write(
        "analyses/risk_backtest",
        get_query_catalog()["analyses_from_marts"],
        spark,
        messy_source,
    )


def test_month_end_close_limits_task_size(spark, messy_source, plan_of_write):
    assert plan_of_write(
        "stg_customers", get_query_catalog()["month_end_close"], spark, messy_source
    )


def test_dashboard_refresh_limits_task_size(spark, messy_source, plan_of_write):
    assert plan_of_write(
        "reports/pre_churn_curve",
        get_query_catalog()["dashboard_refresh"],
        spark,
        messy_source,
    )


def test_health_stream_limits_task_size(spark, messy_source, plan_of_write):
    assert plan_of_write(
        "health/batches-0-0",
        get_query_catalog()["stream_health_scores"],
        spark,
        messy_source,
    )


def test_check_unique_limits_task_size(spark, messy_source, plan_of_write):
    assert plan_of_write(
        "rows", get_query_catalog()["check_unique"], spark, messy_source
    )


def test_check_suite_limits_task_size(spark, messy_source, plan_of_write):
    assert plan_of_write(
        "fact_customer_month", get_query_catalog()["check_suite"], spark, messy_source
    )


def test_cancellation_usage_join_does_not_broadcast(spark, messy_source, plan_of_write):
    plan = plan_of_write(
        "pairs/batches-1-1",
        get_query_catalog()["stream_cancellation_usage"],
        spark,
        messy_source,
    )
    assert "Join" in plan and "Broadcast" not in plan


def test_key_findings_limits_task_size(spark, messy_source, plan_of_write):
    assert plan_of_write(
        "rows", get_query_catalog()["key_findings"], spark, messy_source
    )


def test_churn_propensity_limits_task_size(spark, messy_source, plan_of_write):
    assert plan_of_write(
        "rows", get_query_catalog()["churn_propensity"], spark, messy_source
    )
