"""Tests for the physical plan properties that determine cost at scale."""

import re

import pytest

from holdfast import Models
from holdfast.queries.catalog import get_query_catalog
from tests.support import (
    LARGE_SCALE_CONFIG,
    assert_same_rows,
    configured,
    run_sql_definition,
    physical_plan,
)


@pytest.fixture(autouse=True)
def static_plans(spark):
    explain_config = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with configured(spark, LARGE_SCALE_CONFIG | explain_config):
        yield


@pytest.mark.parametrize(
    "name, counters",
    [
        ("fact_customer_month", ["monthly_logins", "active_users", "support_tickets"]),
        ("risk_backtest", ["monthly_logins", "active_users", "support_tickets"]),
        ("retention_matrix", ["monthly_logins"]),
        ("customer_month_mrr", ["monthly_logins"]),
        ("pre_churn_curve", ["monthly_logins"]),
        ("check_usage_before_signup", []),
    ],
)
def test_usage_is_scanned_once_with_column_pruning_and_partial_aggregation(
    spark, messy_source, name, counters
):
    plan = physical_plan(get_query_catalog()[name](spark, messy_source))
    above_scan, scan = plan.split("usage_events.parquet")
    read_schema = re.search("ReadSchema: struct<(.*)>", scan)[1]
    assert re.findall(r"(\w+):", read_schema) == [
        "customer_id",
        "usage_month",
        *counters,
    ]
    assert "partial_" in above_scan.rsplit("Exchange", 1)[1]


def test_trend_baseline_and_spine_share_one_window(spark, messy_source):
    plan = physical_plan(Models(spark, messy_source).fact_customer_month)
    above_window, _ = plan.split("Window [")
    assert "Exchange" not in above_window and "Join" not in above_window


def test_top_at_risk_avoids_global_sort(spark, messy_source):
    assert "TakeOrderedAndProject" in physical_plan(
        get_query_catalog()["top_at_risk"](spark, messy_source)
    )


@pytest.mark.parametrize("name", ["churn_reason_ranking", "risk_scatter_sample"])
def test_top_n_per_group_applies_limit_before_shuffle(spark, messy_source, name):
    assert re.search(
        "WindowGroupLimit .* Partial",
        physical_plan(get_query_catalog()[name](spark, messy_source)),
    )


def test_heavy_hitter_sketches_are_merged_in_two_stages(spark, messy_source):
    plan = physical_plan(
        get_query_catalog()["approx_heavy_usage_senders"](spark, messy_source)
    )
    assert re.findall(r"Exchange \w+\((\w+)", plan) == ["0", "group"]


@pytest.mark.parametrize(
    "name", ["check_suite", "check_unique", "check_not_null", "check_relationships"]
)
def test_checks_do_not_sort_events(spark, messy_source, name):
    models = Models(spark, messy_source)
    assert "row_number" not in physical_plan(get_query_catalog()[name](spark, models))
    assert "event_timeline" not in vars(models)


@pytest.mark.parametrize(
    "question, sorts",
    [
        ("SELECT * FROM dim_plan", False),
        ("SELECT count(*), sum(mrr_delta * 12) FROM fact_subscription_event", False),
        ("SELECT max(customer_event_seq) FROM fact_subscription_event", True),
        ("SELECT e.* FROM FACT_SUBSCRIPTION_EVENT AS e", True),
    ],
)
def test_sql_sorts_events_only_for_order_dependent_columns(
    spark, messy_source, question, sorts
):
    models = Models(spark, messy_source)
    models.sql(question)
    assert ("event_timeline" in vars(models)) == sorts


def test_unsorted_event_fact_matches_sql_definition(spark, messy_source):
    name = "fact_subscription_event"
    assert_same_rows(
        Models(spark, messy_source).for_reading(name),
        run_sql_definition(messy_source, name),
    )
