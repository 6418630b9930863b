"""Tests for built-in queries with custom settings, persisted marts and user-defined rules."""

from datetime import date

import pytest

from holdfast import Models, Store, Warehouse
from holdfast.plans.closing import close_month
from holdfast.plans.declared import (
    AcceptedValues,
    NotNull,
    Sql,
    Unique,
    parse_rule,
    run_rules,
)
from holdfast.queries.builds import REGULAR_ANALYSES
from holdfast.queries.catalog import get_query_catalog, publish_analyses
from holdfast.queries.follow_ups import JULY_CLOSE
from holdfast.sources.exports import CUSTOMERS, USAGE
from tests.exports import write_exports
from tests.support import make_models, collect_sorted_rows

MART_BACKED_QUERIES = (
    *REGULAR_ANALYSES,
    "int_customer_lifecycle",
    "stg_subscription_events",
    "retention_matrix",
    "pre_churn_curve",
    "mrr_waterfall",
    "mrr_growth_accounting",
    "cohort_revenue",
    "usage_coverage",
    "risk_segment_migration",
    "mrr_at_risk_totals",
    "customer_lifetime_value",
    "plan_ledger_replay",
    "plan_mix_forecast",
    "retention_projection",
    "health_threshold_sweep",
)


@pytest.fixture(scope="module")
def closed(spark, messy_source, tmp_path_factory):
    """Build a warehouse with a custom calendar and prices, then publish analyses without passing either explicitly."""
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("closed"))
    close_month(
        Models(spark, messy_source, JULY_CLOSE), warehouse, JULY_CLOSE.as_of_date
    )
    publish_analyses(
        warehouse.models(),
        dict.fromkeys(MART_BACKED_QUERIES),
        warehouse.folder("analyses"),
    )
    return warehouse


def test_analysis_raises_when_required_raw_exports_are_missing(spark, closed):
    with pytest.raises(ValueError, match="needs the raw exports"):
        get_query_catalog()["post_churn_usage"](spark, closed.models())
    assert (
        closed.models().sql("SELECT max(month_label) FROM dim_calendar").first()[0]
        == "2025-07"
    )


def test_close_month_defaults_to_today_and_overwrites_previous_close(spark, tmp_path):
    exports = {
        CUSTOMERS: [("A", "2025-06-05", "Pro", None, None, None)],
        USAGE: [("A", "2025-07", 3, 1, 0)],
    }
    source = write_exports(tmp_path / "source", **exports)
    warehouse = Warehouse(spark, tmp_path / "marts")
    warehouse.write_mart(
        "fact_customer_month", Models(spark, source, JULY_CLOSE).fact_customer_month
    )
    monthly_metrics = collect_sorted_rows(close_month(Models(spark, source), warehouse))
    today = date.today()
    assert monthly_metrics[-1] == (
        date(2025, 6, 1),
        1,
        0,
        1,
        (today.year - 2025) * 12 + today.month - 6,
        0,
        249,
        249,
    )
    assert collect_sorted_rows(
        warehouse.mart("fact_customer_month"), "calendar_month"
    ) == [(date(2025, 6, 1),)]


def test_run_fails_only_on_error_severity_violations(spark, tmp_path):
    models = make_models(
        spark, [("A", None, "Pro", "", None, 1), ("B", None, "pro", "", None, 1)]
    )
    rules = [
        NotNull("stg_customers", "acquisition_channel"),
        Unique("stg_customers", "company_size_employees", severity="warn"),
        AcceptedValues("stg_customers", "initial_plan", ["Pro"]),
        Sql("dim_plan", "SELECT * FROM dim_plan WHERE assumed_monthly_price > 100"),
    ]
    assert not run_rules(models, rules[:2], Store(spark, tmp_path)).failed
    report, failed = run_rules(models, rules, Store(spark, tmp_path))
    assert failed
    assert collect_sorted_rows(report, "rule_no", "n_violations", "status") == [
        (1, 0, "pass"),
        (2, 1, "warn"),
        (3, 1, "fail"),
        (4, 2, "fail"),
    ]


@pytest.mark.parametrize(
    "wrong", [{"kind": "odd"}, {"model": "orders"}, {"severity": "fatal"}]
)
def test_invalid_rule_definition_is_rejected(wrong):
    with pytest.raises(ValueError):
        parse_rule({"kind": "unique", "model": "dim_plan", "column": "plan"} | wrong)
