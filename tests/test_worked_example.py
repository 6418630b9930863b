"""Tests on four synthetic customers, with hand-calculated results to catch bugs shared by the code and the SQL."""

from dataclasses import replace
from datetime import date

import pytest

from holdfast import Plan, Settings
from holdfast.operators import churn, ledger, retention, risk, subscriptions
from holdfast.plans.suite import check_report
from tests.support import make_models, collect_sorted_rows

SETTINGS = Settings(as_of_date=date(2024, 8, 15))
CUSTOMERS = [
    ("A", "2024-01-31", "Starter", "Organic", "Retail", 5),
    ("B", "02/10/2024", " Pro ", "Partner", "Finance", 50),
    ("C", "05-Jan-2024", "Growth", "Organic", "Retail", 20),
    ("D", "2024-04-01", "Enterprise", "Referral", "Finance", 1000),
]
EVENTS = [
    ("E1", "A", "2024-03-05", "upgrade", "Starter", "Growth", None),
    ("E1", "A", "2024-03-05", "upgrade", "Starter", "Growth", None),
    ("E2", "A", "05/02/2024", "downgrade", "Growth", "PRO", None),
    ("E3", "A", "20-Jul-2024", " Cancellation ", "Pro", " ", "Price"),
    ("E4", "A", "2024-08-01", "upgrade", "Pro", "Enterprise", None),
    ("E5", "B", "2024-02-01", "upgrade", "Pro", "Pro", None),
    ("E6", "B", "2024-06-10", "downgrade", "Pro", "Growth", None),
]
# Monthly (logins, active users, support tickets) from January to August 2024.
USAGE_SERIES = {
    "A": [
        (40, 4, 0),
        (40, 4, 0),
        (40, 4, 0),
        (40, 4, 0),
        (30, 4, 2),
        (None, 3, 0),
        (10, 2, 4),
        (0, 1, 0),
    ],
    "B": [
        None,
        (20, 2, 0),
        (20, 2, 0),
        None,
        (20, 2, 0),
        (20, 2, 0),
        (18, 2, 0),
        (16, 2, 1),
    ],
    "C": [
        (10, 2, 0),
        (10, 2, 0),
        (10, 2, 0),
        (10, 2, 0),
        (5, 1, 0),
        (0, 1, 0),
        (0, 1, 0),
        (0, 0, 0),
    ],
}
USAGE = [
    (customer_id, f"2024-{month:02}", *counters)
    for customer_id, series in USAGE_SERIES.items()
    for month, counters in enumerate(series, 1)
    if counters
]


def make_example_models(spark, **overrides):
    return make_models(spark, CUSTOMERS, EVENTS, USAGE, replace(SETTINGS, **overrides))


@pytest.fixture(scope="module")
def models(spark):
    return make_example_models(spark)


def collect_by_customer_month(models, *columns):
    rows = collect_sorted_rows(
        models.int_customer_month_usage, "customer_id", "usage_month", *columns
    )
    return {
        (customer_id, month.month): tuple(values)
        for customer_id, month, *values in rows
    }


def test_login_slopes_and_health_scores(models):
    metrics = collect_by_customer_month(models, "logins_slope_3m", "health_score")
    assert metrics["A", 1] == (None, 100.0)
    assert metrics["A", 5] == (-5.0, 85.5)
    assert metrics["A", 6] == (360 / 44, None)
    assert metrics["A", 7] == (240 / 71, 39.5)
    assert metrics["A", 8] == (60 / 104, 27.5)
    assert metrics["B", 8] == (-2.0, 88.0)
    assert metrics["C", 8] == (0.0, 0.0)


def test_skipping_gaps_corrects_login_slope(spark):
    slopes = collect_by_customer_month(
        make_example_models(spark, trend_skips_gaps=True), "logins_slope_3m"
    )
    assert [slopes["A", month] for month in (5, 6, 7, 8)] == [
        (-5.0,),
        (-10.0,),
        (-10.0,),
        (-10.0,),
    ]


def test_customer_dimension(models):
    columns = (
        "current_plan",
        "churn_date",
        "lifetime_months",
        "n_events_after_churn",
        "months_since_last_active",
    )
    assert collect_sorted_rows(
        models.dim_customer, "customer_id", *columns, "risk_segment"
    ) == [
        ("A", "Enterprise", date(2024, 7, 20), 6, 1, 1, "churned"),
        ("B", "Growth", None, 6, 0, 0, "watch"),
        ("C", "Growth", None, 7, 0, 3, "high_risk"),
        ("D", "Enterprise", None, 4, 0, None, "healthy"),
    ]


def test_event_fact(models):
    columns = (
        "customer_event_seq",
        "derived_direction",
        "is_mislabeled_source",
        "mrr_delta",
        "is_event_after_churn",
    )
    assert collect_sorted_rows(
        models.fact_subscription_event, "event_id", *columns
    ) == [
        ("E1", 1, "upgrade", False, 70, False),
        ("E2", 2, "upgrade", True, -99, False),
        ("E3", 3, "cancellation", False, -249, False),
        ("E4", 4, "upgrade", False, 750, True),
        ("E5", 1, "no_change", True, 0, False),
        ("E6", 2, "downgrade", False, -150, False),
    ]


def test_monthly_fact_fills_missing_months_and_stops_at_churn(models):
    rows = collect_sorted_rows(
        models.fact_customer_month,
        "customer_id",
        "calendar_month",
        "months_since_signup",
        "is_active",
    )
    assert [customer_id for customer_id, *_ in rows] == ["A"] * 7 + ["B"] * 7 + [
        "C"
    ] * 8
    assert ("B", date(2024, 4, 1), None, False) in rows


def ending_mrr(models):
    return [
        mrr
        for _, mrr in collect_sorted_rows(
            ledger.mrr_waterfall(models.ledger_entries), "month", "ending_mrr"
        )
    ]


def test_mrr_waterfall(models):
    assert ending_mrr(models) == [128, 377, 447, 1446, 1446, 1296, 1047]


def test_repair_plan_casing_includes_miscased_upgrade_in_mrr(spark):
    assert ending_mrr(make_example_models(spark, repair_plan_casing=True)) == [
        128,
        377,
        447,
        1446,
        1596,
        1446,
        1197,
    ]


def test_custom_plans_override_ranks_and_prices(spark):
    two_plan_models = make_example_models(
        spark, plans=(Plan("Growth", 10), Plan("Starter", 25))
    )
    assert ending_mrr(two_plan_models) == [35, 20, 20]
    assert collect_sorted_rows(two_plan_models.dim_plan) == [
        ("Growth", 1, 10),
        ("Starter", 2, 25),
    ]


def test_plan_history(models):
    assert collect_sorted_rows(
        subscriptions.select_plan_history(models.plan_periods).filter(
            "customer_id = 'A'"
        )
    ) == [
        ("A", "Growth", date(2024, 3, 5), date(2024, 5, 2), 99),
        ("A", "Pro", date(2024, 5, 2), date(2024, 7, 20), 249),
        ("A", "Starter", date(2024, 1, 31), date(2024, 3, 5), 29),
    ]


@pytest.mark.parametrize(
    "calendar_start", [date(2022, 1, 1), date(2019, 1, 1), date(2010, 1, 1)]
)
def test_monthly_retention_is_independent_of_calendar_length(spark, calendar_start):
    retention_df = make_example_models(
        spark, calendar_start=calendar_start
    ).agg_cohort_retention
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    assert collect_sorted_rows(
        retention_df, "cohort_month", "months_since_signup", "retention_rate"
    ) == [
        *((january, age, 1.0) for age in range(5)),
        (january, 6, 0.5),
        *((february, age, 1.0) for age in (0, 1, 3, 4, 5, 6)),
    ]


def test_monthly_fact_is_limited_to_calendar_range(spark):
    two_month_models = make_example_models(
        spark, calendar_start=date(2024, 4, 1), calendar_end=date(2024, 5, 1)
    )
    assert collect_sorted_rows(two_month_models.dim_calendar) == [
        (date(2024, 4, 1), 2024, 4, "2024-04"),
        (date(2024, 5, 1), 2024, 5, "2024-05"),
    ]
    assert collect_sorted_rows(
        two_month_models.fact_customer_month, "customer_id", "monthly_logins"
    ) == [
        ("A", 30),
        ("A", 40),
        ("B", None),
        ("B", 20),
        ("C", 5),
        ("C", 10),
    ]


def test_quarterly_retention_includes_months_with_no_active_customers(models):
    retention_df = retention.compute_quarterly_retention(
        models.stg_customers, models.subscribed_months
    )
    assert collect_sorted_rows(
        retention_df, "cohort", "months_since_signup", "cohort_size", "active_customers"
    ) == [
        ("2024-Q1", age, 3, active_customers)
        for age, active_customers in enumerate([3, 3, 2, 3, 3, 1, 2, 0])
    ]


def test_pre_churn_curve_excludes_customers_with_post_churn_events(spark, models):
    assert churn.pre_churn_curve(models.pre_churn_ratios).isEmpty()
    filtered_models = make_models(
        spark, CUSTOMERS, [event for event in EVENTS if event[0] != "E4"], USAGE
    )
    assert collect_sorted_rows(
        churn.pre_churn_curve(filtered_models.pre_churn_ratios),
        "months_before_churn",
        "avg_indexed_logins",
    ) == [
        (0, 25.0),
        (2, 75.0),
        (3, 100.0),
        (4, 100.0),
        (5, 100.0),
        (6, 100.0),
    ]


def test_risk_reports(spark):
    customers_df = make_example_models(spark).keep("dim_customer").dim_customer
    at_risk_df = risk.risk_list(customers_df)
    assert collect_sorted_rows(
        risk.top_at_risk(at_risk_df), "risk_rank", "customer_id"
    ) == [(1, "C"), (2, "B")]
    assert collect_sorted_rows(risk.count_risk_segments(at_risk_df)) == [
        ("healthy", 3, 0),
        ("high_risk", 1, 1),
        ("watch", 2, 1),
    ]
    assert collect_sorted_rows(risk.silent_churn(customers_df), "customer_id") == [
        ("C",)
    ]


def test_check_report_flags_only_event_before_signup(spark):
    report = collect_sorted_rows(
        check_report(make_example_models(spark).keep("usage_history")),
        "status",
        "check_name",
        "n_violations",
    )
    assert len(report) == 23
    assert [check for check in report if check[0] != "pass"] == [
        ("warn", "check_events_before_signup", 1)
    ]
