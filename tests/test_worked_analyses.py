"""Tests for analyses beyond the star schema, using a few synthetic customers and hand-calculated results."""

from datetime import date

import pytest
from pytest import approx

from holdfast import Models, Settings
from holdfast.queries import churn, predictions, quality, retention, revenue
from holdfast.sources.exports import CUSTOMERS, EVENTS, EXPORT_LINES, PRICE_LISTS
from tests.exports import make_follow_up_rows, write_exports
from tests.support import make_models, collect_sorted_rows


def customer(name, signup="2024-01-05", plan="Starter", channel="Web"):
    return name, signup, plan, channel, None, None


def cancellation(name, event_date, plan="Starter"):
    return f"end-{name}", name, event_date, "cancellation", plan, None, None


def readings(name, *logins, users=2, first_month=1):
    return [
        (name, f"2024-{month:02}", count, users, 0)
        for month, count in enumerate(logins, first_month)
    ]


def settings_through_month(month: int) -> Settings:
    return Settings(calendar_start=date(2024, 1, 1), calendar_end=date(2024, month, 1))


@pytest.fixture(scope="module")
def business(spark, tmp_path_factory):
    """Return models for four customers with known month-end MRR.

    A pays 29, 29 and then 249; B 249 and then 99 for a year; C 99 for two months; and D 29 from December.
    """
    exports = {
        CUSTOMERS: [
            customer("A"),
            customer("B", plan="Pro"),
            customer("C", "2024-02-01", "Growth"),
            customer("D", "2024-12-01", channel="Partner"),
        ],
        EVENTS: [
            ("E1", "A", "2024-03-05", "upgrade", "Starter", "Pro", None),
            ("E2", "B", "2024-02-10", "downgrade", "Pro", "Growth", None),
            cancellation("B", "2025-02-03", "Growth"),
            cancellation("C", "2024-04-15", "Growth"),
        ],
        EXPORT_LINES: make_follow_up_rows(
            "late.csv", EVENTS, 1, "E9,A,2024-02-20,cancellation,Starter,,"
        ),
        PRICE_LISTS: [
            ("flat", "Starter", 10),
            ("flat", "Growth", 10),
            ("flat", "Pro", 10),
            ("pro", "Pro", 7),
        ],
    }
    settings = Settings(
        as_of_date=date(2025, 2, 28),
        calendar_start=date(2024, 1, 1),
        calendar_end=date(2025, 2, 1),
    )
    return Models(
        spark, write_exports(tmp_path_factory.mktemp("business"), **exports), settings
    )


def test_net_revenue_retention(spark, business):
    assert collect_sorted_rows(revenue.net_revenue_retention(spark, business)) == [
        (date(2025, 1, 1), "Web", 2, 278, 348, 128, 348 / 278, 128 / 278),
        (date(2025, 2, 1), "Web", 3, 227, 249, 29, 249 / 227, 29 / 227),
    ]


def test_cohort_revenue(spark, business):
    cells = {
        (month.month, age): tuple(metrics)
        for month, age, *metrics in collect_sorted_rows(
            revenue.cohort_revenue(spark, business)
        )
    }
    assert len(cells) == 14 + 13 + 3
    assert [cells[1, age] for age in (0, 1, 2, 13)] == [
        (2, 2, 278, 278, 139.0),
        (2, 2, 128, 406, 203.0),
        (2, 2, 348, 754, 377.0),
        (2, 1, 249, 4483, 2241.5),
    ]
    assert (cells[2, 12], cells[12, 2]) == ((1, 0, 0, 198, 198.0), (1, 1, 29, 87, 87.0))


def test_growth_accounting(spark, business):
    monthly_rows = collect_sorted_rows(revenue.mrr_growth_accounting(spark, business))
    assert len(monthly_rows) == 14
    assert [row for row in monthly_rows if any(row[1:5])] == [
        (date(2024, 1, 1), 278, 0, 0, 0, 278, None),
        (date(2024, 2, 1), 99, 0, -150, 0, 227, 0.66),
        (date(2024, 3, 1), 0, 220, 0, 0, 447, None),
        (date(2024, 4, 1), 0, 0, 0, -99, 348, 0.0),
        (date(2024, 12, 1), 29, 0, 0, 0, 377, None),
        (date(2025, 2, 1), 0, 0, 0, -99, 278, 0.0),
    ]


def test_price_scenarios(spark, business):
    flat_mrr = {
        "2024-01": 20,
        "2024-02": 30,
        "2024-03": 30,
        "2024-04": 20,
        "2024-12": 30,
        "2025-02": 20,
    }
    pro_mrr = {"2024-01": 7, "2024-02": 0, "2024-03": 0, "2024-04": 0, "2025-02": 0}
    assert collect_sorted_rows(
        revenue.mrr_price_scenarios(spark, business),
        "price_list",
        "month",
        "ending_mrr",
    ) == [
        *(("flat", *item) for item in flat_mrr.items()),
        *(("pro", *item) for item in pro_mrr.items()),
    ]


def test_survival_by_channel(spark, business):
    assert collect_sorted_rows(retention.survival_by_channel(spark, business)) == [
        ("Partner", 0, 1, 0, 0, 1.0),
        ("Partner", 1, 1, 0, 0, 1.0),
        ("Partner", 2, 1, 0, 1, 1.0),
        *(("Web", age, 3, 0, 0, 1.0) for age in (0, 1)),
        ("Web", 2, 3, 1, 0, approx(2 / 3)),
        *(("Web", age, 2, 0, 0, approx(2 / 3)) for age in range(3, 13)),
        ("Web", 13, 2, 1, 1, approx(1 / 3)),
    ]


def test_retention_projection(spark):
    # (signup month, active months) per customer. Active counts by cohort: January 4, 3, 1; February 2, 1; March 3.
    lifetimes = dict(
        zip(
            "ABCDEFGHI",
            [(1, 3), (1, 2), (1, 2), (1, 1), (2, 2), (2, 1), (3, 1), (3, 1), (3, 1)],
        )
    )
    customers = [
        customer(name, f"2024-0{signup}-05") for name, (signup, _) in lifetimes.items()
    ]
    usage = [
        row
        for name, (signup, n) in lifetimes.items()
        for row in readings(name, *[5] * n, first_month=signup)
    ]
    projection_df = retention.retention_projection(
        spark,
        make_models(spark, customers, usage=usage, settings=settings_through_month(3)),
    )
    assert collect_sorted_rows(
        projection_df.filter("months_since_signup IN (1, 2, 24)").drop("retention_rate")
    ) == [
        (date(2024, month, 1), age, cohort_size, is_projected, approx(active_customers))
        for month, cohort_size, cells in [
            (1, 4, [(1, False, 3), (2, False, 1), (24, True, 1)]),
            (2, 2, [(1, False, 1), (2, True, 1 / 3), (24, True, 1 / 3)]),
            (3, 3, [(1, True, 2), (2, True, 2 / 3), (24, True, 2 / 3)]),
        ]
        for age, is_projected, active_customers in cells
    ]


@pytest.fixture(scope="module")
def fading(spark):
    """Return models for five customers whose usage is constant through April.

    Health scores in May: P 100, Q and S 45, R 85 with a declining trend, and T, who churns that month, 35.
    """
    may_usage = {"P": (10, 2), "Q": (2, 1), "R": (7, 2), "S": (2, 1), "T": (0, 1)}
    usage = [
        row
        for name in may_usage
        for row in [
            *readings(name, 10, 10, 10, 10),
            (name, "2024-05", *may_usage[name], 0),
        ]
    ]
    events = [cancellation("Q", "2024-08-01"), cancellation("T", "2024-05-20")]
    return make_models(
        spark, map(customer, may_usage), events, usage, settings_through_month(8)
    )


def test_risk_backtest(spark, fading):
    assert collect_sorted_rows(churn.risk_backtest(spark, fading)) == [
        (date(2024, 4, 1), "healthy", 5, 1, 0.2, 1.0),
        (date(2024, 5, 1), "healthy", 1, 0, 0.0, 0.0),
        (date(2024, 5, 1), "high_risk", 2, 1, 0.5, 2.0),
        (date(2024, 5, 1), "watch", 1, 0, 0.0, 0.0),
    ]


def test_churn_signal(spark, fading):
    assert collect_sorted_rows(churn.validate_churn_signal(spark, fading)) == [
        ("churn_month", 2, 1, 1, 1, 50.0, 50.0),
        ("final_active_month", 2, 2, 1, 1, 50.0, 50.0),
    ]


def test_lifetime_value(spark):
    # Idle Starter customers were retained in three of four customer-months.
    # The Pro customer alternates between active and idle, and never churns.
    customers = [customer("X"), customer("Y"), customer("Z", plan="Pro")]
    models = make_models(
        spark,
        customers,
        [cancellation("Y", "2024-03-02")],
        readings("Z", 5, 0, 5),
        settings_through_month(3),
    )
    assert collect_sorted_rows(predictions.customer_lifetime_value(spark, models)) == [
        ("X", "Starter", False, approx(112.621359)),
        ("Z", "Pro", True, approx(24_900)),
    ]


def test_ledger_replay(spark):
    transitions = [
        ("upgrade", "Starter", "Growth"),
        ("upgrade", "Pro", "Enterprise"),
        ("upgrade", "GROWTH", "Growth"),
        ("downgrade", "growth", "Pro"),
        ("cancellation", "Starter", None),
        ("upgrade", "Pro", "Pro"),
    ]
    events = [
        (f"E{day}", "A", f"2024-02-0{day}", *transition, None)
        for day, transition in enumerate(transitions, 1)
    ]
    models = make_models(spark, [customer("A"), customer("B", plan="Pro")], events)
    assert collect_sorted_rows(quality.plan_ledger_replay(spark, models)) == [
        ("A", "pro", True, 3, 2, "E2"),
        ("B", "pro", False, 0, 0, None),
    ]


def test_plan_fit(spark):
    plan_seats = [
        ("Starter", 1),
        ("Starter", 2),
        ("Starter", 9),
        ("Growth", 1),
        ("Growth", 5),
        ("Growth", 6),
    ]
    customers = [customer(f"{plan}{users}", plan=plan) for plan, users in plan_seats]
    usage = [
        row
        for plan, users in plan_seats
        for row in readings(f"{plan}{users}", 5, users=users)
    ]
    assert collect_sorted_rows(
        revenue.plan_fit(
            spark,
            make_models(
                spark, customers, usage=usage, settings=settings_through_month(3)
            ),
        )
    ) == [
        ("Growth1", "overpaying", "Growth", "Starter", 1, 2, -70),
        ("Starter9", "outgrown", "Starter", "Growth", 9, 5, 70),
    ]


def test_reactivation_rates(spark):
    logins_by_customer = {
        "starts late": (0, 0, 5, 5, 5, 5),
        "back after one": (5, 0, 5, 5, 5, 5),
        "back after two": (5, 0, 0, 5, 5, 5),
        "cancels after two": (5, 0, 0),
        "just fell idle": (5, 5, 5, 5, 5, 0),
        "away since April": (5, 5, 5, 0),
        "tracking gap": (5, None, 5, 5, 5, 5),
    }
    usage = [
        row
        for name, counts in logins_by_customer.items()
        for row in readings(name, *counts)
    ]
    events = [cancellation("cancels after two", "2024-03-30")]
    models = make_models(
        spark,
        map(customer, logins_by_customer),
        events,
        usage,
        settings_through_month(6),
    )
    # After one idle month, 1 of the 4 customers whose next month is observed reactivates,
    # and the other 3 have a 1/3 probability of reactivating later.
    assert collect_sorted_rows(churn.idle_return_rates(spark, models)) == [
        (1, 5, 2, 1, 2, 1, approx(1 / 2)),
        (2, 3, 1, 1, 1, 0, approx(1 / 3)),
        (3, 1, 0, 0, 1, 0, 0.0),
    ]


def test_plan_names_are_normalized_to_title_case(spark):
    models = make_models(
        spark, events=[("E1", "A", None, "upgrade", "ßeta ǆ", "PRO", None)]
    )
    assert collect_sorted_rows(
        quality.normalize_plan_names(spark, models), "plan_from", "plan_to"
    ) == [("Sseta ǅ", "Pro")]
