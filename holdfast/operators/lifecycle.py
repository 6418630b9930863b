"""Customer lifecycle derived from billing events: churn date, churn reason and current plan.

The first cancellation is final. Later events are counted as anomalies, never as a reactivation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, struct, when

from holdfast.functions.dates import month_diff
from holdfast.functions.numbers import null_to_zero, sum_where
from holdfast.functions.pricing import is_cancellation, is_plan_change
from holdfast.operators.frames import (
    cluster_by_customer,
    customer_window,
    aggregate_by_customer,
    aggregate_by_customer_and_date,
)
from holdfast.settings import DEFAULT_SETTINGS, Settings

CUSTOMER_ATTRIBUTES = (
    "signup_date",
    "initial_plan",
    "acquisition_channel",
    "industry",
    "company_size_employees",
)


def lifetime_months(settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Return the months from signup to churn, or to the as-of date if the customer has not churned."""
    return month_diff("signup_date", coalesce("churn_date", lit(settings.as_of_date)))


def compute_customer_tenure(
    customers: DataFrame, events: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return customers with churn date and lifetime. Sufficient for most analyses and cheaper than the full lifecycle."""
    cancellations = events.filter(is_cancellation())
    churn_dates = cancellations.groupBy("customer_id").agg(
        F.min("event_date").alias("churn_date")
    )
    return customers.join(churn_dates, "customer_id", "left").select(
        "customer_id",
        *CUSTOMER_ATTRIBUTES,
        "churn_date",
        isnotnull("churn_date").alias("is_churned"),
        lifetime_months(settings).alias("lifetime_months"),
    )


def event_days(events: DataFrame) -> DataFrame:
    """Aggregate staged events to one row per customer and day, which bounds the row count per customer.

    Each row holds the day's event count, first cancellation and last plan change.
    """
    cancellation = struct("event_date", "event_id", "cancellation_reason")
    plan_change = struct("event_date", "event_id", "plan_to")
    return aggregate_by_customer_and_date(
        events.filter(isnotnull("customer_id")),
        "event_date",
        count("*").alias("n_events"),
        F.min(when(is_cancellation() & isnotnull("event_date"), cancellation)).alias(
            "cancellation"
        ),
        F.max(when(is_plan_change(), plan_change)).alias("change"),
    )


def summarize_events(daily_events: DataFrame) -> DataFrame:
    """Return each customer's first cancellation, latest plan change and post-churn event count.

    ``daily_events`` comes from ``event_days``; a day may have several rows, e.g. when events arrive in batches.
    """
    first_cancellation = F.min("cancellation")
    latest_change = F.max("change")
    churn_date = F.min("cancellation.event_date").over(customer_window())
    flagged = cluster_by_customer(daily_events).withColumn(
        "is_after_churn", col("event_date") > churn_date
    )
    return aggregate_by_customer(
        flagged,
        first_cancellation["event_date"].alias("churn_date"),
        first_cancellation["cancellation_reason"].alias("churn_reason"),
        latest_change["event_date"].alias("plan_change_date"),
        latest_change["plan_to"].alias("latest_plan"),
        sum_where(col("is_after_churn"), col("n_events")).alias("n_events_after_churn"),
    )


def customer_lifecycle(
    customers: DataFrame, daily_events: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return every staged customer with current plan, churn details and lifetime, derived from ``event_days``."""
    return customers.join(summarize_events(daily_events), "customer_id", "left").select(
        "customer_id",
        *CUSTOMER_ATTRIBUTES,
        coalesce("latest_plan", "initial_plan").alias("current_plan"),
        "churn_date",
        "churn_reason",
        isnotnull("churn_date").alias("is_churned"),
        lifetime_months(settings).alias("lifetime_months"),
        null_to_zero("n_events_after_churn").alias("n_events_after_churn"),
    )
