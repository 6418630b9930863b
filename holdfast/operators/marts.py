"""Dimension and fact tables of the star schema."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    greatest,
    isnotnull,
    least,
    lit,
    row_number,
    when,
    year,
)

from holdfast.functions.alerts import risk_segment
from holdfast.functions.dates import add_months, month_label, truncate_to_month
from holdfast.functions.numbers import null_to_zero
from holdfast.functions.pricing import is_cancellation, list_price, mrr_delta
from holdfast.functions.text import surrogate_key
from holdfast.operators.activity import calendar_index, with_calendar_months
from holdfast.operators.frames import create_literal_df, union_all
from holdfast.operators.skew import (
    RunningAggregate,
    range_partition_into_slices,
    with_preceding_aggregates,
)
from holdfast.operators.staging import EVENT_PLANS
from holdfast.operators.usage import COUNTERS, with_activity_recency, has_logins
from holdfast.settings import DEFAULT_SETTINGS, Settings

# Surrogate keys of the monthly fact, mapped to the columns they hash.
MONTH_KEYS = {
    "customer_month_key": ("customer_id", "calendar_month"),
    "customer_key": ("customer_id",),
}

# Monthly fact columns taken from the usage record; all null in a month without one.
MONTH_MEASURES = (
    "months_since_signup",
    *COUNTERS,
    "is_login_gap",
    "health_score",
    "logins_slope_3m",
)
CHURN_FLAGS = ("is_churn_month", "is_post_churn")

# Neither IDs nor dates are unique, so the remaining columns break ties when sorting a customer's events.
EVENT_ORDER = (
    "event_date",
    "event_id",
    "event_type",
    "plan_from",
    "plan_to",
    "cancellation_reason",
)

# Event fact columns that depend on a customer's other events.
ORDER_DEPENDENT_COLUMNS = ("customer_event_seq", "is_event_after_churn")


def dim_plan(spark: SparkSession, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Build the plan dimension with each plan's rank and assumed price."""
    rows = [(name, rank, price) for rank, (name, price) in enumerate(settings.plans, 1)]
    return create_literal_df(spark, rows, "plan", "plan_rank", "assumed_monthly_price")


def dim_calendar(
    spark: SparkSession, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the calendar dimension with one row per month of the reporting period."""
    month = add_months(lit(settings.calendar_start), col("id"))
    return spark.range(settings.calendar_length, numPartitions=1).select(
        month.alias("calendar_month"),
        year(month).cast("long").alias("calendar_year"),
        F.month(month).cast("long").alias("month_number"),
        month_label(month).alias("month_label"),
    )


def dim_customer(
    lifecycle: DataFrame, latest_usage: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the customer dimension with lifecycle, recency and risk. The ``latest_usage`` table is read twice."""
    health_score = col("latest_health_score")
    logins_slope = col("latest_logins_slope_3m")
    return lifecycle.join(
        with_activity_recency(latest_usage), "customer_id", "left"
    ).select(
        surrogate_key("customer_id").alias("customer_key"),
        "customer_id",
        "signup_date",
        truncate_to_month("signup_date").alias("signup_month"),
        "initial_plan",
        "acquisition_channel",
        "industry",
        "company_size_employees",
        "current_plan",
        "is_churned",
        "churn_date",
        "churn_reason",
        "lifetime_months",
        "n_events_after_churn",
        health_score,
        logins_slope,
        "last_active_month",
        "months_since_last_active",
        risk_segment(col("is_churned"), health_score, logins_slope, settings).alias(
            "risk_segment"
        ),
    )


def with_customer_key(customers: DataFrame) -> DataFrame:
    """Add the customer surrogate key."""
    return customers.withColumn("customer_key", surrogate_key("customer_id"))


def month_spine(history: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Gap-fill ``usage_history`` to cover every calendar month from signup to churn or the last usage record.

    Each record is expanded to include the missing months since the previous record, so the spine needs
    neither a join nor a shuffle.
    """
    start_index = greatest(
        calendar_index("signup_date", settings),
        calendar_index("previous_month", settings) + 1,
    )
    end_index = calendar_index(least("usage_month", "churn_date"), settings)
    spine = with_calendar_months(
        history.filter(isnotnull("signup_date")), start_index, end_index, settings
    )
    has_usage_record = col("calendar_month") == col("usage_month")
    measures = {
        name: when(has_usage_record, col(name))
        for name in (*MONTH_MEASURES, *CHURN_FLAGS)
    }
    return spine.withColumns(measures).withColumn(
        "is_active", coalesce(has_logins(), lit(False))
    )


def with_month_keys(months: DataFrame) -> DataFrame:
    """Add the customer-month and customer surrogate keys."""
    return months.withColumns(
        {key: surrogate_key(*source_cols) for key, source_cols in MONTH_KEYS.items()}
    )


def fact_customer_month(spine: DataFrame) -> DataFrame:
    """Build the monthly fact from ``month_spine`` by adding surrogate keys and selecting the published columns."""
    key_cols = (*MONTH_KEYS, "customer_id", "calendar_month")
    return with_month_keys(spine).select(
        *key_cols, *MONTH_MEASURES, "is_active", *CHURN_FLAGS
    )


def with_prices(df: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Add the list prices of ``plan_from`` and ``plan_to``, and ``mrr_delta``."""
    priced = df.withColumns(
        {
            f"{plan_col}_price": list_price(plan_col, settings)
            for plan_col in EVENT_PLANS
        }
    )
    return priced.withColumn(
        "mrr_delta", mrr_delta(col("plan_from_price"), col("plan_to_price"))
    )


def event_timeline(customers: DataFrame, events: DataFrame) -> DataFrame:
    """Order each customer's staged events after a signup row, and range-partition them into slices.

    The signup row has ``is_signup`` set and the initial plan as ``plan_to``. It lets running aggregates
    distinguish known from unknown customers, without a join that one high-volume customer could skew.
    """
    signups = customers.select(
        "customer_id",
        col("initial_plan").alias("plan_to"),
        lit(True).alias("is_signup"),
    )
    events_and_signups = union_all(
        [events.withColumn("is_signup", lit(False)), signups]
    )
    order_by = [desc("is_signup"), *(asc_nulls_last(column) for column in EVENT_ORDER)]
    return range_partition_into_slices(events_and_signups, "customer_id", order_by)


def with_event_sequence(
    timeline: DataFrame, **extra_aggregates: RunningAggregate
) -> DataFrame:
    """Return the events of ``event_timeline`` with a sequence number, a post-churn flag and ``extra_aggregates``."""
    is_signup = col("is_signup")
    events = with_preceding_aggregates(
        timeline,
        "customer_id",
        n_earlier=RunningAggregate(F.sum, (~is_signup).cast("long")),
        is_known_customer=RunningAggregate(F.max, is_signup),
        cancelled_on=RunningAggregate(
            F.min, when(is_cancellation(), col("event_date"))
        ),
        **extra_aggregates,
    ).filter(~is_signup)
    return events.withColumns(
        {
            "customer_event_seq": null_to_zero("n_earlier") + 1,
            "is_event_after_churn": _is_after_churn(),
        }
    )


def _is_after_churn() -> Column:
    has_churned = col("is_known_customer") & isnotnull("cancelled_on")
    return when(has_churned, col("event_date") > col("cancelled_on")).otherwise(False)


def fact_subscription_event(
    timeline: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the event fact from ``event_timeline``, with keys, prices, sequence numbers and data quality flags."""
    return _build_event_fact(with_event_sequence(timeline), settings)


def build_unsorted_event_fact(
    customers: DataFrame, events: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the event fact without a materialized timeline, for consumers that do not need ``ORDER_DEPENDENT_COLUMNS``.

    Spark prunes the window and join unless those columns are read. If they are, one task handles all of a customer's events.
    """
    cancellations = events.filter(is_cancellation()).join(
        customers, "customer_id", "left_semi"
    )
    churn_dates = cancellations.groupBy("customer_id").agg(
        F.min("event_date").alias("cancelled_on")
    )
    event_window = Window.partitionBy("customer_id").orderBy(
        *map(asc_nulls_last, EVENT_ORDER)
    )
    order_dependent_exprs = (
        row_number().over(event_window).cast("long"),
        _is_after_churn(),
    )
    events = events.join(churn_dates, "customer_id", "left").withColumn(
        "is_known_customer", lit(True)
    )
    return _build_event_fact(
        events.withColumns(dict(zip(ORDER_DEPENDENT_COLUMNS, order_dependent_exprs))),
        settings,
    )


def _build_event_fact(sequenced_events: DataFrame, settings: Settings) -> DataFrame:
    return with_prices(sequenced_events, settings).select(
        surrogate_key("event_id").alias("event_key"),
        surrogate_key("customer_id").alias("customer_key"),
        "event_id",
        "customer_id",
        "event_date",
        col("event_type").alias("event_type_raw"),
        "derived_direction",
        (~col("event_type_matches_derived")).alias("is_mislabeled_source"),
        "plan_from",
        "plan_to",
        "plan_from_price",
        "plan_to_price",
        "mrr_delta",
        "cancellation_reason",
        "customer_event_seq",
        "is_event_after_churn",
    )
