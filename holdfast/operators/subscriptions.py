"""Revenue metrics derived from each customer's plan history rather than from the event ledger."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    initcap,
    isnull,
    lag,
    lead,
    least,
    lit,
    stack,
    try_divide,
    when,
)

from holdfast.functions.dates import add_months, month_diff, truncate_to_month
from holdfast.functions.numbers import null_to_zero, sum_where
from holdfast.functions.pricing import plan_revenue
from holdfast.operators.activity import (
    calendar_index,
    is_month_active,
    with_calendar_months,
)
from holdfast.operators.frames import (
    CUSTOMER_HASH,
    cluster_by_customer,
    customer_window,
    cumulative_window,
    union_all,
    unbounded_window,
)
from holdfast.operators.ledger import MOVEMENTS
from holdfast.settings import DEFAULT_SETTINGS, Settings


def plan_periods(
    customers: DataFrame, daily_events: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build each customer's plan history (SCD Type 2) from ``event_days``, one row per continuous period on a plan.

    ``valid_from`` is inclusive; ``valid_to`` is exclusive and null for an open period. Changes before
    signup or on or after the churn date are ignored, and only the last change of each day applies.
    """
    signups = customers.select(
        "customer_id",
        col("signup_date").alias("valid_from"),
        col("initial_plan").alias("plan"),
        lit(True).alias("is_signup"),
    )
    changes = daily_events.select(
        "customer_id",
        col("event_date").alias("valid_from"),
        col("change.plan_to").alias("plan"),
        lit(False).alias("is_signup"),
        col("cancellation.event_date").alias("cancelled_on"),
    )
    valid_from = col("valid_from")
    plan = col("plan")
    is_signup = col("is_signup")
    window = customer_window(valid_from, is_signup.desc())
    is_subscribed = (valid_from >= col("signup_date")) & (
        isnull("churn_date") | (valid_from < col("churn_date"))
    )
    return (
        cluster_by_customer(union_all([signups, changes]))
        .withColumns(
            {
                "plan": initcap(plan),
                "signup_date": F.min(when(is_signup, valid_from)).over(
                    unbounded_window(window)
                ),
                "churn_date": F.min("cancelled_on").over(unbounded_window(window)),
            }
        )
        .filter(is_subscribed & (is_signup | plan.isNotNull()))
        .withColumn(
            "is_overridden", lead(valid_from).over(window).eqNullSafe(valid_from)
        )
        .filter(~col("is_overridden"))
        .withColumn("keeps_plan", ~is_signup & lag(plan).over(window).eqNullSafe(plan))
        .filter(~col("keeps_plan"))
        .select(
            CUSTOMER_HASH,
            "customer_id",
            plan,
            valid_from,
            coalesce(lead(valid_from).over(window), "churn_date").alias("valid_to"),
            plan_revenue(plan, settings).alias("monthly_price"),
        )
    )


def select_plan_history(periods: DataFrame) -> DataFrame:
    """Select the published columns of ``plan_periods``."""
    return periods.drop(CUSTOMER_HASH)


def billing_spans(
    periods: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the ``plan_periods`` that cover a month end, with the next plan and the previous price.

    ``first_month`` and ``last_month`` are calendar indexes; a customer's spans are contiguous.
    """
    window = customer_window("valid_from")
    return (
        periods.withColumns(
            {
                "first_month": calendar_index("valid_from", settings),
                "last_month": calendar_index("valid_to", settings) - 1,
            }
        )
        .filter(isnull("last_month") | (col("first_month") <= col("last_month")))
        .withColumns(
            {
                "price_before": lag("monthly_price", 1, 0).over(window),
                "plan_after": lead("plan").over(window),
            }
        )
    )


def explode_billed_months(
    spans: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Explode ``billing_spans`` into one row per span and calendar month, keeping the span's columns.

    ``next_plan`` is the plan one month later, or null if the customer has churned by then.
    """
    month_index = col("month_index")
    first_month = col("first_month")
    last_month = col("last_month")
    return with_calendar_months(spans, first_month, last_month, settings).withColumns(
        {
            "mrr": col("monthly_price"),
            "mrr_change": when(
                month_index == first_month, col("monthly_price") - col("price_before")
            ).otherwise(0),
            "next_plan": when(month_index == last_month, col("plan_after")).otherwise(
                col("plan")
            ),
        }
    )


def billed_activity(
    spans: DataFrame, bitmaps: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return ``explode_billed_months`` rows with login activity flags for the current and next month."""
    month_index = col("month_index")
    with_activity = spans.join(
        bitmaps.select("customer_id", "active"), "customer_id", "left"
    )
    return explode_billed_months(with_activity, settings).withColumns(
        {
            "is_active": is_month_active("active", month_index),
            "next_is_active": is_month_active("active", month_index + 1),
        }
    )


def customer_month_mrr(activity: DataFrame) -> DataFrame:
    """Select the published columns of ``billed_activity``."""
    return activity.select(
        "customer_id", "calendar_month", "plan", "mrr", "mrr_change", "is_active"
    )


def net_revenue_retention(
    spans: DataFrame,
    customers: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    group_by: str = "acquisition_channel",
    lookback_months: int = 12,
) -> DataFrame:
    """Compute the share of MRR from ``lookback_months`` earlier that the same customers still generate.

    Net retention lets expansion offset losses; gross retention does not.
    """
    starting_mrr = col("mrr")
    ending_mrr = col("later_mrr")
    return (
        explode_billed_months(
            spans.join(customers.select("customer_id", group_by), "customer_id"),
            settings,
        )
        .withColumn(
            "later_mrr",
            lead(starting_mrr, lookback_months, 0).over(customer_window("month_index")),
        )
        .filter(
            (starting_mrr > 0)
            & (col("month_index") < settings.calendar_length - lookback_months)
        )
        .groupBy(
            F.add_months("calendar_month", lookback_months).alias("calendar_month"),
            group_by,
        )
        .agg(
            count("*").alias("n_customers"),
            F.sum(starting_mrr).alias("starting_mrr"),
            F.sum(ending_mrr).alias("net_mrr"),
            F.sum(least(starting_mrr, ending_mrr)).alias("gross_mrr"),
        )
        .withColumns(
            {
                f"{kind}_retention": col(f"{kind}_mrr") / col("starting_mrr")
                for kind in ("net", "gross")
            }
        )
    )


def cohort_revenue(
    spans: DataFrame, customers: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute MRR and cumulative revenue for each monthly signup cohort by months since signup."""
    cohort_members = customers.select(
        "customer_id", truncate_to_month("signup_date").alias("cohort_month")
    ).filter(
        col("cohort_month").between(settings.calendar_start, settings.calendar_end)
    )
    monthly_revenue = (
        explode_billed_months(
            spans.filter(col("monthly_price") > 0).join(cohort_members, "customer_id"),
            settings,
        )
        .groupBy("cohort_month", "month_index")
        .agg(count("*").alias("paying_customers"), F.sum("mrr").alias("mrr"))
    )
    cohort_sizes = cohort_members.groupBy("cohort_month").agg(
        count("*").alias("cohort_size")
    )
    cohort_spine = with_calendar_months(
        cohort_sizes, calendar_index("cohort_month", settings), lit(None), settings
    )
    running_window = cumulative_window(
        Window.partitionBy("cohort_month").orderBy("months_since_signup")
    )
    return (
        cohort_spine.join(monthly_revenue, ["cohort_month", "month_index"], "left")
        .select(
            "cohort_month",
            month_diff("cohort_month", "calendar_month").alias("months_since_signup"),
            "cohort_size",
            null_to_zero("paying_customers").alias("paying_customers"),
            null_to_zero("mrr").alias("mrr"),
        )
        .withColumn("cumulative_revenue", F.sum("mrr").over(running_window))
        .withColumn(
            "revenue_per_signup", col("cumulative_revenue") / col("cohort_size")
        )
    )


def compute_growth_accounting(
    spans: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build an MRR waterfall from the month-end plans in ``billing_spans``.

    Unlike the ledger waterfall, its total always equals what customers pay, even if events are missing.
    ``quick_ratio`` is MRR gained divided by MRR lost.
    """
    price = col("monthly_price")
    price_change = col("monthly_price") - col("price_before")
    start_movement = (
        when(col("price_before") == 0, "new")
        .when(price_change > 0, "expansion")
        .otherwise("contraction")
    )
    churn_month = when(isnull("plan_after"), col("last_month") + 1)
    span_movements = stack(
        lit(2),
        "first_month",
        start_movement,
        price_change,
        churn_month,
        lit("churn_loss"),
        -price,
    )
    # Movements before the calendar starts are grouped under month index -1 as the opening balance.
    entries = (
        spans.select(span_movements.alias("month_index", "movement", "amount"))
        .filter(col("month_index") < settings.calendar_length)
        .withColumn("month_index", greatest("month_index", lit(-1)))
    )
    month_spine = spans.sparkSession.range(
        settings.calendar_length, numPartitions=1
    ).toDF("month_index")
    gained_mrr = col("new") + col("expansion")
    lost_mrr = -col("contraction") - col("churn_loss")
    return (
        union_all([entries, month_spine])
        .groupBy(
            add_months(lit(settings.calendar_start), col("month_index")).alias(
                "calendar_month"
            )
        )
        .agg(
            *(
                sum_where(col("movement") == name, col("amount")).alias(name)
                for name in MOVEMENTS
            )
        )
        .withColumn(
            "ending_mrr",
            F.sum(gained_mrr - lost_mrr).over(
                cumulative_window(Window.orderBy("calendar_month"))
            ),
        )
        .withColumn("quick_ratio", try_divide(gained_mrr, lost_mrr))
        .filter(col("calendar_month") >= settings.calendar_start)
    )
