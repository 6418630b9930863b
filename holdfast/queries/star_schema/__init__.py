"""Staging models, intermediate models and marts, plus ad hoc SQL over them."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import usage
from holdfast.plans.models import Models, Source
from holdfast.plans.warehouse import REJECTS_TABLE
from holdfast.sources.scratch import resolve_store

USAGE_BY_INDUSTRY_AND_PLAN = """
SELECT
    calendar_year,
    industry,
    plan_rank,
    count(*) AS n_customer_months,
    count(DISTINCT CASE WHEN is_active THEN customer_id END) AS n_active_customers,
    sum(monthly_logins) AS total_logins,
    avg(health_score) AS avg_health
FROM fact_customer_month
JOIN dim_customer USING (customer_id)
JOIN dim_calendar USING (calendar_month)
LEFT JOIN dim_plan ON plan = current_plan
GROUP BY calendar_year, industry, plan_rank
"""


def stg_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Return customers with parsed signup dates and trimmed labels."""
    return Models.of(spark, source).stg_customers


def stg_subscription_events(spark: SparkSession, source: Source) -> DataFrame:
    """Return cleaned billing events without exact duplicates, with the direction derived from the plan change."""
    return Models.of(spark, source).stg_subscription_events


def stg_usage_events(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Return usage with months parsed and tracking gaps flagged. Write rows with a malformed month as rejects."""
    models = Models.of(spark, source)
    resolve_store(spark, target).write(REJECTS_TABLE, models.usage_rejects)
    return models.stg_usage_events


def usage_rejects(spark: SparkSession, source: Source) -> DataFrame:
    """Return the usage rows rejected in staging because their month is malformed."""
    return Models.of(spark, source).usage_rejects


def usage_month_readings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the final usage reading for each customer and month."""
    return Models.of(spark, source).readings


def int_customer_lifecycle(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's current plan, churn date and reason, lifetime and post-churn event count."""
    return Models.of(spark, source).int_customer_lifecycle


def usage_login_slope(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the login slope per customer-month, both as the marts define it and excluding tracking gaps."""
    models = Models.of(spark, source)
    window_size = models.settings.trend_readings
    return usage.build_usage_timeline(models.readings, models.customers).select(
        "customer_id",
        "usage_month",
        "months_since_signup",
        usage.login_slope(window_size, skip_gaps=False).alias("logins_slope_3m"),
        usage.login_slope(window_size, skip_gaps=True).alias("slope_skipping_gaps"),
    )


def usage_health_score(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the health score per customer-month, with its baselines and three components."""
    models = Models.of(spark, source)
    return usage.score_usage(models.readings, models.customers, models.settings).select(
        "customer_id",
        "usage_month",
        "baseline_logins",
        "baseline_users",
        *usage.HEALTH_TERMS,
        "health_score"
    )


def int_customer_month_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Return every observed month for known customers, with churn flags, login trend and health score."""
    return Models.of(spark, source).int_customer_month_usage


def dim_customer(spark: SparkSession, source: Source) -> DataFrame:
    """Return the customer dimension: lifecycle, latest health and trend, usage recency and risk segment."""
    return Models.of(spark, source).keep("latest_usage").dim_customer


def fact_customer_month(spark: SparkSession, source: Source) -> DataFrame:
    """Return the monthly fact table, with a row for every month of a customer's lifetime so gaps are visible."""
    return Models.of(spark, source).fact_customer_month


def fact_subscription_event(spark: SparkSession, source: Source) -> DataFrame:
    """Return the event fact table, with prices, MRR change, event order and data quality flags."""
    return Models.of(spark, source).fact_subscription_event


def sql_over_models(
    spark: SparkSession, source: Source, query: str = USAGE_BY_INDUSTRY_AND_PLAN
) -> DataFrame:
    """Run a SQL query against the models. The default reports yearly usage and health by industry and plan."""
    return Models.of(spark, source).sql(query)
