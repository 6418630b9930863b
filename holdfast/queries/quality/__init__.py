"""Data quality checks and metrics for the exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from holdfast.operators import audit, chains, checks, engagement, estimates
from holdfast.operators.frames import union_all
from holdfast.plans import suite
from holdfast.plans.declared import (
    AcceptedValues,
    NotNull,
    Relationship,
    Rule,
    Sql,
    Unique,
    run_rules,
)
from holdfast.plans.models import Models, Source
from holdfast.sources.exports import CUSTOMERS, EVENTS
from holdfast.sources.scratch import materialize, resolve_store

# Checks beyond the standard suite, which also serve as examples of how to declare rules.
DEFAULT_DECLARED_RULES = (
    Unique("fact_subscription_event", "event_key"),
    NotNull("dim_customer", "risk_segment"),
    AcceptedValues(
        "dim_customer",
        "current_plan",
        ("Starter", "Growth", "Pro", "Enterprise", "Legacy"),
    ),
    Relationship("fact_subscription_event", "plan_to", "dim_plan", "plan"),
    Relationship(
        "stg_usage_events",
        "customer_id",
        "stg_customers",
        "customer_id",
        severity="warn",
    ),
    NotNull("stg_customers", "industry", severity="warn"),
    Sql(
        "fact_customer_month",
        "SELECT 1 FROM fact_customer_month WHERE active_users > monthly_logins",
        severity="warn",
    ),
)


def check_suite(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Run all checks and report severity, violation count and status; 'fail' marks a failed error-level check."""
    return suite.run_checks(
        Models.of(spark, source), resolve_store(spark, target)
    ).report


def check_declared_rules(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    rules: Sequence[Rule] = DEFAULT_DECLARED_RULES,
) -> DataFrame:
    """Run user-defined rules and report violation count and status; 'fail' marks a violated error-level rule."""
    return run_rules(
        Models.of(spark, source), rules, resolve_store(spark, target)
    ).report


def check_unique(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate keys in the models."""
    models = Models.of(spark, source)
    with models.sized():
        return materialize(suite.unique_violations(models))


def check_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Find rows in which a required column is null."""
    return suite.null_violations(Models.of(spark, source))


def check_accepted_values(spark: SparkSession, source: Source) -> DataFrame:
    """Find plans and event types that are not among the accepted values."""
    return suite.value_violations(Models.of(spark, source))


def check_relationships(spark: SparkSession, source: Source) -> DataFrame:
    """Find customer IDs in events or facts that have no matching customer record."""
    return suite.relationship_violations(Models.of(spark, source))


def check_usage_month_unique(spark: SparkSession, source: Source) -> DataFrame:
    """Find customer-months with more than one usage row."""
    return checks.find_duplicate_usage_months(Models.of(spark, source).stg_usage_events)


def check_usage_before_signup(spark: SparkSession, source: Source) -> DataFrame:
    """Find usage rows dated before the customer's signup month."""
    models = Models.of(spark, source)
    return checks.find_usage_before_signup(models.stg_usage_events, models.customers)


def check_events_before_signup(spark: SparkSession, source: Source) -> DataFrame:
    """Find billing events dated before the customer's signup date."""
    models = Models.of(spark, source)
    return checks.find_events_before_signup(
        models.stg_subscription_events, models.customers
    )


def normalize_plan_names(spark: SparkSession, source: Source) -> DataFrame:
    """Normalize the casing of plan names in billing events and reprice the events."""
    models = Models.of(spark, source)
    return audit.reprice_events(models.stg_subscription_events, models.settings)


def dq_event_label_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Count events whose 'upgrade' or 'downgrade' label contradicts the plan change."""
    return audit.count_label_mismatches(
        Models.of(spark, source).stg_subscription_events
    )


def dq_issue_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows affected by each known data quality issue."""
    models = Models.of(spark, source)
    return audit.count_quality_issues(
        models.raw_customers,
        models.raw_events,
        models.raw_usage,
        models.int_customer_lifecycle,
        models.settings,
    )


def dq_date_shapes(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the formats of signup and event dates, with the number of values parsed per format."""
    models = Models.of(spark, source)
    return union_all(
        audit.profile_date_formats(models.read(table), column).select(
            lit(table).alias("source_table"), "*"
        )
        for table, column in ((CUSTOMERS, "signup_date"), (EVENTS, "event_date"))
    )


def event_chain_breaks(spark: SparkSession, source: Source) -> DataFrame:
    """Find billing events whose ``plan_from`` differs from the customer's previous plan."""
    return chains.find_plan_chain_breaks(Models.of(spark, source).event_timeline)


def plan_ledger_replay(spark: SparkSession, source: Source) -> DataFrame:
    """Derive each customer's plan by replaying only events whose ``plan_from`` matches the plan at that point."""
    models = Models.of(spark, source)
    return chains.replay_ledger(models.event_timeline, models.settings)


def usage_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count subscribed customers with usage data per month, to distinguish tracking failures from inactivity."""
    models = Models.of(spark, source)
    return engagement.usage_coverage(models.subscribed_months, models.settings)


def approx_heavy_usage_senders(spark: SparkSession, source: Source) -> DataFrame:
    """Find heavy hitters: customers that account for at least 0.5% of all usage rows."""
    return estimates.find_heavy_hitters(Models.of(spark, source).raw_usage)
