"""Customer activity before and after cancellation, and how well the alerts predict churn."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import backtest, churn, engagement, estimates, findings
from holdfast.plans.models import Models, Source
from holdfast.sources.scratch import materialize


def pre_churn_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Return logins in the six months before cancellation, indexed to each customer's baseline."""
    return churn.pre_churn_curve(Models.of(spark, source).pre_churn_ratios)


def pre_churn_curve_intervals(spark: SparkSession, source: Source) -> DataFrame:
    """Return the pre-churn curve with 95% bootstrap confidence intervals to distinguish decline from noise."""
    return estimates.bootstrap_curve_intervals(
        Models.of(spark, source).pre_churn_ratios
    )


def validate_churn_signal(spark: SparkSession, source: Source) -> DataFrame:
    """Return the share of churned customers who ended with a declining trend or a low health score."""
    models = Models.of(spark, source)
    return churn.summarize_churn_signals(models.tenure, models.churned_history)


def churn_warning_lead_time(spark: SparkSession, source: Source) -> DataFrame:
    """Count the consecutive warning months before cancellation for each churned customer."""
    models = Models.of(spark, source)
    return churn.compute_warning_lead_time(
        models.tenure, models.churned_history, models.settings
    )


def post_churn_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Return churned customers who still have usage readings, and whether they actually log in."""
    return churn.post_churn_usage(Models.of(spark, source).churned_history)


def churn_reason_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ten most common cancellation reasons per quarter, with the revenue lost to each."""
    models = Models.of(spark, source)
    return churn.rank_churn_reasons(models.int_customer_lifecycle, models.settings)


def risk_backtest(spark: SparkSession, source: Source) -> DataFrame:
    """Return each risk segment's churn rate over the following three months, for every historical month."""
    models = Models.of(spark, source)
    return backtest.risk_backtest(models.decided_months, models.settings)


def health_threshold_sweep(spark: SparkSession, source: Source) -> DataFrame:
    """Return precision and recall at every health score threshold."""
    return backtest.sweep_thresholds(Models.of(spark, source).decided_months)


def risk_segment_migration(spark: SparkSession, source: Source) -> DataFrame:
    """Return month-over-month customer transitions between risk segments."""
    models = Models.of(spark, source)
    return backtest.compute_segment_migration(models.month_spine, models.settings)


def inactivity_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Return each run of consecutive months without logins and its outcome: reactivated, churned or still inactive."""
    models = Models.of(spark, source)
    return engagement.inactivity_spells(models.subscribed_months, models.settings)


def plan_change_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Compare logins in the three months before and after each upgrade or downgrade."""
    models = Models.of(spark, source)
    return engagement.compare_plan_change_usage(
        models.fact_subscription_event, models.stg_usage_events
    )


def idle_return_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Return reactivation rates by number of inactive months, to assess when inactivity indicates churn."""
    models = Models.of(spark, source)
    return engagement.compute_reactivation_rates(
        inactivity_spells(spark, models), models.customers, models.settings
    )


def key_findings(spark: SparkSession, source: Source) -> DataFrame:
    """Return headline rates for pre-churn usage decline, silent churn, late billing and mislabelled plan changes."""
    models = Models.of(spark, source)
    with models.sized():
        models.cluster_readings().keep("stg_subscription_events").keep("latest_usage")
        signal_summary = churn.summarize_churn_signals(
            models.tenure, models.churned_history
        )
        events = models.stg_subscription_events
        return materialize(
            findings.key_findings(
                signal_summary, models.dim_customer, events, models.settings
            )
        )
