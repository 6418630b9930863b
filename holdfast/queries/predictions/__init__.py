"""Forecasts and fitted models."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.learning import churn_rates, logins, patterns, propensity, themes
from holdfast.operators import projections
from holdfast.operators.backtest import decided_months
from holdfast.operators.subscriptions import explode_billed_months
from holdfast.operators.usage import build_usage_timeline
from holdfast.plans.models import Models, Source
from holdfast.sources.scratch import resolve_store


def plan_transition_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Return the monthly probabilities of staying on a plan, moving to each other plan, or cancelling."""
    models = Models.of(spark, source)
    return projections.build_transition_matrix(
        explode_billed_months(models.billing_spans, models.settings), models.settings
    )


def plan_mix_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Project the current customer base and its revenue 36 months ahead, by plan."""
    models = Models.of(spark, source)
    return projections.plan_mix_forecast(
        explode_billed_months(models.billing_spans, models.settings), models.settings
    )


def customer_lifetime_value(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each paying customer's discounted future revenue from customers with the same plan and activity."""
    models = Models.of(spark, source).keep("billing_spans", "activity_bitmaps")
    return projections.lifetime_value(models.billed_activity, models.settings)


def churn_propensity(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Predict each customer's three-month churn probability, both now and in a test quarter with known outcomes."""
    models = Models.of(spark, source)
    with models.sized():
        history = models.cluster_readings().usage_history
        return propensity.churn_propensity(
            history, resolve_store(spark, target), models.settings
        )


def health_weight_fit(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate how strongly each health score component predicts churn, to validate the manually set weights."""
    models = Models.of(spark, source)
    return propensity.fit_health_weights(
        decided_months(models.usage_history, models.settings)
    )


def churn_rate_ratios(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate churn rate ratios for channel, initial plan and industry, each controlling for the others."""
    return churn_rates.fit_churn_rate_ratios(Models.of(spark, source).tenure)


def login_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Forecast each customer's logins three months ahead, with a backtest on the last quarter."""
    models = Models.of(spark, source)
    origins = [models.settings.months_before_end(3), models.settings.calendar_end]
    return logins.forecast_logins(
        build_usage_timeline(models.readings, models.tenure), origins, models.settings
    )


def login_gap_estimates(spark: SparkSession, source: Source) -> DataFrame:
    """Impute logins for tracking gaps, separately from observed values, and validate on held-out values."""
    models = Models.of(spark, source)
    return logins.impute_login_gaps(
        build_usage_timeline(models.readings, models.customers)
    )


def usage_pattern_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Group customers into five clusters by first-year usage pattern, alongside their churn outcomes."""
    models = Models.of(spark, source)
    return patterns.cluster_profiles(
        patterns.build_first_year_profiles(models.usage_history, models.settings)
    )


def cancellation_reason_themes(spark: SparkSession, source: Source) -> DataFrame:
    """Cancellation reasons grouped into themes, with the cancellations and revenue behind each."""
    models = Models.of(spark, source)
    return themes.summarize_themes(
        themes.classify_cancellation_reasons(
            models.stg_subscription_events, models.settings
        )
    )
