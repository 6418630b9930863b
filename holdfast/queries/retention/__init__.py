"""Customer retention, churn and survival queries."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import estimates, retention
from holdfast.plans.models import Models, Source
from holdfast.sources.scratch import resolve_store


def agg_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Return the active share of each monthly signup cohort by months since signup."""
    return Models.of(spark, source).agg_cohort_retention


def quarterly_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute first-year retention for each quarterly signup cohort."""
    models = Models.of(spark, source)
    return retention.compute_quarterly_retention(
        models.customers, models.subscribed_months
    )


def retention_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot quarterly retention by cohort and cohort age for a heat map."""
    return retention.retention_matrix(quarterly_retention(spark, source))


def retention_by_channel(spark: SparkSession, source: Source) -> DataFrame:
    """Compute first-year retention for each acquisition channel."""
    models = Models.of(spark, source)
    return retention.compute_retention_by_cohort(
        models.customers, models.subscribed_months, "acquisition_channel"
    )


def retention_projection(spark: SparkSession, source: Source) -> DataFrame:
    """Return two years of retention per monthly cohort, projecting unobserved months from older cohorts."""
    models = Models.of(spark, source)
    return retention.retention_projection(models.agg_cohort_retention, models.settings)


def monthly_churn_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly customer gains and losses, and the churn rate of existing customers."""
    models = Models.of(spark, source)
    return retention.monthly_churn_rate(models.tenure, models.settings)


def survival_by_channel(spark: SparkSession, source: Source) -> DataFrame:
    """Compute survival curves per channel: the probability of still being subscribed at each tenure."""
    return retention.compute_survival_curves(
        Models.of(spark, source).tenure, "acquisition_channel"
    )


def approx_active_customers(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Estimate distinct active customers per channel over 1, 3 and 12 months from stored monthly sketches."""
    models = Models.of(spark, source)
    sketches = estimates.active_customer_sketches(
        models.stg_usage_events, models.customers
    )
    return estimates.estimate_rolling_active_customers(
        resolve_store(spark, target).write("active_customer_sketches", sketches)
    )
