"""Queries on current churn risk."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import estimates, risk
from holdfast.plans.models import Models, Source
from holdfast.queries.star_schema import dim_customer
from holdfast.sources.scratch import materialize


def risk_list(spark: SparkSession, source: Source) -> DataFrame:
    """Return all non-churned customers that have a health score, with their trend and risk segment."""
    return risk.risk_list(dim_customer(spark, source))


def risk_segment_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the non-churned customers in each risk segment."""
    return risk.count_risk_segments(
        risk.risk_list(Models.of(spark, source).dim_customer)
    )


def top_at_risk(spark: SparkSession, source: Source) -> DataFrame:
    """Return the 20 customers most at risk of churning."""
    return risk.top_at_risk(risk_list(spark, source))


def risk_scatter_sample(spark: SparkSession, source: Source) -> DataFrame:
    """Return a weighted sample of 500 customers per risk segment, for plotting health against trend."""
    return risk.sample_risk_segments(materialize(risk_list(spark, source)))


def silent_churn(spark: SparkSession, source: Source) -> DataFrame:
    """Find customers who never cancelled but have not logged in for three months or more."""
    models = Models.of(spark, source)
    return risk.silent_churn(dim_customer(spark, models), models.settings)


def mrr_at_risk_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate current MRR by channel, industry and risk segment, including all subtotals."""
    models = Models.of(spark, source)
    return risk.compute_revenue_at_risk(dim_customer(spark, models), models.settings)


def approx_health_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate health score quantiles by month and initial plan."""
    return estimates.estimate_health_quantiles(Models.of(spark, source).month_spine)
