"""Current churn risk and revenue at risk, all derived from the customer dimension."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count,
    count_if,
    grouping_id,
    isnotnull,
    least,
    lit,
    row_number,
    struct,
    try_divide,
    xxhash64,
)

from holdfast.functions.alerts import ALERT_LEVELS
from holdfast.functions.numbers import sum_where
from holdfast.functions.pricing import plan_revenue
from holdfast.operators.frames import aggregate_to_rows
from holdfast.settings import DEFAULT_SETTINGS, Settings


def _filter_retained_customers(dim_customer: DataFrame) -> DataFrame:
    return dim_customer.filter(~col("is_churned"))


def is_silent_churn(settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Return whether a customer's inactivity has reached the silent churn threshold; null if never active."""
    return col("months_since_last_active") >= settings.silent_after_months


def risk_list(dim_customer: DataFrame) -> DataFrame:
    """Return retained customers whose latest month has a health score."""
    return (
        _filter_retained_customers(dim_customer)
        .filter(isnotnull("latest_health_score"))
        .select(
            "customer_id",
            "acquisition_channel",
            "current_plan",
            "risk_segment",
            "latest_health_score",
            "latest_logins_slope_3m",
            "company_size_employees",
            "months_since_last_active",
        )
    )


def count_risk_segments(risk_df: DataFrame) -> DataFrame:
    """Count customers per risk segment, most urgent first. Empty segments have a count of 0."""
    segment_counts = [
        struct(
            lit(level).alias("risk_segment"),
            lit(order).alias("segment_order"),
            count_if(col("risk_segment") == level).alias("n_customers"),
        )
        for order, level in enumerate(ALERT_LEVELS, 1)
    ]
    return aggregate_to_rows(risk_df, segment_counts)


def top_at_risk(risk_df: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` highest-risk customers, ranked by lowest health score, then steepest login decline."""
    order_by = [
        asc("latest_health_score"),
        asc_nulls_last("latest_logins_slope_3m"),
        asc("customer_id"),
    ]
    rank = row_number().over(Window.orderBy(*order_by))
    return (
        risk_df.orderBy(*order_by)
        .limit(k)
        .select(rank.alias("risk_rank"), *risk_df.columns)
    )


def sample_risk_segments(
    risk_df: DataFrame, max_per_segment: int = 500, seed: int = 0
) -> DataFrame:
    """Sample each risk segment uniformly for plotting, with weights that sum to the segment's size.

    Rows with the lowest ID hashes are selected, so the sample does not depend on row order, and each task
    emits at most ``max_per_segment`` rows per segment.
    """
    sample_window = Window.partitionBy("risk_segment").orderBy(
        xxhash64(lit(seed), "customer_id"), "customer_id"
    )
    weight = count("*") / least(count("*"), lit(max_per_segment))
    return (
        risk_df.withColumn("draw", row_number().over(sample_window))
        .filter(col("draw") <= max_per_segment)
        .join(
            risk_df.groupBy("risk_segment").agg(weight.alias("sample_weight")),
            "risk_segment",
        )
        .select(*risk_df.columns, "sample_weight")
    )


def silent_churn(
    dim_customer: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return previously active customers who have stopped logging in but have no recorded cancellation."""
    return (
        _filter_retained_customers(dim_customer)
        .filter(is_silent_churn(settings))
        .select(
            "customer_id",
            "acquisition_channel",
            "current_plan",
            "last_active_month",
            "months_since_last_active",
            "latest_health_score",
            "risk_segment",
        )
    )


def compute_revenue_at_risk(
    dim_customer: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate current revenue by channel, industry and risk segment, including all subtotals.

    ``total_level`` is the grouping ID, with one bit per rolled-up column. It distinguishes subtotals from real nulls.
    """
    dimensions = ("acquisition_channel", "industry", "risk_segment")
    revenue = plan_revenue("current_plan", settings)
    # Pre-aggregate by all dimensions, because the cube expands each input row into eight.
    pre_aggregated = (
        _filter_retained_customers(dim_customer)
        .groupBy(*dimensions)
        .agg(
            count("*").alias("n_customers"),
            F.sum(revenue).alias("mrr"),
            sum_where(is_silent_churn(settings), revenue).alias("silent_mrr"),
            F.sum("latest_health_score").alias("health_total"),
            count("latest_health_score").alias("n_scored"),
        )
    )
    measures = ("n_customers", "mrr", "silent_mrr")
    return (
        pre_aggregated.cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("total_level"),
            *(F.sum(measure).alias(measure) for measure in measures),
            try_divide(F.sum("health_total"), F.sum("n_scored")).alias("avg_health"),
        )
        .select("total_level", *dimensions, *measures, "avg_health")
    )
