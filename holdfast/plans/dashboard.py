"""Build and publish the dashboard reports.

They cover four topics: usage decline before churn, cohort retention, MRR movements and at-risk customers.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    max_by,
    min_by,
    struct,
    when,
)

from holdfast.functions.alerts import ALERT_LEVELS
from holdfast.functions.numbers import null_to_zero
from holdfast.operators import churn, ledger, retention, risk
from holdfast.operators.frames import union_all
from holdfast.plans.warehouse import Warehouse
from holdfast.session import sized_for
from holdfast.sources.store import Store


def build_dashboard_reports(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Build the five reports, keyed by name, using only the stored marts."""
    customers = warehouse.mart("dim_customer")
    customer_months = warehouse.mart("fact_customer_month")
    entries = ledger.ledger_entries_from_marts(
        customers, warehouse.mart("fact_subscription_event"), warehouse.mart("dim_plan")
    )
    at_risk = risk.risk_list(customers)
    return {
        "pre_churn_curve": churn.pre_churn_curve(
            churn.pre_churn_ratios(customers, customer_months)
        ),
        "retention_matrix": retention.retention_matrix(
            retention.compute_quarterly_retention(customers, customer_months)
        ),
        "mrr_waterfall": ledger.mrr_waterfall(entries),
        "risk_list": at_risk,
        "top_at_risk": risk.top_at_risk(at_risk),
    }


def compute_headline_metrics(report_store: Store) -> DataFrame:
    """Compute a single row of headline dashboard metrics from the published reports."""
    cohort_sort_key = when(isnotnull("rate_12"), struct(-col("rate_12"), "cohort"))
    metrics_by_report = {
        "pre_churn_curve": [
            null_to_zero(F.max("n_customers")).alias("churned_in_sample")
        ],
        "retention_matrix": [
            count("*").alias("n_cohorts"),
            min_by("cohort", cohort_sort_key).alias("best_cohort"),
        ],
        "mrr_waterfall": [
            F.max("month").alias("last_month"),
            max_by("ending_mrr", "month").alias("ending_mrr"),
        ],
        "risk_list": [
            count_if(col("risk_segment") == level).alias(f"n_{level}")
            for level in ALERT_LEVELS
        ],
        "top_at_risk": [min_by("customer_id", "risk_rank").alias("first_to_call")],
    }
    summaries = union_all(
        report_store.read(name).agg(*columns)
        for name, columns in metrics_by_report.items()
    )
    return summaries.agg(*(F.max(name).alias(name) for name in summaries.columns))


def refresh_dashboard(warehouse: Warehouse, report_store: Store) -> DataFrame:
    """Overwrite the five reports in ``report_store`` and return their headline metrics."""
    with sized_for(warehouse.spark, warehouse.data_size()):
        report_store.write_all(build_dashboard_reports(warehouse))
    return compute_headline_metrics(report_store)
