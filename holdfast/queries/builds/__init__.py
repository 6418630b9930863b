"""Warehouse builds, and the reports and analyses published from the stored marts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from holdfast.plans.dashboard import refresh_dashboard
from holdfast.plans.models import Models, Source
from holdfast.plans.warehouse import build_warehouse
from holdfast.queries.catalog import publish_analyses
from holdfast.settings import Settings
from holdfast.sources.scratch import resolve_store

# Analyses published by default, each mapped to the column summed for its control total.
REGULAR_ANALYSES = {
    "silent_churn": "months_since_last_active",
    "retention_by_channel": "active_customers",
    "inactivity_spells": "n_months",
    "risk_backtest": "n_hits",
    "survival_by_channel": "n_at_risk",
    "monthly_churn_rate": "churned_customers",
    "churn_reason_ranking": "lost_mrr",
    "net_revenue_retention": "net_mrr",
    "mrr_reconciliation": "difference",
}


def _resolve_build_args(
    spark: SparkSession, source: Source, target: str | None
) -> tuple[SparkSession, str, str, Settings]:
    models = Models.of(spark, source)
    return spark, models.folder, resolve_store(spark, target).root, models.settings


def warehouse_build(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Build, write and validate the six marts, returning each mart's row count and control total."""
    return (
        build_warehouse(*_resolve_build_args(spark, source, target))
        .summary()
        .drop("written_in_run")
    )


def dashboard_refresh(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Build the marts, publish the five dashboard reports from them, and return the headline metrics."""
    warehouse = build_warehouse(
        *_resolve_build_args(spark, source, target), check=False
    )
    return refresh_dashboard(warehouse, warehouse.folder("reports"))


def analyses_from_marts(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    analyses: Mapping[str, str] = REGULAR_ANALYSES,
) -> DataFrame:
    """Build the marts, publish the named analyses using only the marts, and return row counts and control totals."""
    *build_args, settings = _resolve_build_args(spark, source, target)
    warehouse = build_warehouse(*build_args, settings, check=False)
    return publish_analyses(
        warehouse.models(settings=settings), analyses, warehouse.folder("analyses")
    )
