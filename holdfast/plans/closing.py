"""Month-end close: build marts and reports from the exports and their follow-up files, using the caller's settings."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, last

from holdfast.functions.dates import truncate_to_month
from holdfast.functions.numbers import null_to_zero
from holdfast.operators.frames import cumulative_window, union_all
from holdfast.operators.subscriptions import customer_month_mrr
from holdfast.plans.dashboard import build_dashboard_reports
from holdfast.plans.follow_ups import take_in
from holdfast.plans.models import Models
from holdfast.plans.refresh import merged_models
from holdfast.plans.warehouse import REJECTS_TABLE, ModelBuilder, Warehouse
from holdfast.sources.exports import EXPORT_LINES
from holdfast.sources.scratch import temporary_store
from holdfast.sources.store import Store
from holdfast.threads import run_concurrently


def close_month(
    export: Models, warehouse: Warehouse, as_of: date | None = None
) -> DataFrame:
    """Overwrite the six marts and the six reports (under ``reports/``), and return their control totals.

    The calendar and prices come from ``export.settings``. ``as_of`` ends open lifetimes and defaults to today.
    """
    settings = replace(export.settings, as_of_date=as_of or date.today())
    with export.sized(), temporary_store(export.spark) as scratch:
        merged = merged_models(
            export,
            take_in(export.read(EXPORT_LINES), warehouse.folder("intake")),
            settings,
        )
        run_concurrently(
            ModelBuilder(merged, warehouse, scratch).make_marts,
            lambda: warehouse.write(REJECTS_TABLE, merged.usage_rejects),
        )

    report_store = warehouse.folder("reports")
    stored_models = warehouse.models(settings=settings)
    with stored_models.sized():
        customer_mrr = customer_month_mrr(stored_models.billed_activity)
        report_store.write_all(
            {**build_dashboard_reports(warehouse), "customer_month_mrr": customer_mrr}
        )
    return compute_control_totals(warehouse, report_store)


def compute_control_totals(warehouse: Warehouse, report_store: Store) -> DataFrame:
    """Compute control totals for each calendar month from the stored marts and reports."""
    month_column = "calendar_month"
    summaries = [
        warehouse.mart("fact_customer_month")
        .groupBy(month_column)
        .agg(count("*").alias("n_customers"), count_if("is_active").alias("n_active")),
        warehouse.mart("dim_customer")
        .groupBy(col("signup_month").alias(month_column))
        .agg(
            count("*").alias("n_signups"),
            F.sum("lifetime_months").alias("lifetime_months"),
        ),
        warehouse.mart("fact_subscription_event")
        .groupBy(truncate_to_month("event_date").alias(month_column))
        .agg(F.sum("mrr_delta").alias("event_mrr_delta")),
        report_store.read("customer_month_mrr")
        .groupBy(month_column)
        .agg(F.sum("mrr").alias("held_mrr")),
        report_store.read("mrr_waterfall").select(
            col("month").cast("date").alias(month_column), "ending_mrr"
        ),
    ]
    metric_columns = [
        name
        for summary in summaries
        for name in summary.columns
        if name != month_column
    ]
    by_month = union_all([*summaries, warehouse.mart("dim_calendar")]).groupBy(
        month_column
    )
    latest_mrr = last("ending_mrr", ignorenulls=True).over(
        cumulative_window(Window.orderBy(month_column))
    )
    return (
        by_month.agg(
            *(F.max(name).alias(name) for name in (*metric_columns, "month_label"))
        )
        .withColumn("ending_mrr", latest_mrr)
        .filter(isnotnull("month_label"))
        .select(
            month_column, *(null_to_zero(name).alias(name) for name in metric_columns)
        )
    )
