"""Run analyses against the stored marts instead of the raw exports."""

from contextlib import AbstractContextManager
from dataclasses import replace
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from holdfast.functions.dates import month_diff
from holdfast.operators import activity, backtest, churn, staging
from holdfast.operators.frames import cluster_with_customers
from holdfast.operators.lifecycle import CUSTOMER_ATTRIBUTES
from holdfast.plans.models import Models
from holdfast.session import sized_for
from holdfast.settings import Plan, Settings
from holdfast.sources.exports import EVENTS, SCHEMAS

# These need the exports: the marts drop raw dates, and usage outside the calendar or a customer's lifetime.
EXPORT_DEPENDENT_MODELS = (
    "stg_customers",
    "stg_usage_events",
    "int_customer_month_usage",
)


class StoredModels(Models):
    """Models derived from the six stored ``marts`` wherever they contain the required data.

    Plans, prices and calendar bounds are read from the marts and override the values in ``settings``.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str | None,
        settings: Settings,
        size: int = 0,
        **marts: DataFrame
    ):
        self.size = size
        plans = (
            marts["dim_plan"]
            .select("plan_rank", "plan", "assumed_monthly_price")
            .collect()
        )
        start, end = (
            marts["dim_calendar"]
            .agg(F.min("calendar_month"), F.max("calendar_month"))
            .first()
        )
        plans = tuple(Plan(name, price) for _, name, price in sorted(plans))
        super().__init__(
            spark,
            source,
            replace(settings, plans=plans, calendar_start=start, calendar_end=end),
            **marts
        )

    def keep(self, *names: str) -> Self:
        """No-op: the expensive steps are already materialized."""
        return self

    def sized(self) -> AbstractContextManager[None]:
        """Return a context manager that tunes partitioning to ``size``, the marts' data size in bytes."""
        return sized_for(self.spark, self.size)

    def cluster_readings(self) -> Self:
        return super().cluster_readings() if self.source else self

    def published(self) -> list[str]:
        return [
            name
            for name in super().published()
            if self.source or name not in EXPORT_DEPENDENT_MODELS
        ]

    @cached_property
    def customers(self) -> DataFrame:
        return self.dim_customer.select("customer_id", *CUSTOMER_ATTRIBUTES)

    @cached_property
    def tenure(self) -> DataFrame:
        return self.dim_customer.select(
            *self.customers.columns, "churn_date", "is_churned", "lifetime_months"
        )

    @cached_property
    def int_customer_lifecycle(self) -> DataFrame:
        churn_columns = (
            "churn_date",
            "churn_reason",
            "is_churned",
            "lifetime_months",
            "n_events_after_churn",
        )
        return self.dim_customer.select(
            *self.customers.columns, "current_plan", *churn_columns
        )

    @cached_property
    def stg_subscription_events(self) -> DataFrame:
        events = self.fact_subscription_event.withColumnRenamed(
            "event_type_raw", "event_type"
        )
        return staging.with_plan_change_direction(
            events.select(*SCHEMAS[EVENTS].names), self.settings
        )

    @cached_property
    def month_spine(self) -> DataFrame:
        return cluster_with_customers(self.fact_customer_month, self.tenure)

    @cached_property
    def decided_months(self) -> DataFrame:
        month = col("calendar_month")
        customer_months = self.fact_customer_month.join(self.tenure, "customer_id")
        history = customer_months.withColumns(
            {"usage_month": month, "months_to_churn": month_diff(month, "churn_date")}
        )
        return backtest.decided_months(history, self.settings)

    @cached_property
    def activity_bitmaps(self) -> DataFrame:
        monthly_usage = self.fact_customer_month.withColumnRenamed(
            "calendar_month", "usage_month"
        )
        return activity.activity_bitmaps(monthly_usage, self.settings)

    @cached_property
    def pre_churn_ratios(self) -> DataFrame:
        return churn.pre_churn_ratios(self.dim_customer, self.fact_customer_month)
