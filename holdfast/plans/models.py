"""Model definitions and their dependencies, from the raw exports to the marts."""

import re
from contextlib import AbstractContextManager
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from holdfast.operators import (
    activity,
    backtest,
    churn,
    ledger,
    lifecycle,
    marts,
    retention,
    staging,
    subscriptions,
    usage,
)
from holdfast.session import sized_for
from holdfast.settings import DEFAULT_SETTINGS, Settings
from holdfast.sources.exports import (
    CUSTOMERS,
    EVENTS,
    USAGE,
    get_exports_size_bytes,
    read_export,
)
from holdfast.sources.scratch import materialize
from holdfast.threads import parallel_map

# Published models in build order, mapped to their upstream dependencies.
MODEL_INPUTS = {
    "stg_customers": (),
    "stg_subscription_events": (),
    "stg_usage_events": (),
    "dim_plan": (),
    "dim_calendar": (),
    "int_customer_lifecycle": ("stg_customers", "stg_subscription_events"),
    "int_customer_month_usage": ("int_customer_lifecycle", "stg_usage_events"),
    "dim_customer": ("int_customer_lifecycle", "int_customer_month_usage"),
    "fact_customer_month": (
        "int_customer_lifecycle",
        "int_customer_month_usage",
        "dim_calendar",
    ),
    "fact_subscription_event": (
        "stg_subscription_events",
        "int_customer_lifecycle",
        "dim_plan",
    ),
    "agg_cohort_retention": ("dim_customer", "fact_customer_month"),
}

# Derived from settings only, so they are small enough to broadcast at any data volume.
LOOKUP_MODELS = ("dim_plan", "dim_calendar")

EVENT_FACT = "fact_subscription_event"

# Matches an order-dependent column name, or a column wildcard that could include one.
_READS_EVENT_ORDER = re.compile(
    "|".join([*marts.ORDER_DEPENDENT_COLUMNS, r"(select|distinct|[,.])\s*\*"]),
    re.IGNORECASE,
)


class Models:
    """Exposes each model as an attribute, derived on first access from the exports in ``source``.

    Any model can be overridden by keyword argument or assignment, and downstream models then use
    the override: ``Models(spark, raw_customers=..., raw_events=..., raw_usage=...)`` needs no source.

    All models are lazy DataFrames except ``event_timeline``, which is sorted and materialized on first access.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str | None = None,
        settings: Settings = DEFAULT_SETTINGS,
        **overrides: DataFrame,
    ):
        self.spark = spark
        self.source = source
        self.settings = settings
        for name, df in overrides.items():
            self[name] = df

    @staticmethod
    def of(spark: SparkSession, source: "Source") -> "Models":
        """Return ``source`` if it is a ``Models`` instance, otherwise wrap the export folder with default settings."""
        return source if isinstance(source, Models) else Models(spark, source)

    @property
    def folder(self) -> str:
        """The raw export folder. Raises ``ValueError`` if no source was provided."""
        if self.source is None:
            raise ValueError(
                "This needs the raw exports, but no source folder was given."
            )
        return self.source

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, self._known(name))

    def __setitem__(self, name: str, df: DataFrame) -> None:
        setattr(self, self._known(name), df)

    def keep(self, *names: str) -> Self:
        """Materialize the named models to avoid recomputing them for each consumer."""
        for name, materialized_df in zip(
            names, parallel_map(materialize, [self[name] for name in names])
        ):
            self[name] = materialized_df
        return self

    def sized(self) -> AbstractContextManager[None]:
        """Return a context manager that tunes partitioning to the size of the exports; see ``sized_for``."""
        return sized_for(
            self.spark,
            (
                0
                if self.source is None
                else get_exports_size_bytes(self.spark, self.source)
            ),
        )

    def cluster_readings(self) -> Self:
        """Eagerly detect skewed meters so the usage history can skip a shuffle. Existing overrides are preserved."""
        if not vars(self).keys() & {"readings", "history_readings", "usage_history"}:
            self["history_readings"] = usage.dedupe_and_cluster_readings(
                self.stg_usage_events
            )
        return self

    def for_reading(self, name: str, needs_order: bool = False) -> DataFrame:
        """Return a model, skipping the event fact's sort unless an order-dependent column is needed."""
        if name == EVENT_FACT and not needs_order and name not in vars(self):
            return marts.build_unsorted_event_fact(
                self.customers, self.stg_subscription_events, self.settings
            )
        return self[name]

    def sql(self, query: str) -> DataFrame:
        """Register the published models as temporary views and run a SQL query against them."""
        needs_order = EVENT_FACT in query.lower() and bool(
            _READS_EVENT_ORDER.search(query)
        )
        for name in self.published():
            df = self.for_reading(name, needs_order)
            (broadcast(df) if name in LOOKUP_MODELS else df).createOrReplaceTempView(
                name
            )
        return self.spark.sql(query)

    def published(self) -> list[str]:
        """Return the names of the models available to SQL queries."""
        return list(MODEL_INPUTS)

    def read(self, export_name: str) -> DataFrame:
        if self.source is None:
            raise ValueError(
                f"This needs the raw exports: {export_name} was not supplied, and there is no source folder."
            )
        return read_export(self.spark, self.source, export_name)

    def _known(self, name: str) -> str:
        if not isinstance(getattr(type(self), name, None), cached_property):
            raise KeyError(f"There is no model named {name!r}.")
        return name

    @cached_property
    def raw_customers(self) -> DataFrame:
        return self.read(CUSTOMERS)

    @cached_property
    def raw_events(self) -> DataFrame:
        return self.read(EVENTS)

    @cached_property
    def raw_usage(self) -> DataFrame:
        return self.read(USAGE)

    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stage_customers(self.raw_customers, self.settings)

    @cached_property
    def customers(self) -> DataFrame:
        """Staged customers, limited to the columns that analyses use and the marts store."""
        return self.stg_customers.select("customer_id", *lifecycle.CUSTOMER_ATTRIBUTES)

    @cached_property
    def stg_subscription_events(self) -> DataFrame:
        return staging.stage_events(self.raw_events, self.settings)

    @cached_property
    def stg_usage_events(self) -> DataFrame:
        return staging.stage_usage(self.raw_usage)

    @cached_property
    def usage_rejects(self) -> DataFrame:
        return staging.find_malformed_usage(self.raw_usage)

    @cached_property
    def tenure(self) -> DataFrame:
        return lifecycle.compute_customer_tenure(
            self.customers, self.stg_subscription_events, self.settings
        )

    @cached_property
    def event_days(self) -> DataFrame:
        return lifecycle.event_days(self.stg_subscription_events)

    @cached_property
    def int_customer_lifecycle(self) -> DataFrame:
        return lifecycle.customer_lifecycle(
            self.customers, self.event_days, self.settings
        )

    @cached_property
    def event_timeline(self) -> DataFrame:
        return marts.event_timeline(self.customers, self.stg_subscription_events)

    @cached_property
    def readings(self) -> DataFrame:
        return usage.dedupe_readings(self.stg_usage_events)

    @cached_property
    def history_readings(self) -> DataFrame:
        """The ``readings`` used as input to the per-customer windows; see ``cluster_readings``."""
        return self.readings

    @cached_property
    def usage_history(self) -> DataFrame:
        return usage.usage_history(self.history_readings, self.tenure, self.settings)

    @cached_property
    def churned_history(self) -> DataFrame:
        """``usage_history`` for churned customers, filtered early as Spark cannot push the filter below the windows."""
        return usage.usage_history(
            self.history_readings, self.tenure.filter("is_churned"), self.settings
        )

    @cached_property
    def int_customer_month_usage(self) -> DataFrame:
        return usage.select_customer_month_usage(self.usage_history)

    @cached_property
    def latest_usage(self) -> DataFrame:
        """Read twice to compute inactive months in ``dim_customer``; materialize with ``keep`` if they are needed."""
        return usage.latest_usage(self.usage_history)

    @cached_property
    def month_spine(self) -> DataFrame:
        return marts.month_spine(self.usage_history, self.settings)

    @cached_property
    def decided_months(self) -> DataFrame:
        return backtest.decided_months(self.usage_history, self.settings)

    @cached_property
    def activity_bitmaps(self) -> DataFrame:
        return activity.activity_bitmaps(self.stg_usage_events, self.settings)

    @cached_property
    def subscribed_months(self) -> DataFrame:
        return activity.subscribed_months(
            self.tenure, self.activity_bitmaps, self.settings
        )

    @cached_property
    def pre_churn_ratios(self) -> DataFrame:
        monthly_logins = usage.monthly_logins(self.stg_usage_events).withColumnRenamed(
            "usage_month", "calendar_month"
        )
        in_calendar = monthly_logins["calendar_month"].between(
            self.settings.calendar_start, self.settings.calendar_end
        )
        return churn.pre_churn_ratios(
            self.int_customer_lifecycle, monthly_logins.filter(in_calendar)
        )

    @cached_property
    def booked_moves(self) -> DataFrame:
        return ledger.booked_moves(self.customers, self.stg_subscription_events)

    @cached_property
    def ledger_entries(self) -> DataFrame:
        return ledger.ledger_entries(self.booked_moves, self.settings)

    @cached_property
    def plan_periods(self) -> DataFrame:
        return subscriptions.plan_periods(
            self.customers, self.event_days, self.settings
        )

    @cached_property
    def billing_spans(self) -> DataFrame:
        return subscriptions.billing_spans(self.plan_periods, self.settings)

    @cached_property
    def billed_activity(self) -> DataFrame:
        return subscriptions.billed_activity(
            self.billing_spans, self.activity_bitmaps, self.settings
        )

    @cached_property
    def dim_plan(self) -> DataFrame:
        return marts.dim_plan(self.spark, self.settings)

    @cached_property
    def dim_calendar(self) -> DataFrame:
        return marts.dim_calendar(self.spark, self.settings)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return marts.dim_customer(
            self.int_customer_lifecycle, self.latest_usage, self.settings
        )

    @cached_property
    def fact_customer_month(self) -> DataFrame:
        return marts.fact_customer_month(self.month_spine)

    @cached_property
    def fact_subscription_event(self) -> DataFrame:
        return marts.fact_subscription_event(self.event_timeline, self.settings)

    @cached_property
    def agg_cohort_retention(self) -> DataFrame:
        return retention.cohort_retention(self.customers, self.subscribed_months)


# Input to a built-in query: an export folder, or models with custom settings or stored tables.
Source = str | Models
