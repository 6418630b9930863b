"""Data quality suite: per-model constraints, violation queries and the check report."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from holdfast.functions.numbers import null_to_zero, sum_where
from holdfast.functions.pricing import EVENT_TYPES
from holdfast.operators import checks
from holdfast.operators.frames import aggregate_to_long, union_all
from holdfast.operators.marts import MONTH_KEYS
from holdfast.plans.models import Models
from holdfast.sources.scratch import temporary_store
from holdfast.sources.store import Store
from holdfast.threads import parallel_map

CHECK_REPORT = "check_report"


@dataclass(frozen=True)
class ModelConstraints:
    """Data quality constraints for a model.

    Attributes:
        dated_by: Date column used to locate a failing row.
        required: Columns that must not be null.
        unique: Column whose values must be unique.
        listed: Column restricted to a set of accepted values.
        customers_in: Parent model that must contain every ``customer_id`` this model references.
    """

    dated_by: str
    required: tuple[str, ...]
    unique: str | None = None
    listed: str | None = None
    customers_in: str | None = None

    @property
    def columns(self) -> list[str]:
        column_names = (
            "customer_id",
            self.dated_by,
            *self.required,
            self.unique,
            self.listed,
        )
        return [name for name in dict.fromkeys(column_names) if name]


MODEL_CONSTRAINTS = {
    "stg_customers": ModelConstraints(
        dated_by="signup_date",
        required=("customer_id", "signup_date"),
        unique="customer_id",
        listed="initial_plan",
    ),
    "stg_subscription_events": ModelConstraints(
        dated_by="event_date",
        required=("event_id", "event_date"),
        unique="event_id",
        listed="event_type",
        customers_in="stg_customers",
    ),
    "stg_usage_events": ModelConstraints(
        dated_by="usage_month",
        required=("customer_id", "usage_month", "active_users"),
    ),
    "dim_customer": ModelConstraints(
        dated_by="signup_date",
        required=("customer_id",),
        unique="customer_id",
    ),
    "fact_customer_month": ModelConstraints(
        dated_by="calendar_month",
        required=("customer_month_key",),
        unique="customer_month_key",
        customers_in="dim_customer",
    ),
    "fact_subscription_event": ModelConstraints(
        dated_by="event_date",
        required=("event_id",),
        unique="event_id",
        customers_in="dim_customer",
    ),
}

# Rows dated before signup are worth investigating but do not invalidate any model.
WARNING_CHECKS = ("check_usage_before_signup", "check_events_before_signup")


class CheckOutcome(NamedTuple):
    report: DataFrame
    failed: bool


def _find_invalid_values(models: Models, model: str) -> DataFrame:
    column = MODEL_CONSTRAINTS[model].listed
    accepted_values = {
        "initial_plan": models.settings.prices,
        "event_type": EVENT_TYPES,
    }[column]
    return checks.find_invalid_values(
        models.for_reading(model), column, accepted_values
    )


def _find_orphans(models: Models, model: str) -> DataFrame:
    return checks.find_orphan_keys(
        models.for_reading(model),
        models[MODEL_CONSTRAINTS[model].customers_in],
        "customer_id",
    )


def _format_violations(violations: DataFrame, model: str, column: str) -> DataFrame:
    return violations.select(
        lit(model).alias("model"),
        lit(column).alias("column_name"),
        col(column).alias("value"),
        "n_rows",
    )


def unique_violations(models: Models) -> DataFrame:
    """Return duplicate key values for all checked models."""
    return union_all(
        _format_violations(
            checks.repeated_values(models.for_reading(model), rules.unique),
            model,
            rules.unique,
        )
        for model, rules in MODEL_CONSTRAINTS.items()
        if rules.unique
    )


def null_violations(models: Models) -> DataFrame:
    """Return one row per null value in a required column, for all checked models."""
    return union_all(
        checks.find_null_values(
            models.for_reading(model).select(*rules.columns), rules.required
        ).withColumns({"model": lit(model), "row_date": col(rules.dated_by)})
        for model, rules in MODEL_CONSTRAINTS.items()
    ).select("model", "column_name", "customer_id", "event_id", "row_date")


def value_violations(models: Models) -> DataFrame:
    """Return plans and event types that are not among the accepted values."""
    return union_all(
        _format_violations(_find_invalid_values(models, model), model, rules.listed)
        for model, rules in MODEL_CONSTRAINTS.items()
        if rules.listed
    )


def relationship_violations(models: Models) -> DataFrame:
    """Return customer IDs that a model references but its parent model does not contain."""
    return union_all(
        _find_orphans(models, model).select(lit(model).alias("model"), "*")
        for model, rules in MODEL_CONSTRAINTS.items()
        if rules.customers_in
    )


def _iter_violation_aggregates(
    models: Models, model: str
) -> Iterator[tuple[DataFrame, dict[str, Column]]]:
    """Yield each DataFrame a model's checks read, with its violation-count aggregates keyed by check name."""
    rules = MODEL_CONSTRAINTS[model]
    df = models.for_reading(model)
    yield df, {
        f"not_null:{column}": count_if(isnull(column)) for column in rules.required
    }
    if rules.unique:
        find_duplicates = (
            checks.repeated_long_values
            if rules.unique in MONTH_KEYS
            else checks.repeated_values
        )
        yield find_duplicates(df, rules.unique), {f"unique:{rules.unique}": count("*")}
    if rules.listed:
        yield _find_invalid_values(models, model), {
            f"accepted_values:{rules.listed}": count("*")
        }
    if rules.customers_in:
        yield _find_orphans(models, model), {
            "relationships:customer_id": null_to_zero(F.sum("n_rows"))
        }
    if model == "stg_subscription_events":
        yield checks.find_events_before_signup(df, models.stg_customers), {
            "check_events_before_signup": count("*")
        }
    if model == "stg_usage_events":
        aggregates = {
            "check_usage_month_unique": count_if(col("n_rows") > 1),
            "check_usage_before_signup": sum_where(
                checks.is_before_signup_month(), col("n_rows")
            ),
        }
        yield checks.count_usage_by_month(df, models.stg_customers), aggregates


def check_report(
    models: Models, model_names: Iterable[str] = MODEL_CONSTRAINTS
) -> DataFrame:
    """Return one row per check on the named models, with its severity, violation count and status."""
    violation_counts = union_all(
        aggregate_to_long(df, aggregates, "check_name", "n_violations").withColumn(
            "model", lit(model)
        )
        for model in model_names
        for df, aggregates in _iter_violation_aggregates(models, model)
    )
    is_warning = col("check_name").isin(*WARNING_CHECKS)
    return violation_counts.select(
        "model",
        "check_name",
        when(is_warning, "warn").otherwise("error").alias("severity"),
        "n_violations",
        when(col("n_violations") == 0, "pass")
        .when(is_warning, "warn")
        .otherwise("fail")
        .alias("status"),
    )


def has_failures(report: DataFrame) -> bool:
    return not report.filter(col("status") == "fail").isEmpty()


def run_checks(models: Models, store: Store) -> CheckOutcome:
    """Run all checks without building the warehouse, write the report, and flag any error-level failure.

    Several checks read each model, so the checked columns are materialized first. Staged usage
    stays lazy because it is only a projection of its export.
    """
    with models.sized(), temporary_store(models.spark) as scratch:
        if "fact_customer_month" not in vars(models):
            models.cluster_readings()

        def prepare_check_input(model: str) -> DataFrame:
            df = models.for_reading(model).select(*MODEL_CONSTRAINTS[model].columns)
            return df if model == "stg_usage_events" else scratch.write(model, df)

        check_inputs = dict(
            zip(MODEL_CONSTRAINTS, parallel_map(prepare_check_input, MODEL_CONSTRAINTS))
        )
        report = store.write(
            CHECK_REPORT,
            check_report(
                Models(models.spark, settings=models.settings, **check_inputs)
            ),
        )
    return CheckOutcome(report, has_failures(report))
