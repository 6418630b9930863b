"""Login forecasting and imputation of tracking gaps.

Both model ``level`` = ln(1 + logins), so large and small accounts have similar weight. Both start from a naive
estimate and fit its residual, with a separate model for each of a few segments that behave very differently.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    expm1,
    expr,
    lag,
    lead,
    least,
    lit,
    log1p,
    posexplode,
    try_divide,
    when,
)

from holdfast.functions.dates import add_months, month_diff
from holdfast.functions.numbers import clamp, null_to_zero
from holdfast.functions.text import surrogate_key
from holdfast.learning.regression import fit_ridge
from holdfast.operators.frames import cumulative_window, union_all, unbounded_window
from holdfast.operators.usage import customer_month_window
from holdfast.settings import DEFAULT_SETTINGS, Settings
from holdfast.sources.scratch import materialize
from holdfast.threads import parallel_map

# Slightly above ln(1 + n) for the largest count a usage meter can report.
MAX_LOG_LOGINS = 22.0
# A customer is 'fading' once log logins fall this far below their recent mean, a drop of about 20% in logins.
DECLINE_THRESHOLD = 0.25

FORECAST_FEATURES = ("to_previous", "to_recent", "to_mean", "to_peak", "ticket_load")
GAP_FEATURES = (
    "before",
    "after",
    "by_seats_before",
    "by_seats_after",
    "by_usual_seats",
)


def _to_log_scale(count_col: str) -> Column:
    return when(col(count_col) >= 0, log1p(count_col))


def _from_log_scale(log_logins: Column) -> Column:
    return expm1(clamp(log_logins, 0.0, MAX_LOG_LOGINS))


def _lead_logins(months: int) -> Column:
    """Return the logins exactly ``months`` months later. Months can be missing, so check each row offset up to that."""

    def logins_at_offset(offset: int) -> Column:
        month, logins = (
            lead(column, offset).over(customer_month_window())
            for column in ("usage_month", "monthly_logins")
        )
        return when(month == F.add_months("usage_month", months), logins)

    return coalesce(*map(logins_at_offset, range(1, months + 1)))


def _build_forecast_examples(
    timeline_df: DataFrame, settings: Settings, max_horizon: int
) -> DataFrame:
    """Return the eligible forecast origin months with their point-in-time features and subsequent logins."""
    month = col("usage_month")
    log_logins = col("level")
    baselines = {
        "to_previous": lag(log_logins).over(customer_month_window()),
        "to_recent": avg(log_logins).over(customer_month_window().rowsBetween(-3, -1)),
        "to_mean": avg(log_logins).over(cumulative_window(customer_month_window())),
        "to_peak": F.max(log_logins).over(cumulative_window(customer_month_window())),
    }
    columns = {
        **{
            name: null_to_zero(baseline - log_logins)
            for name, baseline in baselines.items()
        },
        "ticket_load": null_to_zero(
            _to_log_scale("support_tickets") - _to_log_scale("active_users")
        ),
        "ahead": array(*map(_lead_logins, range(1, max_horizon + 1))),
    }
    phase = (
        when(log_logins == 0, "idle")
        .when(col("months_since_signup") == 0, "new")
        .when(col("to_recent") > DECLINE_THRESHOLD, "fading")
        .otherwise("steady")
    )
    is_retained = coalesce(month_diff(month, "churn_date") > 0, lit(True))
    return (
        timeline_df.withColumn("level", _to_log_scale("monthly_logins"))
        .withColumns(columns)
        .filter(month.between(settings.calendar_start, settings.calendar_end))
        .filter(
            log_logins.isNotNull() & (col("months_since_signup") >= 0) & is_retained
        )
        .select(
            "customer_id",
            month,
            log_logins,
            "ahead",
            phase.alias("phase"),
            *FORECAST_FEATURES,
        )
    )


def forecast_logins(
    timeline_df: DataFrame,
    origins: Sequence[date],
    settings: Settings = DEFAULT_SETTINGS,
    max_horizon: int = 3,
) -> DataFrame:
    """Forecast the next ``max_horizon`` months for retained customers with login data in each origin month.

    ``timeline_df`` is the output of ``build_usage_timeline`` with churn dates. Each origin has its own models,
    trained only on outcomes known by that month, so past origins can be backtested without data leakage.
    """
    month = col("usage_month")
    log_logins = col("level")
    horizon = col("horizon")
    examples_df = (
        materialize(_build_forecast_examples(timeline_df, settings, max_horizon))
        .select("*", posexplode("ahead").alias("horizon", "actual_logins"))
        .withColumn("horizon", horizon + 1)
    )
    segment = concat_ws("/", "phase", horizon)

    def forecast_from_origin(origin: date) -> DataFrame:
        train_df = examples_df.filter(
            (col("actual_logins") >= 0) & (add_months(month, horizon) <= origin)
        )
        models = fit_ridge(
            train_df,
            FORECAST_FEATURES,
            _to_log_scale("actual_logins") - log_logins,
            segment,
        )
        return models.predict(examples_df.filter(month == origin), segment, "change")

    return union_all(parallel_map(forecast_from_origin, origins)).select(
        "customer_id",
        month.alias("origin_month"),
        horizon,
        "actual_logins",
        _from_log_scale(log_logins + col("change")).alias("predicted_logins"),
    )


def _nearest_non_null(direction: str, column: str) -> Column:
    """Return the customer's nearest non-null value from an earlier ('lag') or later ('lead') month."""
    return expr(f"{direction}({column}) IGNORE NULLS").over(customer_month_window())


def _leave_one_out_mean(value: Column) -> Column:
    total, n_months = (
        aggregate(value).over(unbounded_window(customer_month_window()))
        for aggregate in (F.sum, count)
    )
    return try_divide(
        total - null_to_zero(value), n_months - value.isNotNull().cast("long")
    )


def _build_gap_features(months: DataFrame) -> DataFrame:
    """Add a naive estimate, segment and features for imputing each month's ``level`` from the customer's other months."""
    log_users = col("seats")
    before = col("before")
    after = col("after")
    features = {
        "before": _nearest_non_null("lag", "level"),
        "after": _nearest_non_null("lead", "level"),
        "by_seats_before": log_users + _nearest_non_null("lag", "per_seat"),
        "by_seats_after": log_users + _nearest_non_null("lead", "per_seat"),
        "by_usual_seats": log_users
        + _leave_one_out_mean(when(col("level") > 0, col("per_seat"))),
    }
    user_bucket = when(log_users.isNull(), -1).otherwise(least("active_users", lit(2)))
    neighbour_states = [
        when(value > 0, "active").when(value == 0, "idle").otherwise("none")
        for value in (before, after)
    ]
    return (
        months.withColumn("seats", _to_log_scale("active_users"))
        .withColumn("per_seat", col("level") - log_users)
        .withColumns(features)
        .withColumn(
            "guess", coalesce((before + after) / 2, before, after, log_users, lit(0.0))
        )
        .withColumn("situation", concat_ws("/", user_bucket, *neighbour_states))
        .withColumns(
            {name: null_to_zero(col(name) - col("guess")) for name in GAP_FEATURES}
        )
    )


def impute_login_gaps(timeline_df: DataFrame, hold_out: bool = True) -> DataFrame:
    """Return a separate table of imputed logins for the tracking gaps in the output of ``build_usage_timeline``.

    Estimates use the neighbouring months, and the month's active users times the customer's typical logins
    per user. With ``hold_out``, a deterministic 1/16 sample of observed months is excluded from training and
    also imputed, so accuracy can be evaluated against ``actual_logins``.
    """
    logins, log_logins, naive_estimate, segment = (
        col(name) for name in ("monthly_logins", "level", "guess", "situation")
    )
    is_holdout = (
        lit(hold_out)
        & (logins >= 0)
        & surrogate_key("customer_id", "usage_month").startswith("0")
    )
    masked_df = timeline_df.withColumn(
        "is_wanted", logins.isNull() | is_holdout
    ).withColumn("level", when(~col("is_wanted"), _to_log_scale("monthly_logins")))
    selected_cols = (
        "customer_id",
        "usage_month",
        "is_wanted",
        logins,
        log_logins,
        naive_estimate,
        segment,
        *GAP_FEATURES,
    )
    features_df = materialize(_build_gap_features(masked_df).select(*selected_cols))
    models = fit_ridge(
        features_df.filter(log_logins.isNotNull()),
        GAP_FEATURES,
        log_logins - naive_estimate,
        segment,
    )
    return models.predict(
        features_df.filter("is_wanted"), segment, "correction"
    ).select(
        "customer_id",
        "usage_month",
        logins.alias("actual_logins"),
        _from_log_scale(naive_estimate + col("correction")).alias("estimated_logins"),
    )
