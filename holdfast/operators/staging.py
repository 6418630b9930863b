"""Clean the three exports. Staging normalizes formatting and flags suspect data; it never imputes values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, initcap, isnull, lit, lower

from holdfast.functions.dates import is_month_text, parse_flexible_date
from holdfast.functions.pricing import derive_direction, plan_rank
from holdfast.functions.text import empty_to_null, strip_spaces
from holdfast.settings import DEFAULT_SETTINGS, Settings
from holdfast.sources.exports import EVENTS, SCHEMAS

EVENT_PLANS = ("plan_from", "plan_to")


def normalize_plan_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert the plan names in ``columns`` to title case, so that 'PRO' becomes 'Pro'."""
    return df.withColumns({column: initcap(column) for column in columns})


def stage_customers(
    raw: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Parse the signup date and trim the labels. The raw date string and ``extra_columns`` are kept for auditing."""
    staged = raw.select(
        "customer_id",
        parse_flexible_date("signup_date").alias("signup_date"),
        col("signup_date").alias("signup_date_raw"),
        *(
            strip_spaces(column).alias(column)
            for column in ("initial_plan", "acquisition_channel", "industry")
        ),
        "company_size_employees",
        *extra_columns,
    )
    return (
        normalize_plan_columns(staged, ["initial_plan"])
        if settings.repair_plan_casing
        else staged
    )


def dedupe_events(raw: DataFrame) -> DataFrame:
    """Drop exact duplicates. Duplicates that differ in formatting are kept for the uniqueness check to report."""
    return raw.select(*SCHEMAS[EVENTS].names).distinct()


def clean_event_fields(events: DataFrame) -> DataFrame:
    """Parse the event date, normalize the labels, and standardize blank values."""
    return events.withColumns(
        {
            "event_date": parse_flexible_date("event_date"),
            "event_type": lower(strip_spaces("event_type")),
            "plan_from": strip_spaces("plan_from"),
            "plan_to": empty_to_null(strip_spaces("plan_to")),
            "cancellation_reason": coalesce(
                empty_to_null(strip_spaces("cancellation_reason")), lit("Unknown")
            ),
        }
    )


def with_plan_change_direction(
    events: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank both plans, derive the change direction from the ranks, and flag whether ``event_type`` matches it."""
    direction = derive_direction(
        col("event_type"), col("plan_from_rank"), col("plan_to_rank")
    )
    return (
        events.withColumns(
            {f"{column}_rank": plan_rank(column, settings) for column in EVENT_PLANS}
        )
        .withColumn("derived_direction", direction)
        .withColumn(
            "event_type_matches_derived", col("event_type") == col("derived_direction")
        )
    )


def clean_events(events: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Apply the row-level event staging steps, which also work on streams. Extra columns pass through."""
    cleaned = clean_event_fields(events)
    if settings.repair_plan_casing:
        cleaned = normalize_plan_columns(cleaned, EVENT_PLANS)
    return with_plan_change_direction(cleaned, settings)


def stage_events(raw: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Deduplicate and clean the billing events."""
    return clean_events(dedupe_events(raw), settings)


def stage_usage(raw: DataFrame) -> DataFrame:
    """Cast months to dates and flag tracking gaps. Rows returned by ``find_malformed_usage`` are excluded."""
    month = col("usage_month")
    return raw.filter(month.isNull() | is_month_text(month)).select(
        "customer_id",
        month.try_cast("date").alias("usage_month"),
        "monthly_logins",
        isnull("monthly_logins").alias("is_login_gap"),
        "active_users",
        "support_tickets",
    )


def find_malformed_usage(raw: DataFrame) -> DataFrame:
    """Return the raw rows that staging rejects because their month is not ``yyyy-MM``."""
    return raw.filter(~is_month_text(col("usage_month")))
