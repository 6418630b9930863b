"""Data quality metrics and profiling for the raw exports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    initcap,
    isnull,
    length,
    lit,
    regexp_replace,
    struct,
    when,
)
from pyspark.sql.types import NumericType, StringType, StructField

from holdfast.functions.dates import (
    DATE_FORMATS,
    date_form,
    is_month_text,
    parse_flexible_date,
)
from holdfast.functions.numbers import null_to_zero, sum_where
from holdfast.functions.pricing import PLAN_CHANGES
from holdfast.functions.text import strip_spaces
from holdfast.operators.frames import aggregate_to_long, aggregate_to_rows, union_all
from holdfast.operators.marts import with_prices
from holdfast.operators.staging import (
    EVENT_PLANS,
    clean_events,
    normalize_plan_columns,
    stage_customers,
)
from holdfast.settings import DEFAULT_SETTINGS, Settings
from holdfast.sources.exports import CUSTOMERS, EVENTS, USAGE


def _is_miscased(plan_columns: Sequence[str]) -> Column:
    return ~array(*plan_columns).eqNullSafe(
        array(*(initcap(column) for column in plan_columns))
    )


def reprice_events(
    events: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Normalize plan casing in staged events, flag the changed rows and recompute the MRR delta."""
    normalized = normalize_plan_columns(
        events.withColumn("was_changed", _is_miscased(EVENT_PLANS)), EVENT_PLANS
    )
    return with_prices(normalized, settings).select(
        "event_id", "customer_id", *EVENT_PLANS, "was_changed", "mrr_delta"
    )


def count_label_mismatches(events: DataFrame) -> DataFrame:
    """Count staged 'upgrade' and 'downgrade' events by label and derived direction, flagging mismatches."""
    return (
        events.filter(col("event_type").isin(*PLAN_CHANGES))
        .groupBy("event_type", "derived_direction")
        .agg(
            count("*").alias("n_events"),
            (count("*") / F.sum(count("*")).over(Window.partitionBy())).alias("share"),
            (col("event_type") != col("derived_direction")).alias("is_mismatch"),
            count_if(col("plan_from_rank") == col("plan_to_rank")).alias("n_same_plan"),
        )
    )


def _count_table_issues(
    table_name: str, df: DataFrame, aggregates: dict[str, Column]
) -> DataFrame:
    return aggregate_to_long(df, aggregates, "issue", "n_rows").select(
        lit(table_name).alias("source_table"), "*"
    )


def _date_issue_aggregates(row_count: Column) -> dict[str, Column]:
    format_name = coalesce("date_form", lit("unusable"))
    format_names = [*(date_format.name for date_format in DATE_FORMATS), "unusable"]
    return {
        f"date_{name}": sum_where(format_name == name, row_count)
        for name in format_names
    }


def count_quality_issues(
    raw_customers: DataFrame,
    raw_events: DataFrame,
    raw_usage: DataFrame,
    lifecycle: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count the rows affected by each known data quality issue, per export."""
    customers = stage_customers(raw_customers).withColumn(
        "date_form", date_form("signup_date_raw")
    )
    customer_issues = {
        **_date_issue_aggregates(lit(1)),
        "odd_plan_casing": count_if(_is_miscased(["initial_plan"])),
    }

    distinct_events = raw_events.groupBy(*raw_events.columns).agg(
        count("*").alias("copies")
    )
    events = clean_events(
        distinct_events.withColumn("date_form", date_form("event_date")),
        Settings(plans=settings.plans),
    )
    event_issues = {
        **_date_issue_aggregates(col("copies")),
        "odd_plan_casing": count_if(_is_miscased(EVENT_PLANS)),
        "exact_duplicates": null_to_zero(F.sum(col("copies") - 1)),
        "mislabeled": count_if(~col("event_type_matches_derived")),
    }

    is_malformed = coalesce(~is_month_text(col("usage_month")), lit(False))
    usage_issues = {
        "null_logins": count_if(isnull("monthly_logins") & ~is_malformed),
        "malformed_month": count_if(is_malformed),
    }
    return union_all(
        [
            _count_table_issues(CUSTOMERS, customers, customer_issues),
            _count_table_issues(EVENTS, events, event_issues),
            _count_table_issues(
                EVENTS,
                lifecycle,
                {"after_churn": null_to_zero(F.sum("n_events_after_churn"))},
            ),
            _count_table_issues(USAGE, raw_usage, usage_issues),
        ]
    )


def profile_date_formats(raw_df: DataFrame, column: str) -> DataFrame:
    """Group a raw date column by pattern (digits as 9, letters as a) and count the parseable rows in each.

    A new, unsupported source date format appears as a pattern with no parsed rows.
    """
    raw_date = col(column)
    parsed_date = col("parsed")
    row_count = col("count")
    pattern = regexp_replace(
        regexp_replace(strip_spaces(raw_date), "[0-9]", "9"), "[A-Za-z]", "a"
    )
    return (
        raw_df.groupBy(raw_date)
        .count()
        .withColumn("parsed", parse_flexible_date(raw_date))
        .groupBy(pattern.alias("shape"))
        .agg(
            F.sum(row_count).alias("n_rows"),
            sum_where(parsed_date.isNotNull(), row_count).alias("n_parsed"),
            F.min(parsed_date).alias("earliest"),
            F.max(parsed_date).alias("latest"),
            F.min(when(parsed_date.isNull(), raw_date)).alias("unparsed_example"),
        )
    )


def _magnitude(field: StructField) -> Column:
    if isinstance(field.dataType, StringType):
        return length(field.name)
    return col(field.name) if isinstance(field.dataType, NumericType) else lit(0)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row, null and exact distinct counts, and the sum of its values or string lengths."""
    profiles = [
        struct(
            lit(field.name).alias("column_name"),
            count("*").alias("n_rows"),
            (count("*") - count(field.name)).alias("n_null"),
            count_distinct(field.name).alias("n_distinct"),
            null_to_zero(F.sum(_magnitude(field))).alias("total"),
        )
        for field in df.schema
    ]
    return aggregate_to_rows(df, profiles)
