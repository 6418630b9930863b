"""Summary metrics for business health and data quality."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, try_divide

from holdfast.functions.numbers import null_to_zero
from holdfast.functions.pricing import PLAN_CHANGES
from holdfast.operators.frames import aggregate_to_rows, union_all
from holdfast.operators.risk import is_silent_churn
from holdfast.settings import DEFAULT_SETTINGS, Settings


def _build_finding(name: str, n_cases: Column, n_total: Column) -> Column:
    return struct(
        lit(name).alias("finding"),
        null_to_zero(n_cases).alias("n_cases"),
        null_to_zero(n_total).alias("out_of"),
    )


def key_findings(
    churn_signals: DataFrame,
    dim_customer: DataFrame,
    events: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each finding's case count and share, from ``summarize_churn_signals``, customers and staged events."""
    n_cancelled = F.sum("n_cancelled")
    is_churned = col("is_churned")
    churn_findings = [
        _build_finding(
            "cancelled_after_falling_logins", F.sum("n_negative_slope"), n_cancelled
        ),
        _build_finding(
            "cancelled_after_low_health", F.sum("n_low_health"), n_cancelled
        ),
    ]
    customer_findings = [
        _build_finding(
            "silently_churned",
            count_if(~is_churned & is_silent_churn(settings)),
            count_if(~is_churned),
        ),
        _build_finding(
            "billed_after_cancelling",
            count_if(col("n_events_after_churn") > 0),
            count_if(is_churned),
        ),
    ]
    is_same_plan = col("plan_from_rank") == col("plan_to_rank")
    plan_change_findings = [
        _build_finding(
            "plan_change_mislabeled",
            count_if(~col("event_type_matches_derived")),
            count("*"),
        ),
        _build_finding("plan_change_keeps_plan", count_if(is_same_plan), count("*")),
    ]
    return union_all(
        [
            aggregate_to_rows(
                churn_signals.filter(col("anchor") == "final_active_month"),
                churn_findings,
            ),
            aggregate_to_rows(dim_customer, customer_findings),
            aggregate_to_rows(
                events.filter(col("event_type").isin(*PLAN_CHANGES)),
                plan_change_findings,
            ),
        ]
    ).withColumn("share", try_divide("n_cases", "out_of"))
