"""Backtests of the health score and its thresholds against observed churn."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    isnotnull,
    isnull,
    lag,
    lit,
    try_divide,
    when,
)

from holdfast.functions.alerts import alert_level
from holdfast.functions.dates import truncate_to_month
from holdfast.functions.numbers import null_to_zero
from holdfast.operators.frames import (
    customer_window,
    cumulative_window,
    union_all,
    unbounded_window,
)
from holdfast.settings import DEFAULT_SETTINGS, Settings

# An alert is a true positive if the customer cancels within this many months.
OUTCOME_MONTHS = 3


def _alert_level(settings: Settings) -> Column:
    return alert_level(col("health_score"), col("logins_slope_3m"), settings)


def select_scored_months(
    history: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Select the months of ``usage_history`` that were eligible for an actionable alert.

    A month is eligible if the baseline is complete, it has a score and the customer has not yet churned.
    ``is_hit`` marks cancellation within ``OUTCOME_MONTHS`` and is null until that window has elapsed.
    """
    month = col("usage_month")
    months_to_churn = col("months_to_churn")
    is_hit = coalesce(months_to_churn <= OUTCOME_MONTHS, lit(False))
    return history.filter(
        month.between(settings.calendar_start, settings.calendar_end)
        & (col("months_since_signup") >= settings.baseline_ages[1])
        & isnotnull("health_score")
        & coalesce(months_to_churn > 0, lit(True))
    ).withColumns(
        {
            "calendar_month": month,
            "is_hit": when(month <= settings.months_before_end(OUTCOME_MONTHS), is_hit),
        }
    )


def decided_months(
    history: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the rows of ``select_scored_months`` whose outcome is known."""
    return select_scored_months(history, settings).filter(isnotnull("is_hit"))


def risk_backtest(
    labeled_months: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the churn rate per month and segment of ``decided_months``, and its lift over the monthly rate."""
    month_window = Window.partitionBy("calendar_month")
    overall_rate = F.sum("n_hits").over(month_window) / F.sum("n_customers").over(
        month_window
    )
    return (
        labeled_months.groupBy(
            "calendar_month", _alert_level(settings).alias("risk_segment")
        )
        .agg(count("*").alias("n_customers"), count_if("is_hit").alias("n_hits"))
        .withColumn("hit_rate", col("n_hits") / col("n_customers"))
        .withColumn("lift", try_divide("hit_rate", overall_rate))
    )


def sweep_thresholds(labeled_months: DataFrame) -> DataFrame:
    """Compute precision, recall and false alarm rate on ``decided_months`` for score thresholds 1 to 100.

    A month is flagged if its score is below the threshold. Each month is counted once, at the lowest
    threshold that flags it, and cumulative sums give the totals for higher thresholds.
    """
    min_threshold = greatest(floor("health_score") + 1, lit(1)).cast("int")
    histogram = labeled_months.groupBy(min_threshold.alias("threshold")).agg(
        count_if("is_hit").alias("hits"), count_if(~col("is_hit")).alias("misses")
    )
    thresholds = labeled_months.sparkSession.range(1, 101, numPartitions=1).select(
        col("id").cast("int").alias("threshold"), lit(True).alias("is_reported")
    )
    window = Window.orderBy("threshold", asc_nulls_first("is_reported"))
    true_positives, false_positives = (
        null_to_zero(F.sum(column).over(cumulative_window(window)))
        for column in ("hits", "misses")
    )
    return (
        union_all([histogram, thresholds])
        .select(
            "threshold",
            "is_reported",
            (true_positives + false_positives).alias("n_flagged"),
            true_positives.alias("n_flagged_hits"),
            try_divide(true_positives, true_positives + false_positives).alias(
                "precision_rate"
            ),
            try_divide(
                true_positives, F.sum("hits").over(unbounded_window(window))
            ).alias("recall_rate"),
            try_divide(
                false_positives, F.sum("misses").over(unbounded_window(window))
            ).alias("false_alarm_rate"),
        )
        .filter("is_reported")
        .drop("is_reported")
    )


def compute_segment_migration(
    spine: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute month-over-month segment transition counts and shares for the customers in ``month_spine``."""
    segment = (
        when(col("calendar_month") == truncate_to_month("churn_date"), "churned")
        .when(isnull("health_score"), "unscored")
        .otherwise(_alert_level(settings))
    )
    from_segment_window = Window.partitionBy("calendar_month", "from_segment")
    return (
        spine.withColumn("to_segment", segment)
        .withColumn(
            "from_segment", lag("to_segment").over(customer_window("calendar_month"))
        )
        .filter(isnotnull("from_segment"))
        .groupBy("calendar_month", "from_segment", "to_segment")
        .agg(count("*").alias("n_customers"))
        .withColumn(
            "share", col("n_customers") / F.sum("n_customers").over(from_segment_window)
        )
    )
