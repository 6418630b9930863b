"""Churn analysis: pre-churn usage decline, post-churn usage and cancellation reasons."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    first,
    grouping,
    lit,
    lower,
    row_number,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from holdfast.functions.alerts import alert_level
from holdfast.functions.dates import (
    add_months,
    month_diff,
    truncate_to_month,
    quarter_label,
)
from holdfast.functions.numbers import null_to_zero, sum_where
from holdfast.functions.pricing import plan_revenue
from holdfast.operators.frames import (
    cluster_with_customers,
    customer_window,
    aggregate_by_customer,
    aggregate_to_rows,
)
from holdfast.operators.usage import has_logins
from holdfast.settings import DEFAULT_SETTINGS, Settings


def pre_churn_ratios(
    customers: DataFrame,
    monthly_usage: DataFrame,
    horizon: int = 6,
    baseline_offset: int = 4,
) -> DataFrame:
    """Compute the ratio of logins to baseline for each churned customer's final months.

    The baseline is the customer's mean logins from ``baseline_offset`` to ``horizon`` months before churn.
    ``customers`` has the lifecycle columns, and ``monthly_usage`` has logins per customer and ``calendar_month``.
    Customers with events after cancellation are excluded because their churn date is unreliable.
    """
    churned = customers.filter(col("is_churned") & (col("n_events_after_churn") == 0))
    months_before = col("months_before_churn")
    logins = col("monthly_logins")
    measured_usage = monthly_usage.filter(logins.isNotNull()).select(
        "customer_id", "calendar_month", logins
    )
    return (
        cluster_with_customers(
            measured_usage, churned.select("customer_id", "signup_date", "churn_date")
        )
        .withColumn("months_before_churn", month_diff("calendar_month", "churn_date"))
        .filter(
            months_before.between(0, horizon)
            & (col("calendar_month") >= truncate_to_month("signup_date"))
        )
        .withColumn(
            "base",
            avg(when(months_before >= baseline_offset, logins)).over(customer_window()),
        )
        .filter(col("base") > 0)
        .select("customer_id", months_before, (logins / col("base")).alias("ratio"))
    )


def pre_churn_curve(ratios: DataFrame) -> DataFrame:
    """Average ``pre_churn_ratios`` by months before churn, indexed to a baseline of 100."""
    mean_index = avg("ratio") * 100
    return (
        ratios.groupBy("months_before_churn")
        .agg(
            count("*").alias("n_customers"),
            (F.round(mean_index * 10) / 10).alias("avg_indexed_logins"),
        )
        .withColumn("sample_size", F.max("n_customers").over(Window.partitionBy()))
    )


def summarize_churn_signals(
    tenure: DataFrame, history: DataFrame, health_threshold: float = 50.0
) -> DataFrame:
    """Count cancelled customers with a negative login trend or a low health score.

    Signals are evaluated at two anchors: the churn month, and the last active month up to and including it.
    """
    anchors = {
        "churn_month": col("is_churn_month"),
        "final_active_month": has_logins() & ~col("is_post_churn"),
    }
    signals = struct(
        "usage_month",
        (col("logins_slope_3m") < 0).alias("negative_slope"),
        (col("health_score") < health_threshold).alias("low_health"),
    )
    anchor_signals = aggregate_by_customer(
        history,
        *(
            F.max(when(condition, signals)).alias(anchor)
            for anchor, condition in anchors.items()
        ),
    )
    signal_names = ("negative_slope", "low_health")
    counts = [
        struct(
            lit(anchor).alias("anchor"),
            count("*").alias("n_cancelled"),
            count(anchor).alias("n_anchored"),
            *(
                count_if(f"{anchor}.{signal}").alias(f"n_{signal}")
                for signal in signal_names
            ),
        )
        for anchor in anchors
    ]
    cancelled = tenure.filter("is_churned").join(anchor_signals, "customer_id", "left")
    return aggregate_to_rows(cancelled, counts).withColumns(
        {
            f"pct_{signal}": try_divide(100 * col(f"n_{signal}"), "n_cancelled")
            for signal in signal_names
        }
    )


def _count_consecutive_months(condition: Column) -> Column:
    # The streak leading up to churn is the prefix of the sorted month offsets that equals 1, 2, 3, ...
    offsets = sort_array(collect_list(when(condition, col("months_to_churn"))))
    return size(F.filter(offsets, lambda offset, index: offset == index + 1)).cast(
        "long"
    )


def compute_warning_lead_time(
    tenure: DataFrame, history: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count each cancelled customer's consecutive alert months immediately before the churn month."""
    level = alert_level(col("health_score"), col("logins_slope_3m"), settings)
    streaks = aggregate_by_customer(
        history.filter(col("months_to_churn") > 0),
        _count_consecutive_months(level != "healthy").alias("warning_months"),
        _count_consecutive_months(level == "high_risk").alias("high_risk_months"),
    )
    warning_months = col("warning_months")
    return (
        tenure.filter("is_churned")
        .join(streaks, "customer_id", "left")
        .select(
            "customer_id",
            "churn_date",
            null_to_zero(warning_months).alias("warning_months"),
            when(
                warning_months > 0,
                add_months(truncate_to_month("churn_date"), -warning_months),
            ).alias("first_warning_month"),
            null_to_zero("high_risk_months").alias("high_risk_months"),
        )
    )


def post_churn_usage(history: DataFrame) -> DataFrame:
    """Summarize and classify post-churn usage per customer. A zombie month has active users but zero logins."""
    is_zombie = (col("monthly_logins") == 0) & (col("active_users") > 0)
    usage_status = (
        when(col("n_active_months") > 0, "still_using")
        .when(col("n_zombie_months") > 0, "zombie")
        .otherwise("quiet")
    )
    return aggregate_by_customer(
        history.filter("is_post_churn"),
        count("*").alias("n_months"),
        count_if(has_logins()).alias("n_active_months"),
        sum_where(has_logins(), col("monthly_logins")).alias("total_logins"),
        F.max(when(has_logins(), col("usage_month"))).alias("last_active_month"),
        count_if(is_zombie).alias("n_zombie_months"),
        by=["churn_date"],
    ).withColumn("verdict", usage_status)


def rank_churn_reasons(
    lifecycle: DataFrame, settings: Settings = DEFAULT_SETTINGS, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` churn reasons per quarter, grouped case-insensitively, with the MRR lost to each."""
    churned = lifecycle.filter("is_churned").withColumn(
        "churn_quarter", quarter_label("churn_date")
    )
    reasons = churned.groupBy(
        "churn_quarter", lower("churn_reason").alias("reason")
    ).agg(
        count("*").alias("n_customers"),
        F.sum(plan_revenue("current_plan", settings)).alias("lost_mrr"),
    )
    # Free-text reasons have unbounded cardinality. Add the quarter total as a row that ranks first, so
    # each task can apply the top-N limit before the shuffle by quarter.
    quarter = col("churn_quarter")
    reason = col("reason")
    with_totals = reasons.groupingSets(
        [[quarter, reason], [quarter]], quarter, reason
    ).agg(
        grouping(reason).alias("is_total"),
        F.sum("n_customers").alias("n_customers"),
        F.sum("lost_mrr").alias("lost_mrr"),
    )
    rank_window = Window.partitionBy(quarter).orderBy(
        desc("is_total"), desc("n_customers"), reason
    )
    return (
        with_totals.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n + 1)
        .withColumn(
            "share", col("n_customers") / first("n_customers").over(rank_window)
        )
        .filter(col("place") > 1)
        .select(
            quarter,
            (col("place") - 1).alias("reason_rank"),
            reason,
            "n_customers",
            "share",
            "lost_mrr",
        )
    )
