"""Retention metrics: activity by cohort and age, monthly churn, and survival curves.

``months`` is the monthly fact or ``subscribed_months``. Both have one row per customer and month, so
a row count equals a distinct customer count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lag,
    last,
    lit,
    map_from_entries,
    product,
    sequence,
    struct,
    trunc,
    try_divide,
    try_element_at,
    when,
)

from holdfast.functions.dates import (
    add_months,
    month_diff,
    truncate_to_month,
    quarter_label,
)
from holdfast.functions.numbers import null_to_zero, round_half_up, sum_where
from holdfast.operators.activity import calendar_index, with_calendar_months
from holdfast.operators.frames import cumulative_window, union_all, unbounded_window
from holdfast.operators.marts import dim_calendar
from holdfast.settings import DEFAULT_SETTINGS, Settings

AGE = "months_since_signup"


def _signup_month() -> Column:
    # Derive it from the calendar month and age to avoid joining the largest table to customers.
    return add_months("calendar_month", -col(AGE))


def _count_active_customers(months: DataFrame, cohort_col: str) -> DataFrame:
    return months.groupBy(cohort_col, AGE).agg(
        count_if("is_active").alias("active_customers")
    )


def _compute_cohort_sizes(customers: DataFrame, cohort_expr: Column) -> DataFrame:
    return customers.groupBy(cohort_expr.alias("sized_cohort")).agg(
        count("*").alias("cohort_size")
    )


def _compute_retention_rates(
    active_counts: DataFrame, cohort_sizes: DataFrame, cohort_col: str
) -> DataFrame:
    rate = col("active_customers") / col("cohort_size")
    joined = active_counts.join(
        cohort_sizes, col(cohort_col).eqNullSafe(col("sized_cohort"))
    )
    return joined.select(
        cohort_col, AGE, "cohort_size", "active_customers", rate.alias("retention_rate")
    )


def compute_retention_by_cohort(
    customers: DataFrame, months: DataFrame, cohort_col: str, max_age: int = 12
) -> DataFrame:
    """Compute the active share of each cohort at each observed age. Both inputs must have ``cohort_col``.

    Null forms its own cohort. Cohort sizes include customers who have no usage or have not reached a given age.
    """
    return _compute_retention_rates(
        _count_active_customers(months.filter(col(AGE) <= max_age), cohort_col),
        _compute_cohort_sizes(customers, col(cohort_col)),
        cohort_col,
    )


def compute_monthly_cohort_sizes(customers: DataFrame) -> DataFrame:
    return _compute_cohort_sizes(customers, truncate_to_month("signup_date"))


def count_active_by_monthly_cohort(months: DataFrame) -> DataFrame:
    """Count active customers by signup month and age, omitting groups with none."""
    return _count_active_customers(
        months.filter("is_active").withColumn("cohort_month", _signup_month()),
        "cohort_month",
    )


def compute_monthly_retention_rates(
    active_counts: DataFrame, cohort_sizes: DataFrame
) -> DataFrame:
    """Sum any partial counts from ``count_active_by_monthly_cohort`` and divide by cohort size, to three decimals."""
    totals = active_counts.groupBy("cohort_month", AGE).agg(
        F.sum("active_customers").alias("active_customers")
    )
    return _compute_retention_rates(totals, cohort_sizes, "cohort_month").withColumn(
        "retention_rate", round_half_up(col("retention_rate"), 3)
    )


def cohort_retention(customers: DataFrame, months: DataFrame) -> DataFrame:
    """Compute retention by signup month for every age with at least one active customer."""
    return compute_monthly_retention_rates(
        count_active_by_monthly_cohort(months), compute_monthly_cohort_sizes(customers)
    )


def compute_quarterly_retention(
    customers: DataFrame, months: DataFrame, max_age: int = 12
) -> DataFrame:
    """Compute retention by signup quarter, including observed ages with no active customers."""
    return compute_retention_by_cohort(
        customers.withColumn("cohort", trunc("signup_date", "quarter")),
        months.withColumn("cohort", trunc(_signup_month(), "quarter")),
        "cohort",
        max_age,
    ).withColumn("cohort", quarter_label("cohort"))


def retention_matrix(retention: DataFrame, max_age: int = 12) -> DataFrame:
    """Pivot ``compute_quarterly_retention`` to one row per cohort and two columns per age; unobserved cells are null."""
    pivot_exprs = [
        F.max(when(col(AGE) == age, col(measure))).alias(f"{prefix}_{age}")
        for prefix, measure in (
            ("rate", "retention_rate"),
            ("active", "active_customers"),
        )
        for age in range(max_age + 1)
    ]
    return retention.groupBy("cohort", "cohort_size").agg(*pivot_exprs)


def retention_projection(
    retention: DataFrame, settings: Settings = DEFAULT_SETTINGS, max_age: int = 24
) -> DataFrame:
    """Project ``cohort_retention`` up to ``max_age`` using the chain-ladder method.

    Newer cohorts are assumed to follow the pooled age-to-age development factors of all older cohorts.
    """
    cohort_window = Window.partitionBy("cohort_month").orderBy(AGE)
    age_window = Window.partitionBy(AGE)
    is_projected = col("is_projected")
    observed = col("observed")
    development_factor = try_divide(
        F.sum(observed).over(age_window), F.sum("observed_before").over(age_window)
    )
    last_observed = last(observed, ignorenulls=True).over(
        cumulative_window(cohort_window)
    )
    cumulative_factor = product(when(is_projected, col("factor")).otherwise(1.0)).over(
        cumulative_window(cohort_window)
    )
    return (
        retention.filter(
            col("cohort_month").between(settings.calendar_start, settings.calendar_end)
        )
        .groupBy("cohort_month", "cohort_size")
        .agg(
            map_from_entries(collect_list(struct(AGE, "active_customers"))).alias(
                "active_at"
            )
        )
        .withColumn(AGE, explode(sequence(lit(0).cast("long"), lit(max_age))))
        .withColumn(
            "is_projected",
            col(AGE) > month_diff("cohort_month", lit(settings.calendar_end)),
        )
        .withColumn(
            "observed",
            when(~is_projected, null_to_zero(try_element_at("active_at", col(AGE)))),
        )
        .withColumn(
            "observed_before", when(~is_projected, lag(observed).over(cohort_window))
        )
        .withColumn("factor", coalesce(development_factor, lit(1.0)))
        .select(
            "cohort_month",
            AGE,
            "cohort_size",
            is_projected,
            (last_observed * cumulative_factor).alias("active_customers"),
        )
        .withColumn("retention_rate", col("active_customers") / col("cohort_size"))
    )


def monthly_churn_rate(
    tenure: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count opening, new, churned and closing customers per calendar month, with the churn rate of opening customers."""
    signup_date = col("signup_date")
    churn_date = col("churn_date")
    span_counts = (
        tenure.filter(coalesce(churn_date, signup_date) >= signup_date)
        .groupBy(
            calendar_index(signup_date, settings).alias("first"),
            calendar_index(churn_date, settings).alias("last"),
        )
        .count()
    )
    span_months = with_calendar_months(span_counts, col("first"), col("last"), settings)
    is_signup_month = col("month_index") == col("first")
    is_churn_month = col("month_index") == col("last")
    opening, new, churned = (
        sum_where(condition, col("count"))
        for condition in (~is_signup_month, is_signup_month, is_churn_month)
    )
    return (
        union_all([span_months, dim_calendar(tenure.sparkSession, settings)])
        .groupBy("calendar_month")
        .agg(
            opening.alias("opening_customers"),
            new.alias("new_customers"),
            churned.alias("churned_customers"),
            (opening + new - churned).alias("closing_customers"),
            try_divide(
                sum_where(~is_signup_month & is_churn_month, col("count")), opening
            ).alias("churn_rate"),
        )
    )


def compute_survival_curves(tenure: DataFrame, by: str) -> DataFrame:
    """Compute the Kaplan-Meier survival probability at each age, for each value of ``by``.

    Retained customers are right-censored at their current age and count as at risk only up to that age.
    """
    lifetime = col("lifetime_months")
    age = col(AGE)
    lifetime_window = Window.partitionBy(by).orderBy(lifetime)
    n_exits = col("n_churned") + col("n_censored")
    n_at_risk = (
        F.sum(n_exits).over(unbounded_window(lifetime_window))
        - F.sum(n_exits).over(cumulative_window(lifetime_window))
        + n_exits
    )
    conditional_survival = 1 - col("n_churned") / col("n_at_risk")
    return (
        tenure.filter(lifetime >= 0)
        .groupBy(by, lifetime)
        .agg(
            count_if("is_churned").alias("n_churned"),
            count_if(~col("is_churned")).alias("n_censored"),
        )
        .withColumns(
            {
                "n_at_risk": n_at_risk,
                "first_age": lag(lifetime, 1, -1).over(lifetime_window) + 1,
            }
        )
        .withColumn(AGE, explode(sequence("first_age", lifetime)))
        .select(
            by,
            age,
            "n_at_risk",
            *(
                null_to_zero(when(age == lifetime, col(name))).alias(name)
                for name in ("n_churned", "n_censored")
            ),
        )
        .withColumn(
            "survival",
            product(conditional_survival).over(
                cumulative_window(Window.partitionBy(by).orderBy(age))
            ),
        )
    )
