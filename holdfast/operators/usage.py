"""Monthly usage as a time series per customer: deduplicated readings, login trend and health score.

Usage is by far the largest input, and a faulty meter can skew it heavily. It is therefore deduplicated to one
row per customer and month first. After that, all windows in this module share one shuffle and one sort.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    nullif,
    struct,
    try_divide,
    when,
)

from holdfast.functions.dates import month_diff, truncate_to_month
from holdfast.functions.numbers import sum_columns, clamp, null_to_zero, round_half_up
from holdfast.operators.frames import (
    CUSTOMER_HASH,
    cluster_for_join,
    cluster_with_customers,
    customer_window,
    aggregate_by_customer,
    aggregate_by_customer_and_date,
    union_all,
    unbounded_window,
)
from holdfast.operators.skew import build_hot_key_condition
from holdfast.settings import DEFAULT_SETTINGS, Settings

# Listed in order of precedence for deduplicating readings of the same month.
COUNTERS = ("monthly_logins", "active_users", "support_tickets")
HEALTH_TERMS = ("login_term", "seat_term", "support_term")


def customer_month_window() -> WindowSpec:
    """Return a per-customer window over ``build_usage_timeline`` rows, ordered by ascending month."""
    return customer_window("usage_month")


def has_logins() -> Column:
    """Return the active-month predicate. It ignores users because meters often report one on abandoned accounts."""
    return col("monthly_logins") > 0


def dedupe_readings(usage: DataFrame) -> DataFrame:
    """Deduplicate staged usage by customer and month. Counters only increase, so the maximum reading is final."""
    return _with_counters(
        aggregate_by_customer_and_date(
            _drop_null_keys(usage), "usage_month", _max_reading()
        )
    )


def dedupe_and_cluster_readings(
    usage: DataFrame, *previous_readings: DataFrame
) -> DataFrame:
    """Deduplicate readings and cluster by customer, sharing one shuffle and sort with ``build_usage_timeline``.

    Only hot keys are pre-aggregated with ``dedupe_readings``. Detecting them triggers an eager scan.
    Any ``previous_readings`` are merged in; they are already deduplicated, so they are not scanned for hot keys.
    """
    valid_usage = _drop_null_keys(usage)
    is_hot_key = build_hot_key_condition(valid_usage, "customer_id", nulls=False)
    combined = union_all(
        [
            valid_usage.filter(~is_hot_key),
            dedupe_readings(valid_usage.filter(is_hot_key)),
            *previous_readings,
        ]
    )
    clustered = cluster_for_join(
        combined.select("customer_id", "usage_month", *COUNTERS)
    )
    return _with_counters(
        clustered.groupBy(CUSTOMER_HASH, "customer_id", "usage_month").agg(
            _max_reading()
        )
    )


def _drop_null_keys(usage: DataFrame) -> DataFrame:
    return usage.filter(isnotnull("customer_id") & isnotnull("usage_month"))


def _max_reading() -> Column:
    return F.max(struct(*COUNTERS)).alias("reading")


def _with_counters(monthly_usage: DataFrame) -> DataFrame:
    return monthly_usage.select(
        *monthly_usage.drop("reading").columns,
        "reading.monthly_logins",
        isnull("reading.monthly_logins").alias("is_login_gap"),
        "reading.active_users",
        "reading.support_tickets",
    )


def monthly_logins(usage: DataFrame) -> DataFrame:
    """Return only the non-null login counts of ``dedupe_readings``. This is cheaper, as one counter needs no sort."""
    valid_usage = usage.dropna(subset=["customer_id", "usage_month", "monthly_logins"])
    return valid_usage.groupBy("customer_id", "usage_month").agg(
        F.max("monthly_logins").alias("monthly_logins")
    )


def build_usage_timeline(readings: DataFrame, customers: DataFrame) -> DataFrame:
    """Join deduplicated readings to known customers, adding the customer columns and months since signup."""
    timeline = cluster_with_customers(readings, customers)
    return timeline.withColumn(
        "months_since_signup", month_diff("signup_date", "usage_month")
    )


def login_slope(window_size: int, skip_gaps: bool) -> Column:
    """Compute the change in logins per month over a customer's last ``window_size`` rows.

    The result is null with fewer than two non-null login counts. With ``skip_gaps`` it is the least-squares
    slope over the non-null months. Without it, months with a tracking gap still contribute to the sums
    over x. The marts are defined that way, although it can flip the sign of a trend that spans a gap.
    """
    xs = [
        lag("months_since_signup", offset).over(customer_month_window())
        for offset in range(1, window_size)
    ]
    ys = [
        lag("monthly_logins", offset).over(customer_month_window())
        for offset in range(1, window_size)
    ]
    points = list(zip([col("months_since_signup"), *xs], [col("monthly_logins"), *ys]))
    if skip_gaps:
        points = [(when(y.isNotNull(), x), y) for x, y in points]

    n = sum_columns(y.isNotNull().cast("long") for _, y in points)
    sum_x = sum_columns(null_to_zero(x) for x, _ in points)
    sum_y = sum_columns(null_to_zero(y.cast("long")) for _, y in points)
    sum_xx = sum_columns(null_to_zero(x * x) for x, _ in points)
    sum_xy = sum_columns(null_to_zero(x * y) for x, y in points)
    return when(
        n >= 2, try_divide(n * sum_xy - sum_x * sum_y, n * sum_xx - sum_x * sum_x)
    )


def baseline_columns(settings: Settings = DEFAULT_SETTINGS) -> dict[str, Column]:
    """Return each customer's mean logins and users over baseline months with login data. A mean of 0 becomes null."""
    is_baseline_month = col("months_since_signup").between(
        *settings.baseline_ages
    ) & isnotnull("monthly_logins")

    def compute_baseline(counter: str) -> Column:
        return nullif(
            avg(when(is_baseline_month, col(counter))).over(
                unbounded_window(customer_month_window())
            ),
            lit(0.0),
        )

    return {
        "baseline_logins": compute_baseline("monthly_logins"),
        "baseline_users": compute_baseline("active_users"),
    }


def with_health_score(
    monthly_usage: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add the three health terms and the score from 0 to 100 to rows that have ``baseline_columns``.

    Customers are scored against their own baseline, so small accounts are not penalized for their size.
    """
    logins, users, tickets = (col(counter) for counter in COUNTERS)
    is_scorable = (
        logins.isNotNull() & isnotnull("baseline_logins") & isnotnull("baseline_users")
    )
    terms = {
        "login_term": clamp(logins / col("baseline_logins"), 0.0, 1.0),
        "seat_term": clamp(users / col("baseline_users"), 0.0, 1.0),
        "support_term": greatest(
            1.0 - settings.ticket_penalty * try_divide(tickets, users), lit(0.0)
        ),
    }
    weights = (settings.login_weight, settings.seat_weight, settings.support_weight)
    score = 100.0 * sum_columns(
        weight * col(term) for weight, term in zip(weights, HEALTH_TERMS)
    )
    return monthly_usage.withColumns(
        {name: when(is_scorable, term) for name, term in terms.items()}
    ).withColumn("health_score", round_half_up(score, 1))


def score_usage(
    readings: DataFrame, customers: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the usage timeline with login trend, baselines, health score and the month of the previous reading."""
    timeline = build_usage_timeline(readings, customers).withColumns(
        {
            "previous_month": lag("usage_month").over(customer_month_window()),
            "logins_slope_3m": login_slope(
                settings.trend_readings, settings.trend_skips_gaps
            ),
            **baseline_columns(settings),
        }
    )
    return with_health_score(timeline, settings)


def usage_history(
    readings: DataFrame, tenure: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Extend ``score_usage`` with churn-relative columns. Months before signup and after churn are kept.

    ``is_churn_month`` and ``months_to_churn`` are null for a customer who never churned.
    """
    month = col("usage_month")
    churn_month = truncate_to_month("churn_date")
    return score_usage(readings, tenure, settings).withColumns(
        {
            "months_to_churn": month_diff(month, "churn_date"),
            "is_churn_month": month == churn_month,
            "is_post_churn": coalesce(month > churn_month, lit(False)),
        }
    )


def select_customer_month_usage(history: DataFrame) -> DataFrame:
    """Select the published columns of ``usage_history``."""
    return history.select(
        "customer_id",
        "usage_month",
        "months_since_signup",
        *COUNTERS,
        "is_login_gap",
        "churn_date",
        "is_churned",
        "is_churn_month",
        "is_post_churn",
        "baseline_logins",
        "logins_slope_3m",
        "health_score",
    )


def latest_usage_aggregates() -> list[Column]:
    """Return aggregates for the latest month, its score and trend (even if null), and the last active month."""
    return [
        F.max("usage_month").alias("latest_month"),
        max_by("health_score", "usage_month").alias("latest_health_score"),
        max_by("logins_slope_3m", "usage_month").alias("latest_logins_slope_3m"),
        F.max(when(has_logins(), col("usage_month"))).alias("last_active_month"),
    ]


def latest_usage(scored: DataFrame) -> DataFrame:
    """Compute ``latest_usage_aggregates`` per customer. Grouping by ID alone lets Spark prune a join that uses none."""
    return scored.groupBy("customer_id").agg(*latest_usage_aggregates())


def with_activity_recency(latest: DataFrame) -> DataFrame:
    """Add months of inactivity to ``latest_usage``, relative to the latest month in the data rather than today."""
    max_month = latest.agg(F.max("latest_month")).scalar()
    return latest.withColumn(
        "months_since_last_active", month_diff("last_active_month", max_month)
    )


def select_carryover_readings(
    readings: DataFrame, customers: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Collect the ``readings`` needed per customer to incrementally score the months after ``settled_through``.

    ``settled_through`` is the last month in the calendar with a reading. The carry-over includes the baseline months,
    the last active month, the latest trend window and any later readings. While a customer's baseline is incomplete,
    a new reading changes all their scores, so no month is final and all readings are carried over.
    """
    month = col("usage_month")
    age = col("months_since_signup")
    settled_through = col("settled_through")
    can_finalize = (month <= settings.calendar_end) & (
        age.isNull() | (age >= settings.baseline_ages[1])
    )
    is_carryover = (
        age.between(*settings.baseline_ages)
        | (
            month
            == F.max(when(has_logins(), month)).over(
                unbounded_window(customer_month_window())
            )
        )
        | coalesce(
            lead(month, settings.trend_readings).over(customer_month_window())
            > settled_through,
            lit(True),
        )
    )
    carryover = (
        build_usage_timeline(readings, customers)
        .withColumn(
            "settled_through",
            F.max(when(can_finalize, month)).over(
                unbounded_window(customer_month_window())
            ),
        )
        .withColumn("is_carried", is_carryover)
        .filter("is_carried")
    )
    return aggregate_by_customer(
        carryover,
        collect_list(struct(month, *COUNTERS)).alias("readings"),
        by=["settled_through"],
    )
