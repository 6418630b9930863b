"""Customer engagement metrics: inactivity spells, metering coverage and usage by plan."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from holdfast.functions.dates import add_months, month_diff, truncate_to_month
from holdfast.functions.numbers import null_to_zero, sum_where
from holdfast.functions.pricing import is_plan_change, plan_rank
from holdfast.operators.activity import calendar_index
from holdfast.operators.frames import (
    cluster_by_customer,
    customer_window,
    cumulative_window,
    union_all,
    unbounded_window,
)
from holdfast.operators.marts import dim_calendar
from holdfast.operators.usage import has_logins, monthly_logins
from holdfast.settings import DEFAULT_SETTINGS, Settings

CHANGES_PER_BLOCK = 10_000


def inactivity_spells(
    customer_months: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each run of ``subscribed_months`` without logins, up to the last usage month, with its outcome."""
    month = col("calendar_month")
    inactive_months = customer_months.filter(
        ~col("is_active") & (month <= col("last_usage_month"))
    ).select(
        "customer_id",
        month,
        "is_measured",
        "is_churned",
        least("last_usage_month", "churn_date", lit(settings.calendar_end)).alias(
            "observed_until"
        ),
    )
    # Gaps and islands: month index minus row number is constant within a run of consecutive months.
    spell_id = calendar_index(month, settings) - row_number().over(
        customer_window(month)
    )
    outcome = (
        when(month_diff(F.max(month), "observed_until") > 0, "returned")
        .when(col("is_churned"), "churned")
        .otherwise("open")
    )
    return (
        cluster_by_customer(inactive_months)
        .withColumn("spell", spell_id)
        .groupBy("customer_id", "spell", "is_churned", "observed_until")
        .agg(
            F.min(month).alias("first_month"),
            F.max(month).alias("last_month"),
            count("*").alias("n_months"),
            count_if(~col("is_measured")).alias("n_unmeasured"),
            outcome.alias("outcome"),
        )
        .drop("spell", "is_churned", "observed_until")
    )


def compute_reactivation_rates(
    spells: DataFrame, customers: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the probability that a previously active customer eventually reactivates, by months of inactivity.

    Only ``inactivity_spells`` that follow an active month are included. Spells with no measured month may be tracking
    gaps, so they are reported only in ``n_unmeasured``. Open spells extend to the end of the calendar and are
    right-censored there. ``return_rate`` is the Aalen-Johansen estimate, with cancellation as the competing risk.
    """
    outcome, length, idle_months, is_measured = (
        col(name) for name in ("outcome", "length", "idle_months", "is_measured")
    )
    first_observed = greatest(
        truncate_to_month("signup_date"), lit(settings.calendar_start)
    )
    censored_length = month_diff("first_month", lit(settings.calendar_end)) + 1

    def count_spells(condition: Column) -> Column:
        return sum_where(is_measured & condition, col("count"))

    def hazard(outcome_name: str) -> Column:
        at_risk = count_spells((outcome != "open") | (idle_months < length))
        return null_to_zero(
            try_divide(
                count_spells((outcome == outcome_name) & (idle_months == length)),
                at_risk,
            )
        )

    life_table = (
        spells.join(customers.select("customer_id", "signup_date"), "customer_id")
        .filter(col("first_month") > first_observed)
        .groupBy(
            outcome,
            when(outcome == "open", censored_length)
            .otherwise(col("n_months"))
            .alias("length"),
            (col("n_unmeasured") < col("n_months")).alias("is_measured"),
        )
        .count()
        .withColumn("idle_months", explode(sequence(lit(1), length)))
        .groupBy(idle_months)
        .agg(
            count_spells(lit(True)).alias("n_spells"),
            *(
                count_spells(outcome == name).alias(f"n_{name}")
                for name in ("returned", "churned", "open")
            ),
            sum_where(~is_measured, col("count")).alias("n_unmeasured"),
            struct(
                hazard("returned").alias("returns"), hazard("churned").alias("cancels")
            ).alias("hazards"),
        )
    )
    # Backward recursion from the longest duration: P(return) = P(return now) + P(stay idle) * P(return later).
    return_rate = aggregate(
        collect_list("hazards").over(
            cumulative_window(Window.orderBy(idle_months.desc()))
        ),
        lit(0.0),
        lambda acc, hazards: hazards["returns"]
        + (1 - hazards["returns"] - hazards["cancels"]) * acc,
    )
    return life_table.withColumn(
        "return_rate", when(col("n_spells") > 0, return_rate)
    ).drop("hazards")


def usage_coverage(
    customer_months: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count ``subscribed_months`` per calendar month by status: unmetered, tracking gap, idle or active."""
    is_metered = col("is_metered")
    is_measured = col("is_measured")
    is_active = col("is_active")
    return (
        union_all(
            [customer_months, dim_calendar(customer_months.sparkSession, settings)]
        )
        .groupBy("calendar_month")
        .agg(
            count(is_metered).alias("n_expected"),
            count_if(~is_metered).alias("n_missing"),
            count_if(is_metered & ~is_measured).alias("n_gap"),
            count_if(is_measured & ~is_active).alias("n_idle"),
            count_if(is_active).alias("n_active"),
        )
        .withColumn(
            "coverage", try_divide(col("n_idle") + col("n_active"), "n_expected")
        )
    )


def compare_plan_change_usage(
    fact_event: DataFrame, usage: DataFrame, window_months: int = 3
) -> DataFrame:
    """Compare mean logins in staged ``usage`` over the ``window_months`` before and after each plan change.

    Post-churn changes are excluded. Changes for the same customer and month share their means, which are
    computed once per block of ``CHANGES_PER_BLOCK`` events to spread a high-volume customer's join across tasks.
    """
    is_eligible = (
        isnotnull("customer_id")
        & isnotnull("event_date")
        & ~col("is_event_after_churn")
    )
    join_keys = ["customer_id", "event_month", "block"]
    changes = fact_event.filter(is_plan_change() & is_eligible).withColumns(
        {
            "event_month": truncate_to_month("event_date"),
            "block": floor(col("customer_event_seq") / CHANGES_PER_BLOCK),
        }
    )
    offset = col("distance")
    logins_before, logins_after = (
        when(condition, col("monthly_logins")) for condition in (offset < 0, offset > 0)
    )
    mean_logins = (
        changes.select(*join_keys)
        .distinct()
        .withColumn(
            "distance",
            explode(lit([*range(-window_months, 0), *range(1, window_months + 1)])),
        )
        .withColumn("usage_month", add_months("event_month", offset))
        .join(monthly_logins(usage), ["customer_id", "usage_month"])
        .groupBy(*join_keys)
        .agg(
            count(logins_before).alias("n_before"),
            count(logins_after).alias("n_after"),
            avg(logins_before).alias("logins_before"),
            avg(logins_after).alias("logins_after"),
        )
    )
    return changes.join(mean_logins, join_keys, "left").select(
        "customer_id",
        "customer_event_seq",
        "event_id",
        "event_date",
        "derived_direction",
        null_to_zero("n_before").alias("n_before"),
        null_to_zero("n_after").alias("n_after"),
        "logins_before",
        "logins_after",
        try_divide("logins_after", "logins_before").alias("usage_ratio"),
    )


def get_recent_peak_seats(
    lifecycle: DataFrame,
    usage: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    lookback_months: int = 3,
) -> DataFrame:
    """Return peak ``users`` for each non-churned customer on a known plan.

    Only months with logins in the last ``lookback_months`` are considered.
    """
    is_recent = col("usage_month").between(
        settings.months_before_end(lookback_months - 1), settings.calendar_end
    )
    peak_users = (
        usage.filter(is_recent & has_logins())
        .groupBy("customer_id")
        .agg(F.max("active_users").alias("users"))
    )
    return (
        lifecycle.filter(~col("is_churned"))
        .select("customer_id", plan_rank("current_plan", settings).alias("plan_rank"))
        .join(peak_users, "customer_id")
        .dropna()
    )


def assess_plan_fit(
    seats: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return customers from ``get_recent_peak_seats`` who better fit an adjacent plan, with the MRR impact.

    A customer is "outgrown" if their user count exceeds the median of the next higher plan, and otherwise
    "overpaying" if it is below the median of the next lower plan. ``seats`` is read twice.
    """
    rank = col("plan_rank")
    users = col("users")
    window = Window.partitionBy("plan_rank").orderBy("users")
    # A histogram gives the exact median without sorting all of a plan's customers in one task.
    medians = (
        seats.groupBy(rank, users)
        .count()
        .withColumn(
            "is_upper_half",
            2 * F.sum("count").over(cumulative_window(window))
            >= F.sum("count").over(unbounded_window(window)),
        )
        .filter("is_upper_half")
        .agg(
            array(
                *(
                    F.min(when(rank == index + 1, users))
                    for index in range(len(settings.plans))
                )
            )
        )
    )
    rank_delta = when(users > get("medians", rank), 1).when(
        users < get("medians", rank - 2), -1
    )
    plan_names = lit(list(settings.prices))
    prices = lit(list(settings.prices.values()))
    current_index = rank - 1
    target_index = rank - 1 + col("step")
    return (
        seats.withColumn("medians", medians.scalar())
        .withColumn("step", rank_delta)
        .filter(isnotnull("step"))
        .select(
            "customer_id",
            when(col("step") > 0, "outgrown").otherwise("overpaying").alias("verdict"),
            get(plan_names, current_index).alias("plan"),
            get(plan_names, target_index).alias("fitting_plan"),
            users,
            get("medians", target_index).alias("fitting_plan_users"),
            (get(prices, target_index) - get(prices, current_index)).alias(
                "mrr_at_stake"
            ),
        )
    )
