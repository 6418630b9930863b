"""Monthly recurring revenue (MRR) as a ledger of signups and billing events.

The ledger is built in two steps. *Movements* count plan transitions per customer and day, without
amounts. *Entries* are movements with prices applied. Alternative prices or plan spellings can therefore
be evaluated on a small table of monthly movements without rescanning the events.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    greatest,
    initcap,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)

from holdfast.functions.dates import month_label, truncate_to_month
from holdfast.functions.numbers import sum_columns, null_to_zero, sum_where
from holdfast.functions.pricing import mrr_delta, plan_revenue
from holdfast.functions.text import map_lookup
from holdfast.operators.frames import (
    cluster_by_customer,
    customer_window,
    cumulative_window,
    union_all,
)
from holdfast.operators.marts import with_prices
from holdfast.operators.staging import EVENT_PLANS
from holdfast.settings import DEFAULT_SETTINGS, Settings

MOVEMENT_BY_DIRECTION = {
    "upgrade": "expansion",
    "downgrade": "contraction",
    "cancellation": "churn_loss",
}
MOVEMENTS = ("new", *MOVEMENT_BY_DIRECTION.values())


def build_signup_movements(customers: DataFrame) -> DataFrame:
    """Build one movement per customer, from no plan to the initial plan."""
    return customers.select(
        "customer_id",
        col("signup_date").alias("entry_date"),
        lit("new").alias("movement"),
        lit(None).cast("string").alias("plan_from"),
        col("initial_plan").alias("plan_to"),
        lit(1).cast("long").alias("n_moves"),
    )


def _to_movements(events: DataFrame) -> DataFrame:
    return events.filter(
        col("derived_direction").isin(*MOVEMENT_BY_DIRECTION)
    ).withColumns(
        {
            "entry_date": col("event_date"),
            "movement": map_lookup("derived_direction", MOVEMENT_BY_DIRECTION),
        }
    )


def build_event_movements(events: DataFrame) -> DataFrame:
    """Count the staged events that affect MRR, per customer, day and plan transition."""
    grouped = _to_movements(events).groupBy(
        "customer_id", "entry_date", "movement", *EVENT_PLANS
    )
    return grouped.agg(count("*").alias("n_moves"))


def drop_movements_after_churn(movements: DataFrame, customers: DataFrame) -> DataFrame:
    """Drop post-churn and undated ``build_event_movements`` rows for known customers who have cancelled."""
    known_customers = customers.select("customer_id", lit(True).alias("is_known"))
    is_churn = col("is_known") & (col("movement") == "churn_loss")
    return (
        cluster_by_customer(movements)
        .join(known_customers, "customer_id", "left")
        .withColumn(
            "churn_date",
            F.min(when(is_churn, col("entry_date"))).over(customer_window()),
        )
        .filter(isnull("churn_date") | (col("entry_date") <= col("churn_date")))
        .select(*movements.columns)
    )


def booked_moves(customers: DataFrame, events: DataFrame) -> DataFrame:
    """Build all ledger movements from staged customers and events."""
    return union_all(
        [
            build_signup_movements(customers),
            drop_movements_after_churn(build_event_movements(events), customers),
        ]
    )


def aggregate_monthly_movements(movements: DataFrame) -> DataFrame:
    """Sum movement counts by month, type and plan transition, excluding undated movements."""
    return (
        movements.filter(isnotnull("entry_date"))
        .groupBy(
            truncate_to_month("entry_date").alias("entry_date"),
            "movement",
            *EVENT_PLANS
        )
        .agg(F.sum("n_moves").alias("n_moves"))
    )


def _entries(priced_movements: DataFrame) -> DataFrame:
    movement = col("movement")
    delta = col("mrr_delta")
    new_price = col("plan_to_price")
    unit_amount = (
        when(movement == "new", new_price)
        .when(movement == "expansion", greatest(delta, lit(0)))
        .when(movement == "contraction", least(delta, lit(0)))
        .otherwise(delta)
    )
    has_entry = (movement != "new") | new_price.isNotNull()
    return priced_movements.filter(has_entry).withColumn(
        "amount", unit_amount * col("n_moves")
    )


def ledger_entries(
    movements: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Convert movements to ledger entries with an ``amount`` at list prices.

    A signup on an unpriced plan produces no entry. An upgrade never lowers revenue and a downgrade never
    raises it. The cancellation of an unpriced plan has a null amount.
    """
    return _entries(with_prices(movements, settings))


def ledger_entries_from_marts(
    dim_customer: DataFrame, fact_event: DataFrame, dim_plan: DataFrame
) -> DataFrame:
    """Build ledger entries from the stored marts, at the prices the marts were built with."""
    prices = dim_plan.select(
        col("plan").alias("plan_to"),
        col("assumed_monthly_price").alias("plan_to_price"),
    )
    event_movements = _to_movements(
        fact_event.filter(~col("is_event_after_churn"))
    ).withColumn("n_moves", lit(1))
    return _entries(
        union_all(
            [
                build_signup_movements(dim_customer).join(prices, "plan_to"),
                event_movements,
            ]
        )
    )


def aggregate_mrr_movements(entries: DataFrame) -> DataFrame:
    """Sum the MRR change by month and movement type. Undated entries are grouped under a null month."""
    return (
        entries.groupBy(truncate_to_month("entry_date").alias("month"), "movement")
        .agg(F.sum("amount").alias("mrr_change"))
        .withColumn("month", month_label("month"))
    )


def _aggregate_by_month(
    entries: DataFrame, aggregates: Sequence[Column], by: Sequence[str] = ()
) -> DataFrame:
    monthly_totals = entries.groupBy(
        *by, truncate_to_month("entry_date").alias("month")
    ).agg(*aggregates)
    return monthly_totals.filter(isnotnull("month")).withColumn(
        "month", month_label("month")
    )


def _movement_totals(condition: Column) -> list[Column]:
    return [
        sum_where(condition & (col("movement") == name), col("amount")).alias(name)
        for name in MOVEMENTS
    ]


def _net_mrr_change(prefix: str = "") -> Column:
    return sum_columns(col(prefix + name) for name in MOVEMENTS)


def _running_total(net_change: Column, by: Sequence[str] = ()) -> Column:
    # The input is already at monthly grain, so the window is small even when unpartitioned.
    return F.sum(net_change).over(
        cumulative_window(Window.partitionBy(*by).orderBy("month"))
    )


def mrr_waterfall(entries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the four movement totals and ending MRR for each ``by`` group and month with a dated entry."""
    return _aggregate_by_month(entries, _movement_totals(lit(True)), by).withColumn(
        "ending_mrr", _running_total(_net_mrr_change(), by)
    )


def build_normalized_waterfall(
    movements: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the waterfall with normalized plan casing, and report the error in the unnormalized ending MRR."""
    is_repaired = col("is_repaired")
    casing_variants = (
        aggregate_monthly_movements(movements)
        .withColumn("is_repaired", explode(lit([True, False])))
        .withColumns(
            {
                plan_col: when(is_repaired, initcap(plan_col)).otherwise(col(plan_col))
                for plan_col in EVENT_PLANS
            }
        )
    )
    totals = [
        *_movement_totals(is_repaired),
        sum_where(~is_repaired, col("amount")).alias("unrepaired_net"),
    ]
    return (
        _aggregate_by_month(ledger_entries(casing_variants, settings), totals)
        .withColumns(
            {
                "ending_mrr": _running_total(_net_mrr_change()),
                "unrepaired_ending_mrr": _running_total(col("unrepaired_net")),
            }
        )
        .withColumn("casing_error", col("unrepaired_ending_mrr") - col("ending_mrr"))
        .drop("unrepaired_net")
    )


def build_price_scenarios(
    monthly_movements: DataFrame, price_lists: DataFrame
) -> DataFrame:
    """Build a waterfall per price list from the output of ``aggregate_monthly_movements``, which is read twice.

    If a price list has duplicate rows for a plan, the highest price is used.
    """
    prices = (
        price_lists.filter(isnotnull("assumed_monthly_price"))
        .groupBy("price_list", "plan")
        .agg(F.max("assumed_monthly_price").cast("long").alias("price"))
    )
    is_signup = col("movement") == "new"
    # Inner join on the starting plan: a movement contributes no MRR under a price list that lacks it.
    priced_movements = (
        monthly_movements.withColumn(
            "starts_on", when(is_signup, col("plan_to")).otherwise(col("plan_from"))
        )
        .join(prices.toDF("price_list", "starts_on", "plan_from_price"), "starts_on")
        .join(
            prices.toDF("price_list", "plan_to", "plan_to_price"),
            ["price_list", "plan_to"],
            "left",
        )
        .withColumn(
            "mrr_delta", mrr_delta(col("plan_from_price"), col("plan_to_price"))
        )
    )
    # Add placeholder rows so that every month with events still appears under each price list.
    event_months = (
        monthly_movements.filter(~is_signup).agg(collect_set("entry_date")).scalar()
    )
    placeholders = (
        price_lists.select("price_list")
        .distinct()
        .withColumn("event_months", event_months)
    )
    placeholders = placeholders.select(
        "price_list", explode("event_months").alias("entry_date")
    )
    return mrr_waterfall(
        union_all([_entries(priced_movements), placeholders]), by=["price_list"]
    )


def compute_restatement(published: DataFrame, restated: DataFrame) -> DataFrame:
    """Compare published and restated ledger entries by month."""
    entries = union_all(
        [
            published.withColumn("is_published", lit(True)),
            restated.withColumn("is_published", lit(False)),
        ]
    )
    version_totals = [
        struct(*_movement_totals(col("is_published"))).alias("published"),
        struct(*_movement_totals(~col("is_published"))).alias("restated"),
    ]
    return _aggregate_by_month(entries, version_totals).select(
        "month",
        _net_mrr_change("published.").alias("published_net"),
        _net_mrr_change("restated.").alias("restated_net"),
        _running_total(_net_mrr_change("published.")).alias("published_ending_mrr"),
        _running_total(_net_mrr_change("restated.")).alias("restated_ending_mrr"),
        (col("published") != col("restated")).alias("is_restated"),
    )


def find_reconciliation_mismatches(
    entries: DataFrame, lifecycle: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return customers whose ledger balance differs from their current plan's price (zero if churned or unknown)."""
    balances = (
        entries.filter(isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(F.sum("amount").alias("balance"))
    )
    is_churned = col("is_churned")
    status = (
        when(is_churned, "churned").when(~is_churned, "subscribed").otherwise("unknown")
    )
    return (
        lifecycle.join(balances, "customer_id", "full")
        .select(
            "customer_id",
            status.alias("customer_status"),
            null_to_zero("balance").alias("ledger_mrr"),
            null_to_zero(when(~is_churned, plan_revenue("current_plan", settings)))
            .cast("long")
            .alias("plan_mrr"),
        )
        .withColumn("difference", col("ledger_mrr") - col("plan_mrr"))
        .filter(col("difference") != 0)
    )
