"""Plan hierarchy and pricing expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lower, when

from holdfast.functions.numbers import null_to_zero
from holdfast.functions.text import map_lookup
from holdfast.settings import DEFAULT_SETTINGS, Settings

PLAN_CHANGES = ("upgrade", "downgrade")
EVENT_TYPES = (*PLAN_CHANGES, "cancellation")


def plan_rank(plan: Column | str, settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Look up the plan's 1-based rank (case-insensitive). Return null for an unknown plan."""
    return map_lookup(
        lower(plan),
        {name.lower(): rank for rank, name in enumerate(settings.prices, 1)},
    )


def list_price(plan: Column | str, settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Look up the plan's price (case-sensitive, as in the revenue ledger). Return null if there is no match."""
    return map_lookup(plan, settings.prices)


def plan_revenue(plan: Column | str, settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Look up the plan's revenue per customer (case-insensitive). Return 0 for an unknown plan."""
    return null_to_zero(
        map_lookup(lower(plan), {name.lower(): price for name, price in settings.plans})
    )


def mrr_delta(from_price: Column, to_price: Column) -> Column:
    """Return the change in monthly recurring revenue. Null ``to_price`` counts as 0; null ``from_price`` gives null."""
    return null_to_zero(to_price) - from_price


def derive_direction(event_type: Column, from_rank: Column, to_rank: Column) -> Column:
    """Derive an event's direction from its plan ranks. Only cancellations are identified by ``event_type``."""
    return (
        when(event_type == "cancellation", "cancellation")
        .when(to_rank > from_rank, "upgrade")
        .when(to_rank < from_rank, "downgrade")
        .otherwise("no_change")
    )


def is_cancellation() -> Column:
    """Match staged cancellation events. Using ``event_type`` instead of the direction avoids reading and ranking plans."""
    return col("event_type").eqNullSafe("cancellation")


def is_plan_change() -> Column:
    return col("derived_direction").isin(*PLAN_CHANGES)
