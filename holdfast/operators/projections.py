"""Revenue projections using Markov chains.

Spark counts monthly state transitions across all customers. The resulting matrix has a few rows per
plan regardless of data volume, and is solved on the driver with NumPy.
"""

from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, posexplode, try_divide

from holdfast.functions.text import map_lookup
from holdfast.operators.frames import create_literal_df, union_all
from holdfast.settings import DEFAULT_SETTINGS, Settings

CHURNED = "churned"


def _filter_paid_months(billed_months: DataFrame) -> DataFrame:
    return billed_months.filter(col("mrr") > 0)


def _is_last_month(settings: Settings) -> Column:
    return col("calendar_month") == settings.calendar_end


def _plan_index(plan_col: str, settings: Settings) -> Column:
    return map_lookup(
        plan_col, {name: index for index, name in enumerate(settings.prices)}
    )


def build_transition_matrix(
    billed_months: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate monthly plan-to-plan and plan-to-churn transition probabilities from ``explode_billed_months``.

    A plan with no observed transitions is treated as an absorbing state.
    """
    transitions = (
        _filter_paid_months(billed_months)
        .filter(~_is_last_month(settings))
        .select(
            col("plan").alias("from_plan"),
            coalesce("next_plan", lit(CHURNED)).alias("to_state"),
            "mrr",
        )
    )
    state_pairs = product(settings.prices, [*settings.prices, CHURNED])
    observed_probability = try_divide(
        "n_moves", F.sum("n_moves").over(Window.partitionBy("from_plan"))
    )
    default_probability = (col("from_plan") == col("to_state")).cast("double")
    return (
        union_all(
            [
                transitions,
                create_literal_df(
                    billed_months.sparkSession, state_pairs, "from_plan", "to_state"
                ),
            ]
        )
        .groupBy("from_plan", "to_state")
        .agg(F.count("mrr").alias("n_moves"))
        .withColumn("probability", coalesce(observed_probability, default_probability))
    )


def plan_mix_forecast(
    billed_months: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    months_ahead: int = 36,
) -> DataFrame:
    """Forecast the plan mix of the last month's paying customers using the transition matrix, assuming no signups."""
    states = [*settings.plans, (CHURNED, 0)]
    churned_index = len(states) - 1
    next_state_index = coalesce(_plan_index("next_plan", settings), lit(churned_index))
    counts = (
        _filter_paid_months(billed_months)
        .groupBy(
            _plan_index("plan", settings), next_state_index, _is_last_month(settings)
        )
        .count()
    )

    initial_mix = np.zeros(len(states))
    transition_counts = np.zeros((len(states), len(states)))
    for from_index, to_index, is_last_month, n_customers in counts.collect():
        if is_last_month:
            initial_mix[from_index] += n_customers
        else:
            transition_counts[from_index, to_index] += n_customers
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)

    forecast = [
        (initial_mix @ np.linalg.matrix_power(transition_matrix, month)).tolist()
        for month in range(months_ahead + 1)
    ]
    forecast_by_state = [
        (name, price, list(expected))
        for (name, price), expected in zip(states, zip(*forecast))
    ]
    return (
        create_literal_df(
            billed_months.sparkSession, forecast_by_state, "state", "price", "path"
        )
        .select("*", posexplode("path").alias("months_ahead", "expected_customers"))
        .select(
            "months_ahead",
            "state",
            "expected_customers",
            (col("expected_customers") * col("price")).alias("expected_mrr"),
        )
    )


def lifetime_value(
    activity: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    discount_factor: float = 0.99,
) -> DataFrame:
    """Compute discounted future revenue for each paying customer in the last month of ``billed_activity``.

    A customer's state is their plan and whether they log in. A state's value is its price plus the
    discounted expected value of the next month's state, based on observed transitions.
    """

    def state_index(plan_col: str, is_active_col: str) -> Column:
        return 2 * _plan_index(plan_col, settings) + col(is_active_col).cast("int")

    current_state = state_index("plan", "is_active")
    next_state = state_index("next_plan", "next_is_active")
    prices = np.repeat([float(price) for _, price in settings.plans], 2)
    transition_counts = np.zeros((len(prices), len(prices)))
    state_counts = np.zeros((len(prices), 1))
    for from_index, to_index, count in (
        _filter_paid_months(activity)
        .filter(~_is_last_month(settings))
        .groupBy(current_state, next_state)
        .count()
        .collect()
    ):
        state_counts[from_index] += count
        if to_index is not None:
            transition_counts[from_index, to_index] += count

    state_values = np.linalg.solve(
        np.eye(len(prices))
        - discount_factor * transition_counts / np.maximum(state_counts, 1),
        prices,
    )
    return (
        _filter_paid_months(activity)
        .filter(_is_last_month(settings))
        .select(
            "customer_id",
            "plan",
            "is_active",
            get(lit(state_values.tolist()), current_state).alias("lifetime_value"),
        )
    )
