"""Consistency checks on each customer's sequence of billing events. Both operators read ``event_timeline``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    inline,
    isnotnull,
    lit,
    lower,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from holdfast.functions.numbers import null_to_zero
from holdfast.functions.pricing import is_cancellation, is_plan_change, plan_rank
from holdfast.operators.marts import with_event_sequence
from holdfast.operators.skew import POSITION, SLICE, RunningAggregate
from holdfast.settings import DEFAULT_SETTINGS, Settings

# Account states during a replay. A known plan is encoded as STATE_OTHER_PLAN + its rank.
STATE_CLOSED = 0
STATE_OTHER_PLAN = 1
OUTCOME_FIELDS = ("state", "plan", "n_applied", "n_refused", "first_refused")


def _drop_undated_events(timeline: DataFrame) -> DataFrame:
    return timeline.filter(col("is_signup") | isnotnull("event_date"))


def find_plan_chain_breaks(timeline: DataFrame) -> DataFrame:
    """Return events whose ``plan_from`` differs from the customer's previous non-null ``plan_to``."""
    plan_assignment = when(
        isnotnull("plan_to"), struct(POSITION, "plan_to", "event_id")
    )
    return (
        with_event_sequence(
            _drop_undated_events(timeline),
            previous=RunningAggregate(F.max, plan_assignment),
        )
        .filter(
            col("is_known_customer") & (lower("plan_from") != lower("previous.plan_to"))
        )
        .select(
            "customer_id",
            "customer_event_seq",
            "event_id",
            "event_date",
            "plan_from",
            col("previous.plan_to").alias("expected_plan"),
            col("previous.event_id").alias("previous_event_id"),
        )
    )


def _build_outcome(
    state: Column,
    plan: Column,
    n_applied: Column,
    n_refused: Column,
    first_refused: Column,
) -> Column:
    values = (
        state,
        plan,
        n_applied.cast("long"),
        n_refused.cast("long"),
        first_refused,
    )
    return struct(*(value.alias(field) for field, value in zip(OUTCOME_FIELDS, values)))


def _build_replay_step(settings: Settings) -> Column:
    """Build the replay step struct for a timeline row. ``new_state`` is null for a no-op event."""
    is_signup = col("is_signup")
    plan_state = STATE_OTHER_PLAN + null_to_zero(
        coalesce("plan_to_rank", plan_rank("plan_to", settings))
    )
    return struct(
        POSITION,
        is_signup,
        "event_id",
        when(is_signup | is_plan_change(), col("plan_to")).alias("new_plan"),
        when(is_signup | is_plan_change(), plan_state)
        .when(is_cancellation(), STATE_CLOSED)
        .alias("new_state"),
        when(is_plan_change(), STATE_OTHER_PLAN + col("plan_from_rank")).alias(
            "needed_state"
        ),
    )


def _apply_step(so_far: Column, step: Column) -> Column:
    state, plan, n_applied, n_refused, first_refused = (
        so_far[field] for field in OUTCOME_FIELDS
    )
    is_refused = (state == STATE_CLOSED) | (step["needed_state"] != state)
    refused_outcome = _build_outcome(
        state, plan, n_applied, n_refused + 1, coalesce(first_refused, step["event_id"])
    )
    new_n_applied = n_applied + (~step["is_signup"]).cast("long")
    applied_outcome = _build_outcome(
        step["new_state"],
        coalesce(step["new_plan"], plan),
        new_n_applied,
        n_refused,
        first_refused,
    )
    return (
        when(is_refused, refused_outcome)
        .when(step["new_state"].isNotNull(), applied_outcome)
        .otherwise(so_far)
    )


def _build_transition_table(steps: Column, settings: Settings) -> Column:
    """Compute the outcome of ``steps`` for each initial state. A block starting with the signup needs only one."""
    null_string = lit(None).cast("string")
    all_states = list(range(STATE_OTHER_PLAN + len(settings.plans) + 1))

    def replay_from(initial_state: Column) -> Column:
        return aggregate(
            steps,
            _build_outcome(initial_state, null_string, lit(0), lit(0), null_string),
            _apply_step,
        )

    return transform(
        when(col("is_signup"), lit([STATE_OTHER_PLAN])).otherwise(lit(all_states)),
        replay_from,
    )


def _compose_transitions(effect: Column, later: Column) -> Column:
    def compose_outcome(first: Column) -> Column:
        second = later["effect"][first["state"]]
        return _build_outcome(
            second["state"],
            coalesce(second["plan"], first["plan"]),
            first["n_applied"] + second["n_applied"],
            first["n_refused"] + second["n_refused"],
            coalesce(first["first_refused"], second["first_refused"]),
        )

    return transform(effect, compose_outcome)


def _collect_ordered(
    df: DataFrame, element: Column, *group_keys: Column | str
) -> DataFrame:
    """Collect ``element`` into a sorted ``parts`` array per customer and group of consecutive rows."""
    return df.groupBy(F.hash("customer_id"), "customer_id", *group_keys).agg(
        F.min(POSITION).alias(POSITION),
        F.max("is_signup").alias("is_signup"),
        sort_array(collect_list(element)).alias("parts"),
    )


def _compose_blocks(blocks: DataFrame, *group_keys: str) -> DataFrame:
    parts = col("parts")
    composed_effect = aggregate(
        F.slice(parts, 2, size(parts)), parts[0]["effect"], _compose_transitions
    )
    return _collect_ordered(blocks, struct(POSITION, "effect"), *group_keys).withColumn(
        "effect", composed_effect
    )


def replay_ledger(
    timeline: DataFrame, settings: Settings = DEFAULT_SETTINGS, block_size: int = 1024
) -> DataFrame:
    """Replay each customer's events, applying a plan change only if it starts from the current plan.

    Each event depends on all earlier ones, but an account is a small finite state machine. Any run of
    events can therefore be reduced to a transition table with one outcome per initial state. Tables are
    composed hierarchically: events into blocks, blocks into slices, slices into customers. This avoids
    replaying a high-volume customer's entire history in one task.
    """
    events = _drop_undated_events(timeline).repartition("customer_id", SLICE)
    blocks = _collect_ordered(
        events,
        _build_replay_step(settings),
        SLICE,
        col(POSITION) - col(POSITION) % block_size,
    )
    blocks = blocks.withColumn(
        "effect", _build_transition_table(col("parts"), settings)
    )
    return (
        _compose_blocks(_compose_blocks(blocks, SLICE))
        .filter("is_signup")
        .select("customer_id", inline("effect"))
        .select(
            "customer_id",
            lower("plan").alias("final_plan"),
            (col("state") == STATE_CLOSED).alias("is_closed"),
            "n_applied",
            "n_refused",
            col("first_refused").alias("first_refused_event_id"),
        )
    )
