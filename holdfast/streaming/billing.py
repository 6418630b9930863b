"""Streaming jobs for billing events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp

from holdfast.operators import ledger
from holdfast.operators.frames import union_all
from holdfast.operators.lifecycle import customer_lifecycle, event_days
from holdfast.operators.staging import EVENT_PLANS, clean_events
from holdfast.sources.exports import EVENTS
from holdfast.streaming.job import StreamJob
from holdfast.streaming.log import keep_latest_by, sum_by


def dedupe_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each row in the first batch that contains it. Requires update mode.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas an aggregation combines them
    before the shuffle. ``current_timestamp`` is fixed per batch and stays the same on retry.
    """
    return (
        df.withColumn("seen_at", current_timestamp())
        .groupBy(*df.columns)
        .agg((F.min("seen_at") == F.max("seen_at")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


class _EventStream(StreamJob):
    feeds = (EVENTS,)

    def transform(self, raw_events: DataFrame) -> DataFrame:
        return clean_events(dedupe_stream(raw_events), self.settings)


class StagedEventsStream(_EventStream):
    """Appends deduplicated and cleaned events to the staged table."""

    name = "staged_events"

    def declare_logs(self) -> None:
        self.events = self.log("events")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.events.append(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.events.read()


class LifecycleStream(_EventStream):
    """Maintains each customer's current plan and churn status.

    A late-arriving cancellation changes the churn date, so the job stores daily event summaries per
    customer and uses them to recompute the customers in each batch.
    """

    name = "customer_lifecycle"

    def declare_logs(self) -> None:
        self.days = self.log("event_days", lookup=["customer_id"])
        self.table = self.log("lifecycle", keep_latest_by("customer_id"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        customers = self.at_rest.customers
        daily_events = self.days.append(event_days(batch_df), batch_id)
        if batch_id > 0:
            customers = self.customers_in(daily_events)
            daily_events = self.days.matching(daily_events)
        self.table.append(
            customer_lifecycle(customers, daily_events, self.settings), batch_id
        )

    def read(self) -> DataFrame:
        return self.table.read()


class WaterfallStream(_EventStream):
    """Incrementally maintains the monthly recurring revenue (MRR) waterfall.

    For the customers in a batch, previously posted movements are reversed and the recomputed movements
    are posted. The waterfall is the sum of these small monthly adjustments.
    """

    name = "mrr_waterfall"

    def declare_logs(self) -> None:
        movement_key = ("entry_date", "movement", *EVENT_PLANS)
        self.moves = self.log(
            "moves", sum_by("customer_id", *movement_key), lookup=["customer_id"]
        )
        self.adjustments = self.log("adjustments", sum_by(*movement_key))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_movements = self.moves.append(
            ledger.build_event_movements(batch_df), batch_id
        )
        customers = self.customers_in(new_movements)
        history = self.moves.matching(new_movements, before=batch_id)
        deltas = [
            ledger.drop_movements_after_churn(history, customers).withColumn(
                "n_moves", -col("n_moves")
            ),
            ledger.drop_movements_after_churn(
                history.unionByName(new_movements), customers
            ),
        ]
        if batch_id == 0:
            deltas.append(ledger.build_signup_movements(self.at_rest.customers))
        self.adjustments.append(
            ledger.aggregate_monthly_movements(union_all(deltas)), batch_id
        )
        net_movements = self.adjustments.read().filter(col("n_moves") > 0)
        self.store.write(
            "waterfall",
            ledger.mrr_waterfall(ledger.ledger_entries(net_movements, self.settings)),
        )

    def read(self) -> DataFrame:
        return self.store.read("waterfall")
