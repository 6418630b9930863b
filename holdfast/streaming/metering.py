"""Streaming jobs for usage readings.

Readings are merged with max or bitwise OR. Both are idempotent, so duplicate readings and retried
batches do not affect the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    inline,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from holdfast.functions.alerts import alert_level
from holdfast.functions.dates import add_months, truncate_to_month
from holdfast.functions.pricing import is_cancellation
from holdfast.operators import activity, retention, usage
from holdfast.operators.frames import aggregate_by_customer, union_all, unbounded_window
from holdfast.operators.staging import clean_events, find_malformed_usage, stage_usage
from holdfast.operators.usage import COUNTERS, dedupe_and_cluster_readings
from holdfast.sources.exports import EVENTS, USAGE
from holdfast.sources.scratch import temporary_store
from holdfast.streaming.job import StreamJob
from holdfast.streaming.log import keep_max_by, keep_latest_by, sum_by


class HealthStream(StreamJob):
    """Maintains each customer's latest health score, login trend and alert level.

    To keep state bounded, a customer's row retains only the readings needed for rescoring: the baseline
    months, the most recent readings for the trend, and the last active month.
    """

    name = "health_scores"
    feeds = (USAGE,)

    def declare_logs(self) -> None:
        self.rejects = self.log("usage_rejects")
        self.table = self.log(
            "health", keep_latest_by("customer_id"), lookup=["customer_id"]
        )

    def transform(self, raw_usage: DataFrame) -> DataFrame:
        return raw_usage

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.rejects.append(find_malformed_usage(batch_df), batch_id)
        with temporary_store(self.spark) as scratch:
            readings = stage_usage(batch_df).dropna(
                subset=["customer_id", "usage_month"]
            )
            history = []
            customer_ids = scratch.write(
                "arrived", readings.select("customer_id").distinct()
            )
            if batch_id > 0:
                history.append(
                    self.table.matching(customer_ids, before=batch_id).select(
                        "customer_id", inline("readings")
                    )
                )
            self.table.append(
                self._score(
                    dedupe_and_cluster_readings(readings, *history),
                    self.customers_in(customer_ids),
                ),
                batch_id,
            )

    def read(self) -> DataFrame:
        return self.table.read(without=["readings"])

    def _score(self, readings: DataFrame, customers: DataFrame) -> DataFrame:
        settings = self.settings
        month = col("usage_month")
        should_retain = (
            col("months_since_signup").between(*settings.baseline_ages)
            | lead(month, settings.trend_readings)
            .over(usage.customer_month_window())
            .isNull()
            | (
                month
                == F.max(when(usage.has_logins(), month)).over(
                    unbounded_window(usage.customer_month_window())
                )
            )
        )
        scored = usage.score_usage(readings, customers, settings)
        retained = scored.withColumn("still_matters", should_retain).filter(
            "still_matters"
        )
        level = alert_level(
            col("latest_health_score"), col("latest_logins_slope_3m"), settings
        )
        readings_agg = collect_list(struct(month, *COUNTERS)).alias("readings")
        return aggregate_by_customer(
            retained, *usage.latest_usage_aggregates(), readings_agg
        ).withColumn("alert_level", level)


class RetentionStream(StreamJob):
    """Incrementally maintains monthly cohort retention.

    The streaming state is a bitmap of active months per customer. Each batch counts only the newly
    set bits, and the table is the sum of these incremental counts.
    """

    name = "cohort_retention"
    feeds = (USAGE,)

    def declare_logs(self) -> None:
        self.tenure = self.log("tenure", lookup=["customer_id"])
        self.bitmaps = self.log(
            "bitmaps", keep_latest_by("customer_id"), lookup=["customer_id"]
        )
        self.cells = self.log("cells", sum_by("cohort_month", retention.AGE))

    def transform(self, raw_usage: DataFrame) -> DataFrame:
        active_usage = stage_usage(raw_usage).filter(usage.has_logins())
        return activity.activity_bitmaps(active_usage, self.settings).select(
            "customer_id", "active"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            tenure = self.tenure.append(
                self.at_rest.tenure.select("customer_id", "signup_date", "churn_date"),
                0,
            )
            self.store.write(
                "cohort_sizes", retention.compute_monthly_cohort_sizes(tenure)
            )
        bitmaps = self.bitmaps.append(batch_df, batch_id)
        previous = self.bitmaps.matching(bitmaps, before=batch_id).withColumnRenamed(
            "active", "counted"
        )
        customers = bitmaps.join(self.tenure.matching(bitmaps), "customer_id").join(
            previous, "customer_id", "left"
        )

        month = col("month_index")
        is_newly_active = activity.is_month_active(
            "active", month
        ) & ~activity.is_month_active("counted", month)
        months = activity.with_tenure_months(customers, self.settings).withColumn(
            "is_active", is_newly_active
        )
        self.cells.append(retention.count_active_by_monthly_cohort(months), batch_id)
        cohort_sizes = self.store.read("cohort_sizes")
        self.store.write(
            "retention",
            retention.compute_monthly_retention_rates(self.cells.read(), cohort_sizes),
        )

    def read(self) -> DataFrame:
        return self.store.read("retention")


class CancellationUsageStream(StreamJob):
    """Joins each cancellation to the customer's usage in that month and the preceding six.

    A stream-stream join cannot replace a superseded reading. Instead, both sides are stored, and
    each side's new rows are joined against the other side's table.
    """

    name = "cancellation_usage"
    feeds = (EVENTS, USAGE)
    months_back = 6

    def declare_logs(self) -> None:
        usage_key = ["customer_id", "usage_month"]
        cancellation_key = ["customer_id", "cancellation_date"]
        self.cancellations = self.log(
            "cancellations", keep_latest_by(*cancellation_key), lookup=["customer_id"]
        )
        self.readings = self.log("readings", keep_max_by(*usage_key), lookup=usage_key)
        self.table = self.log("pairs", keep_max_by(*cancellation_key, "usage_month"))

    def transform(self, raw_events: DataFrame, raw_usage: DataFrame) -> DataFrame:
        cancellations = clean_events(raw_events, self.settings).filter(
            is_cancellation()
        )
        cancellation_dates = cancellations.select(
            "customer_id", col("event_date").alias("cancellation_date")
        )
        return union_all([cancellation_dates, stage_usage(raw_usage)])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        cancellations = (
            batch_df.select("customer_id", "cancellation_date").dropna().distinct()
        )
        cancellations = self.cancellations.append(cancellations, batch_id)
        readings = self.readings.append(
            dedupe_and_cluster_readings(batch_df).select(
                *self.readings.lookup, *COUNTERS
            ),
            batch_id,
        )
        affected_cancellations = self.cancellations.matching(
            readings.select("customer_id").distinct().hint("merge")
        )
        new_months, affected_months = map(
            self._months_up_to, (cancellations, affected_cancellations)
        )
        joined = union_all(
            [
                new_months.join(
                    self.readings.matching(new_months, before=batch_id),
                    self.readings.lookup,
                ),
                affected_months.join(readings, self.readings.lookup),
            ]
        )
        columns = (
            "customer_id",
            "cancellation_date",
            "usage_month",
            "months_before",
            *COUNTERS,
        )
        self.table.append(joined.select(*columns), batch_id)

    def read(self) -> DataFrame:
        return self.table.read()

    def _months_up_to(self, cancellations: DataFrame) -> DataFrame:
        month_offsets = sequence(lit(0).cast("long"), lit(self.months_back))
        months = cancellations.withColumn("months_before", explode(month_offsets))
        month = add_months(
            truncate_to_month("cancellation_date"), -col("months_before")
        )
        # Force a sort-merge join: Spark estimates the exploded size from the compressed input and would broadcast it.
        return months.withColumn("usage_month", month).hint("merge")
