"""Queries that replay the stored exports through each streaming job."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.plans.models import Models, Source
from holdfast.sources.scratch import resolve_store
from holdfast.streaming.billing import (
    LifecycleStream,
    StagedEventsStream,
    WaterfallStream,
)
from holdfast.streaming.job import StreamJob
from holdfast.streaming.metering import (
    CancellationUsageStream,
    HealthStream,
    RetentionStream,
)
from holdfast.streaming.monitor import ExportMonitorStream
from holdfast.streaming.replay import replay


def _run_replay(
    job_class: type[StreamJob], models: Models, target: str | None
) -> DataFrame:
    return replay(
        job_class,
        models.spark,
        models.folder,
        resolve_store(models.spark, target).root,
        models.settings,
    )


def stream_staged_events(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Deduplicate and clean billing events as they arrive."""
    return _run_replay(StagedEventsStream, Models.of(spark, source), target)


def stream_customer_lifecycle(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Update each customer's current plan and churn status as billing events arrive."""
    return _run_replay(LifecycleStream, Models.of(spark, source), target)


def stream_mrr_waterfall(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Update the MRR waterfall, retracting entries invalidated by a late-arriving cancellation."""
    return _run_replay(WaterfallStream, Models.of(spark, source), target)


def stream_health_scores(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Update each customer's latest health score, trend and alert level as usage readings arrive."""
    return _run_replay(HealthStream, Models.of(spark, source), target)


def stream_cohort_retention(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Update monthly cohort retention as usage readings arrive."""
    return _run_replay(RetentionStream, Models.of(spark, source), target)


def stream_cancellation_usage(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Join each cancellation to the usage that preceded it, regardless of arrival order."""
    return _run_replay(CancellationUsageStream, Models.of(spark, source), target)


def stream_export_monitor(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Track the volume of incremental exports by kind and day as files arrive."""
    return _run_replay(ExportMonitorStream, Models.of(spark, source), target)
