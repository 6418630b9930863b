"""Tests for how streaming jobs handle late data, failures and restarts."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from holdfast.sources.exports import EVENTS, EXPORT_LINES, USAGE
from holdfast.streaming.billing import (
    LifecycleStream,
    StagedEventsStream,
    WaterfallStream,
)
from holdfast.streaming.log import FAN_IN, LogStructuredTable, keep_latest_by
from holdfast.streaming.metering import (
    CancellationUsageStream,
    HealthStream,
    RetentionStream,
)
from holdfast.streaming.monitor import ExportMonitorStream
from holdfast.streaming.replay import replay
from tests.exports import make_export_table, make_follow_up_rows
from tests.support import (
    FEW_STATE_STORES_CONFIG,
    configured,
    list_data_files,
    make_models,
    count_rows_added,
    collect_sorted_rows,
    count_rows_scanned,
)

CUSTOMERS = [("A", "2024-01-05", "Starter", None, None, None)]
AQE_DISABLED_CONFIG = {"spark.sql.adaptive.enabled": "false"}


class StreamHarness:
    """Writes input files to a landing directory and runs a streaming job over all available data."""

    def __init__(self, static_models, base_dir):
        self.at_rest = static_models
        self.landing = base_dir / "landing"
        self.target = base_dir / "target"

    def land(self, feed, table):
        feed_dir = self.landing / feed
        feed_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(table, feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet")

    def catch_up(self, job_type, **rows_by_feed):
        for feed, feed_rows in rows_by_feed.items():
            self.land(feed, make_export_table(feed, feed_rows))
        job = job_type(self.at_rest, str(self.landing), str(self.target))
        job.start(availableNow=True).awaitTermination()
        return job


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with configured(spark, FEW_STATE_STORES_CONFIG):
        yield


@pytest.fixture
def rig(spark, tmp_path):
    return StreamHarness(make_models(spark, CUSTOMERS), tmp_path)


def test_late_cancellation_retracts_later_waterfall_month(rig):
    upgrade = ("E2", "A", "2024-05-01", "upgrade", "Starter", "Pro", None)
    job = rig.catch_up(WaterfallStream, **{EVENTS: [upgrade]})
    assert collect_sorted_rows(job.read(), "month", "ending_mrr") == [
        ("2024-01", 29),
        ("2024-05", 249),
    ]

    cancellation = ("E1", "A", "2024-03-01", "cancellation", "Starter", None, None)
    job = rig.catch_up(WaterfallStream, **{EVENTS: [cancellation, upgrade]})
    assert collect_sorted_rows(job.read(), "month", "ending_mrr") == [
        ("2024-01", 29),
        ("2024-03", 0),
    ]


def test_late_reading_updates_baseline_after_history_is_pruned(rig):
    monthly_readings = [("A", f"2024-{month:02}", 10, 2, 0) for month in range(1, 13)]
    job = rig.catch_up(
        HealthStream, **{USAGE: [*monthly_readings, ("A", "2024-13", 1, 1, 1)]}
    )
    assert collect_sorted_rows(job.read(), "latest_health_score", "alert_level") == [
        (100.0, "healthy")
    ]
    assert len(job.table.read().first().readings) == 6
    assert collect_sorted_rows(job.rejects.read(), "usage_month") == [("2024-13",)]

    job = rig.catch_up(HealthStream, **{USAGE: [("A", "2024-02", 40, 2, 0)]})
    assert collect_sorted_rows(job.read(), "latest_health_score", "alert_level") == [
        (75.0, "watch")
    ]


def test_cancellation_joins_readings_from_earlier_and_later_batches(rig):
    rig.catch_up(
        CancellationUsageStream,
        **{EVENTS: [], USAGE: [("A", "2024-02", 7, 1, 0), ("A", "2024-03", 1, 1, 0)]},
    )
    rig.catch_up(
        CancellationUsageStream,
        **{EVENTS: [("E1", "A", "2024-03-09", "cancellation", None, None, None)]},
    )
    job = rig.catch_up(
        CancellationUsageStream,
        **{USAGE: [("A", "2024-02", 6, 1, 0), ("A", "2024-03", 4, 1, 0)]},
    )
    assert collect_sorted_rows(job.read(), "usage_month", "monthly_logins") == [
        (date(2024, 2, 1), 7),
        (date(2024, 3, 1), 4),
    ]


def test_log_limits_read_and_write_amplification_for_small_batches(spark, tmp_path):
    def open_log() -> LogStructuredTable:
        return LogStructuredTable(
            spark, str(tmp_path), keep_latest_by("id"), lookup=["id"]
        )

    log = open_log()
    history_size = 100_000
    rows_written = []
    rows_scanned = []
    log.append(spark.range(history_size).selectExpr("id", "0 AS version"), 0)
    with configured(spark, AQE_DISABLED_CONFIG):
        for batch_id in range(1, 2 * FAN_IN + 2):
            files_before, batch_df = list_data_files(tmp_path), spark.range(
                2, numPartitions=1
            )
            appended_df = log.append(
                batch_df.selectExpr("id", f"{batch_id} AS version"), batch_id
            )
            rows_written.append(count_rows_added(tmp_path, files_before))
            rows_scanned.append(
                count_rows_scanned(log.matching(appended_df, before=batch_id))
            )
    # The first compaction rewrites the history; the next full rewrite is not until there are 64 batches.
    assert rows_written == [*[2] * 7, history_size + 2, *[2] * 7, 4, 2]
    assert max(rows_scanned) < history_size / 10
    assert len(list(tmp_path.iterdir())) == 4
    assert collect_sorted_rows(open_log().matching(appended_df, before=17)) == [
        (0, 16),
        (1, 16),
    ]
    assert collect_sorted_rows(open_log().read().groupBy("version").count()) == [
        (0, history_size - 2),
        (17, 2),
    ]


@pytest.mark.parametrize(
    "job_type",
    [
        LifecycleStream,
        WaterfallStream,
        HealthStream,
        RetentionStream,
        CancellationUsageStream,
        ExportMonitorStream,
    ],
)
def test_small_batch_avoids_full_history_scan_and_rewrite(
    spark, tmp_path, monkeypatch, job_type
):
    customer_ids = [f"C{i}" for i in range(30_000)]
    rows_scanned = []
    original_matching = LogStructuredTable.matching

    def make_batch(ids: list[str], month: str) -> dict[str, list]:
        rows_by_feed = {
            EVENTS: [
                (
                    customer_id + month,
                    customer_id,
                    f"{month}-09",
                    "cancellation",
                    "Pro",
                    None,
                    None,
                )
                for customer_id in ids
            ],
            USAGE: [(customer_id, month, 5, 1, 0) for customer_id in ids],
            EXPORT_LINES: [
                line
                for customer_id in ids
                for line in make_follow_up_rows(customer_id, USAGE, 1)
            ],
        }
        return {feed: rows_by_feed[feed] for feed in job_type.feeds}

    def spy_matching(log, keys, before=None):
        rows_scanned.append(count_rows_scanned(original_matching(log, keys, before)))
        return original_matching(log, keys, before)

    harness = StreamHarness(
        make_models(
            spark, [(customer_id, *CUSTOMERS[0][1:]) for customer_id in customer_ids]
        ).keep("customers"),
        tmp_path,
    )
    harness.catch_up(job_type, **make_batch(customer_ids, "2024-03"))
    files_before = list_data_files(harness.target)
    monkeypatch.setattr(LogStructuredTable, "matching", spy_matching)
    with configured(spark, AQE_DISABLED_CONFIG):
        harness.catch_up(job_type, **make_batch(customer_ids[:1], "2024-02"))
    assert count_rows_added(harness.target, files_before) < 10
    assert 0 < max(rows_scanned) < len(customer_ids) / 3


def test_replay_rejects_existing_output_directory(spark, messy_source, tmp_path):
    (tmp_path / StagedEventsStream.name).mkdir()
    with pytest.raises(FileExistsError):
        replay(StagedEventsStream, spark, messy_source, str(tmp_path))
