"""Replay stored exports through a streaming job to check its output before deployment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from holdfast.plans.models import Models
from holdfast.settings import DEFAULT_SETTINGS, Settings
from holdfast.sources.exports import read_export
from holdfast.sources.files import Location
from holdfast.sources.scratch import temporary_store
from holdfast.sources.store import Store
from holdfast.streaming.job import StreamJob
from holdfast.threads import parallel_map


def _split_into_deliveries(
    export_df: DataFrame, scratch: Store, feed: str, num_deliveries: int
) -> None:
    # Hash the row's file position rather than its content so that duplicates spread across deliveries.
    delivery_id = pmod(
        xxhash64("_metadata.file_name", "_metadata.row_index"), lit(num_deliveries)
    )
    scratch.write(
        f"waiting/{feed}",
        export_df.withColumn("delivery", delivery_id),
        partition_by="delivery",
    )


def _land_delivery(scratch: Store, feed: str, delivery_id: int) -> None:
    pending_dir = Location(
        scratch.spark, scratch.path(f"waiting/{feed}/delivery={delivery_id}")
    )
    landing_path = f"landing/{feed}/{delivery_id}"
    if pending_dir.exists():
        pending_dir.move_to(Location(scratch.spark, scratch.path(landing_path)))
    else:
        scratch.write(
            landing_path, scratch.read(f"waiting/{feed}").drop("delivery").limit(0)
        )


def replay(
    job_cls: type[StreamJob],
    spark: SparkSession,
    source: str,
    target: str,
    settings: Settings = DEFAULT_SETTINGS,
    num_deliveries: int = 3,
) -> DataFrame:
    """Replay the exports in ``source`` through a new job in several deliveries and return its output table.

    Before the last delivery, the job is stopped and restarted using only its checkpoint and stored tables.
    """
    if Location(spark, f"{target}/{job_cls.name}").exists():
        raise FileExistsError(
            f"{target} already holds a run of {job_cls.name}; a replay needs a new target."
        )
    with Models(spark, source).sized(), temporary_store(spark) as scratch:
        parallel_map(
            lambda feed: _split_into_deliveries(
                read_export(spark, source, feed), scratch, feed, num_deliveries
            ),
            job_cls.feeds,
        )

        def land_feeds(delivery_id: int) -> None:
            for feed in job_cls.feeds:
                _land_delivery(scratch, feed, delivery_id)

        def run_job(first_id: int, *remaining_ids: int) -> StreamJob:
            land_feeds(first_id)
            job = job_cls(
                Models(spark, source, settings), scratch.path("landing"), target
            )
            query = job.start(processingTime="100 milliseconds")
            try:
                query.processAllAvailable()
                for delivery_id in remaining_ids:
                    land_feeds(delivery_id)
                    query.processAllAvailable()
            finally:
                query.stop()
            return job

        *earlier_ids, last_id = range(num_deliveries)
        if earlier_ids:
            run_job(*earlier_ids)
        return run_job(last_id).read()
