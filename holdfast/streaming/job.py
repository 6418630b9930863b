"""Base class and shared configuration for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from holdfast.plans.models import Models
from holdfast.sources.exports import stream_export
from holdfast.sources.store import Store
from holdfast.streaming.log import Combine, LogStructuredTable

# State is never evicted, so keep it off the heap and checkpoint only each batch's changes.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Streams exports from ``<landing>/<export>/`` and maintains a table in ``<target>/<name>/``.

    Spark retries a batch if the query stopped before committing it, so ``apply`` must be idempotent:
    it reads history only from earlier batches and overwrites any output from a previous attempt.

    Args:
        static_models: The static (non-streaming) tables and the settings.
    """

    name: str
    feeds: tuple[str, ...]

    def __init__(self, static_models: Models, landing: str, target: str):
        self.at_rest = static_models
        self.spark = static_models.spark
        self.settings = static_models.settings
        self.landing = landing
        self.store = Store(self.spark, f"{target}/{self.name}")
        self.declare_logs()

    @abstractmethod
    def declare_logs(self) -> None:
        """Declare the job's log-structured tables by calling ``log`` for each."""

    @abstractmethod
    def transform(self, *feeds: DataFrame) -> DataFrame:
        """Transform the raw ``feeds`` into the stream whose batches are passed to ``apply``."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables, creating them on the first batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output table as of the latest batch."""

    def start(self, **trigger: Any) -> StreamingQuery:
        """Start or resume the job, passing the ``trigger`` options to ``DataStreamWriter.trigger``.

        ``STATE_DEFAULTS`` apply only to this query and do not override existing session settings.
        """
        stream_df = self.transform(
            *(stream_export(self.spark, self.landing, feed) for feed in self.feeds)
        )
        writer = stream_df.writeStream.outputMode("update").foreachBatch(self.apply)
        writer = writer.option("checkpointLocation", self.store.path("checkpoint"))
        unset_keys = [
            key for key in STATE_DEFAULTS if self.spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                self.spark.conf.set(key, STATE_DEFAULTS[key])
            return (writer.trigger(**trigger) if trigger else writer).start()
        finally:
            for key in unset_keys:
                self.spark.conf.unset(key)

    def log(
        self, table: str, combine: Combine | None = None, lookup: Sequence[str] = ()
    ) -> LogStructuredTable:
        return LogStructuredTable(self.spark, self.store.path(table), combine, lookup)

    def customers_in(self, df: DataFrame) -> DataFrame:
        """Semi-join the static customers table with the materialized ``df``. Avoids a shuffle if ``df`` is small."""
        return self.at_rest.customers.join(df, "customer_id", "left_semi")
