"""Log-structured tables for streaming appends, whose cost scales with batch size rather than table size."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, pmod, struct

from holdfast.sources.files import Location
from holdfast.sources.store import Store

BATCH_ID = "batch_id"
SLOT = "slot"
# More hash slots would improve data skipping on large tables, but planning a filter on tens of thousands takes seconds.
NUM_SLOTS = 2**12

# Compaction merges this many segments of equal batch span, so a row is rewritten once per 8x growth in history.
FAN_IN = 8

Combine = Callable[[DataFrame], DataFrame]


def keep_latest_by(*key_cols: str) -> Combine:
    """Return an upsert combiner that keeps the row from the latest batch for each key."""
    return (
        lambda df: df.groupBy(*key_cols)
        .agg(max_by(struct("*"), BATCH_ID).alias("row"))
        .select("row.*")
    )


def keep_max_by(*key_cols: str) -> Combine:
    """Return a combiner that keeps the maximum row for each key, comparing the non-key columns in order."""
    return (
        lambda df: df.groupBy(*key_cols)
        .agg(F.max(struct("*")).alias("row"))
        .select("row.*")
    )


def sum_by(*key_cols: str) -> Combine:
    """Return a combiner that sums the value columns for each key."""

    def combine(df: DataFrame) -> DataFrame:
        sums = [
            F.sum(name).alias(name)
            for name in df.columns
            if name not in (*key_cols, BATCH_ID)
        ]
        return df.groupBy(*key_cols).agg(*sums, F.max(BATCH_ID).alias(BATCH_ID))

    return combine


class _Segment(NamedTuple):
    first: int
    last: int

    def __str__(self) -> str:
        return f"batches-{self.first}-{self.last}"


class _SegmentStore(Store):
    # Parquet skips pages using their min/max slot statistics, so small pages make lookups cheap.
    write_options = {**Store.write_options, "parquet.page.row.count.limit": "1000"}


class LogStructuredTable:
    """A table stored as segments that each cover a range of batches and are merged on read by ``combine``.

    Segments are sorted by a hash of the ``lookup`` columns, so a key lookup reads only the matching hash slots.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: Combine | None = None,
        lookup: Sequence[str] = (),
    ):
        self.parts = _SegmentStore(spark, path)
        self.combine = combine or (lambda df: df)
        self.lookup = list(lookup)

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch idempotently and return its rows read back from storage."""
        self._compact(before=batch_id)
        df = df.withColumn(BATCH_ID, lit(batch_id).cast("long"))
        if self.lookup:
            df = df.withColumn(SLOT, self._slot()).sortWithinPartitions(SLOT)
        return self.parts.write(str(_Segment(batch_id, batch_id)), df).drop(
            BATCH_ID, SLOT
        )

    def read(self, without: Sequence[str] = ()) -> DataFrame:
        """Return the current rows, pruning ``without`` columns before the shuffle. ``combine`` must not use them."""
        return self.combine(self._rows(self._live()).drop(SLOT, *without)).drop(
            BATCH_ID
        )

    def matching(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows matching ``keys`` on the lookup columns, optionally using only batch IDs below ``before``."""
        slots = sorted(
            slot for (slot,) in keys.select(self._slot()).distinct().collect()
        )
        df = self._rows(self._live()).filter(
            f"{SLOT} IN ({', '.join(map(str, slots or [-1]))})"
        )
        if before is not None:
            df = df.filter(col(BATCH_ID) < before)
        return self.combine(df.drop(SLOT).join(keys, self.lookup, "left_semi")).drop(
            BATCH_ID
        )

    def _slot(self) -> Column:
        return pmod(F.hash(*self.lookup), lit(NUM_SLOTS))

    def _stored(self) -> list[_Segment]:
        names = Location(self.parts.spark, self.parts.root).names()
        committed = [
            name
            for name in names
            if name.startswith("batches-") and self.parts.has(name)
        ]
        return sorted(_Segment(*map(int, name.split("-")[1:])) for name in committed)

    def _live(self) -> list[_Segment]:
        """Return the segments that have not been compacted into a larger one."""
        stored = self._stored()
        return [
            segment
            for segment in stored
            if sum(a <= segment.first and segment.last <= b for a, b in stored) == 1
        ]

    def _rows(self, segments: list[_Segment]) -> DataFrame:
        reader = self.parts.spark.read.schema(self.parts.read(str(segments[0])).schema)
        return reader.parquet(*(self.parts.path(str(segment)) for segment in segments))

    def _compact(self, before: int) -> None:
        """Merge the latest segments of equal batch span, using only committed batches, which Spark will not retry."""
        while True:
            candidates = [segment for segment in self._live() if segment.last < before][
                -FAN_IN:
            ]
            if (
                len(candidates) < FAN_IN
                or len({last - first for first, last in candidates}) > 1
            ):
                break
            df = self.combine(self._rows(candidates).drop(SLOT))
            if self.lookup:
                df = (
                    df.withColumn(SLOT, self._slot())
                    .repartitionByRange(SLOT)
                    .sortWithinPartitions(SLOT)
                )
            self.parts.write(
                str(_Segment(candidates[0].first, candidates[-1].last)), df
            )
        for segment in set(self._stored()) - set(self._live()):
            self.parts.retire(str(segment))
