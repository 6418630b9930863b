"""Streaming job that monitors the volume of follow-up exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    unix_seconds,
    when,
)

from holdfast.functions.numbers import WORD_BITS, bit_mask, null_to_zero
from holdfast.operators.frames import union_all
from holdfast.sources.exports import EXPORT_LINES
from holdfast.streaming.job import StreamJob
from holdfast.streaming.log import keep_latest_by, sum_by

SECONDS_PER_DAY = 86_400
FEED_DAY_KEY = ["export_kind", "export_day"]
FILE_KEY = [*FEED_DAY_KEY, "file_name"]
LINE_BLOCK_KEY = [*FILE_KEY, "stretch"]
LINE_COUNTS = ("n_lines", "n_empty", "n_resent")


def build_line_bitmaps(lines: DataFrame) -> DataFrame:
    """Count distinct, empty and resent lines per 64-line block, using a bitmap to deduplicate by line number."""
    line_no = col("line_no")
    mask = bit_mask(col("line_no"))
    utc_day = date_from_unix_date(
        floor(unix_seconds("exported_at") / SECONDS_PER_DAY).cast("int")
    )

    def count_distinct_lines(condition):
        return bit_count(bit_or(when(condition, mask).otherwise(0)))

    return (
        lines.withColumns(
            {"export_day": utc_day, "stretch": line_no - pmod(line_no, lit(WORD_BITS))}
        )
        .groupBy(*LINE_BLOCK_KEY)
        .agg(
            count_distinct_lines(line_no > 1).alias("n_lines"),
            count_distinct_lines((line_no > 1) & (col("line_text") == "")).alias(
                "n_empty"
            ),
            (count("*") - count_distinct_lines(lit(True))).alias("n_resent"),
        )
    )


class ExportMonitorStream(StreamJob):
    """Counts incoming follow-up files and lines per export kind and day to detect stalled feeds and volume spikes.

    Each batch increments the daily totals by its per-block count deltas and its number of previously unseen files.
    """

    name = "export_monitor"
    feeds = (EXPORT_LINES,)

    def declare_logs(self) -> None:
        self.stretches = self.log(
            "stretches", keep_latest_by(*LINE_BLOCK_KEY), lookup=LINE_BLOCK_KEY
        )
        self.files = self.log("files", keep_latest_by(*FILE_KEY), lookup=FILE_KEY)
        self.table = self.log("volume", sum_by(*FEED_DAY_KEY))

    def transform(self, lines: DataFrame) -> DataFrame:
        return build_line_bitmaps(lines)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        blocks = self.stretches.append(batch_df, batch_id)
        files = self.files.append(blocks.select(*FILE_KEY).distinct(), batch_id)
        previous_blocks = self.stretches.matching(blocks, before=batch_id)
        new_files = files.join(
            self.files.matching(files, before=batch_id), FILE_KEY, "left_anti"
        )
        retractions = previous_blocks.withColumns(
            {column: -col(column) for column in LINE_COUNTS}
        )
        deltas = union_all(
            [blocks, retractions, new_files.withColumn("n_files", lit(1))]
        )
        totals = [
            null_to_zero(F.sum(column)).alias(column)
            for column in ("n_files", *LINE_COUNTS)
        ]
        self.table.append(deltas.groupBy(*FEED_DAY_KEY).agg(*totals), batch_id)

    def read(self) -> DataFrame:
        return self.table.read()
