"""Read and write CSV exports: UTF-8, with a header row and RFC 4180 quoting."""

import warnings
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast.sources.files import Location

# A single task takes about a minute to read a file of this size.
LARGE_FILE_BYTES = 2**30

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession, path: str, schema: StructType, multiline: bool = True
) -> DataFrame:
    """Read CSV, failing on a mismatched header or a malformed record. Empty fields are read as null.

    Permissive mode would turn '12.0' into a null login count, which looks like a real tracking gap.
    Files read with ``multiline`` are not splittable, so large exports should arrive as multiple part files.
    A large multiline file triggers a warning but is still read in full.
    """
    reader = spark.read.schema(schema).options(**CSV_OPTIONS)
    df = reader.csv(
        path,
        mode="FAILFAST",
        enforceSchema=False,
        multiLine=multiline,
        unescapedQuoteHandling="RAISE_ERROR",
    )
    for file in map(unquote, df.inputFiles() if multiline else []):
        if Location(spark, file).size() > LARGE_FILE_BYTES:
            warnings.warn(
                f"One task must read all of {file}. Export it in parts or without line breaks.",
                stacklevel=2,
            )
    return df


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files to a new directory. All values except empty strings round-trip through ``read_csv``."""
    df.write.options(**CSV_OPTIONS).csv(path)
