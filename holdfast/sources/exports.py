"""Schemas and readers for the raw exports. Dates and months arrive as strings and are not parsed until staging."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from holdfast.sources.files import Location

CUSTOMERS = "crm_customers"
EVENTS = "subscription_events"
USAGE = "usage_events"
EXPORT_LINES = "export_lines"
PRICE_LISTS = "price_lists"

# The three source systems that feed the models: CRM, billing and usage metering.
FEEDS = (CUSTOMERS, EVENTS, USAGE)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    CUSTOMERS: _build_schema(
        customer_id=StringType(),
        signup_date=StringType(),
        initial_plan=StringType(),
        acquisition_channel=StringType(),
        industry=StringType(),
        company_size_employees=IntegerType(),
    ),
    EVENTS: _build_schema(
        event_id=StringType(),
        customer_id=StringType(),
        event_date=StringType(),
        event_type=StringType(),
        plan_from=StringType(),
        plan_to=StringType(),
        cancellation_reason=StringType(),
    ),
    USAGE: _build_schema(
        customer_id=StringType(),
        usage_month=StringType(),
        monthly_logins=IntegerType(),
        active_users=IntegerType(),
        support_tickets=IntegerType(),
    ),
    EXPORT_LINES: _build_schema(
        file_name=StringType(),
        line_no=LongType(),
        export_kind=StringType(),
        exported_at=TimestampType(),
        line_text=StringType(),
    ),
    PRICE_LISTS: _build_schema(
        price_list=StringType(), plan=StringType(), assumed_monthly_price=IntegerType()
    ),
}


def export_path(source: str, name: str) -> str:
    return f"{str(source).rstrip('/')}/{name}.parquet"


def get_exports_size_bytes(spark: SparkSession, source: str) -> int:
    """Return the total size in bytes of the exports that exist under ``source``."""
    locations = (Location(spark, export_path(source, name)) for name in SCHEMAS)
    return sum(location.size() for location in locations if location.exists())


def read_export(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read the file or directory ``<source>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(export_path(source, name))


def stream_export(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """Read the Parquet files under ``<landing_dir>/<name>`` as a stream, including subdirectories."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("recursiveFileLookup", True)
    return reader.parquet(f"{landing_dir}/{name}")
