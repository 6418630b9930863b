"""Build and store the star schema."""

import hashlib
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from holdfast.functions.numbers import null_to_zero
from holdfast.operators.frames import union_all
from holdfast.operators.marts import with_customer_key, with_month_keys
from holdfast.operators.retention import cohort_retention
from holdfast.plans.models import MODEL_INPUTS, Models
from holdfast.plans.stored import StoredModels
from holdfast.plans.suite import CHECK_REPORT, check_report
from holdfast.settings import DEFAULT_SETTINGS, Settings
from holdfast.sources.exports import FEEDS, export_path
from holdfast.sources.files import Location
from holdfast.sources.keyed import BUCKET, KeyedTable
from holdfast.sources.scratch import temporary_store
from holdfast.sources.store import Store
from holdfast.threads import parallel_map

# Maps each mart to the column summed for its control total.
MARTS = {
    "dim_plan": "assumed_monthly_price",
    "dim_calendar": "month_number",
    "dim_customer": "lifetime_months",
    "fact_customer_month": "monthly_logins",
    "fact_subscription_event": "mrr_delta",
    "agg_cohort_retention": "active_customers",
}
REJECTS_TABLE = "usage_rejects"

# Models within a layer are independent and are built in parallel.
LAYERS = (
    (
        "stg_customers",
        "stg_subscription_events",
        "stg_usage_events",
        "dim_plan",
        "dim_calendar",
    ),
    ("int_customer_lifecycle",),
    ("int_customer_month_usage", "fact_subscription_event"),
    ("dim_customer", "fact_customer_month"),
    ("agg_cohort_retention",),
)


class Warehouse(Store):
    """Storage for the marts. The two that monthly refreshes update in place are keyed tables."""

    # Parquet v2 delta encodings store sorted IDs and surrogate keys without a per-value length prefix.
    write_options = {**Store.write_options, "parquet.writer.version": "v2"}

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.keyed = {
            # Derive the MD5 keys late: they do not compress and would make up much of the shuffle data.
            "dim_customer": KeyedTable(
                self, "dim_customer", ["customer_id"], derive=with_customer_key
            ),
            "fact_customer_month": KeyedTable(
                self,
                "fact_customer_month",
                ["customer_id", "calendar_month"],
                "calendar_month",
                with_month_keys,
            ),
        }

    def mart(self, name: str) -> DataFrame:
        return self.read(name).drop(BUCKET)

    def write_mart(
        self, name: str, df: DataFrame, notes: Mapping[str, Any] | None = None
    ) -> None:
        if name in self.keyed:
            self.keyed[name].create(df, notes)
        else:
            self.write(name, df, notes=notes)

    def models(
        self, source: str | None = None, settings: Settings = DEFAULT_SETTINGS
    ) -> Models:
        """Return models backed by the stored marts, falling back to ``source`` only for data the marts lack."""
        marts = {name: self.mart(name) for name in MARTS}
        return StoredModels(self.spark, source, settings, self.data_size(), **marts)

    def data_size(self) -> int:
        """Estimate the bytes analyses scan. They skip surrogate keys, which are three quarters of the marts' size."""
        return sum(self._location(name).size() for name in MARTS if self.has(name)) // 4

    def summary(self) -> DataFrame:
        """Return each stored mart's row count, control total and the number of the build run that wrote it."""
        return union_all(
            self.mart(name).agg(
                lit(name).alias("mart"),
                count("*").alias("n_rows"),
                null_to_zero(F.sum(control_column)).alias("control_total"),
                lit(self.notes(name).get("run", 1)).alias("written_in_run"),
            )
            for name, control_column in MARTS.items()
            if self.has(name)
        )


class ModelBuilder:
    """Materializes individual models, writing marts to the warehouse and other models to scratch storage.

    Each result replaces its lazy definition in ``models`` to avoid recomputation.
    """

    def __init__(
        self,
        models: Models,
        warehouse: Warehouse,
        scratch: Store,
        notes: Mapping[str, Any] | None = None,
    ):
        self.models = models
        self.warehouse = warehouse
        self.scratch = scratch
        self.notes = notes

    def make(self, name: str) -> None:
        models = self.models
        if name == "agg_cohort_retention":
            models[name] = cohort_retention(
                models.dim_customer, models.fact_customer_month
            )

        if name in MARTS:
            self.warehouse.write_mart(name, models[name], self.notes)
            models[name] = self.warehouse.mart(name)
        elif name == "int_customer_month_usage":
            models["tenure"] = models.int_customer_lifecycle
            published_columns = models.cluster_readings()[name].columns
            history = models.usage_history.select(
                *published_columns, "signup_date", "previous_month"
            )
            models["usage_history"] = self.scratch.write(name, history)
            models[name] = models.usage_history.select(*published_columns)
        elif name != "stg_usage_events":
            # Staged usage is only a projection of the largest export, so materializing it costs more than it saves.
            models[name] = self.scratch.write(name, models[name])

    def make_marts(
        self, marts: Iterable[str] = MARTS, ready: Iterable[str] = ()
    ) -> None:
        """Build the marts and their upstream dependencies, skipping the models in ``ready``."""
        required, ready = set(marts), set(ready)
        for name in reversed(MODEL_INPUTS):
            if name in required - ready:
                required.update(MODEL_INPUTS[name])
        for layer in LAYERS:
            parallel_map(
                self.make, [name for name in layer if name in required - ready]
            )


def compute_input_version(spark: SparkSession, source: str, settings: Settings) -> str:
    """Return a fingerprint that changes whenever an export is rewritten or a setting changes."""
    inputs = [
        (
            export_path(source, name),
            Location(spark, export_path(source, name)).version(),
        )
        for name in FEEDS
    ]
    return hashlib.sha256(repr((inputs, settings)).encode()).hexdigest()


def build_warehouse(
    spark: SparkSession,
    source: str,
    target: str,
    settings: Settings = DEFAULT_SETTINGS,
    resume: bool = False,
    marts: Iterable[str] = MARTS,
    check: bool = True,
) -> Warehouse:
    """Build the star schema from the exports in ``source`` and write it to ``target``.

    Usage rows with a malformed month are written to ``usage_rejects``. Once all six marts are stored, the
    data quality report is written to ``check_report``. Failed checks do not abort the build.

    Args:
        settings: The as-of date, calendar bounds and other assumptions.
        resume: Reuse tables that a previous run completed with the same exports and settings.
        marts: Build only these marts and their upstream dependencies.
        check: Whether to run the data quality suite.
    """
    warehouse = Warehouse(spark, target)
    models = Models(spark, source, settings)
    build_id = compute_input_version(spark, source, settings)

    def is_up_to_date(name: str) -> bool:
        metadata = warehouse.notes(name) if warehouse.has(name) else {}
        return metadata.get("build") == build_id and not metadata.get("revised")

    reused_tables = {
        name
        for name in (*MARTS, REJECTS_TABLE, CHECK_REPORT)
        if resume and is_up_to_date(name)
    }
    run_metadata = {
        "build": build_id,
        "run": 1
        + max((warehouse.notes(name)["run"] for name in reused_tables), default=0),
    }
    for name in reused_tables.intersection(MARTS):
        models[name] = warehouse.mart(name)

    with models.sized(), temporary_store(spark) as scratch:
        ModelBuilder(models, warehouse, scratch, run_metadata).make_marts(
            marts, ready=reused_tables
        )
        audit_tables = (
            {}
            if REJECTS_TABLE in reused_tables
            else {REJECTS_TABLE: models.usage_rejects}
        )
        if (
            check
            and CHECK_REPORT not in reused_tables
            and all(map(is_up_to_date, MARTS))
        ):
            audit_tables[CHECK_REPORT] = check_report(models)
        warehouse.write_all(audit_tables, run_metadata)
    return warehouse
