"""Apply the follow-up files in ``export_lines`` to the full exports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators import ledger
from holdfast.plans.closing import close_month
from holdfast.plans.models import Models, Source
from holdfast.plans.warehouse import Warehouse
from holdfast.settings import Plan, Settings
from holdfast.sources.exports import EXPORT_LINES
from holdfast.sources.scratch import resolve_store
from holdfast.sources.store import Store
from holdfast.threads import run_concurrently

# Settings for the July 2025 month-end close, with an extended calendar and increased prices.
JULY_CLOSE = Settings(
    plans=(
        Plan("Starter", 35),
        Plan("Growth", 120),
        Plan("Pro", 300),
        Plan("Enterprise", 1100),
    ),
    as_of_date=date(2025, 8, 15),
    calendar_start=date(2021, 10, 1),
    calendar_end=date(2025, 7, 1),
)


def _prepare_shared_models(models: Models) -> Models:
    """Prepare the upstream models shared by a mart and the carried-forward readings."""
    models.keep("int_customer_lifecycle")
    if "tenure" not in vars(models):
        models["tenure"] = models.int_customer_lifecycle.select(*models.tenure.columns)
    return models.cluster_readings()


def month_end_close(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Apply all follow-ups, write marts and reports, and return control totals. A folder source uses ``JULY_CLOSE``."""
    models = source if isinstance(source, Models) else Models(spark, source, JULY_CLOSE)
    return close_month(
        models,
        Warehouse(spark, resolve_store(spark, target).root),
        models.settings.as_of_date,
    )
