"""Tests for what warehouse builds persist, reuse and reject."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from holdfast import Settings
from holdfast.plans.warehouse import MARTS, Warehouse, build_warehouse
from holdfast.sources.exports import CUSTOMERS, EVENTS, USAGE
from tests.exports import write_exports
from tests.support import list_data_files, collect_sorted_rows

DERIVED_MARTS = (
    "dim_customer",
    "fact_customer_month",
    "fact_subscription_event",
    "agg_cohort_retention",
)
CLEAN_EXPORTS = {
    CUSTOMERS: [("A", "2024-01-05", "Pro", "Web", "Retail", 3)],
    EVENTS: [("E1", "A", "2024-01-01", "upgrade", "Pro", "Enterprise", None)],
    USAGE: [("A", "2024-01", 5, 1, 0), ("A", "2024-03", 6, 1, 0)],
}


def list_mart_files(warehouse):
    return {name: list_data_files(warehouse.path(name)) for name in MARTS}


@pytest.fixture(scope="module")
def built(spark, messy_source, tmp_path_factory):
    return build_warehouse(
        spark, messy_source, str(tmp_path_factory.mktemp("warehouse"))
    )


def test_resume_rebuilds_mart_after_upsert_or_input_change(spark, tmp_path):
    source = write_exports(tmp_path / "source", **CLEAN_EXPORTS)
    target = str(tmp_path / "target")

    def build_and_collect_lifetimes(**settings):
        warehouse = build_warehouse(
            spark,
            source,
            target,
            Settings(**settings),
            resume=True,
            marts=["dim_customer"],
        )
        return collect_sorted_rows(
            warehouse.mart("dim_customer"), "customer_id", "lifetime_months"
        )

    assert build_and_collect_lifetimes() == [("A", 17)]
    customer_table = Warehouse(spark, target).keyed["dim_customer"]
    customer_table.upsert(
        customer_table.read().withColumn("lifetime_months", col("lifetime_months") + 1)
    )
    assert build_and_collect_lifetimes() == [("A", 17)]
    assert build_and_collect_lifetimes(as_of_date=date(2024, 3, 1)) == [("A", 2)]
    write_exports(
        tmp_path / "source",
        **{CUSTOMERS: [("B", "2024-02-05", "Pro", "Web", "Retail", 3)]}
    )
    assert build_and_collect_lifetimes(as_of_date=date(2024, 3, 1)) == [("B", 1)]
