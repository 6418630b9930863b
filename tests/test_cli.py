"""End-to-end CLI tests, from CSV ingestion to warehouse refresh."""

import json
import shutil
from datetime import date

import pytest

from holdfast.cli import main
from holdfast.sources.exports import CUSTOMERS, EVENTS, export_path
from tests.exports import write_exports
from tests.support import assert_same_rows, run_sql_definition, collect_sorted_rows


@pytest.fixture
def run(spark):
    def run_cli(*args, **options):
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        return main([*args, *flags], spark)

    return run_cli


def test_failed_checks_return_nonzero_exit_code(
    run, messy_source, empty_source, tmp_path
):
    assert run("check", source=messy_source, target=tmp_path) == 1
    assert run("check", source=empty_source, target=tmp_path) == 0
    assert run("build", "--gated", source=messy_source, target=tmp_path) == 1


def test_named_query_matches_sql_definition(spark, run, messy_source, tmp_path):
    assert (
        run("query", "mrr_waterfall", source=messy_source, output=tmp_path / "rows")
        == 0
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/rows"),
        run_sql_definition(messy_source, "mrr_waterfall"),
    )


def test_query_accepts_calendar_and_price_overrides(spark, run, tmp_path):
    source = write_exports(
        tmp_path / "source",
        **{CUSTOMERS: [("A", "2025-11-05", "Team", "Web", None, None)]},
    )
    settings = {
        "source": source,
        "as_of": "2026-02-10",
        "calendar_end": "2025-12",
        "prices": "Solo=5,Team=40",
    }
    assert run("query", "customer_month_mrr", output=tmp_path / "mrr", **settings) == 0
    assert run("query", "dim_customer", output=tmp_path / "customers", **settings) == 0
    mrr = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/mrr"), "calendar_month", "mrr"
    )
    assert mrr == [(date(2025, 11, 1), 40), (date(2025, 12, 1), 40)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/customers"), "lifetime_months"
    ) == [(3,)]


def test_rules_file_replaces_default_checks(run, empty_source, tmp_path):
    rules_path = tmp_path / "rules.json"
    rule = {
        "kind": "accepted_values",
        "model": "dim_plan",
        "column": "plan",
        "values": ["Pro"],
    }
    for severity, exit_code in (("warn", 0), ("error", 1)):
        rules_path.write_text(json.dumps([rule | {"severity": severity}]))
        assert (
            run("check", source=empty_source, target=tmp_path, rules=rules_path)
            == exit_code
        )


def test_stream_processes_available_data_and_exits(spark, run, messy_source, tmp_path):
    (tmp_path / EVENTS).mkdir()
    shutil.copy(export_path(messy_source, EVENTS), tmp_path / EVENTS)
    assert (
        run(
            "stream",
            "mrr_waterfall",
            source=messy_source,
            landing=tmp_path,
            target=tmp_path / "live",
        )
        == 0
    )
    output_df = spark.read.parquet(f"{tmp_path}/live/mrr_waterfall/waterfall")
    assert_same_rows(output_df, run_sql_definition(messy_source, "mrr_waterfall"))
