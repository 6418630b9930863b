"""The command line: one command for each job. See ``python -m holdfast --help``."""

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from holdfast.plans.closing import close_month
from holdfast.plans.dashboard import refresh_dashboard
from holdfast.plans.declared import parse_rule, run_rules
from holdfast.plans.follow_ups import apply_follow_ups, take_in
from holdfast.plans.guarded import build_gated, build_with_quarantine
from holdfast.plans.loading import load_csv_exports
from holdfast.plans.models import Models
from holdfast.plans.refresh import a_month_later, refresh_warehouse
from holdfast.plans.suite import run_checks
from holdfast.plans.warehouse import Warehouse, build_warehouse
from holdfast.queries.catalog import get_query_catalog, publish_analyses
from holdfast.session import build_session
from holdfast.settings import DEFAULT_SETTINGS, Plan, Settings
from holdfast.sources.exports import EXPORT_LINES, read_export
from holdfast.sources.store import Store
from holdfast.streaming.billing import (
    LifecycleStream,
    StagedEventsStream,
    WaterfallStream,
)
from holdfast.streaming.metering import (
    CancellationUsageStream,
    HealthStream,
    RetentionStream,
)
from holdfast.streaming.monitor import ExportMonitorStream

STREAMING_JOBS = {
    job.name: job
    for job in (
        StagedEventsStream,
        LifecycleStream,
        WaterfallStream,
        HealthStream,
        RetentionStream,
        CancellationUsageStream,
        ExportMonitorStream,
    )
}
FOLDER_OPTIONS = {
    "source": "folder of the exports, each as <name>.parquet",
    "target": "folder to write to",
    "warehouse": "folder of a built warehouse",
    "csv_folder": "folder of the exports, each as <name>.csv",
    "landing": "folder in which Parquet files land, below <name>/",
}
MAX_DISPLAY_ROWS = 50

Command = Callable[[SparkSession, Namespace], int | None]


def _month(text: str) -> date:
    return datetime.strptime(text, "%Y-%m").date()


def _plans(text: str) -> tuple[Plan, ...]:
    return tuple(
        Plan(name, int(price))
        for name, price in (plan.split("=") for plan in text.split(","))
    )


def _build_settings(args: Namespace) -> Settings:
    return Settings(
        plans=args.prices,
        as_of_date=args.as_of or DEFAULT_SETTINGS.as_of_date,
        calendar_start=args.calendar_start,
        calendar_end=args.calendar_end,
        repair_plan_casing=args.repair_plan_casing,
        trend_skips_gaps=args.trend_skips_gaps,
    )


def _load_models(spark: SparkSession, args: Namespace) -> Models:
    """From the stored marts if a warehouse is given, and from the exports as far as needed."""
    if args.warehouse:
        return Warehouse(spark, args.warehouse).models(
            args.source, _build_settings(args)
        )
    return Models(spark, args.source, _build_settings(args))


def _write_or_show(rows: DataFrame, output: str | None = None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(MAX_DISPLAY_ROWS, truncate=60)


def load_csv(spark: SparkSession, args: Namespace) -> None:
    """Load the three CSV exports into raw tables."""
    _write_or_show(
        load_csv_exports(
            spark, args.csv_folder, args.target, line_breaks=not args.single_line
        )
    )


def build(spark: SparkSession, args: Namespace) -> int:
    """Build and store the star schema."""
    where = (spark, args.source, args.target, _build_settings(args))
    if args.gated:
        report = build_gated(*where)
        _write_or_show(report)
        return int(not report.filter("status = 'failed'").isEmpty())
    _write_or_show(
        build_with_quarantine(*where)
        if args.quarantine
        else build_warehouse(*where, resume=args.resume).summary()
    )
    return 0


def check(spark: SparkSession, args: Namespace) -> int:
    """Run the standard data checks or your own; exits with 1 if an error check fails."""
    models = _load_models(spark, args)
    store = Store(spark, args.target)
    if args.rules:
        outcome = run_rules(
            models,
            [parse_rule(rule) for rule in json.loads(args.rules.read_text())],
            store,
        )
    else:
        outcome = run_checks(models, store)
    _write_or_show(outcome.report.orderBy(outcome.report.columns[:2]))
    return int(outcome.failed)


def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Publish the dashboard's reports from the stored marts."""
    _write_or_show(
        refresh_dashboard(Warehouse(spark, args.warehouse), Store(spark, args.target))
    )


def follow_up(spark: SparkSession, args: Namespace) -> None:
    """Apply follow-up files to the current customers, events, usage and customer history."""
    lines = read_export(spark, args.source, EXPORT_LINES)
    _write_or_show(
        apply_follow_ups(
            Models(spark, args.source, _build_settings(args)),
            lines,
            Store(spark, args.target),
        )
    )


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Roll a warehouse forward with follow-up files. Give the settings it was built with."""
    warehouse = Warehouse(spark, args.warehouse)
    export = Models(spark, args.source, _build_settings(args))
    records = take_in(
        read_export(spark, args.source, EXPORT_LINES), warehouse.folder("intake")
    )
    refresh_warehouse(
        warehouse, export, records, a_month_later(export.settings, args.months)
    )
    _write_or_show(warehouse.summary())


def close(spark: SparkSession, args: Namespace) -> None:
    """Close a month: apply all follow-up files, and store the marts and reports. The as-of date defaults to today."""
    _write_or_show(
        close_month(
            Models(spark, args.source, _build_settings(args)),
            Warehouse(spark, args.target),
            args.as_of,
        )
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job until it has caught up, or for good with --every."""
    job = STREAMING_JOBS[args.name](
        Models(spark, args.source, _build_settings(args)), args.landing, args.target
    )
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    job.start(**trigger).awaitTermination()


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL over the models."""
    _write_or_show(_load_models(spark, args).sql(args.question), args.output)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query."""
    _write_or_show(
        get_query_catalog()[args.name](spark, _load_models(spark, args)), args.output
    )


def publish(spark: SparkSession, args: Namespace) -> None:
    """Run several ready-made queries and store their results, replacing earlier ones."""
    summary = publish_analyses(
        _load_models(spark, args), dict.fromkeys(args.names), Store(spark, args.target)
    )
    _write_or_show(summary.drop("control_total"))


def build_parser() -> ArgumentParser:
    settings = ArgumentParser(add_help=False)
    settings.add_argument("--as-of", type=date.fromisoformat, metavar="YYYY-MM-DD")
    settings.add_argument(
        "--calendar-start",
        type=_month,
        default=DEFAULT_SETTINGS.calendar_start,
        metavar="YYYY-MM",
    )
    settings.add_argument(
        "--calendar-end",
        type=_month,
        default=DEFAULT_SETTINGS.calendar_end,
        metavar="YYYY-MM",
    )
    settings.add_argument(
        "--prices",
        type=_plans,
        default=DEFAULT_SETTINGS.plans,
        help="lowest plan first: Basic=9,Pro=49",
    )
    settings.add_argument(
        "--repair-plan-casing", action="store_true", help="price 'PRO' as 'Pro'"
    )
    settings.add_argument(
        "--trend-skips-gaps",
        action="store_true",
        help="fit trends through measured months only",
    )
    inputs = ArgumentParser(add_help=False, parents=[settings])
    inputs.add_argument("--source", help=FOLDER_OPTIONS["source"])
    inputs.add_argument(
        "--warehouse",
        help="answer from these stored marts, with their calendar and prices",
    )
    output = ArgumentParser(add_help=False)
    output.add_argument(
        "--output",
        help="write all rows to this new Parquet folder instead of showing some",
    )

    root = ArgumentParser(
        prog="holdfast", description="Subscription, retention and churn analytics."
    )
    commands = root.add_subparsers(required=True)

    def add(
        command: Command, *folders: str, options: Sequence[ArgumentParser] = ()
    ) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        added = commands.add_parser(
            name, help=summary, description=summary, parents=options
        )
        added.set_defaults(command=command)
        for folder in folders:
            added.add_argument(
                f"--{folder.replace('_', '-')}",
                required=True,
                help=FOLDER_OPTIONS[folder],
            )
        return added

    add(load_csv, "csv_folder", "target").add_argument(
        "--single-line",
        action="store_true",
        help="no field holds a line break, so large files can be split",
    )
    modes = add(
        build, "source", "target", options=[settings]
    ).add_mutually_exclusive_group()
    modes.add_argument(
        "--resume",
        action="store_true",
        help="keep the marts that an earlier run finished",
    )
    modes.add_argument(
        "--gated",
        action="store_true",
        help="skip what follows a failed check, and exit with 1",
    )
    modes.add_argument(
        "--quarantine",
        action="store_true",
        help="set aside the rows that would fail a check",
    )
    add(check, "target", options=[inputs]).add_argument(
        "--rules", type=Path, help="a JSON list of your own rules"
    )
    add(dashboard, "warehouse", "target")
    add(follow_up, "source", "target", options=[settings])
    add(refresh, "source", "warehouse", options=[settings]).add_argument(
        "--months",
        type=int,
        default=1,
        help="how many months the follow-up files reach beyond the build",
    )
    add(close, "source", "target", options=[settings])
    streaming = add(stream, "source", "landing", "target", options=[settings])
    streaming.add_argument("name", choices=STREAMING_JOBS)
    streaming.add_argument("--every", help="an interval such as '5 minutes'")
    add(sql, options=[inputs, output]).add_argument("question")
    add(query, options=[inputs, output]).add_argument(
        "name", choices=get_query_catalog(), metavar="name", help="%(choices)s"
    )
    add(publish, "target", options=[inputs]).add_argument(
        "names", nargs="+", choices=get_query_catalog(), metavar="name"
    )
    return root


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(arguments)
    return args.command(spark or build_session(), args) or 0
