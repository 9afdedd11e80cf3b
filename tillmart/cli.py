"""Command-line entry point for schedulers, analysts and assistant tool calls."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillmart.adhoc.answers import execute_request
from tillmart.adhoc.assistant import connect
from tillmart.adhoc.guide import format_guide, build_table_guide
from tillmart.ingest.load import load_folders
from tillmart.plans.daily import DailyRun, RunFailed
from tillmart.plans.publish import register_existing_tables
from tillmart.plans.refresh import refresh, refresh_with_script
from tillmart.plans.upgrade import upgrade_marts
from tillmart.registry import JOBS, Job
from tillmart.schemas import CUSTOMERS_SCHEMA, ORDER_UPDATES_SCHEMA, ORDERS_SCHEMA
from tillmart.session import build_session
from tillmart.sources.delimited import read_folder_stream
from tillmart.sources.tables import read_parquet_stream
from tillmart.storage.generations import create_parquet_writer
from tillmart.storage.scratch import discarding_intermediates
from tillmart.storage.tables import PARQUET, TABLE_FORMATS
from tillmart.streaming.activity import HourlyActivity, ProductLeaderboard
from tillmart.streaming.files import OrderFileLoader
from tillmart.streaming.marts import StreamingMonthMart, StreamingRegionMart
from tillmart.streaming.settlement import SettlementTracker

log = logging.getLogger(__name__)

_ARGUMENT_PARSERS = {
    date: date.fromisoformat,
    date | None: date.fromisoformat,
    datetime: datetime.fromisoformat,
    int: int,
    float: float,
}
_FEED_TABLES = {
    "monthly_trend": StreamingMonthMart,
    "hourly_activity": HourlyActivity,
    "settlement_watch": SettlementTracker,
    "top_products": ProductLeaderboard,
}


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _write_or_show(df: DataFrame, destination: str | None) -> None:
    if destination:
        create_parquet_writer(df).save(destination)
    else:
        df.show(truncate=False)


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> int:
    if options.sql_script:
        refresh_with_script(spark, options.raw, options.processed)
    else:
        refresh(spark, options.raw, options.processed, options.table_format)
    return 0


def _run_upgrade(spark: SparkSession, options: argparse.Namespace) -> int:
    _write_or_show(
        upgrade_marts(spark, options.raw, options.processed), options.save_to
    )
    return 0


def _run_daily(spark: SparkSession, options: argparse.Namespace) -> int:
    run = DailyRun(
        logical_date=options.date,
        raw_location=options.raw,
        processed_location=options.processed,
        retries=options.retries,
        retry_delay=options.retry_delay,
        table_format=options.table_format,
        new_files_only=options.new_files_only,
    )
    try:
        run.execute(spark).show(truncate=False)
    except RunFailed as error:
        log.error("%s", error)
        return 1
    return 0


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> int:
    client = connect(spark, options.raw, options.processed)
    if options.project:
        client.accept_paths_under(options.project)
    if options.save_to:
        _write_or_show(client.query(options.statement), options.save_to)
        return 0
    response = execute_request(client, options.statement, time_limit=options.time_limit)
    print(json.dumps(asdict(response)))
    return 0 if response.outcome == "ok" else 1


def _run_describe(spark: SparkSession, options: argparse.Namespace) -> int:
    register_existing_tables(spark, options.raw, options.processed)
    print(format_guide(build_table_guide(spark)))
    return 0


def _run_load(spark: SparkSession, options: argparse.Namespace) -> int:
    load_folders(spark, options.raw, options.data_dir, options.quoted)
    return 0


def _run_follow(spark: SparkSession, options: argparse.Namespace) -> int:
    if options.table == "order_files":
        table = OrderFileLoader(spark, options.location)
        source = read_folder_stream(spark, options.source)
    elif options.table == "revenue_by_region":
        table = StreamingRegionMart(
            spark,
            options.location,
            spark.read.schema(CUSTOMERS_SCHEMA).parquet(options.customers),
        )
        source = read_parquet_stream(spark, options.source, ORDERS_SCHEMA)
    else:
        table = _FEED_TABLES[options.table](spark, options.location)
        source = read_parquet_stream(spark, options.source, ORDER_UPDATES_SCHEMA)
    trigger = {"processingTime": options.every} if options.every else {}
    table.start(source, **trigger).awaitTermination()
    _write_or_show(table.read(), options.save_to)
    return 0


def _job_parameters(job: Job) -> list[inspect.Parameter]:
    return [
        parameter
        for parameter in inspect.signature(job).parameters.values()
        if parameter.name != "spark"
    ]


def _run_job(spark: SparkSession, options: argparse.Namespace) -> int:
    job = JOBS[options.job]
    job_kwargs = {
        parameter.name: getattr(options, parameter.name)
        for parameter in _job_parameters(job)
    }
    with discarding_intermediates(spark):
        result = job(spark, **job_kwargs)
        _write_or_show(result, options.save_to)
        return 1 if options.expect_empty and not result.isEmpty() else 0


def _add_location_arguments(
    parser: argparse.ArgumentParser, required: bool = True
) -> None:
    parser.add_argument(
        "--raw",
        required=required,
        help="holds the CSV folders orders, customers and products",
    )
    parser.add_argument(
        "--processed", required=required, help="holds one folder per mart"
    )


def _add_destination_argument(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--save-to",
        help="a new folder for the whole result as Parquet, in place of the first rows",
    )


def _add_job_subcommands(parser: argparse.ArgumentParser) -> None:
    """Add one subcommand per job, with an option for each of the job's parameters."""
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        for parameter in _job_parameters(job):
            is_required = (
                parameter.default is parameter.empty or parameter.name == "output_dir"
            )
            job_parser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                type=_ARGUMENT_PARSERS.get(parameter.annotation, str),
                required=is_required,
                default=None if is_required else parameter.default,
            )
        job_parser.add_argument(
            "--expect-empty",
            action="store_true",
            help="end with status 1 if there are rows",
        )
        _add_destination_argument(job_parser)


def _add_stream_subcommands(parser: argparse.ArgumentParser) -> None:
    """Add one subcommand per table that can stream from a source folder."""
    subparsers = parser.add_subparsers(dest="table", metavar="TABLE", required=True)
    sources = {
        "order_files": "order CSV files",
        "revenue_by_region": "Parquet files of orders",
    }
    for name, source in (
        sources | dict.fromkeys(_FEED_TABLES, "Parquet files of order updates")
    ).items():
        table_parser = subparsers.add_parser(name, help=f"from {source}")
        table_parser.add_argument(
            "--source", required=True, help=f"the folder in which {source} land"
        )
        table_parser.add_argument(
            "--location", required=True, help="holds the table and its checkpoint"
        )
        if name == "revenue_by_region":
            table_parser.add_argument(
                "--customers", required=True, help="the Parquet table of customers"
            )
        table_parser.add_argument(
            "--every",
            help="keep running, with a batch per interval such as '5 minutes'",
        )
        _add_destination_argument(table_parser)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets `command` to its handler function."""
    parser = argparse.ArgumentParser(
        prog="tillmart", description="Sales marts, reports and data checks on Spark."
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)

    refresh_parser = subparsers.add_parser(
        "refresh", help="replace the three marts from the CSV folders"
    )
    _add_location_arguments(refresh_parser)
    mode_group = refresh_parser.add_mutually_exclusive_group()
    mode_group.add_argument("--table-format", choices=TABLE_FORMATS, default=PARQUET)
    mode_group.add_argument(
        "--sql-script", action="store_true", help="run the plain SQL version of the job"
    )
    refresh_parser.set_defaults(command=_run_refresh)

    upgrade_parser = subparsers.add_parser(
        "upgrade",
        help="replace marts of an older layout, and report the changed columns",
    )
    _add_location_arguments(upgrade_parser)
    _add_destination_argument(upgrade_parser)
    upgrade_parser.set_defaults(command=_run_upgrade)

    daily_parser = subparsers.add_parser(
        "daily", help="refresh the marts and, if that succeeds, publish them"
    )
    daily_parser.add_argument(
        "--date",
        type=date.fromisoformat,
        required=True,
        help="the logical date that labels the run",
    )
    _add_location_arguments(daily_parser)
    daily_parser.add_argument("--table-format", choices=TABLE_FORMATS, default=PARQUET)
    daily_parser.add_argument(
        "--retries",
        type=int,
        default=DailyRun.retries,
        help="further tries of a step that fails",
    )
    daily_parser.add_argument(
        "--retry-delay",
        type=_parse_seconds,
        default=DailyRun.retry_delay,
        help="in seconds",
    )
    daily_parser.add_argument(
        "--new-files-only",
        action="store_true",
        help="keep subtotals, and parse no order file twice",
    )
    daily_parser.set_defaults(command=_run_daily)

    sql_parser = subparsers.add_parser("sql", help="answer one read-only query as JSON")
    sql_parser.add_argument("statement")
    _add_location_arguments(sql_parser, required=False)
    sql_parser.add_argument(
        "--project", help="also accept names written as `PROJECT.namespace.table`"
    )
    output_group = sql_parser.add_mutually_exclusive_group()
    output_group.add_argument(
        "--time-limit",
        type=_parse_seconds,
        help="answer with an error after this many seconds",
    )
    _add_destination_argument(output_group)
    sql_parser.set_defaults(command=_run_sql)

    describe_parser = subparsers.add_parser(
        "describe", help="describe the queryable tables for an assistant"
    )
    _add_location_arguments(describe_parser, required=False)
    describe_parser.set_defaults(command=_run_describe)

    follow_parser = subparsers.add_parser(
        "follow", help="bring a table up to date with the files that land in a folder"
    )
    _add_stream_subcommands(follow_parser)
    follow_parser.set_defaults(command=_run_follow)

    load_parser = subparsers.add_parser(
        "load", help="turn the CSV folders into the Parquet tables that jobs read"
    )
    load_parser.add_argument(
        "--raw",
        required=True,
        help="holds the CSV folders orders, customers and products",
    )
    load_parser.add_argument(
        "--data-dir", required=True, help="a new folder for the tables"
    )
    load_parser.add_argument(
        "--quoted", action="store_true", help="honour double quotes around fields"
    )
    load_parser.set_defaults(command=_run_load)

    run_parser = subparsers.add_parser(
        "run", help="run a report, check, feed or model over a folder of Parquet tables"
    )
    _add_job_subcommands(run_parser)
    run_parser.set_defaults(command=_run_job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    return options.command(build_session(), options)
