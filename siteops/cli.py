"""Run the warehouse's jobs and queries from a shell or a scheduler."""

import argparse
import importlib
import inspect
import logging
import os
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from siteops import tables
from siteops.clock import Clock
from siteops.forecast.production import publish_company_forecast
from siteops.ingest import operational
from siteops.ingest.replicas import load_replicas
from siteops.ingest.sensors import replay_quarantine
from siteops.ingest.staging import adopt_history
from siteops.ingest.weather import RequestsFailed, fetch_weather, load_responses
from siteops.plans.build import Refresh, build_layers, summarize_layers
from siteops.plans.dashboard import refresh_dashboard
from siteops.plans.deletions import apply_deletions
from siteops.plans.nightly import Sources, check_warehouse, run_nightly
from siteops.quality.checks import ChecksFailed
from siteops.session import build_session
from siteops.settings import FORECAST_DAYS, HOME_SITE
from siteops.sources.csv_files import read_deliveries
from siteops.sources.database import Database, JdbcDatabase
from siteops.sources.parquet import exported_database, read_table, table_path
from siteops.sources.weather_service import (
    REQUEST_KEY,
    HttpWeatherService,
    split_requests,
)
from siteops.storage.files import Files
from siteops.storage.table import TableNotFound
from siteops.storage.warehouse import Warehouse

# Kept out of the arguments, which other users of the machine can see.
PASSWORD_ENV_VAR = "SITEOPS_JDBC_PASSWORD"

_QUERY_MODULES = (
    "plans.queries",
    "ingest.queries",
    "models.queries",
    "quality.queries",
    "analytics.queries",
    "forecast.queries",
    "learning.queries",
    "streaming.queries",
    "recipes.transforms",
    "recipes.sinks",
    "recipes.forecasting",
)

# Faults in the input or the arguments, which get a message instead of a stack trace.
_EXPECTED_FAILURES = (
    AnalysisException,
    ChecksFailed,
    RequestsFailed,
    TableNotFound,
    ValueError,
)

Arguments = argparse.Namespace


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The library's functions of a session and a folder of tables, by name."""
    modules = [importlib.import_module(f"siteops.{name}") for name in _QUERY_MODULES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in available_queries().items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    if args.command == "nightly" and not _has_all_sources(args):
        parser.error(
            "nightly needs --data, or --jdbc-url, --weather-url and a sensor source"
        )
    if args.command in ("deletions", "replicate") and not (args.data or args.jdbc_url):
        parser.error(f"{args.command} needs --data or --jdbc-url")

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("siteops").setLevel(logging.INFO)
    try:
        result = args.run(build_session(args.master), args)
    except _EXPECTED_FAILURES as failure:
        print(f"siteops: {failure}", file=sys.stderr)
        return 1
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=40)
    return 0


def _adopt(spark: SparkSession, args: Arguments) -> DataFrame:
    """Start a warehouse's staging on the Parquet tables of earlier loads, without copying them."""
    files = Files(spark, args.history)
    warehouse = Warehouse(spark, args.warehouse)
    found = [
        spec
        for spec in tables.STAGING
        if files.exists(table_path(args.history, spec.name))
    ]
    if not found:
        raise TableNotFound(f"there are no staging tables in {args.history}")
    adopt_history(warehouse, args.history, *found)
    return spark.createDataFrame(warehouse.table_names("staging"), "string").toDF(
        "staging_table"
    )


def _nightly(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load the three sources, build every layer, check it and forecast."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.sensor_file:
        files = args.sensor_file
    elif args.sensor_dir:
        files = read_deliveries(spark, args.sensor_dir)
    else:
        files = read_table(spark, args.data, "sensor_files")
    if args.weather_url:
        today = args.clock.utc.date()
        request = (args.home_site, args.start_date or today, args.end_date or today)
        responses = _fetch_weather_responses(
            spark.createDataFrame([request], list(REQUEST_KEY)), warehouse, args
        )
    else:
        responses = read_table(spark, args.data, "weather_responses")
    sources = Sources(_open_database(spark, args), files, responses, args.home_site)
    metrics = run_nightly(sources, warehouse, args.clock, args.strict, args.refresh)
    return metrics.orderBy("date", ascending=False)


def _weather(spark: SparkSession, args: Arguments) -> DataFrame:
    """Fetch weather for a table of requests, and load it into the staging of all sites."""
    warehouse = Warehouse(spark, args.warehouse)
    responses = _fetch_weather_responses(
        spark.read.parquet(args.requests), warehouse, args
    )
    return load_responses(responses, warehouse, args.clock, strict=args.strict)


def _replicate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load a snapshot of every table that the operational database describes."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.jdbc_url:
        database = _open_database(spark, args)
        operational.load_described_snapshots(
            database, database.describe(), warehouse, args.clock
        )
    else:
        extract = (
            read_table(spark, args.data, name)
            for name in ("source_columns", "source_rows")
        )
        load_replicas(*extract, warehouse, args.clock)
    return spark.createDataFrame(warehouse.view_names("bronze"), "string").toDF(
        "bronze_view"
    )


def _deletions(spark: SparkSession, args: Arguments) -> DataFrame:
    """Withdraw the logs that the operational database has deleted."""
    source_logs = operational.LOGS.read(_open_database(spark, args))
    return apply_deletions(source_logs, Warehouse(spark, args.warehouse), args.clock)


def _recover(spark: SparkSession, args: Arguments) -> DataFrame:
    """Retry the quarantined sensor lines with the known repairs."""
    return replay_quarantine(Warehouse(spark, args.warehouse), args.clock)


def _build(spark: SparkSession, args: Arguments) -> DataFrame:
    """Build bronze, silver and gold from staging."""
    warehouse = Warehouse(spark, args.warehouse)
    build_layers(warehouse, args.clock, args.refresh)
    return summarize_layers(warehouse)


def _check(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run the data checks on the stored tables."""
    return check_warehouse(Warehouse(spark, args.warehouse), args.strict)


def _forecast(spark: SparkSession, args: Arguments) -> DataFrame:
    """Replace the company's production forecast."""
    warehouse = Warehouse(spark, args.warehouse)
    metrics = warehouse.table(tables.DAILY_METRICS).read()
    forecast = publish_company_forecast(metrics, warehouse, args.clock, args.days)
    return forecast.filter("label = 'predicted'")


def _dashboard(spark: SparkSession, args: Arguments) -> DataFrame:
    """Refresh the dashboard's extract from gold."""
    return refresh_dashboard(Warehouse(spark, args.warehouse))


def _sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Query the warehouse. Tables are named by layer and name, as in silver_daily_weather."""
    return Warehouse(spark, args.warehouse).sql(args.statement)


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run one of the listed queries on a folder of tables, or on a warehouse's staging."""
    return available_queries()[args.name](spark, args.data)


def _has_all_sources(args: Arguments) -> bool:
    sensors = args.sensor_dir or args.sensor_file
    return bool(args.data or (args.jdbc_url and sensors and args.weather_url))


def _open_database(spark: SparkSession, args: Arguments) -> Database:
    if not args.jdbc_url:
        return exported_database(spark, args.data)
    login = {"user": args.jdbc_user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    return JdbcDatabase(
        spark, args.jdbc_url, {key: value for key, value in login.items() if value}
    )


def _fetch_weather_responses(
    requests: DataFrame, warehouse: Warehouse, args: Arguments
) -> DataFrame:
    service = HttpWeatherService(args.weather_url)
    return fetch_weather(
        split_requests(requests), service, warehouse, strict=args.strict
    )


def _clock(text: str) -> Clock:
    try:
        return Clock(datetime.fromisoformat(text))
    except ValueError as error:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not an ISO date or time"
        ) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="siteops", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the ready-made queries.")
    shared = {
        "warehouse": {"required": True, "help": "the warehouse's folder"},
        "clock": {
            "type": _clock,
            "default": Clock.now(),
            "help": "the run's ISO time, in UTC",
        },
        "strict": {
            "action": "store_true",
            "help": "fail on rejected input or failed checks",
        },
        "refresh": {
            "type": Refresh,
            "choices": list(Refresh),
            "default": Refresh.UPSERT,
            "help": "incremental also clears keys that new loads empty; full totals all anew",
        },
        "data": {
            "help": "folder of recorded deliveries, for each source that isn't given live"
        },
        "jdbc-url": {
            "help": f"the operational database; its password is ${PASSWORD_ENV_VAR}"
        },
        "jdbc-user": {},
    }
    url_help = (
        "address template with {start_date}, {end_date} and other request columns"
    )

    def command(run: Callable, *options: str) -> Callable:
        name = run.__name__.lstrip("_")
        sub = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        sub.set_defaults(run=run)
        sub.add_argument("--master", help="Spark master, unless spark-submit sets it")
        sub.add_argument("--output", help="write the result to this new Parquet folder")
        sub.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        for option in options:
            sub.add_argument(f"--{option}", **shared[option])
        return sub.add_argument

    database = "data", "jdbc-url", "jdbc-user"
    add = command(_nightly, "warehouse", "clock", "strict", "refresh", *database)
    add("--sensor-file", help="one sensor CSV file of any size")
    add("--sensor-dir", help="folder of delivered sensor CSV files")
    add("--weather-url", help=url_help)
    add(
        "--start-date",
        type=date.fromisoformat,
        help="first day of weather (default: today)",
    )
    add(
        "--end-date",
        type=date.fromisoformat,
        help="last day of weather (default: today)",
    )
    add("--home-site", default=HOME_SITE)

    add = command(_weather, "warehouse", "clock", "strict")
    add(
        "--requests",
        required=True,
        help="Parquet table with site, start_date and end_date",
    )
    add("--weather-url", required=True, help=url_help)

    add = command(_adopt, "warehouse")
    add("history", help="folder with <table>.parquet for each staging table")

    add = command(_forecast, "warehouse", "clock")
    add("--days", type=int, default=FORECAST_DAYS)

    add = command(_sql, "warehouse")
    add("statement")

    add = command(_query)
    add(
        "name", choices=available_queries(), metavar="name", help="see the list command"
    )
    add("--data", required=True, help="folder of tables, or a warehouse")

    command(_replicate, "warehouse", "clock", *database)
    command(_deletions, "warehouse", "clock", *database)
    command(_recover, "warehouse", "clock")
    command(_build, "warehouse", "clock", "refresh")
    command(_check, "warehouse", "strict")
    command(_dashboard, "warehouse")
    return parser
