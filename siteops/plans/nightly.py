"""The nightly job: load the three sources, build every layer, run quality checks and forecast."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from siteops import tables
from siteops.clock import Clock
from siteops.forecast.production import publish_company_forecast
from siteops.ingest.operational import load_snapshots
from siteops.ingest.sensors import load_sensor_files
from siteops.ingest.weather import load_responses
from siteops.plans.build import Refresh, build_layers
from siteops.plans.steps import StepRunner
from siteops.quality.checks import publish_report, standard_checks
from siteops.settings import HOME_SITE
from siteops.sources.database import Database
from siteops.sources.parquet import exported_database, read_table
from siteops.storage.warehouse import Warehouse


@dataclass(frozen=True)
class Sources:
    """Inputs for one nightly run. Only the weather responses for ``home_site`` are loaded.

    ``sensor_files`` is a DataFrame of whole files, or the path of one CSV file of any size.
    """

    database: Database
    sensor_files: DataFrame | str
    weather_responses: DataFrame
    home_site: str = HOME_SITE


def recorded_sources(spark: SparkSession, data_dir: str) -> Sources:
    """Read the inputs for one nightly run from a directory of recorded tables."""
    return Sources(
        database=exported_database(spark, data_dir),
        sensor_files=read_table(spark, data_dir, "sensor_files"),
        weather_responses=read_table(spark, data_dir, "weather_responses"),
    )


def run_nightly(
    sources: Sources,
    warehouse: Warehouse,
    clock: Clock,
    strict: bool = False,
    refresh: Refresh = Refresh.UPSERT,
    stop_after: str | None = None,
) -> DataFrame:
    """Run the job end to end and return the published daily metrics.

    Rejected input and failed checks are always recorded. In strict mode they also fail the run,
    so no forecast is built from suspect data.

    An interrupted run is safe to rerun. Each write is atomic, a repeated load only supersedes its
    own rows, and every downstream table is derived from staging.
    """
    runner = StepRunner(warehouse.spark, stop_after)
    load_sources(sources, warehouse, clock, strict, runner)
    return publish_night(warehouse, clock, strict, refresh, runner)


def load_sources(
    sources: Sources,
    warehouse: Warehouse,
    clock: Clock,
    strict: bool = False,
    runner: StepRunner | None = None,
) -> None:
    """Append the three sources to staging concurrently."""
    files = sources.sensor_files
    responses = sources.weather_responses
    load_steps = {
        "load_operational": partial(load_snapshots, sources.database, warehouse, clock),
        "load_sensors": partial(load_sensor_files, files, warehouse, clock, strict),
        "load_weather": partial(
            load_responses, responses, warehouse, clock, sources.home_site, strict
        ),
    }
    (runner or StepRunner(warehouse.spark)).run(load_steps)


def publish_night(
    warehouse: Warehouse,
    clock: Clock,
    strict: bool = False,
    refresh: Refresh = Refresh.UPSERT,
    runner: StepRunner | None = None,
) -> DataFrame:
    """Run the post-ingestion steps of the nightly job: build, check and forecast."""
    runner = runner or StepRunner(warehouse.spark)
    build_layers(warehouse, clock, refresh, runner)
    metrics = warehouse.table(tables.DAILY_METRICS).read()
    runner.run({"check": partial(check_warehouse, warehouse, strict)})
    runner.run(
        {"forecast": partial(publish_company_forecast, metrics, warehouse, clock)}
    )
    return metrics


def check_warehouse(warehouse: Warehouse, strict: bool = False) -> DataFrame:
    """Run the standard checks on the stored tables and publish the report."""
    specs = (tables.DAILY_METRICS, tables.DAILY_MINE_PRODUCTION, tables.DAILY_WEATHER)
    violations = standard_checks(*(warehouse.table(spec).read() for spec in specs))
    return publish_report(violations, warehouse, strict)
