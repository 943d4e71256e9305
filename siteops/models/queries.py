"""Standalone queries that build and publish each warehouse dataset from a staging directory.

Tables are written to ``warehouse_dir``, or by default to a new directory in shared cluster storage.
"""

from pyspark.sql import DataFrame, SparkSession

from siteops import tables
from siteops.clock import FIXED_CLOCK, Clock
from siteops.ingest.staging import adopt_history
from siteops.models import gold, silver
from siteops.models.folder import DataFolder
from siteops.storage.table import TableSpec
from siteops.storage.warehouse import Warehouse


def _read_bronze_view(
    spark: SparkSession, data_dir: str, staging_spec: TableSpec
) -> DataFrame:
    """Read a bronze view, first importing the table into a new warehouse if it isn't in one."""
    warehouse = Warehouse(spark, data_dir)
    if not warehouse.table(staging_spec).exists():
        warehouse = Warehouse(spark)
        adopt_history(warehouse, data_dir, staging_spec)
    return warehouse.read("bronze", staging_spec.name)


def bronze_mines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze view with the latest record for each mine."""
    return _read_bronze_view(spark, data_dir, tables.STAGED_MINES)


def bronze_production_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze view with the latest version of each shift log."""
    return _read_bronze_view(spark, data_dir, tables.STAGED_LOGS)


def bronze_equipment_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze view with the latest version of each sensor reading."""
    return _read_bronze_view(spark, data_dir, tables.STAGED_SENSORS)


def bronze_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze view with the latest version of each home-site weather entry."""
    return _read_bronze_view(spark, data_dir, tables.STAGED_WEATHER)


def daily_mine_production(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    clock: Clock = FIXED_CLOCK,
) -> DataFrame:
    """Upsert tonnage, anomaly flag and weighted quality per mine and day into silver."""
    datasets = DataFolder(spark, data_dir)
    production_df = silver.daily_mine_production(
        datasets.mine_days(), datasets.mines(), clock
    )
    return Warehouse(spark, warehouse_dir).upsert(
        tables.DAILY_MINE_PRODUCTION, production_df
    )


def daily_equipment(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    clock: Clock = FIXED_CLOCK,
) -> DataFrame:
    """Upsert active rate and forward-filled fuel consumption per machine and day into silver."""
    daily_df = DataFolder(spark, data_dir).machine_days()
    equipment_df = silver.daily_equipment(daily_df, clock, *tables.FUEL_LINEAGE_COLUMNS)
    return Warehouse(spark, warehouse_dir).upsert(tables.DAILY_EQUIPMENT, equipment_df)


def daily_weather(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    clock: Clock = FIXED_CLOCK,
) -> DataFrame:
    """Upsert the home site's daily mean temperature and total rainfall into silver."""
    weather_df = silver.daily_weather(DataFolder(spark, data_dir).weather(), clock)
    return Warehouse(spark, warehouse_dir).upsert(tables.DAILY_WEATHER, weather_df)


def daily_production_metrics(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    clock: Clock = FIXED_CLOCK,
) -> DataFrame:
    """Overwrite the gold table of daily weather, utilisation, fuel, production and quality."""
    metrics_df = DataFolder(spark, data_dir).daily_metrics(clock)
    return Warehouse(spark, warehouse_dir).replace(tables.DAILY_METRICS, metrics_df)


def monthly_rainy_metrics(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    clock: Clock = FIXED_CLOCK,
) -> DataFrame:
    """Upsert each month's mean daily production on rainy and dry days into gold."""
    metrics_df = gold.monthly_rainy_metrics(
        DataFolder(spark, data_dir).daily_production(), clock
    )
    return Warehouse(spark, warehouse_dir).upsert(
        tables.MONTHLY_RAINY_METRICS, metrics_df
    )


def site_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean temperature and total rainfall per site and day."""
    return DataFolder(spark, data_dir).site_days()


def site_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return production and quality per site and day, joined with the site's weather."""
    return DataFolder(spark, data_dir).site_metrics()


def mine_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mine's daily tonnage, joined with the weather at its site."""
    return DataFolder(spark, data_dir).mine_series()
