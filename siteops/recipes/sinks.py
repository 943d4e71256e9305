"""Warehouse read and write patterns. Each runs in a new subdirectory of the shared directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from siteops import tables
from siteops.analytics.production import mine_months
from siteops.clock import FIXED_CLOCK, Clock
from siteops.ingest.staging import (
    adopt_history,
    append_batch,
    filter_loaded_before,
    with_load_metadata,
)
from siteops.models import bronze
from siteops.models.folder import DataFolder
from siteops.sources.parquet import read_table
from siteops.sources.types import to_warehouse_types
from siteops.storage.table import TableSpec, partition_by_id_range, partition_by_month
from siteops.storage.views import SqlView
from siteops.storage.warehouse import Warehouse

LOGS_BY_ID = TableSpec(
    "silver", "logs_by_id", ("log_id",), partition_by_id_range("log_id")
)
LOGS_BY_DATE = TableSpec(
    "silver", "logs_by_date", ("log_date", "log_id"), partition_by_month("log_date")
)
MINE_MONTHS = TableSpec("gold", "mine_months", ("month", "mine_id"))
LIVE_MINE_DAYS = SqlView("""
    SELECT log_date AS date, mine_id, count(*) AS logs, sum(tons) AS total_tons_extracted,
           bool_or(tons_extracted < 0) AS has_anomaly,
           try_divide(sum(quality_grade * tons), sum(tons)) AS avg_quality_grade,
           max(ingested_at) AS ingested_at
    FROM (SELECT *, IF(tons_extracted < 0, 0D, tons_extracted) AS tons FROM bronze_production_logs)
    GROUP BY log_date, mine_id""")


def scan_staged_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a warehouse table by layer and name, and select a subset of its columns."""
    warehouse = Warehouse(spark)
    adopt_history(warehouse, data_dir, tables.STAGED_LOGS)
    return warehouse.read("staging", "production_logs").select(
        "log_id", "mine_id", "load_version"
    )


def stamp_source_logs(
    spark: SparkSession, data_dir: str, clock: Clock = FIXED_CLOCK
) -> DataFrame:
    """Add the ingestion time and load version of an initial load to the source logs."""
    return with_load_metadata(
        _read_source_logs(spark, data_dir), clock, clock.epoch_seconds
    )


def append_source_logs(
    spark: SparkSession, data_dir: str, clock: Clock = FIXED_CLOCK
) -> DataFrame:
    """Append the source logs to the staging table and return all row versions."""
    warehouse = Warehouse(spark)
    adopt_history(warehouse, data_dir, tables.STAGED_LOGS)
    staging_table = warehouse.table(tables.STAGED_LOGS)
    append_batch(staging_table, _read_source_logs(spark, data_dir), clock)
    return staging_table.read()


def upsert_source_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the source logs into a table of current logs by ``log_id`` and return the result."""
    warehouse = Warehouse(spark)
    source_df = _read_source_logs(spark, data_dir)
    warehouse.replace(
        LOGS_BY_ID, DataFolder(spark, data_dir).logs().select(source_df.columns)
    )
    return warehouse.upsert(LOGS_BY_ID, source_df)


def replace_mine_months(
    spark: SparkSession, data_dir: str, first_run_at: datetime = datetime(2024, 1, 1)
) -> DataFrame:
    """Write monthly mine totals as of ``first_run_at``, then overwrite them with current totals."""
    warehouse = Warehouse(spark)
    staged_logs = read_table(spark, data_dir, "production_logs")
    for logs in (filter_loaded_before(staged_logs, first_run_at), staged_logs):
        monthly_totals = warehouse.replace(
            MINE_MONTHS, mine_months(bronze.current_logs(logs))
        )
    return monthly_totals


def publish_mine_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily mine totals as a non-materialized view and query it by its SQL name."""
    warehouse = Warehouse(spark)
    adopt_history(warehouse, data_dir, tables.STAGED_LOGS)
    warehouse.publish_view("silver", "live_mine_days", LIVE_MINE_DAYS)
    return warehouse.sql("SELECT * FROM silver_live_mine_days")


def store_logs_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write current logs partitioned by month and sorted by date, for efficient range scans."""
    return Warehouse(spark).replace(LOGS_BY_DATE, DataFolder(spark, data_dir).logs())


def _read_source_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_warehouse_types(read_table(spark, data_dir, "source_logs"))
