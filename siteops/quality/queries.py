"""Entry points that run the data quality checks and audits on a directory of staging tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from siteops import tables
from siteops.clock import FIXED_CLOCK
from siteops.concurrency import run_concurrently
from siteops.models import gold
from siteops.models.folder import DataFolder
from siteops.operators.unions import union_with_label
from siteops.quality import audits, checks, history
from siteops.sources.parquet import read_table
from siteops.sources.sensor_csv import parse_sensor_files
from siteops.sources.types import to_warehouse_types
from siteops.sources.weather_json import parse_responses
from siteops.storage.scratch import materialize
from siteops.storage.warehouse import Warehouse

# Event-time column for each of the two large staging tables.
_EVENT_TIME_COLUMNS = {"production_logs": "log_date", "equipment_sensors": "read_at"}


def check_weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mine-days that have logs but no weather data, which the daily metrics exclude."""
    data = DataFolder(spark, data_dir)
    return checks.mine_days_without_weather(data.mine_days(), data.weather_days())


def check_known_mines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mines that have logs but no row in the mine table, with the affected production."""
    data = DataFolder(spark, data_dir)
    return checks.unknown_mines(data.mine_days(), data.mines())


def quality_report(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Publish the daily metrics, run the three standard checks and store the results."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    daily_dfs = data.weather_days(), data.mine_days(), data.machine_days()
    weather_days, mine_days, machine_days = run_concurrently(
        spark, [partial(materialize, df) for df in daily_dfs]
    )
    metrics = gold.daily_production_metrics(
        weather_days, mine_days, machine_days, FIXED_CLOCK
    )
    published_metrics = warehouse.replace(tables.DAILY_METRICS, metrics)
    violations = checks.standard_checks(published_metrics, mine_days, weather_days)
    return checks.publish_report(violations, warehouse, strict)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each staging load's local time, row count and number of rows still current."""
    load_audits = {
        name: audits.audit_loads(read_table(spark, data_dir, name), key)
        for name, key in audits.STAGING_KEYS.items()
    }
    return union_with_label("table_name", load_audits)


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing and distinct values for every column of the two large staging tables."""
    profiles = {
        name: audits.profile_columns(read_table(spark, data_dir, name))
        for name in _EVENT_TIME_COLUMNS
    }
    return union_with_label("table_name", profiles)


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of logs and readings ingested within each delay threshold, in days."""
    delays = {
        name: audits.arrival_delays(read_table(spark, data_dir, name), event_time_col)
        for name, event_time_col in _EVENT_TIME_COLUMNS.items()
    }
    return union_with_label("table_name", delays)


def rejected_input_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the sensor and weather loads and summarize rejected records by reason."""
    data = DataFolder(spark, data_dir)
    sensor_lines = parse_sensor_files(data.table("sensor_files"))
    responses = parse_responses(data.table("weather_responses"))
    summaries = {
        "sensor_files": audits.summarize_rejects(sensor_lines, "file_id"),
        "weather_responses": audits.summarize_rejects(responses, "response_id"),
    }
    return union_with_label("source", summaries)


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logs that differ between the source database and the warehouse."""
    data = DataFolder(spark, data_dir)
    return audits.reconcile_logs(
        to_warehouse_types(data.table("source_logs")), data.logs()
    )


def log_correction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit trail of shift log corrections."""
    return history.log_corrections(read_table(spark, data_dir, "production_logs"))


def mine_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each mine's code, name, site and status."""
    return history.mine_periods(read_table(spark, data_dir, "mines"))


def production_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each mine's monthly tonnage as reported at month close with its current value."""
    return history.restated_months(read_table(spark, data_dir, "production_logs"))
