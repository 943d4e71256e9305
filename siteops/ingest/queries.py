"""Standalone entry points for each ingestion job, run on a directory of source and staging tables.

Tables are written to ``warehouse_dir``, or to a new directory in the cluster's shared storage.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from siteops import tables
from siteops.clock import FIXED_CLOCK, Clock
from siteops.ingest import extracts, replicas, weather
from siteops.ingest.operational import load_snapshots
from siteops.ingest.sensors import load_sensor_files, replay_quarantine
from siteops.ingest.staging import adopt_history
from siteops.models import bronze
from siteops.models.folder import DataFolder
from siteops.operators.joins import salted_join
from siteops.sources.database import Database, Parameters
from siteops.sources.inference import infer_file_columns
from siteops.sources.parquet import exported_database, read_table
from siteops.sources.sensor_csv import audit_sensor_files
from siteops.sources.types import to_warehouse_types
from siteops.sources.weather_service import REQUEST_KEY, RecordedWeatherService
from siteops.storage.scratch import materialize
from siteops.storage.warehouse import Warehouse

LOGS_BY_MINE_STATUS = """
    SELECT l.log_id, l.log_date, l.mine_id, m.mine_code, m.mine_name, l.shift,
           l.tons_extracted, l.quality_grade
    FROM production_logs l JOIN mines m ON m.mine_id = l.mine_id
    WHERE m.operational_status = :status"""


def load_sensor_csv(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    clock: Clock = FIXED_CLOCK,
) -> DataFrame:
    """Load the sensor files and return the readings appended to staging."""
    files = read_table(spark, data_dir, "sensor_files")
    return load_sensor_files(files, Warehouse(spark, warehouse_dir), clock).drop(
        "load_version"
    )


def replay_sensor_quarantine(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    clock: Clock = FIXED_CLOCK,
) -> DataFrame:
    """Load the sensor files, replay quarantined lines with repairs and return those recovered.

    ``is_current`` indicates whether a recovered line is the current version of its reading.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    load_sensor_files(read_table(spark, data_dir, "sensor_files"), warehouse, clock)
    recovered = replay_quarantine(warehouse, clock).drop("ingested_at", "load_version")
    join_keys = ["file_id", "line_no"]
    readings = replace(bronze.READINGS, hidden=()).read(warehouse)
    current_lines = readings.select(*join_keys, lit(True).alias("is_current"))
    return recovered.join(current_lines, join_keys, "left").fillna(
        {"is_current": False}
    )


def load_weather_responses(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    clock: Clock = FIXED_CLOCK,
    strict: bool = False,
) -> DataFrame:
    """Load the weather API responses and return the entries appended to staging."""
    responses = read_table(spark, data_dir, "weather_responses")
    warehouse = Warehouse(spark, warehouse_dir)
    return weather.load_responses(responses, warehouse, clock, strict=strict).drop(
        "load_version"
    )


def load_operational_tables(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    clock: Clock = FIXED_CLOCK,
) -> DataFrame:
    """Append mine and log snapshots to their history; return current logs joined to mines."""
    warehouse = Warehouse(spark, warehouse_dir)
    adopt_history(warehouse, data_dir, tables.STAGED_MINES, tables.STAGED_LOGS)
    load_snapshots(exported_database(spark, data_dir), warehouse, clock)

    logs = bronze.current_logs(warehouse.table(tables.STAGED_LOGS).read())
    mines = bronze.current_mines(warehouse.table(tables.STAGED_MINES).read())
    mine_columns = ["mine_name", "operational_status"]
    joined = salted_join(
        logs, mines.select("mine_id", *mine_columns), ["mine_id"], ["log_id"]
    )
    return joined.select(*logs.columns, *mine_columns)


def source_query_scan(
    spark: SparkSession,
    data_dir: str,
    statement: str = LOGS_BY_MINE_STATUS,
    parameters: Parameters | None = None,
    database: Database | None = None,
    split_on: str | None = "log_id",
) -> DataFrame:
    """Run a SELECT on the operational database. The default query returns logs of active mines.

    Without a live ``database``, the statement runs on the export in ``data_dir``.
    """
    database = database or exported_database(spark, data_dir)
    parameters = {"status": "Active"} if parameters is None else parameters
    return to_warehouse_types(database.query(statement, parameters, split_on))


def weather_api_scan(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Replay the recorded weather requests with retries and return the final outcome of each."""
    service = RecordedWeatherService(read_table(spark, data_dir, "weather_responses"))
    warehouse = Warehouse(spark, warehouse_dir)
    final_responses = weather.fetch_weather(
        service.requests(), service, warehouse, strict=strict
    )
    outcome_columns = ["attempts", "response_id", "status_code", "succeeded", "entries"]
    return final_responses.select(*REQUEST_KEY, *outcome_columns)


def weather_backfill(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    clock: Clock = FIXED_CLOCK,
) -> DataFrame:
    """Upsert fetched weather into the site weather table and return each row with its outcome."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.table(weather.STORED_SITE_WEATHER).exists():
        weather.store_site_weather(data.site_weather(), warehouse)
    return weather.backfill_weather(data.table("weather_responses"), warehouse, clock)


def conform_relational_types(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the text extracts as typed tables and report conversion failure counts."""
    data = DataFolder(spark, data_dir)
    descriptions = data.table("source_columns")
    rows = data.table("source_rows")
    extracts.write_typed_tables(descriptions, rows, Warehouse(spark, warehouse_dir))
    return extracts.conversion_report(descriptions, rows)


def replicate_operational_database(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    clock: Clock = FIXED_CLOCK,
) -> DataFrame:
    """Replicate each described table from successive snapshots and profile the published replicas.

    Earlier extracts load first, then each table's latest extract loads twice to simulate a retry.
    """
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    descriptions = data.table("source_columns")
    rows = data.table("source_rows")
    max_versions = materialize(
        rows.groupBy("source_table").agg(F.max("load_version").alias("newest"))
    )
    rows = salted_join(rows, max_versions, ["source_table"], ["row_id"])
    earlier = rows.filter("load_version < newest")
    latest = rows.filter("load_version = newest")
    for snapshot in (earlier, latest, latest):
        replicas.load_replicas(descriptions, snapshot, warehouse, clock)
    return replicas.profile_replicas(descriptions, Warehouse(spark, warehouse.folder))


def keyed_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    clock: Clock = FIXED_CLOCK,
) -> DataFrame:
    """Load the text extracts using keys inferred from column metadata; return the current rows."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    descriptions = data.table("source_columns")
    rows = data.table("source_rows")
    extracts.load_extracts(descriptions, rows, warehouse, clock)
    current = extracts.get_current_extract_rows(warehouse)
    return current.select(
        "row_id", "source_table", "key_rule", "load_version", "versions"
    )


def conform_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the warehouse type of each column in each input CSV file."""
    return infer_file_columns(read_table(spark, data_dir, "sensor_files"))


def sensor_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sensor file's schema validity, line counts and any earlier file it duplicates."""
    return audit_sensor_files(read_table(spark, data_dir, "sensor_files"))
