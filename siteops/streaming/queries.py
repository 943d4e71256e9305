"""Queries that replay stored tables through each streaming job, restarting between batches."""

from pyspark.sql import DataFrame, SparkSession

from siteops.models.folder import DataFolder
from siteops.sources.parquet import read_table
from siteops.storage.warehouse import Warehouse
from siteops.streaming import production, sensors
from siteops.streaming.job import replay


def stream_sensor_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest sensor files in arrival order and return the latest reading per machine and time."""
    files_df = read_table(spark, data_dir, "sensor_files")
    return replay(
        sensors.SensorIngest(Warehouse(spark)), [files_df], arrived_at="received_at"
    )


def stream_daily_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute daily utilisation and gap-filled fuel consumption per machine."""
    readings_df = read_table(spark, data_dir, "equipment_sensors")
    return replay(sensors.DailyEquipment(Warehouse(spark)), [readings_df])


def stream_equipment_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each machine's readings, merging sessions when late readings close a gap."""
    readings_df = read_table(spark, data_dir, "equipment_sensors")
    timestamps_df = readings_df.select("equipment_id", "read_at", "ingested_at")
    return replay(sensors.EquipmentSessions(Warehouse(spark)), [timestamps_df])


def stream_hourly_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly fleet activity from readings that arrived within 72 hours."""
    readings_df = read_table(spark, data_dir, "equipment_sensors")
    return replay(sensors.HourlyFleet(Warehouse(spark)), [readings_df])


def stream_daily_mine_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute daily totals per mine from a stream of logs and corrections."""
    logs_df = read_table(spark, data_dir, "production_logs")
    return replay(production.DailyMineProduction(Warehouse(spark)), [logs_df])


def stream_negative_tonnage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each shift log that arrived with negative tonnage."""
    data = DataFolder(spark, data_dir)
    job = production.NegativeTonnageAlerts(Warehouse(spark), data.mines())
    return replay(job, [data.table("production_logs")])


def stream_production_weather_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each current log with its site's rainfall, using two independent streams."""
    data = DataFolder(spark, data_dir)
    job = production.ProductionWithWeather(Warehouse(spark), data.mines())
    return replay(job, [data.table("production_logs"), data.table("site_weather")])
