"""Datasets built from a directory of tables, for queries that need no persisted warehouse."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from siteops.clock import FIXED_CLOCK, Clock
from siteops.models import bronze, gold, silver, sites
from siteops.operators.slices import with_slices
from siteops.sources.parquet import read_table
from siteops.storage.warehouse import Warehouse


@dataclass(frozen=True)
class DataFolder:
    """Lazy datasets over the tables in ``path``. Each reads only the tables it depends on."""

    spark: SparkSession
    path: str

    def table(self, name: str) -> DataFrame:
        """Read a raw table, including all row versions and duplicates."""
        return read_table(self.spark, self.path, name)

    def mines(self) -> DataFrame:
        return bronze.current_mines(self.table("mines"))

    def logs(self) -> DataFrame:
        """Return current logs, excluding those deleted at the source if ``path`` is a warehouse."""
        return bronze.LOGS.read(
            Warehouse(self.spark, self.path), self.table("production_logs")
        )

    def readings(self) -> DataFrame:
        return bronze.current_readings(self.table("equipment_sensors"))

    def sliced_readings(self) -> DataFrame:
        """Return ``readings`` sliced for time-ordered processing, using cheap staging counts."""
        staging_df = self.table("equipment_sensors")
        return with_slices(
            bronze.current_readings(staging_df), "equipment_id", "read_at", staging_df
        )

    def weather(self) -> DataFrame:
        return bronze.current_weather(self.table("weather"))

    def site_weather(self) -> DataFrame:
        return bronze.current_site_weather(self.table("site_weather"))

    def mine_days(self) -> DataFrame:
        return silver.mine_days(self.logs())

    def machine_days(self) -> DataFrame:
        return silver.filled_machine_days(self.readings())

    def weather_days(self) -> DataFrame:
        return silver.weather_days(self.weather())

    def site_days(self) -> DataFrame:
        return sites.site_daily_weather(self.site_weather())

    def mine_tons(self) -> DataFrame:
        return sites.mine_tons(self.mine_days())

    def mine_series(self) -> DataFrame:
        return sites.mine_daily_series(self.mine_days(), self.mines(), self.site_days())

    def site_metrics(self) -> DataFrame:
        return sites.site_daily_metrics(
            self.mine_days(), self.mines(), self.site_days()
        )

    def daily_production(self) -> DataFrame:
        """Return the weather and production columns of ``daily_metrics``, skipping sensor data."""
        return gold.production_by_weather_day(self.weather_days(), self.mine_days())

    def daily_metrics(self, clock: Clock = FIXED_CLOCK) -> DataFrame:
        return gold.daily_production_metrics(
            self.weather_days(), self.mine_days(), self.machine_days(), clock
        )
