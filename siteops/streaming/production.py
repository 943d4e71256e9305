"""Streaming jobs that process shift logs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.streaming import DataStreamWriter

from siteops.functions.dates import month_key
from siteops.functions.parsing import leading_date
from siteops.models import silver
from siteops.operators.joins import salted_join
from siteops.operators.versions import latest_by_key, nans_to_null
from siteops.plans.incremental import MineDays
from siteops.settings import RAINY_MM
from siteops.storage.table import TableSpec, partition_by_month
from siteops.storage.versioned import VersionedTable
from siteops.storage.warehouse import Warehouse
from siteops.streaming.job import StreamJob, TableUpdateJob

_LOG_COLUMNS = ("log_id", "log_date", "mine_id", "tons_extracted")
_ALERT_SCHEMA = "log_id bigint, log_date date, mine_id bigint, tons_extracted double, mine_name string"


def _entry_month() -> Column:
    return month_key(leading_date("time_text"))


class DailyMineProduction(TableUpdateJob):
    """Maintains daily totals per mine. A correction retracts the log's previous version."""

    name = "daily_mine_production"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.days = MineDays(warehouse, "streamed_mine_days")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.days.apply(batch_df, revision=batch_id)

    def result(self) -> DataFrame:
        return self.days.table.read().select(
            "date", "mine_id", "logs", *silver.PRODUCTION_MEASURES
        )


class NegativeTonnageAlerts(StreamJob):
    """Appends one alert for each log that arrives with negative tonnage.

    Nightly snapshots resend a log for months, so alerts are deduplicated in Spark's state store
    with no expiry. A correction to a different negative value, date or mine raises a new alert.
    """

    name = "negative_tonnage_alerts"

    def __init__(self, warehouse: Warehouse, mines: DataFrame):
        super().__init__(warehouse)
        self.names = mines.select("mine_id", "mine_name")
        self.folder = f"{warehouse.folder}/alerts/negative_tonnage"

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        (logs_df,) = streams
        alerts_df = (
            logs_df.filter("tons_extracted < 0").select(*_LOG_COLUMNS).dropDuplicates()
        )
        enriched_df = salted_join(
            alerts_df, self.names, ["mine_id"], ["log_id"]
        ).select(*_LOG_COLUMNS, "mine_name")
        return enriched_df.writeStream.format("parquet").option("path", self.folder)

    def result(self) -> DataFrame:
        return self.warehouse.spark.read.schema(_ALERT_SCHEMA).parquet(self.folder)


class ProductionWithWeather(TableUpdateJob):
    """Joins the log stream with the site weather stream, regardless of which side arrives first.

    Each log is written immediately, with or without rainfall data, and written again whenever it
    is corrected or weather arrives for its site and date.
    """

    name = "production_with_weather"
    WEATHER = TableSpec(
        "state", "streamed_weather", ("time_text", "site"), _entry_month
    )
    VERSIONS = TableSpec(
        "state", "joined_log_versions", ("log_id",), partition_by_month("log_date")
    )
    JOINED = ("silver", "logs_with_weather")

    def __init__(self, warehouse: Warehouse, mines: DataFrame):
        super().__init__(warehouse)
        self.mine_sites = mines.select("mine_id", "site")
        self.weather = VersionedTable(warehouse.table(self.WEATHER), ["load_version"])
        self.joined = VersionedTable(
            warehouse.table(self.VERSIONS), ["load_version", "batch_id"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        join_keys = ["log_date", "site"]
        weather_df = batch_df.filter(isnotnull(leading_date("time_text"))).select(
            "site", "time_text", *silver.WEATHER_MEASURES, "ingested_at", "load_version"
        )
        self.weather.merge(nans_to_null(weather_df), batch_id)
        updated_keys_df = (
            weather_df.select(leading_date("time_text"), "site")
            .toDF(*join_keys)
            .distinct()
        )

        new_logs_df = nans_to_null(
            batch_df.filter(isnotnull("log_id")).select(*_LOG_COLUMNS, "load_version")
        )
        logs_df = salted_join(new_logs_df, self.mine_sites, ["mine_id"], ["log_id"])
        dates_df = new_logs_df.select("log_date").union(
            updated_keys_df.select("log_date")
        )
        affected_months = self.joined.table.parts_of(dates_df)
        if self.joined.table.exists():
            # Old versions of a log whose date has since changed are rejoined too, but remain
            # superseded by the newer version.
            stale_df = self.joined.table.read(affected_months).join(
                updated_keys_df, join_keys, "left_semi"
            )
            logs_df = logs_df.unionByName(stale_df.select(logs_df.columns))

        daily_weather_df = silver.weather_days(
            self.weather.current(affected_months), "site"
        )
        rain_df = daily_weather_df.select("date", "site", "precipitation_sum").toDF(
            *join_keys, "rain"
        )
        extra_columns = {
            "is_rainy": col("rain") >= RAINY_MM,
            "batch_id": lit(batch_id).cast("bigint"),
        }
        latest_logs_df = latest_by_key(logs_df, ["log_id"], ["load_version"])
        self.joined.merge(
            latest_logs_df.join(rain_df, join_keys, "left").withColumns(extra_columns),
            batch_id,
        )
        self.warehouse.publish_view(*self.JOINED, self.joined.view("batch_id"))

    def result(self) -> DataFrame:
        return self.warehouse.read(*self.JOINED).select(
            *_LOG_COLUMNS, "site", "rain", "is_rainy"
        )
