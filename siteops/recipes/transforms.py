"""Individual steps of the transform job: projections, filters, joins, aggregates and windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc

from siteops.clock import FIXED_CLOCK, Clock
from siteops.functions import dates, measures
from siteops.functions.parsing import leading_date
from siteops.models import gold, silver
from siteops.models.folder import DataFolder
from siteops.operators.joins import salted_join
from siteops.operators.ranking import first_rows
from siteops.operators.unions import union_with_label
from siteops.settings import ACTIVE, FORECAST_DAYS, IDLE, LOCAL_ZONE, MAINTENANCE
from siteops.sources.types import to_warehouse_types
from siteops.sources.weather_json import parse_responses, explode_weather_entries


def current_site_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each site's weather entries."""
    return DataFolder(spark, data_dir).site_weather()


def mine_tons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mine's daily tonnage, with the column names used by the per-mine analyses."""
    return DataFolder(spark, data_dir).mine_tons()


def counted_tons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current log's raw tonnage and the zero-clamped value used in totals."""
    clamped_tons = measures.clamp_negative("tons_extracted").alias("counted_tons")
    return (
        DataFolder(spark, data_dir)
        .logs()
        .select("log_id", "tons_extracted", clamped_tons)
    )


def implausible_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings with a null status, negative fuel use, or fuel use during maintenance."""
    status = col("status")
    fuel = col("fuel_consumption")
    is_implausible = (
        status.isNull() | (fuel < 0) | ((status == MAINTENANCE) & (fuel > 0))
    )
    return DataFolder(spark, data_dir).readings().filter(is_implausible)


def named_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich current logs with the mine code and name, keeping logs with no matching mine."""
    data = DataFolder(spark, data_dir)
    mine_lookup = data.mines().select("mine_id", "mine_code", "mine_name")
    enriched_logs = salted_join(data.logs(), mine_lookup, ["mine_id"], ["log_id"])
    return enriched_logs.select("log_id", "log_date", *mine_lookup.columns)


def daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the mines and machines that contribute to each date in the daily metrics."""
    data = DataFolder(spark, data_dir)
    machine_counts = (
        data.machine_days().groupBy("date").agg(count("*").alias("machines"))
    )
    coverage = data.daily_production().join(machine_counts, "date", "left")
    return coverage.select("date", "mines", "machines").fillna(0)


def machine_days_without_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find machine-days excluded from the daily metrics because their date has no weather data."""
    data = DataFolder(spark, data_dir)
    machine_days = data.machine_days().select("date", "equipment_id")
    return machine_days.join(data.weather_days(), "date", "left_anti")


def site_monthly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total rainfall and mean temperature per site and month."""
    site_days = DataFolder(spark, data_dir).site_days()
    return site_days.groupBy("site", dates.month_key("date").alias("month")).agg(
        F.sum("precipitation_sum").alias("rain"),
        avg("temperature_2m_mean").alias("temperature"),
    )


def mine_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each mine's tonnage-weighted mean quality grade over its full history."""
    avg_grade = measures.weighted_mean(
        "quality_grade", measures.clamp_negative("tons_extracted")
    )
    logs = DataFolder(spark, data_dir).logs()
    return logs.groupBy("mine_id").agg(avg_grade.alias("avg_quality_grade"))


def company_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up per-mine tonnage and mean quality by date, including dates with no weather data."""
    totals = gold.aggregate_production(DataFolder(spark, data_dir).mine_days())
    return totals.select("date", "total_production_daily", "average_quality_grade")


def anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether any mine logged negative tonnage on each date."""
    totals = gold.aggregate_production(DataFolder(spark, data_dir).mine_days())
    return totals.select("date", "has_anomaly")


def active_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active and total reading counts, and their ratio, per machine and day."""
    machine_days = silver.machine_days(DataFolder(spark, data_dir).readings())
    return machine_days.select(
        "date", "equipment_id", "active_count", "total_count", "active_rate"
    )


def fleet_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average per-machine utilization and fuel by date, including dates with no weather data."""
    return gold.compute_fleet_means(DataFolder(spark, data_dir).machine_days())


def fuel_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each machine's mean fuel consumption while active and while idle."""
    agg_exprs = [
        measures.mean_if("fuel_consumption", col("status") == status).alias(
            f"{status}_fuel"
        )
        for status in (ACTIVE, IDLE)
    ]
    return (
        DataFolder(spark, data_dir).readings().groupBy("equipment_id").agg(*agg_exprs)
    )


def mine_freshness(
    spark: SparkSession, data_dir: str, clock: Clock = FIXED_CLOCK
) -> DataFrame:
    """Return each mine's latest log ingestion time, along with this run's version."""
    logs = DataFolder(spark, data_dir).logs()
    return logs.groupBy("mine_id").agg(
        F.max("ingested_at").alias("ingested_at"), clock.version()
    )


def filled_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine-day's forward-filled fuel consumption and the date it was observed."""
    machine_days = DataFolder(spark, data_dir).machine_days()
    return machine_days.select(
        "date", "equipment_id", "avg_fuel_consumption", "fuel_date"
    )


def last_known_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's latest non-null fuel reading."""
    latest_fuel = measures.last_observed("fuel_consumption", "read_at").alias(
        "fuel_consumption"
    )
    return (
        DataFolder(spark, data_dir).readings().groupBy("equipment_id").agg(latest_fuel)
    )


def latest_mine_days(
    spark: SparkSession, data_dir: str, days: int = FORECAST_DAYS
) -> DataFrame:
    """Return each mine's latest ``days`` logged days, to compare with a forecast of that length."""
    daily_tons = DataFolder(spark, data_dir).mine_tons()
    return first_rows(daily_tons, ["mine_id"], [desc("date")], days).drop("place")


def staged_and_source_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union current staged logs with the source logs, which have no load metadata."""
    data = DataFolder(spark, data_dir)
    inputs = {
        "staged": data.logs(),
        "source": to_warehouse_types(data.table("source_logs")),
    }
    return union_with_label("origin", inputs)


def weather_entry_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each weather entry's date from ``time_text``, returning null if it can't be parsed."""
    entries = DataFolder(spark, data_dir).site_weather()
    return entries.select("site", "time_text", leading_date("time_text").alias("date"))


def logs_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current logs per month."""
    month = dates.month_key("log_date").alias("month")
    return (
        DataFolder(spark, data_dir).logs().groupBy(month).agg(count("*").alias("logs"))
    )


def readings_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current readings per day, with the date formatted as an ISO string."""
    day = dates.iso_date("read_at").alias("date")
    return (
        DataFolder(spark, data_dir)
        .readings()
        .groupBy(day)
        .agg(count("*").alias("readings"))
    )


def log_load_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current log's ingestion time in Unix epoch seconds."""
    loaded_epoch = dates.epoch_seconds("ingested_at").alias("loaded_epoch")
    return DataFolder(spark, data_dir).logs().select("log_id", loaded_epoch)


def log_local_load_times(
    spark: SparkSession, data_dir: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return each current log's ingestion time in ``zone``, by default the sites' time zone."""
    loaded_local = dates.format_in_zone("ingested_at", zone).alias("loaded_local")
    return DataFolder(spark, data_dir).logs().select("log_id", loaded_local)


def fetched_weather_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the daily entries from valid weather API responses without staging them."""
    return explode_weather_entries(
        parse_responses(DataFolder(spark, data_dir).table("weather_responses"))
    )
