"""Silver layer: production, equipment and weather at daily grain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, count_if, isnotnull, when

from siteops.clock import Clock
from siteops.functions.dates import calendar_date
from siteops.functions.measures import clamp_negative, weighted_mean
from siteops.functions.parsing import leading_date
from siteops.operators.daily import forward_fill
from siteops.settings import ACTIVE

PRODUCTION_MEASURES = ("total_tons_extracted", "has_anomaly", "avg_quality_grade")
EQUIPMENT_MEASURES = (
    "active_count",
    "total_count",
    "active_rate",
    "avg_fuel_consumption",
)
WEATHER_MEASURES = ("temperature_2m_mean", "precipitation_sum")


def mine_days(logs: DataFrame) -> DataFrame:
    """Aggregate deduplicated logs by ``date`` and ``mine_id``.

    Negative tonnage is a logging error: it is clamped to 0 and sets ``has_anomaly``. Quality is
    weighted by tonnage and is null on days with no tonnage.
    """
    tons = clamp_negative("tons_extracted")
    return logs.groupBy(col("log_date").alias("date"), "mine_id").agg(
        count("*").alias("logs"),
        F.sum(tons).alias("total_tons_extracted"),
        bool_or(col("tons_extracted") < 0).alias("has_anomaly"),
        weighted_mean("quality_grade", tons).alias("avg_quality_grade"),
        F.max("ingested_at").alias("ingested_at"),
    )


def daily_mine_production(
    daily_df: DataFrame, mines: DataFrame, clock: Clock
) -> DataFrame:
    """Enrich ``mine_days`` with each mine's code and name, which are null for unknown mines.

    Joining after aggregation avoids skew, since every mine then has at most one row per day.
    """
    mine_lookup_df = mines.select("mine_id", "mine_code", "mine_name")
    return daily_df.join(mine_lookup_df, "mine_id", "left").select(
        "date",
        "mine_id",
        "mine_code",
        "mine_name",
        *PRODUCTION_MEASURES,
        "ingested_at",
        clock.version(),
    )


def machine_days(readings: DataFrame) -> DataFrame:
    """Aggregate deduplicated readings by ``date`` and ``equipment_id``; missing fuel stays null."""
    return aggregate_dated_readings(
        readings.withColumn("date", calendar_date("read_at"))
    )


def aggregate_dated_readings(readings: DataFrame) -> DataFrame:
    """Compute ``machine_days`` using an existing ``date`` column, which may be a partition key."""
    active_count = count_if(col("status") == ACTIVE)
    total_count = count("*")
    return readings.groupBy("date", "equipment_id").agg(
        active_count.alias("active_count"),
        total_count.alias("total_count"),
        (active_count / total_count).alias("active_rate"),
        avg("fuel_consumption").alias("measured_fuel"),
        F.max("ingested_at").alias("ingested_at"),
    )


def forward_fill_fuel(daily_df: DataFrame) -> DataFrame:
    """Forward-fill missing fuel in ``machine_days`` with each machine's last known daily mean.

    Adds ``avg_fuel_consumption`` and ``fuel_date``, the date on which that value was measured.
    """
    measurement_date = when(isnotnull("measured_fuel"), col("date"))
    return daily_df.withColumns(
        {
            "avg_fuel_consumption": forward_fill("measured_fuel", "equipment_id"),
            "fuel_date": forward_fill(measurement_date, "equipment_id"),
        }
    )


def filled_machine_days(readings: DataFrame) -> DataFrame:
    """Compute active rate and forward-filled mean fuel use per machine and day with readings."""
    return forward_fill_fuel(machine_days(readings))


def daily_equipment(daily_df: DataFrame, clock: Clock, *extra_cols: str) -> DataFrame:
    """Select the published columns of ``filled_machine_days``, followed by ``extra_cols``."""
    audit_cols = "ingested_at", clock.version()
    return daily_df.select(
        "date", "equipment_id", *EQUIPMENT_MEASURES, *audit_cols, *extra_cols
    )


def weather_days(weather_df: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate deduplicated weather entries, possibly half-daily, by ``group_cols`` and ``date``.

    Entries whose ``time_text`` doesn't start with a valid date are dropped.
    """
    valid_df = weather_df.withColumn("date", leading_date("time_text")).filter(
        isnotnull("date")
    )
    return valid_df.groupBy(*group_cols, "date").agg(
        count("*").alias("entries"),
        avg("temperature_2m_mean").alias("temperature_2m_mean"),
        F.sum("precipitation_sum").alias("precipitation_sum"),
        F.max("ingested_at").alias("ingested_at"),
    )


def daily_weather(weather_df: DataFrame, clock: Clock) -> DataFrame:
    """Compute mean temperature and total rainfall per day at the home site."""
    return weather_days(weather_df).select(
        "date", *WEATHER_MEASURES, "ingested_at", clock.version()
    )
