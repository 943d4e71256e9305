"""Gold layer: company-wide tables for reporting and forecasting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count

from siteops.clock import Clock
from siteops.functions.dates import month_key
from siteops.functions.measures import mean_if, weighted_mean
from siteops.models.silver import WEATHER_MEASURES
from siteops.settings import RAINY_MM


def aggregate_production(mine_days: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate mine production by ``group_cols`` and ``date``, weighting quality by tonnage."""
    return mine_days.groupBy(*group_cols, "date").agg(
        count("*").alias("mines"),
        F.sum("total_tons_extracted").alias("total_production_daily"),
        weighted_mean("avg_quality_grade", "total_tons_extracted").alias(
            "average_quality_grade"
        ),
        bool_or("has_anomaly").alias("has_anomaly"),
    )


def compute_fleet_means(machine_days: DataFrame) -> DataFrame:
    """Average utilisation and fuel consumption per ``date``, weighting all machines equally."""
    return machine_days.groupBy("date").agg(
        avg("active_rate").alias("equipment_utilization"),
        avg("avg_fuel_consumption").alias("equipment_avg_fuel_consumption"),
    )


def production_by_weather_day(
    weather_days: DataFrame, mine_days: DataFrame
) -> DataFrame:
    """Left-join company-wide production onto daily weather, dropping dates without weather data."""
    return weather_days.join(aggregate_production(mine_days), "date", "left")


def daily_production_metrics(
    weather_days: DataFrame, mine_days: DataFrame, machine_days: DataFrame, clock: Clock
) -> DataFrame:
    """Return weather, fleet utilisation, fuel, production and quality per date with weather data.

    Mines and machines are each aggregated to one row per date before joining, to avoid a
    many-to-many fan-out. Measures with no input values are null.
    """
    daily_df = production_by_weather_day(weather_days, mine_days)
    return daily_df.join(compute_fleet_means(machine_days), "date", "left").select(
        "date",
        *WEATHER_MEASURES,
        "equipment_utilization",
        "equipment_avg_fuel_consumption",
        "total_production_daily",
        "average_quality_grade",
        "ingested_at",
        clock.version(),
    )


def rainy_and_dry_means(tons_col: str, is_rainy: Column) -> list[Column]:
    """Build mean tonnage aggregates for rainy and dry days, excluding days with null rainfall."""
    return [
        mean_if(tons_col, is_rainy).alias("rainy_days_production"),
        mean_if(tons_col, ~is_rainy).alias("non_rainy_days_production"),
    ]


def monthly_rainy_metrics(
    daily_metrics: DataFrame, clock: Clock, rain_threshold_mm: float = RAINY_MM
) -> DataFrame:
    """Compute mean daily production on rainy and dry days for each month."""
    is_rainy = col("precipitation_sum") >= rain_threshold_mm
    return daily_metrics.groupBy(month_key("date").alias("month")).agg(
        *rainy_and_dry_means("total_production_daily", is_rainy),
        F.max("ingested_at").alias("ingested_at"),
        clock.version(),
    )
