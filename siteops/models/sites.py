"""Daily datasets for a company with multiple sites, each with its own weather data.

A mine's site comes from its latest record. Site names are matched exactly, so a misspelled site
gets no weather data. Weather joins always use the composite key of site and date, which avoids
skew from sites with many mines.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from siteops.models.gold import aggregate_production
from siteops.models.silver import WEATHER_MEASURES, weather_days


def site_daily_weather(weather_df: DataFrame) -> DataFrame:
    """Compute mean temperature, total rainfall and entry count per site and day."""
    return weather_days(weather_df, "site").drop("ingested_at")


def with_site(df: DataFrame, mines: DataFrame) -> DataFrame:
    """Add ``site`` to rows aggregated by mine and period. It is null for unknown mines."""
    return df.join(mines.select("mine_id", "site"), "mine_id", "left")


def mine_tons(mine_days: DataFrame) -> DataFrame:
    """Return the daily ``tons`` time series for each mine."""
    return mine_days.select(
        "mine_id", "date", col("total_tons_extracted").alias("tons")
    )


def mine_daily_series(
    mine_days: DataFrame, mines: DataFrame, site_days: DataFrame
) -> DataFrame:
    """Join each mine's daily ``tons`` with its site's ``rain`` and ``temperature``, if known."""
    tons_with_site_df = with_site(mine_tons(mine_days), mines)
    return tons_with_site_df.join(site_days, ["date", "site"], "left").select(
        "mine_id",
        "date",
        "site",
        "tons",
        col("precipitation_sum").alias("rain"),
        col("temperature_2m_mean").alias("temperature"),
    )


def site_daily_metrics(
    mine_days: DataFrame, mines: DataFrame, site_days: DataFrame
) -> DataFrame:
    """Aggregate mine production and quality to one row per site and day with weather data."""
    production_df = aggregate_production(with_site(mine_days, mines), "site")
    weather_df = site_days.select("site", "date", *WEATHER_MEASURES)
    return weather_df.join(production_df, ["site", "date"], "left").fillna({"mines": 0})
