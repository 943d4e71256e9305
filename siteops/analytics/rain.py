"""Reports on the impact of rainfall on production, and on gaps in the weather data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    expr,
    isnotnull,
    lead,
    least,
    lit,
    max_by,
    median,
    min_by,
    try_divide,
    when,
)

from siteops.functions.dates import explode_date_range, month_key
from siteops.functions.measures import varies
from siteops.models.gold import rainy_and_dry_means
from siteops.operators.daily import (
    date_ordered_window,
    calendar_range_window,
    streak_id,
)
from siteops.settings import RAINY_MM

# Exclusive upper bound of each band in millimetres. Rainfall at or above the last is 'heavy'.
RAIN_BANDS = {"dry": RAINY_MM, "light": 5.0, "moderate": 20.0}

MAX_LAG_DAYS = 7
MIN_PAIRS = 30
MIN_SPELL_DAYS = 3
SURROUNDING_DAYS = 7


def mine_rainy_months(series: DataFrame, rainy_mm: float = RAINY_MM) -> DataFrame:
    """Compute rainy and dry day counts and mean tons per mine and month, using site rainfall."""
    is_rainy = when(isnotnull("tons"), col("rain") >= rainy_mm)
    ratio = try_divide("rainy_days_production", "non_rainy_days_production")
    return (
        series.groupBy("mine_id", month_key("date").alias("month"))
        .agg(
            count_if(is_rainy).alias("rainy_days"),
            count_if(~is_rainy).alias("non_rainy_days"),
            *rainy_and_dry_means("tons", is_rainy),
        )
        .withColumn("rainy_to_dry", ratio)
    )


def rain_bands(daily_metrics: DataFrame) -> DataFrame:
    """Aggregate production, utilisation and fuel use by rainfall band, weighting days equally."""
    rain = col("precipitation_sum")
    band = when(rain.isNull(), "unknown")
    for name, upper_bound in RAIN_BANDS.items():
        band = band.when(rain < upper_bound, name)
    return daily_metrics.groupBy(band.otherwise("heavy").alias("band")).agg(
        count("*").alias("days"),
        avg("total_production_daily").alias("mean_production"),
        median("total_production_daily").alias("median_production"),
        avg("equipment_utilization").alias("mean_utilization"),
        avg("equipment_avg_fuel_consumption").alias("mean_fuel"),
    )


def lagged_rain_correlation(
    tons_with_site: DataFrame, site_days: DataFrame, max_lag: int = MAX_LAG_DAYS
) -> DataFrame:
    """Correlate each mine's tons with its site's rainfall at lags of 0 to ``max_lag`` days.

    Lags are computed on the smaller weather table, so the mine-days are joined once instead of
    once per lag. A correlation requires at least 30 pairs and non-zero variance in both variables.
    """
    lags = range(max_lag + 1)
    lag_cols = [
        F.max("precipitation_sum").over(calendar_range_window("site", -lag, -lag))
        for lag in lags
    ]
    # Add null rows for dates missing from the weather data, since they still have lagged rainfall.
    next_date = lead("date").over(date_ordered_window("site"))
    fill_until = least(date_sub(next_date, 1), date_add("date", max_lag))
    lagged_rain = (
        site_days.withColumns({"measured": col("date"), "until": fill_until})
        .withColumn("date", explode_date_range("measured", "until"))
        .withColumn(
            "precipitation_sum", expr("IF(date = measured, precipitation_sum, NULL)")
        )
        .select("site", "date", array(lag_cols).alias("recent_rain"))
    )
    pairs = (
        tons_with_site.join(lagged_rain, ["date", "site"], "left")
        .withColumn("lag_days", explode(lit(list(lags))))
        .selectExpr("*", "IF(tons IS NULL, NULL, recent_rain[lag_days]) AS rain")
        .selectExpr(
            "mine_id", "lag_days", "rain", "IF(rain IS NULL, NULL, tons) AS tons"
        )
    )
    is_defined = (count("rain") >= MIN_PAIRS) & varies("tons") & varies("rain")
    pearson = expr(
        "try_divide(covar_pop(tons, rain), stddev_pop(tons) * stddev_pop(rain))"
    )
    return pairs.groupBy("mine_id", "lag_days").agg(
        count("rain").alias("pairs"), when(is_defined, pearson).alias("correlation")
    )


def find_wet_spells(site_metrics: DataFrame, rainy_mm: float = RAINY_MM) -> DataFrame:
    """Find runs of three or more rainy days per site, with production before, during and after.

    A dry, unknown or missing day ends a run. The before and after windows each span seven days.
    """
    avg_production = avg("total_production_daily")
    window_averages = {
        "before": avg_production.over(
            calendar_range_window("site", -SURROUNDING_DAYS, -1)
        ),
        "after": avg_production.over(
            calendar_range_window("site", 1, SURROUNDING_DAYS)
        ),
    }
    return (
        site_metrics.withColumns(window_averages)
        .filter(col("precipitation_sum") >= rainy_mm)
        .withColumn("streak", streak_id("site"))
        .groupBy("site", "streak")
        .agg(
            *_date_range_aggregates(),
            F.sum("precipitation_sum").alias("total_rain"),
            avg_production.alias("production_during"),
            min_by("before", "date").alias("production_before"),
            max_by("after", "date").alias("production_after"),
        )
        .filter(col("days") >= MIN_SPELL_DAYS)
        .drop("streak")
    )


def find_weather_gaps(series: DataFrame) -> DataFrame:
    """Find date ranges in which a site has production but no rainfall data.

    The rows can be used directly as backfill requests to the weather service.
    """
    return (
        series.filter("site IS NOT NULL AND rain IS NULL")
        .groupBy("site", "date")
        .count()
        .withColumn("streak", streak_id("site"))
        .groupBy("site", "streak")
        .agg(*_date_range_aggregates(), F.sum("count").alias("mine_days"))
        .drop("streak")
    )


def _date_range_aggregates() -> list[Column]:
    return [
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        count("*").cast("int").alias("days"),
    ]
