"""Per-mine production forecasts under rainfall scenarios, using an interpretable linear model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    date_add,
    explode,
    expr,
    greatest,
    least,
    sequence,
    trunc,
    unix_date,
    when,
)

from siteops.forecast.weather_effects import COLLINEARITY_TOLERANCE, MIN_DAYS, pairs
from siteops.functions.dates import month_key
from siteops.functions.measures import is_finite, last_observed, varies
from siteops.settings import FORECAST_DAYS

_SCENARIOS_SQL = """
    stack(3, 'held', held_rain,
             'dry', 0D,
             'typical', coalesce(element_at(rain_by_month, month(month)), mean_rain))
    AS (scenario, rain)"""

# A linear model's monthly total is its midpoint value times the day count, avoiding daily rows.
_MONTHLY_TONS_SQL = """
    days * (mean_tons + per_day * (middle_day - mean_day) + per_mm * (rain - mean_rain))
    AS predicted_tons"""


def rain_scenarios(series_df: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """Forecast each mine's monthly production from a linear trend and a linear rain effect.

    The scenarios are 'held' (the last observed rainfall), 'dry' and 'typical' (the mine's mean
    rainfall for that calendar month, falling back to its overall mean).
    """
    df = _explode_future_months(_fit_linear_models(series_df), days).selectExpr(
        "*", _SCENARIOS_SQL
    )
    month = month_key("month").alias("month")
    return df.select(
        "mine_id", "scenario", month, "days", "rain", expr(_MONTHLY_TONS_SQL)
    )


def _fit_linear_models(series_df: DataFrame) -> DataFrame:
    """Fit an OLS regression of tons on day and rain per mine, using one covariance aggregation.

    The rain coefficient is 0 if rain is constant or collinear with the trend.
    """
    is_valid = is_finite("tons") & is_finite("rain")
    variables = {"day": unix_date("date"), "rain": col("rain"), "tons": col("tons")}
    observations_df = series_df.select(
        "mine_id",
        "date",
        col("rain").alias("any_rain"),
        *(when(is_valid, value).alias(name) for name, value in variables.items()),
    )
    monthly_rain = [
        expr(f"avg(rain) FILTER (WHERE month(date) = {n})") for n in range(1, 13)
    ]
    moments_df = observations_df.groupBy("mine_id").agg(
        count("tons").alias("usable_days"),
        F.max("date").alias("last_date"),
        last_observed("any_rain", "date").alias("held_rain"),
        array(monthly_rain).alias("rain_by_month"),
        varies("rain").alias("rain_varies"),
        *(avg(name).alias(f"mean_{name}") for name in variables),
        *(covar_pop(a, b).alias(f"{a}_{b}") for a, b in pairs(variables)),
    )
    rain_coef_sql = f"""
        CASE WHEN rain_varies AND detrended_rain > {COLLINEARITY_TOLERANCE} * rain_rain
             THEN (rain_tons - day_rain * day_tons / day_day) / detrended_rain
             ELSE 0D END"""
    return (
        moments_df.filter(col("usable_days") >= MIN_DAYS)
        .withColumn("detrended_rain", expr("rain_rain - day_rain * day_rain / day_day"))
        .withColumn("per_mm", expr(rain_coef_sql))
        .withColumn("per_day", expr("(day_tons - per_mm * day_rain) / day_day"))
    )


def _explode_future_months(models_df: DataFrame, days: int) -> DataFrame:
    """Explode the horizon after ``last_date`` into monthly rows with a day count and midpoint."""
    start_date = date_add("last_date", 1)
    end_date = date_add("last_date", days)
    months = sequence(trunc(start_date, "month"), end_date, expr("INTERVAL 1 MONTH"))
    first_day = unix_date(greatest("month", start_date))
    last_day = unix_date(least(F.last_day("month"), end_date))
    period_cols = {
        "days": last_day - first_day + 1,
        "middle_day": (first_day + last_day) / 2,
    }
    return models_df.withColumn("month", explode(months)).withColumns(period_cols)
