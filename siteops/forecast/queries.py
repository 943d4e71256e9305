"""Forecast and weather-effect queries over a directory of staging tables.

Output tables are written to ``warehouse_dir``, or to a new directory on shared cluster storage.
"""

from pyspark.sql import DataFrame, SparkSession

from siteops import tables
from siteops.clock import FIXED_CLOCK, Clock
from siteops.forecast import (
    evaluation,
    production,
    reconciliation,
    scenarios,
    weather_effects,
)
from siteops.forecast.additive import extend_calendar
from siteops.models.folder import DataFolder
from siteops.storage.table import TableSpec
from siteops.storage.warehouse import Warehouse

# The daily metrics columns used by the forecast. None of them requires sensor data.
DAILY_PRODUCTION = TableSpec("gold", "daily_production", ("date",))


def forecasted_production_metrics(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    clock: Clock = FIXED_CLOCK,
) -> DataFrame:
    """Publish the company's daily production, followed by a forecast of the next 365 days.

    Reads the daily metrics table if it exists; otherwise publishes the required columns first.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if (metrics_table := warehouse.table(tables.DAILY_METRICS)).exists():
        metrics_df = metrics_table.read()
    else:
        daily_df = DataFolder(spark, data_dir).daily_production()
        history_df = daily_df.select(
            "date", "total_production_daily", "precipitation_sum"
        )
        metrics_df = warehouse.replace(DAILY_PRODUCTION, history_df)
    forecast_df = production.publish_company_forecast(metrics_df, warehouse, clock)
    return forecast_df.drop("ingested_at", "version")


def future_calendar_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend each mine's history by 365 days, forward-filling the last observed weather."""
    regressors = ["rain", "temperature"]
    df = extend_calendar(
        DataFolder(spark, data_dir).mine_series(), ["mine_id"], regressors
    )
    return df.select("mine_id", "date", "is_future", "tons", *regressors)


def mine_forecast_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each mine's history into trend, seasonality and rain components."""
    return production.decompose_mine_series(DataFolder(spark, data_dir).mine_series())


def mine_production_forecast(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the stored 365-day forecast for every mine."""
    forecast_df = production.forecast_mine_production(
        DataFolder(spark, data_dir).mine_series()
    )
    return Warehouse(spark, warehouse_dir).replace(
        production.MINE_FORECAST, forecast_df
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each mine's forecast error with a naive baseline over three backtest periods."""
    return evaluation.backtest(DataFolder(spark, data_dir).mine_series()).drop(
        "trend_scale"
    )


def forecast_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each mine's trend flexibility based on backtest error."""
    return evaluation.tune_trend_scale(DataFolder(spark, data_dir).mine_series())


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 80% prediction intervals for each mine's next 30 days and coverage on its last 30."""
    return evaluation.compute_prediction_intervals(
        DataFolder(spark, data_dir).mine_series()
    )


def forecast_rain_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast a year of monthly output per mine under the held, dry and typical rain scenarios."""
    return scenarios.rain_scenarios(DataFolder(spark, data_dir).mine_series())


def weather_effect_by_mine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each mine's rain and temperature effects and its total tons lost to rain."""
    return weather_effects.estimate_weather_effects(
        DataFolder(spark, data_dir).mine_series()
    )


def robust_rain_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each mine's change in tons per millimetre of rain, downweighting outliers."""
    df = weather_effects.estimate_robust_rain_effects(
        DataFolder(spark, data_dir).mine_series()
    )
    return df.drop("converged")


def forecast_reconciliation(
    spark: SparkSession, data_dir: str, clock: Clock = FIXED_CLOCK
) -> DataFrame:
    """Return 90-day mine, site and company forecasts, reconciled so each level sums to the next."""
    data = DataFolder(spark, data_dir)
    today = clock.utc.date()
    base_df = reconciliation.build_base_forecasts(
        data.mine_series(), data.weather_days(), today
    )
    return reconciliation.reconcile(base_df)
