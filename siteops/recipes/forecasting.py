"""Individual steps of the per-mine forecast."""

from pyspark.sql import DataFrame, SparkSession

from siteops.forecast.additive import extend_calendar
from siteops.forecast.production import (
    MINE_MODEL,
    partition_by_mine,
    decompose_mine_series,
    forecast_mine_production,
)
from siteops.models.folder import DataFolder
from siteops.operators.unions import union_with_label
from siteops.storage.scratch import materialize


def mine_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model per mine and return its changepoint count, final slope, rain effect and noise."""
    return MINE_MODEL.fit(
        partition_by_mine(DataFolder(spark, data_dir).mine_series())
    ).selectExpr(
        "mine_id",
        "fitted_days",
        "size(bends) AS bends",
        "aggregate(bends, slope, (total, bend) -> total + bend.slope) AS tons_per_day",
        "regressor_slopes[0] AS tons_per_mm",
        "noise",
        "converged",
    )


def forecast_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mine's production dates, extended by the 365-day forecast horizon."""
    history = DataFolder(spark, data_dir).mine_days().select("mine_id", "date")
    return extend_calendar(history, ["mine_id"], regressors=[])


def assumed_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each mine's last observed weather over the forecast horizon."""
    regressors = ["rain", "temperature"]
    extended = extend_calendar(
        DataFolder(spark, data_dir).mine_series(), ["mine_id"], regressors
    )
    return extended.filter("is_future").select("mine_id", "date", *regressors)


def predicted_tons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each mine's daily tonnage without writing it to the warehouse."""
    forecasts = forecast_mine_production(DataFolder(spark, data_dir).mine_series())
    return forecasts.select("mine_id", "date", "predicted_tons")


def actual_and_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union each mine's actuals and forecast with a label, filling missing columns with nulls."""
    actuals = materialize(DataFolder(spark, data_dir).mine_series().drop("site"))
    forecasts = forecast_mine_production(actuals).selectExpr(
        "mine_id", "date", "predicted_tons AS tons", "rain", "rain_effect"
    )
    return union_with_label("label", {"actual": actuals, "predicted": forecasts})


def daily_rain_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of rain on each mine's daily tonnage, relative to average rainfall."""
    components = decompose_mine_series(DataFolder(spark, data_dir).mine_series())
    return components.select("mine_id", "date", "rain_effect")
