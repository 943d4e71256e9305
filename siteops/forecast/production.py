"""Production forecasts for the company and for each mine, with rainfall as the regressor."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from siteops import tables
from siteops.clock import Clock
from siteops.forecast.additive import AdditiveModel
from siteops.functions.dates import iso_date
from siteops.operators.parallelism import repartition_by_keys
from siteops.settings import FORECAST_DAYS
from siteops.storage.scratch import cached
from siteops.storage.table import TableSpec
from siteops.storage.warehouse import Warehouse

COMPANY_MODEL = AdditiveModel(
    ("label",), "total_production_daily", ("precipitation_sum",)
)
MINE_MODEL = AdditiveModel(("mine_id",), "tons", ("rain",))

MINE_FORECAST = TableSpec("gold", "mine_production_forecast")


def forecast_company_production(
    daily_metrics: DataFrame, days: int = FORECAST_DAYS
) -> DataFrame:
    """Return daily production labelled 'actual', plus ``days`` forecast days labelled 'predicted'.

    The forecast forward-fills the last observed rainfall; ``precipitation_sum_effect`` is its
    effect in tons relative to average rainfall. Predictions are not clamped at 0.
    """
    measure_cols = ["total_production_daily", "precipitation_sum"]
    actual_df = daily_metrics.select(
        "date", lit("actual").alias("label"), *measure_cols
    )
    predicted_df = COMPANY_MODEL.forecast(
        COMPANY_MODEL.fit(actual_df), days
    ).selectExpr(
        "date",
        "'predicted' AS label",
        "predicted AS total_production_daily",
        "precipitation_sum",
        "precipitation_sum_effect",
    )
    combined_df = actual_df.unionByName(predicted_df, allowMissingColumns=True)
    return combined_df.withColumn("date", iso_date("date"))


def publish_company_forecast(
    daily_metrics: DataFrame,
    warehouse: Warehouse,
    clock: Clock,
    days: int = FORECAST_DAYS,
) -> DataFrame:
    """Overwrite the company forecast table. On failure, the previous forecast stays readable."""
    forecast_df = forecast_company_production(daily_metrics, days).select(
        "*", clock.ingested_at(), clock.version()
    )
    # Cache to avoid fitting twice: a sorted write samples its input first.
    with cached(forecast_df) as cached_df:
        return warehouse.replace(tables.COMPANY_FORECAST, cached_df)


def partition_by_mine(series: DataFrame) -> DataFrame:
    """Select the model's input columns, drop rows with null keys and repartition by mine.

    Fitting and scoring both reuse this single shuffle.
    """
    input_df = series.select("mine_id", "date", "tons", "rain")
    return repartition_by_keys(
        input_df.filter("mine_id IS NOT NULL AND date IS NOT NULL"), "mine_id"
    )


def decompose_mine_series(series: DataFrame) -> DataFrame:
    """Decompose each mine's history into trend, weekly and yearly seasonality, and rain effect."""
    valid_df = partition_by_mine(series.filter(MINE_MODEL.usable()))
    component_cols = ["trend", "weekly", "yearly", "rain_effect"]
    return MINE_MODEL.predict(MINE_MODEL.fit(valid_df), valid_df).selectExpr(
        "mine_id", "date", "tons", *component_cols, "predicted AS fitted"
    )


def forecast_mine_production(series: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """Forecast ``days`` days after each mine's last date, forward-filling rainfall."""
    return MINE_MODEL.forecast(
        MINE_MODEL.fit(partition_by_mine(series)), days
    ).selectExpr(
        "mine_id",
        "date",
        "rain",
        "trend",
        "weekly + yearly AS seasonal",
        "rain_effect",
        "predicted AS predicted_tons",
    )
