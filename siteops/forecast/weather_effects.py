"""Per-mine regressions of daily tons on weather variables."""

import warnings
from collections.abc import Iterable, Iterator
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    dayofweek,
    expr,
    median,
    unix_date,
)

from siteops.functions.measures import is_finite, varies
from siteops.operators.daily import solve_per_series
from siteops.operators.parallelism import repartition_by_keys

MIN_DAYS = 60

# A variable is collinear if the others leave less than this fraction of its variance unexplained.
COLLINEARITY_TOLERANCE = 1e-11

_VARIABLES = ("day", "temperature", "rain", "tons")
_MAX_STEPS = 10_000


def pairs(names: Iterable[str]) -> Iterator[tuple[str, str]]:
    """Return the variable pairs whose cross products are stored in ``<a>_<b>`` columns."""
    return combinations_with_replacement(names, 2)


def estimate_weather_effects(series_df: DataFrame) -> DataFrame:
    """Estimate each mine's tons per mm of rain and per degree, controlling for trend and weekday.

    Computes ordinary least squares with built-in aggregates. By the Frisch-Waugh-Lovell theorem,
    weekday, trend and temperature can be partialled out of the cross products in turn, leaving a
    simple regression on rain. Estimates are null if the coefficients aren't identifiable or tons
    is constant.
    """
    sums_df = _weekday_centred_cross_products(series_df).filter(col("days") >= MIN_DAYS)
    for position, name in enumerate(_VARIABLES[:-1], start=1):
        sums_df = _partial_out(sums_df, name, _VARIABLES[position:])

    rain_coef_sql = "rain_tons / rain_rain"
    estimates = {
        "tons_per_mm": rain_coef_sql,
        "tons_per_mm_error": "sqrt(abs(tons_tons) / (days - weekdays - 3) / rain_rain)",
        "tons_per_degree": (
            f"(temperature_tons - {rain_coef_sql} * temperature_rain) / temperature_temperature"
        ),
        "r_squared": "1 - try_divide(abs(tons_tons), total_squares)",
        "lost_tons": f"-{rain_coef_sql} * total_rain",
    }
    columns = [
        f"CASE WHEN solvable THEN {sql} END AS {name}"
        for name, sql in estimates.items()
    ]
    return sums_df.selectExpr("mine_id", "days", *columns)


def _weekday_centred_cross_products(series_df: DataFrame) -> DataFrame:
    """Sum the cross products per mine, with each variable centred on its weekday mean."""
    valid_df = series_df.filter(
        is_finite("tons") & is_finite("rain") & is_finite("temperature")
    )
    weekday_stats_df = (
        valid_df.withColumn("day", unix_date("date"))
        .groupBy("mine_id", dayofweek("date"))
        .agg(
            count("*").alias("days"),
            F.sum("rain").alias("total_rain"),
            *(varies(name).alias(f"{name}_varies") for name in ("rain", "temperature")),
            *(
                expr(f"{agg_func}(tons) AS {agg_func}_tons")
                for agg_func in ("min", "max", "avg")
            ),
            *(
                expr(f"covar_pop({a}, {b}) * count(*) AS {a}_{b}")
                for a, b in pairs(_VARIABLES)
            ),
        )
    )
    window = Window.partitionBy("mine_id")
    mean_tons = F.sum(expr("avg_tons * days")).over(window) / F.sum("days").over(window)
    # Check variation explicitly: rounding error makes a constant's merged covariance nonzero.
    weather_varies = bool_or("rain_varies") & bool_or("temperature_varies")
    return (
        weekday_stats_df.withColumn("mean_tons", mean_tons)
        .groupBy("mine_id")
        .agg(
            F.sum("days").alias("days"),
            count("*").alias("weekdays"),
            F.sum("total_rain").alias("total_rain"),
            (expr("min(min_tons) < max(max_tons)") & weather_varies).alias("solvable"),
            expr(
                "sum(tons_tons + days * pow(avg_tons - mean_tons, 2)) AS total_squares"
            ),
            *(expr(f"sum({a}_{a}) AS {a}_squares") for a in _VARIABLES),
            *(expr(f"sum({a}_{b}) AS {a}_{b}") for a, b in pairs(_VARIABLES)),
        )
    )


def _partial_out(sums_df: DataFrame, name: str, remaining: Iterable[str]) -> DataFrame:
    """Partial out the variable ``name`` from the cross products of the remaining variables."""
    residual_products = {
        f"{a}_{b}": expr(
            f"{a}_{b} - try_divide({name}_{a} * {name}_{b}, {name}_{name})"
        )
        for a, b in pairs(remaining)
    }
    is_solvable = expr(
        f"solvable AND {name}_{name} > {COLLINEARITY_TOLERANCE} * {name}_squares"
    )
    return sums_df.withColumns({**residual_products, "solvable": is_solvable})


def estimate_robust_rain_effects(series_df: DataFrame) -> DataFrame:
    """Estimate each mine's dry-day tons and tons per millimetre of rain using Huber regression.

    Residuals above ``threshold`` (twice the median absolute deviation of the mine's tons) are
    penalized linearly, limiting the influence of outliers such as zeroed or tenfold values. A fit
    that reaches the iteration limit emits a warning and has ``converged`` set to false.
    """
    window = Window.partitionBy("mine_id")
    valid_df = series_df.filter(is_finite("tons") & is_finite("rain"))
    training_df = (
        repartition_by_keys(
            valid_df.select("mine_id", "date", "tons", "rain"), "mine_id"
        )
        .withColumns(
            {
                "days": count("*").over(window),
                "rain_varies": F.min("rain").over(window) < F.max("rain").over(window),
                "deviation": F.abs(col("tons") - median("tons").over(window)),
            }
        )
        .withColumn("threshold", 2 * median("deviation").over(window))
        .filter(f"days >= {MIN_DAYS} AND threshold > 0 AND rain_varies")
    )
    key_cols = ["mine_id", "days", "threshold"]
    input_cols = ["rain", "tons", "threshold"]
    output_schema = "dry_tons double, tons_per_mm double, converged boolean"
    return solve_per_series(
        training_df, key_cols, input_cols, _fit_huber_regression, output_schema
    )


def _fit_huber_regression(
    rain: np.ndarray, tons: np.ndarray, threshold: np.ndarray
) -> Iterator[dict]:
    """Fit by iteratively reweighted least squares; each iteration lowers the convex Huber loss."""
    fitted = np.full_like(tons, np.median(tons))
    for _ in range(_MAX_STEPS):
        weights = threshold / np.maximum(np.abs(tons - fitted), threshold)
        mean_rain = weights @ rain / weights.sum()
        mean_tons = weights @ tons / weights.sum()
        weighted_deviations = weights * (rain - mean_rain)
        slope = (
            weighted_deviations
            @ (tons - mean_tons)
            / (weighted_deviations @ (rain - mean_rain))
        )
        previous = fitted
        fitted = mean_tons + slope * (rain - mean_rain)
        converged = np.abs(fitted - previous).max() <= 1e-13 * (
            threshold[0] + np.abs(fitted).max()
        )
        if converged:
            break
    else:
        warnings.warn(
            f"a robust line over {len(tons)} days ran out of steps", RuntimeWarning
        )
    yield {
        "dry_tons": mean_tons - slope * mean_rain,
        "tons_per_mm": slope,
        "converged": converged,
    }
