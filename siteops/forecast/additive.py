"""Fit and score additive models (trend + seasonality + regressors) on many daily time series."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    expr,
    lit,
    sequence,
    unix_date,
    when,
)

from siteops.forecast.posterior import (
    MODEL_SCHEMA,
    SEASONALITIES,
    TREND_PRIOR_SCALE,
    Seasonality,
    fit_series,
)
from siteops.functions.dates import explode_days_after
from siteops.functions.measures import is_finite, last_observed
from siteops.operators.daily import solve_per_series
from siteops.settings import FORECAST_DAYS

_TREND_SQL = """
    aggregate(bends, level + slope * (unix_date(date) - first_day),
              (trend, bend) -> trend + bend.slope * greatest(unix_date(date) - bend.day, 0))"""


@dataclass(frozen=True)
class AdditiveModel:
    """An additive model of ``target`` for time series with one row per ``keys`` and ``date``.

    Fitted models are a regular DataFrame with one row of coefficients per series, so they can be
    persisted and scored with joins and column expressions, without Python UDFs. Scoring adds
    ``trend``, ``weekly``, ``yearly``, one ``<regressor>_effect`` per regressor, and their sum,
    ``predicted``.
    """

    keys: tuple[str, ...]
    target: str
    regressors: tuple[str, ...] = ()

    def usable(self) -> Column:
        """Return a predicate for valid training rows: the target and all regressors are finite."""
        return reduce(and_, map(is_finite, [self.target, *self.regressors]))

    def fit(
        self,
        series: DataFrame,
        trend_scales: Sequence[float] = (TREND_PRIOR_SCALE,),
        min_days: int = 2,
    ) -> DataFrame:
        """Fit every series with at least ``min_days`` valid rows, once per trend prior scale.

        A larger scale allows a more flexible trend. Each model also records its series'
        ``last_date`` and last observed regressor values, even from rows excluded from training.
        """
        series_window = Window.partitionBy(*self.keys)
        last_values = {"last_date": F.max("date").over(series_window)}
        for name in self.regressors:
            finite_value = when(is_finite(name), col(name))
            last_values[f"last_{name}"] = last_observed(finite_value, "date").over(
                series_window
            )
        train_df = series.withColumns({**last_values, "day": unix_date("date")}).filter(
            self.usable()
        )

        def fit_group(day: np.ndarray, *values: np.ndarray) -> Iterator[dict]:
            if len(day) >= max(min_days, 2):
                yield from fit_series(day, *values, trend_scales=trend_scales)

        input_cols = ["day", self.target, *self.regressors]
        return solve_per_series(
            train_df, [*self.keys, *last_values], input_cols, fit_group, MODEL_SCHEMA
        )

    def predict(self, models: DataFrame, df: DataFrame) -> DataFrame:
        """Score rows with known regressor values. Rows without a matching model are dropped."""
        return self.with_components(df.join(models, list(self.keys)))

    def forecast(self, models: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
        """Forecast ``days`` days after each ``last_date``, forward-filling the regressors."""
        last_regressors = {name: col(f"last_{name}") for name in self.regressors}
        future_df = models.withColumn("date", explode_days_after("last_date", days))
        return self.with_components(future_df.withColumns(last_regressors))

    def with_components(self, df: DataFrame) -> DataFrame:
        """Add the components and ``predicted`` from each row's date, regressors and coefficients."""
        components = {
            "trend": _TREND_SQL,
            **{s.name: _seasonality_sql(s) for s in SEASONALITIES},
        }
        for i, name in enumerate(self.regressors):
            effect_sql = f"regressor_slopes[{i}] * ({name} - regressor_means[{i}])"
            components[f"{name}_effect"] = effect_sql
        components_df = df.withColumns(
            {name: expr(sql) for name, sql in components.items()}
        )
        return components_df.withColumn("predicted", expr(" + ".join(components)))


def extend_calendar(
    series: DataFrame,
    keys: Sequence[str],
    regressors: Sequence[str],
    days: int = FORECAST_DAYS,
) -> DataFrame:
    """Append ``days`` future rows to each series, flagged by ``is_future``.

    In future rows, each regressor is forward-filled independently and other value columns are null.
    """
    series_window = Window.partitionBy(*keys)
    is_last = col("date") == F.max("date").over(series_window)
    last_regressors = {
        f"_last_{name}": last_observed(name, "date").over(series_window)
        for name in regressors
    }
    extended_df = series.withColumns(
        {**last_regressors, "_days": when(is_last, days).otherwise(0)}
    ).withColumn("_ahead", explode(sequence(lit(0), "_days")))
    is_future = col("_ahead") > 0
    exprs = {
        name: when(~is_future, col(name)) for name in series.columns if name not in keys
    }
    exprs |= {name: exprs[name].otherwise(col(f"_last_{name}")) for name in regressors}
    exprs |= {"date": date_add("date", "_ahead"), "is_future": is_future}
    return extended_df.withColumns(exprs).select(*series.columns, "is_future")


def _seasonality_sql(seasonality: Seasonality) -> str:
    fourier_terms = [
        f"{trig_fn}({2 * math.pi * harmonic / seasonality.period_days!r}D * unix_date(date))"
        for trig_fn in ("sin", "cos")
        for harmonic in range(1, seasonality.order + 1)
    ]
    coef_col = f"{seasonality.name}_terms"
    sum_sql = " + ".join(
        f"{coef_col}[{i}] * {term}" for i, term in enumerate(fourier_terms)
    )
    return f"CASE WHEN {coef_col} IS NULL THEN 0D ELSE {sum_sql} END"
