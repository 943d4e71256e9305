"""Mine forecast evaluation: backtesting, hyperparameter tuning and prediction intervals."""

from collections.abc import Sequence
from dataclasses import replace
from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    dayofweek,
    explode,
    expr,
    lit,
    row_number,
    when,
)

from siteops.forecast.posterior import INTERVAL_COVERAGE, TREND_PRIOR_SCALE
from siteops.forecast.production import MINE_MODEL, partition_by_mine
from siteops.functions.measures import last_observed

TEST_DAYS = 30
CUTOFF_DAYS = (30, 60, 90)
MIN_TRAINING_DAYS = 180
TREND_PRIOR_SCALES = (0.005, 0.05, 0.5)

# Trend variance at a future date, assuming changepoints keep their historical rate and magnitude.
_TREND_VARIANCE_SQL = """
    aggregate(bends, 0D, (total, bend) -> total + bend.slope * bend.slope) / span_days
    * pow(unix_date(date) - first_day - span_days, 3) / 3"""
_TREND_MARGIN_SQL = f"{NormalDist().inv_cdf((1 + INTERVAL_COVERAGE) / 2)}D * sqrt({_TREND_VARIANCE_SQL})"

_FOLD_MODEL = replace(MINE_MODEL, keys=("mine_id", "cutoff"))


def backtest(
    series: DataFrame, trend_scales: Sequence[float] = (TREND_PRIOR_SCALE,)
) -> DataFrame:
    """Compute the MAE per mine, cutoff and trend prior scale over the 30 days after the cutoff.

    The cutoffs are 30, 60 and 90 days before a mine's last valid day. The model is trained only on
    rows up to the cutoff and scored with the actual rainfall after it. The seasonal naive baseline
    uses the last training value for the same weekday, falling back to the last training value.
    """
    folds = (
        partition_by_mine(series.filter(MINE_MODEL.usable()))
        .withColumn("last_usable", F.max("date").over(Window.partitionBy("mine_id")))
        .withColumn("days_back", explode(lit(list(CUTOFF_DAYS))))
        .withColumn("cutoff", date_sub("last_usable", "days_back"))
        .drop("last_usable", "days_back")
    )
    is_train = col("date") <= col("cutoff")
    models = _FOLD_MODEL.fit(folds.filter(is_train), trend_scales, MIN_TRAINING_DAYS)

    last_tons = last_observed(when(is_train, col("tons")), "date")
    baseline = coalesce(
        last_tons.over(Window.partitionBy("mine_id", "cutoff", dayofweek("date"))),
        last_tons.over(Window.partitionBy("mine_id", "cutoff")),
    )
    is_test = datediff("date", "cutoff").between(1, TEST_DAYS)
    return (
        _FOLD_MODEL.predict(models, folds.withColumn("naive", baseline).filter(is_test))
        .groupBy("mine_id", "cutoff", "trend_scale")
        .agg(
            F.max("fitted_days").alias("train_days"),
            count("*").alias("test_days"),
            expr("avg(abs(tons - predicted)) AS model_mae"),
            expr("avg(abs(tons - naive)) AS naive_mae"),
        )
    )


def tune_trend_scale(
    series: DataFrame, trend_scales: Sequence[float] = TREND_PRIOR_SCALES
) -> DataFrame:
    """Backtest trend prior scales and flag each mine's best by MAE; ties go to the smaller scale."""
    metrics = (
        backtest(series, trend_scales)
        .groupBy("mine_id", "trend_scale")
        .agg(
            count("*").cast("int").alias("folds"),
            F.sum("test_days").alias("test_days"),
            expr("sum(model_mae * test_days) / sum(test_days) AS mae"),
        )
    )
    rank = row_number().over(
        Window.partitionBy("mine_id").orderBy("mae", "trend_scale")
    )
    return metrics.withColumn("chosen", rank == 1)


def compute_prediction_intervals(series: DataFrame, days: int = TEST_DAYS) -> DataFrame:
    """Compute 80% prediction intervals for each mine's next and most recent ``days`` days.

    The most recent days form the 'holdout' phase and are excluded from its training data, so their
    actual tons measure interval coverage. Intervals span the 10th to 90th percentile of the model's
    errors, which, unlike a multiple of the standard deviation, is robust to a few 10x outliers.
    They widen with the forecast horizon to account for future trend changepoints.
    """
    mine_window = Window.partitionBy("mine_id")
    is_valid = MINE_MODEL.usable()
    is_train = is_valid & (col("date") <= col("cutoff"))
    eligible_df = (
        partition_by_mine(series)
        .withColumn(
            "cutoff",
            date_sub(F.max(when(is_valid, col("date"))).over(mine_window), days),
        )
        .withColumn("train_days", count_if(is_train).over(mine_window))
        .filter(col("train_days") >= MIN_TRAINING_DAYS)
    )
    test_df = eligible_df.filter(is_valid & ~is_train)
    holdout_df = MINE_MODEL.predict(
        MINE_MODEL.fit(eligible_df.filter(is_train)), test_df
    )
    future_df = MINE_MODEL.forecast(MINE_MODEL.fit(eligible_df), days)

    def build_intervals(predictions: DataFrame, phase: str, tons_sql: str) -> DataFrame:
        return predictions.withColumn(
            "trend_error", expr(_TREND_MARGIN_SQL)
        ).selectExpr(
            "mine_id",
            "date",
            f"'{phase}' AS phase",
            f"double({tons_sql}) AS tons",
            "rain",
            "predicted - hypot(low_error, trend_error) AS lower_tons",
            "predicted AS predicted_tons",
            "predicted + hypot(high_error, trend_error) AS upper_tons",
        )

    return build_intervals(holdout_df, "holdout", "tons").unionByName(
        build_intervals(future_df, "future", "NULL")
    )
