from datetime import timedelta
from math import inf

import numpy as np
import pandas as pd
import pytest

from siteops import tables
from siteops.forecast import production, queries, reconciliation, weather_effects
from siteops.forecast.additive import AdditiveModel
from siteops.forecast.scenarios import rain_scenarios
from siteops.models.spec_sql import DAILY_PRODUCTION_METRICS, MINE_DAILY_SERIES
from siteops.recipes import forecasting
from tests import plain_forecast
from tests.support import (
    assert_rows,
    configured,
    day,
    frame,
    collect_sorted_rows,
    to_pandas,
)

SERIES_SCHEMA = (
    "mine_id bigint, date date, tons double, rain double, temperature double"
)
START = day("2021-01-01")


def build_series(spark, **mines):
    """Build a daily series from (tons, rain, temperature) tuples for mines m1, m2, ..."""
    rows = [
        (int(name[1:]), START + timedelta(n), *values)
        for name, observations in mines.items()
        for n, values in enumerate(observations)
    ]
    return frame(spark, rows, SERIES_SCHEMA)


@pytest.fixture(scope="module")
def mines(medium_sql):
    series = medium_sql.sql(MINE_DAILY_SERIES).df().sort_values("date")
    return dict(list(series.groupby("mine_id")))


@pytest.fixture(scope="module")
def usable(mines):
    return {
        mine_id: rows.dropna(subset=["tons", "rain"]) for mine_id, rows in mines.items()
    }


def test_model_recovers_synthetic_trend_seasonality_and_weather_effects(spark):
    rng = np.random.default_rng(5)
    rain = rng.exponential(4, 1095)
    temp = rng.normal(27, 2, 1095)

    def simulate_tons(n, rain, temp):
        trend = 1000 + 0.5 * n - 0.8 * np.maximum(n - 525, 0)
        seasonality = 40 * np.sin(2 * np.pi * n / 7) + 90 * np.cos(
            2 * np.pi * n / 365.25
        )
        return trend + seasonality - 8 * rain + 3 * temp

    tons = simulate_tons(np.arange(1095), rain, temp)
    series = build_series(
        spark, m1=zip(tons, rain, temp), m2=zip(tons / 100, rain, temp)
    )
    model = AdditiveModel(("mine_id",), "tons", ("rain", "temperature"))
    future = to_pandas(
        model.forecast(model.fit(series)).drop("bends"), "mine_id", "date"
    )
    for scale, (_, rows) in zip((1, 100), future.groupby("mine_id")):
        assert list(rows.date.dt.date) == [
            START + timedelta(n) for n in range(1095, 1460)
        ]
        assert rows.regressor_slopes.iloc[0] * scale == pytest.approx([-8, 3], abs=1e-4)
        expected = simulate_tons(np.arange(1095, 1460), rain[-1], temp[-1])
        assert rows.predicted.to_numpy() * scale == pytest.approx(expected, abs=0.01)


def test_model_forecasts_without_regressors(spark):
    model = AdditiveModel(("mine_id",), "tons")
    models = model.fit(
        build_series(spark, m1=[(10.0 + n, None, None) for n in range(10)])
    )
    assert_rows(
        model.forecast(models, days=2).select("predicted"), [(20.0,), (21.0,)], 1e-6
    )


def test_degenerate_series_do_not_fail_or_affect_other_mines(spark):
    series = build_series(
        spark,
        m1=[(5.0, 1.0, None), (None, 2.0, None)],
        m2=[(5.0, None, None)] * 20,
        m3=[(0.0, float(n % 3), None) for n in range(40)],
        m4=[(7.0, 0.1, None)] * 800,
        m5=zip([4.0, 3.0, inf, None, 1.0], [2.0, 2.0, 2.0, 9.0, None], [None] * 5),
    )
    forecasts = production.forecast_mine_production(series, days=1)
    assert_rows(
        forecasts.select("mine_id", "date", "rain", "rain_effect", "predicted_tons"),
        [
            (3, START + timedelta(40), 0.0, 0.0, 0.0),
            (4, START + timedelta(800), 0.1, 0.0, 7.0),
            (5, START + timedelta(5), 9.0, 0.0, -1.0),
        ],
        tolerance=1e-6,
    )


def test_fits_and_forecasts_match_reference_map_estimate(
    spark, medium_dir, mines, usable
):
    fitted = to_pandas(queries.mine_forecast_fit(spark, medium_dir), "date")
    future = to_pandas(queries.mine_production_forecast(spark, medium_dir), "date")
    components = fitted[["trend", "weekly", "yearly", "rain_effect"]]
    assert np.allclose(fitted.fitted, components.sum(axis=1))
    assert np.allclose(
        future.predicted_tons, future.trend + future.seasonal + future.rain_effect
    )
    assert (
        set(fitted.mine_id)
        == set(future.mine_id)
        == {m for m in usable if len(usable[m]) > 1}
    )

    for mine_id, rows in future.groupby("mine_id"):
        history = usable[mine_id]
        mine_fit = fitted[fitted.mine_id == mine_id]
        assert list(mine_fit.date) == list(history.date)
        assert list((rows.date - mines[mine_id].date.max()).dt.days) == list(
            range(1, 366)
        )
        assert set(rows.rain) == {mines[mine_id].rain.dropna().iloc[-1]}
        assert np.allclose(np.diff(rows.trend, 2), 0, atol=1e-6)
        if len(history) >= 100:
            predict = plain_forecast.fit(history)
            tolerance = 0.002 * history.tons.max()
            assert mine_fit.fitted.to_numpy() == pytest.approx(
                predict(history), abs=tolerance
            )
            assert rows.predicted_tons.to_numpy() == pytest.approx(
                predict(rows), abs=tolerance
            )


def test_company_forecast_extends_published_history(spark, small_dir, small_sql):
    result = queries.forecasted_production_metrics(spark, small_dir)
    metrics = small_sql.sql(DAILY_PRODUCTION_METRICS)
    projection = (
        "CAST(date AS TEXT), 'actual', total_production_daily, precipitation_sum, NULL"
    )
    assert_rows(result.where("label = 'actual'"), metrics.project(projection))

    column_mapping = {"total_production_daily": "tons", "precipitation_sum": "rain"}
    history = metrics.df().rename(columns=column_mapping).sort_values("date")
    future = to_pandas(result.where("label = 'predicted'"), "date").rename(
        columns=column_mapping
    )
    future["date"] = pd.to_datetime(future.date, format="%Y-%m-%d")
    assert list((future.date - history.date.max()).dt.days) == list(range(1, 366))
    assert set(future.rain) == {history.rain.dropna().iloc[-1]}

    predict = plain_forecast.fit(history)
    tolerance = 0.002 * history.tons.max()
    effect = predict(future) - predict(
        future.assign(rain=history.dropna(subset="tons").rain.mean())
    )
    assert future.tons.to_numpy() == pytest.approx(predict(future), abs=tolerance)
    assert future.precipitation_sum_effect.to_numpy() == pytest.approx(effect, rel=0.01)


def test_company_forecast_reads_published_metrics(spark, warehouse):
    rows = [(START + timedelta(n), 10.0 + n, 0.0) for n in range(3)]
    schema = "date date, total_production_daily double, precipitation_sum double"
    warehouse.replace(tables.DAILY_METRICS, frame(spark, rows, schema))
    result = queries.forecasted_production_metrics(spark, "unused", warehouse.folder)
    assert result.count() == 3 + 365


def test_individual_steps_match_end_to_end_forecast(spark, small_dir):
    future = queries.mine_production_forecast(spark, small_dir)
    predicted = collect_sorted_rows(future.select("mine_id", "date", "predicted_tons"))
    assert_rows(forecasting.predicted_tons(spark, small_dir), predicted, 1e-6)
    labelled = forecasting.actual_and_predicted(spark, small_dir).where(
        "label = 'predicted'"
    )
    assert_rows(labelled.select("mine_id", "date", "tons"), predicted, 1e-6)

    models = to_pandas(forecasting.mine_models(spark, small_dir), "mine_id")
    trends = to_pandas(future, "date").groupby("mine_id").trend
    assert np.allclose(models.tons_per_day, (trends.last() - trends.first()) / 364)
    effects = to_pandas(forecasting.daily_rain_effects(spark, small_dir)).groupby(
        "mine_id"
    )
    assert list(effects.size()) == list(models.fitted_days)
    assert models.converged.all()
    assert np.allclose(effects.rain_effect.mean(), 0, atol=1e-6)


def folds(history):
    for days_back in (30, 60, 90):
        cutoff = history.date.max() - pd.Timedelta(days_back, "D")
        train = history[history.date <= cutoff]
        test = history[(history.date - cutoff).dt.days.between(1, 30)]
        if len(train) >= 180 and len(test):
            yield cutoff, train, test


def test_backtests_fit_on_training_rows_only(spark, medium_dir, usable):
    expected = []
    for mine_id, history in usable.items():
        for cutoff, train, test in folds(history):
            by_weekday = train.groupby(train.date.dt.weekday).tons.last()
            naive = test.date.dt.weekday.map(by_weekday).fillna(train.tons.iloc[-1])
            predictions = plain_forecast.fit(train)(test), naive
            errors = [
                (test.tons - prediction).abs().mean() for prediction in predictions
            ]
            expected.append((mine_id, cutoff.date(), len(train), len(test), *errors))
    actual = collect_sorted_rows(queries.forecast_backtest(spark, medium_dir))
    assert_rows(actual, expected, tolerance=0.005)
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in collect_sorted_rows(expected)]
    )
    assert sum(row[-2] for row in actual) < sum(row[-1] for row in actual)


def test_tuning_selects_trend_scale_with_lowest_mae(spark, medium_dir, usable):
    tuned = to_pandas(queries.forecast_tuning(spark, medium_dir), "mae", "trend_scale")
    assert set(tuned.mine_id) == {
        mine for mine, history in usable.items() if list(folds(history))
    }
    for mine_id, rows in tuned.groupby("mine_id"):
        assert list(rows.chosen) == [True, False, False]
        for row in rows.itertuples():
            errors = [
                (test.tons - plain_forecast.fit(train, row.trend_scale)(test)).abs()
                for _, train, test in folds(usable[mine_id])
            ]
            assert (row.folds, row.test_days) == (len(errors), sum(map(len, errors)))
            assert row.mae == pytest.approx(pd.concat(errors).mean(), rel=0.01)


def test_prediction_intervals_cover_about_80_percent_of_holdout(
    spark, medium_dir, usable
):
    intervals = to_pandas(queries.forecast_intervals(spark, medium_dir), "date")
    assert intervals.predicted_tons.between(
        intervals.lower_tons, intervals.upper_tons
    ).all()
    holdout = intervals[intervals.phase == "holdout"]
    assert len(holdout) > 300
    assert (
        0.7 < holdout.tons.between(holdout.lower_tons, holdout.upper_tons).mean() < 0.9
    )

    for (mine_id, phase), rows in intervals.groupby(["mine_id", "phase"]):
        _, train, test = next(folds(usable[mine_id]))
        history = train if phase == "holdout" else usable[mine_id]
        assert len(rows) == (len(test) if phase == "holdout" else 30)
        expected = pytest.approx(
            plain_forecast.fit(history)(rows), abs=0.002 * history.tons.max()
        )
        assert rows.predicted_tons.to_numpy() == expected


def test_weather_effects_match_ols_with_weekday_dummies(spark, medium_dir, usable):
    expected = []
    for mine_id, rows in usable.items():
        rows = rows.dropna(subset="temperature")
        if len(rows) >= 60:
            days = (rows.date - rows.date.min()).dt.days
            weekdays = rows.date.dt.weekday
            x = np.column_stack(
                [rows.rain, rows.temperature, days, pd.get_dummies(weekdays)]
            )
            beta, (rss,), *_ = np.linalg.lstsq(x, rows.tons)
            std_error = np.sqrt(
                rss / (len(rows) - len(beta)) * np.linalg.inv(x.T @ x)[0, 0]
            )
            r_squared = 1 - rss / (len(rows) * rows.tons.var(ddof=0))
            tons_lost = -beta[0] * rows.rain.sum()
            expected.append(
                (mine_id, len(rows), beta[0], std_error, beta[1], r_squared, tons_lost)
            )
    assert_rows(queries.weather_effect_by_mine(spark, medium_dir), expected)


@pytest.mark.parametrize("partitions", [1, 4, 8])
def test_unidentifiable_effects_are_not_estimated(spark, partitions):
    a, b, c = np.random.default_rng(6).random((3, 70))
    days, constant = np.arange(70.0), np.full(70, 0.1)
    series = build_series(
        spark,
        m1=zip(a, constant, c),
        m2=zip(a, 0.3 * days + 0.7, c),
        m3=zip(a, b, 20 - 0.1 * b + 0.01 * days),
        m4=zip(a, b, days % 7 / 10),
        m5=zip(constant, b, c),
        m6=zip(a, b, constant + 27.2),
        m7=zip(a[:59], b, c),
    ).repartition(partitions)
    null_estimates = [(mine_id, 70, *[None] * 5) for mine_id in range(1, 7)]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        assert_rows(weather_effects.estimate_weather_effects(series), null_estimates)
    scenarios = to_pandas(rain_scenarios(series.where("mine_id < 3")))
    assert (scenarios.groupby(["mine_id", "month"]).predicted_tons.nunique() == 1).all()
    robust_fits = weather_effects.estimate_robust_rain_effects(series)
    assert_rows(
        robust_fits.select("mine_id", "converged"), [(n, True) for n in (2, 3, 4, 6)]
    )


def test_robust_regression_minimises_huber_loss(spark, medium_dir, usable):
    fits = to_pandas(queries.robust_rain_effect(spark, medium_dir))
    assert set(fits.mine_id) == {
        mine_id for mine_id, rows in usable.items() if len(rows) >= 60
    }
    for fit in fits.itertuples():
        tons = usable[fit.mine_id].tons
        rain = usable[fit.mine_id].rain
        assert fit.threshold == pytest.approx(2 * (tons - tons.median()).abs().median())
        residuals = tons - fit.dry_tons - fit.tons_per_mm * rain
        clipped = residuals.clip(-fit.threshold, fit.threshold)
        assert [clipped.mean(), (clipped * rain).mean()] == pytest.approx(
            [0, 0], abs=1e-7
        )


def test_hierarchical_reconciliation_matches_weighted_least_squares(spark):
    # Pair each forecast with its summing-matrix row, which marks the mines it includes.
    # Site 'b' has no base forecast.
    nodes = [
        (("mine", "a", 1, START, 10.0, 1.0), [1, 0, 0, 0]),
        (("mine", "a", 2, START, 20.0, 9.0), [0, 1, 0, 0]),
        (("mine", "b", 3, START, 5.0, 2.0), [0, 0, 1, 0]),
        (("mine", None, 4, START, 8.0, 4.0), [0, 0, 0, 1]),
        (("site", "a", None, START, 36.0, 5.0), [1, 1, 0, 0]),
        (("site", None, None, START, 6.0, 3.0), [0, 0, 0, 1]),
        (("company", None, None, START, 40.0, 7.0), [1, 1, 1, 1]),
    ]
    rows = [node for node, _ in nodes]
    summing_matrix = np.array([mask for _, mask in nodes])
    base = np.array([row[4] for row in rows])
    stddev = np.sqrt([row[5] for row in rows])
    solution = np.linalg.lstsq(summing_matrix / stddev[:, None], base / stddev)[0]
    expected = [
        (*row[:5], tons, False) for row, tons in zip(rows, summing_matrix @ solution)
    ]

    key_schema = "grain string, site string, mine_id bigint, date date"
    forecasts = frame(spark, rows, f"{key_schema}, base_tons double, variance double")
    site_b = ("site", "b", None, START, None, solution[2], False)
    assert_rows(reconciliation.reconcile(forecasts), [*expected, site_b])


def test_reconciled_forecasts_are_coherent_and_near_recent_production(
    spark, medium_dir, mines
):
    forecasts = to_pandas(queries.forecast_reconciliation(spark, medium_dir))
    levels = dict(list(forecasts.groupby("grain")))
    for child, parent, keys in (
        ("mine", "site", ["site", "date"]),
        ("site", "company", ["date"]),
    ):
        groups = [
            levels[grain].groupby(keys, dropna=False) for grain in (child, parent)
        ]
        pd.testing.assert_series_equal(
            *(group.reconciled_tons.sum() for group in groups)
        )
    recent_mean = pd.concat(mines.values()).groupby("date").tons.sum().tail(90).mean()
    assert len(levels["company"]) == 90
    assert set(levels["mine"].mine_id) == {
        m for m, rows in mines.items() if rows.tons.count() > 1
    }
    assert levels["company"].reconciled_tons.mean() == pytest.approx(
        recent_mean, rel=0.25
    )


def test_dormant_mines_are_flagged_and_future_dated_log_does_not_drop_mines(spark):
    steady = [(100.0 + n % 2, 0.0, None) for n in range(100)]
    future_log = frame(
        spark, [(3, START + timedelta(500), 100.0, 0.0, None)], SERIES_SCHEMA
    )
    series = build_series(spark, m1=steady, m2=steady[:20], m3=steady).union(future_log)
    weather = frame(spark, [], "date date, precipitation_sum double")
    today = START + timedelta(105)
    series_with_site = series.selectExpr("*", "'a' AS site")
    base_forecasts = reconciliation.build_base_forecasts(
        series_with_site, weather, today, days=1
    )
    actual = reconciliation.reconcile(base_forecasts).where("grain != 'site'")
    expected = [
        (1, False, 100.5),
        (2, True, 0.0),
        (3, False, 100.5),
        (None, False, 201.0),
    ]
    assert_rows(
        actual.select("mine_id", "is_dormant", "reconciled_tons"),
        expected,
        tolerance=0.03,
    )
    assert_rows(actual.select("date").distinct(), [(today + timedelta(1),)])
