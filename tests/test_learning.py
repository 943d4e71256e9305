"""Tests for the ML models, evaluated on holdout data."""

from datetime import timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, dayofmonth, when, year

from siteops.learning import queries
from siteops.learning.fuel_imputation import impute_fuel
from siteops.learning.maintenance_risk import maintenance_cases, score_maintenance_risk
from siteops.learning.usage_clusters import PROFILE_COLUMNS, cluster_profiles
from siteops.models.folder import DataFolder
from siteops.models.spec_sql import CURRENT_READINGS
from tests.support import assert_rows, at, day, frame, to_pandas

READINGS = (
    "equipment_id string, read_at timestamp_ntz, status string, fuel_consumption double"
)


@pytest.fixture(scope="module")
def readings(medium_sql):
    return (
        medium_sql.sql(CURRENT_READINGS).df().sort_values(["equipment_id", "read_at"])
    )


def run_clustering(spark, points, **options):
    schema = ", ".join(
        ["equipment_id string", *(f"{name} double" for name in PROFILE_COLUMNS)]
    )
    profiles = frame(
        spark, [(str(n), *point) for n, point in enumerate(points)], schema
    )
    return to_pandas(cluster_profiles(profiles, **options))


def cost(points, labels):
    return sum(
        points[labels == n].var(axis=0).sum() * (labels == n).sum() for n in set(labels)
    )


def test_clustering_cost_matches_brute_force_optimum(spark):
    points = np.random.default_rng(7).random((8, 4))
    min_cost = min(
        cost(points, np.array([0, *labels])) for labels in product(range(4), repeat=7)
    )
    assert (run_clustering(spark, points).distance ** 2).sum() == pytest.approx(
        min_cost
    )


@pytest.mark.parametrize("spread", [0.04, 0.2], ids=["apart", "overlapping"])
def test_large_fleet_clustering_cost_is_no_worse_than_ground_truth(spark, spread):
    rng = np.random.default_rng(8)
    labels = rng.choice(4, 6000, p=[0.85, 0.1, 0.03, 0.02])
    points = (0.2 + 0.6 * np.eye(4))[labels] + rng.normal(0, spread, (6000, 4))
    result = run_clustering(spark, points)
    assert (result.distance**2).sum() <= cost(points, labels) * 1.001


@pytest.mark.parametrize("profiles", [0, 1, 3, 4])
def test_cluster_count_is_capped_by_distinct_profiles(spark, profiles):
    result = run_clustering(
        spark, [(0.5, 0.5, 0.5, 0.1 + n * 1e-6) for n in range(profiles)] * 3
    )
    assert result.cluster_no.value_counts().to_dict() == dict.fromkeys(
        range(profiles), 3
    )
    assert np.allclose(result.distance, 0, atol=1e-12)


def test_usage_clusters_report_profile_and_centroid_distance(
    spark, medium_dir, readings
):
    result = to_pandas(
        queries.equipment_usage_clusters(spark, medium_dir), "equipment_id"
    )
    group_keys = [readings.equipment_id, readings.read_at.dt.hour // 6]
    active_ratios = (readings.status == "active").groupby(group_keys).mean().unstack()
    active_ratios = active_ratios[
        readings.groupby("equipment_id").size() >= 48
    ].dropna()
    profiles = result[list(PROFILE_COLUMNS)]
    assert list(result.equipment_id) == list(active_ratios.index)
    assert np.allclose(profiles, active_ratios)
    centroids = profiles.groupby(result.cluster_no).transform("mean")
    assert np.allclose(result.distance, np.linalg.norm(profiles - centroids, axis=1))


def test_risk_ranks_days_before_maintenance_highest(spark, medium_dir, readings):
    scored = to_pandas(
        queries.maintenance_risk(spark, medium_dir), "equipment_id", "date"
    )
    group_keys = [readings.equipment_id, readings.read_at.dt.normalize()]
    serviced = (readings.status == "maintenance").groupby(group_keys).any().to_dict()
    expected = [
        (machine, date, serviced[machine, date + timedelta(1)])
        for (machine, date), in_maintenance in serviced.items()
        if date.year >= 2024
        and not in_maintenance
        and (machine, date + timedelta(1)) in serviced
    ]
    assert [row[:3] for row in scored.itertuples(index=False)] == expected

    labels = scored.maintenance_next_day
    roc_auc = (scored.risk.rank()[labels].mean() - (labels.sum() + 1) / 2) / (
        ~labels
    ).sum()
    assert roc_auc > 0.8
    assert scored.risk.between(0, 1).all()
    assert scored.risk.mean() == pytest.approx(labels.mean(), abs=0.03)


def test_features_do_not_leak_future_data(spark, small_dir):
    current = DataFolder(spark, small_dir).readings()
    after_cutoff = year("read_at") > 2022
    fuel = when(after_cutoff, 999.0).otherwise(col("fuel_consumption"))
    feature_dfs = map(
        maintenance_cases, (current, current.withColumn("fuel_consumption", fuel))
    )
    assert_rows(*(df.where("year(date) = 2022") for df in feature_dfs))


def test_risk_falls_back_to_base_rate_without_positive_labels(spark):
    rows = [("A", at("2023-12-30") + timedelta(n), None, None) for n in range(4)]
    scored = score_maintenance_risk(frame(spark, rows, READINGS), day("2024-01-01"))
    assert_rows(scored, [("A", day("2024-01-01"), False, 0.25)])


def test_fuel_imputation_outperforms_machine_mean_baseline(spark, medium_dir, readings):
    result = to_pandas(
        queries.fuel_imputation(spark, medium_dir), "equipment_id", "read_at"
    )
    to_impute = readings.fuel_consumption.isna() | (readings.read_at.dt.day == 15)
    cols = ["equipment_id", "read_at", "fuel_consumption"]
    pd.testing.assert_frame_equal(
        result[cols], readings[to_impute][cols].reset_index(drop=True)
    )
    assert np.isfinite(result.estimated_fuel).all()

    holdout = result[result.held_back]
    means = holdout.equipment_id.map(
        readings[~to_impute].groupby("equipment_id").fuel_consumption.mean()
    )
    actual = holdout.fuel_consumption
    assert (actual - holdout.estimated_fuel).abs().mean() < 0.2 * (
        actual - means
    ).abs().mean()


def test_holdout_fuel_does_not_leak_into_estimates(spark, small_dir):
    current = DataFolder(spark, small_dir).readings()
    is_holdout = dayofmonth("read_at") == 15
    fuel = col("fuel_consumption") * when(is_holdout, 50).otherwise(1)
    altered = current.withColumn("fuel_consumption", fuel)
    assert_rows(
        *(
            impute_fuel(df, is_holdout).drop("fuel_consumption")
            for df in (current, altered)
        )
    )


def test_imputes_unseen_machine_and_status_from_single_training_row(spark):
    rows = [
        ("A", at("2024-01-01"), "idle", 4.0),
        ("unseen", at("2024-06-01"), None, None),
    ]
    result = impute_fuel(frame(spark, rows, READINGS))
    assert_rows(result, [("unseen", at("2024-06-01"), False, None, 4.0)])
