"""Test reports with no exact SQL equivalent against brute-force results or accuracy bounds."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from siteops.analytics import fleet, fuel, production, queries
from siteops.analytics.spec_sql import MINE_TONS
from siteops.models.folder import DataFolder
from siteops.models.spec_sql import CURRENT_READINGS
from tests.odd_rows import EARLY
from tests.support import assert_rows, day, frame, collect_sorted_rows, to_pandas


@pytest.fixture(scope="module")
def readings(small_sql):
    return small_sql.sql(CURRENT_READINGS).df().sort_values(["equipment_id", "read_at"])


def brute_force_segments(mine_id, series, min_gain=None):
    def cost(segment):
        tons = np.array([tons for _, tons in segment])
        return ((tons - tons.mean()) ** 2).sum() if np.ptp(tons) else 0.0

    min_gain = 0.02 * cost(series) if min_gain is None else min_gain
    splits = range(14, len(series) - 13)
    gains = [
        round(cost(series) - cost(series[:n]) - cost(series[n:]), 6) for n in splits
    ]
    if not gains or max(gains) <= min_gain:
        mean = float(np.mean([tons for _, tons in series]))
        return [(mine_id, series[0][0], series[-1][0], len(series), mean)]
    idx = splits[gains.index(max(gains))]
    left, right = (
        brute_force_segments(mine_id, s, min_gain) for s in (series[:idx], series[idx:])
    )
    return left + right


def test_level_shifts_match_brute_force_segmentation(spark, small_sql):
    edge_cases = {
        -1: [0.1] * 90,
        -2: [1.0] * 13 + [9.0] * 14,
        -3: [1.0] * 14 + [5.0] * 7 + [9.0] * 14,
        -4: [None] * 3,
    }
    rows = collect_sorted_rows(small_sql.sql(MINE_TONS)) + [
        (mine_id, day("2024-01-01") + timedelta(2 * n), tons)
        for mine_id, values in edge_cases.items()
        for n, tons in enumerate(values)
    ]
    series = {}
    for mine_id, date, tons in rows:
        if tons is not None:
            series.setdefault(mine_id, []).append((date, tons))
    actual = production.detect_level_shifts(
        frame(spark, rows, "mine_id bigint, date date, tons double")
    )
    assert_rows(
        actual, [s for mine in series.items() for s in brute_force_segments(*mine)]
    )


@pytest.mark.parametrize("block_rows", [40, 1_000_000])
def test_drift_alarms_match_sequential_cusum(spark, small_dir, readings, block_rows):
    expected = []
    active = readings[(readings.status == "active") & (readings.fuel_consumption > 0)]
    for equipment_id, rows in active.groupby("equipment_id"):
        baseline = rows.fuel_consumption.iloc[:20].mean()
        cusum = 0.0
        for row in rows.iloc[20:].itertuples():
            cusum = max(0.0, cusum + row.fuel_consumption / baseline - 1.1)
            if cusum > 1:
                expected.append((equipment_id, row.read_at, baseline, cusum))
                cusum = 0.0
    assert expected
    assert_rows(
        fuel.detect_fuel_drift(DataFolder(spark, small_dir).readings(), block_rows),
        expected,
    )


def test_fuel_quantiles_are_within_rank_error_bound(spark, small_dir, readings):
    active = readings[readings.status == "active"].dropna(subset="fuel_consumption")
    fuel_by_month = dict(
        list(active.groupby(active.read_at.dt.strftime("%Y%m")).fuel_consumption)
    )
    actual = collect_sorted_rows(queries.approx_fuel_quantiles(spark, small_dir))
    assert [str(row[0]) for row in actual] == list(fuel_by_month)
    for month, count, *quantiles in actual:
        values = fuel_by_month[str(month)]
        assert count == len(values)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert (values < estimate).sum() <= (probability + 0.001) * count + 1
            assert (values <= estimate).sum() >= (probability - 0.001) * count - 1


def test_machine_counts_are_exact_for_small_fleet(spark, small_dir, readings):
    active = readings[readings.status == "active"]
    dates = active.read_at.dt.normalize()

    def get_ids(end, days):
        return active.equipment_id[
            (dates <= end) & (end - dates < pd.Timedelta(days, "D"))
        ]

    expected = [
        (d.date(), *(get_ids(d, n).nunique() for n in (1, 30, 9999)))
        for d in set(dates)
    ]
    assert_rows(queries.approx_active_equipment(spark, small_dir), expected)


def test_machine_counts_are_within_three_percent_for_large_fleet(spark):
    # Each day has 10,000 active machines, of which 1,000 are new.
    readings_df = spark.range(400_000).selectExpr(
        "string(id % 10000 + id DIV 10000 * 1000) AS equipment_id",
        "CAST(date'2024-01-01' + int(id DIV 10000) AS timestamp_ntz) AS read_at",
        "'active' AS status",
    )
    for n, (_, *counts) in enumerate(
        collect_sorted_rows(fleet.estimate_active_machine_counts(readings_df))
    ):
        assert counts == pytest.approx(
            [10_000 + 1000 * min(n, d) for d in (0, 29, 99)], rel=0.03
        )


def test_sample_is_uniform_weighted_and_deterministic(spark, small_dir, readings):
    readings_df = DataFolder(spark, small_dir).readings()
    sample = fleet.sample_readings(readings_df)
    assert_rows(fleet.sample_readings(readings_df.repartition(3)), sample)
    assert collect_sorted_rows(
        fleet.sample_readings(readings_df, seed=1)
    ) != collect_sorted_rows(sample)

    by_machine = readings.groupby("equipment_id")
    sampled = to_pandas(sample).merge(
        readings.assign(place=by_machine.read_at.rank(pct=True))
    )
    sampled_by_machine = sampled.groupby("equipment_id")
    assert sampled_by_machine.read_at.nunique().equals(
        by_machine.size().clip(upper=100)
    )
    assert np.allclose(sampled_by_machine.weight.sum(), by_machine.size())
    pct_ranks = sampled.place[sampled.weight > 1]
    assert (pct_ranks <= 0.5).mean() == pytest.approx(
        0.5, abs=2 / np.sqrt(len(pct_ranks))
    )


def test_rollup_quality_includes_graded_log_with_zero_weight(spark):
    logs = [
        (1, day("2024-01-05"), 1, "Day", -5.0, 4.0, *EARLY),
        (2, day("2024-02-05"), 1, "Day", 100.0, None, *EARLY),
    ]
    inputs = frame(spark, logs, "production_logs"), frame(spark, [], "mines")
    totals = production.production_rollup(*inputs).select("grain", "avg_quality_grade")
    assert_rows(
        totals, [("month", None)] * 2 + [("mine", 0.0), ("site", 0.0), ("company", 0.0)]
    )
