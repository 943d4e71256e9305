"""Tests for the published datasets, using a small input with hand-computed results."""

from math import nan

import pytest

from siteops.clock import FIXED_CLOCK
from siteops.models import bronze, gold, silver
from siteops.models.folder import DataFolder
from siteops.quality import checks
from tests.support import assert_rows, at, day, frame, loaded, write_tables

FIRST = loaded("2024-07-06 01:00")
SECOND = loaded("2024-07-07 01:00")
D1, D2, D3, D5 = (day(f"2024-07-0{n}") for n in (1, 2, 3, 5))

TABLES = {
    "mines": [(n, f"M{n}", f"Mine {n}", "Home", "Active", *FIRST) for n in (1, 2)],
    "production_logs": [
        (1, D1, 1, "Day", 100.0, 4.0, *FIRST),
        (1, D1, 1, "Day", 300.0, 4.0, *SECOND),
        (2, D1, 1, "Night", 100.0, 6.0, *FIRST),
        (3, D1, 2, "Day", -50.0, 5.0, *FIRST),
        (4, D2, 1, "Day", 200.0, None, *FIRST),
        (5, D2, 1, "Night", 200.0, 5.0, *FIRST),
        (6, D2, 2, "Day", nan, 3.0, *FIRST),
        (7, D2, 9, "Day", 100.0, 3.0, *FIRST),
        (8, D5, 1, "Day", 80.0, 4.0, *FIRST),
    ],
    "equipment_sensors": [
        ("A", at("2024-07-01 00:00"), "active", 10.0, *FIRST, 1),
        ("A", at("2024-07-01 01:00"), "idle", 2.0, *FIRST, 2),
        ("B", at("2024-07-01 00:00"), "active", None, *FIRST, 3),
        ("A", at("2024-07-02 00:00"), "active", nan, *FIRST, 4),
        ("B", at("2024-07-02 00:00"), "idle", 4.0, *FIRST, 5),
        ("A", at("2024-07-03 00:00"), "idle", None, *FIRST, 6),
    ],
    "weather": [
        ("2024-07-01", 26.0, 0.1, *FIRST),
        ("2024-07-02", 27.0, 0.0, *FIRST),
        ("2024-07-03", 25.0, nan, *SECOND),
        ("2024-08-01", 28.0, 5.0, *FIRST),
    ],
}


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    return DataFolder(spark, write_tables(tmp_path_factory.mktemp("by_hand"), TABLES))


def test_daily_mine_production(data):
    result = silver.daily_mine_production(data.mine_days(), data.mines(), FIXED_CLOCK)
    assert_rows(
        result.drop("mine_name", "version"),
        [
            (D1, 1, "M1", 400.0, False, 4.5, SECOND[0]),
            (D1, 2, "M2", 0.0, True, None, FIRST[0]),
            (D2, 1, "M1", 400.0, False, 2.5, FIRST[0]),
            (D2, 2, "M2", None, None, None, FIRST[0]),
            (D2, 9, None, 100.0, False, 3.0, FIRST[0]),
            (D5, 1, "M1", 80.0, False, 4.0, FIRST[0]),
        ],
    )


def test_daily_equipment(data):
    assert_rows(
        silver.daily_equipment(data.machine_days(), FIXED_CLOCK).drop(
            "ingested_at", "version"
        ),
        [
            (D1, "A", 1, 2, 0.5, 6.0),
            (D1, "B", 1, 1, 1.0, None),
            (D2, "A", 1, 1, 1.0, 6.0),
            (D2, "B", 0, 1, 0.0, 4.0),
            (D3, "A", 0, 1, 0.0, 6.0),
        ],
    )


def test_daily_production_metrics(data):
    assert_rows(
        data.daily_metrics().drop("ingested_at", "version"),
        [
            (D1, 26.0, 0.1, 0.75, 6.0, 400.0, 4.5),
            (D2, 27.0, 0.0, 0.5, 5.0, 500.0, 2.6),
            (D3, 25.0, None, 0.0, 6.0, None, None),
            (day("2024-08-01"), 28.0, 5.0, None, None, None, None),
        ],
    )


def test_monthly_rainy_metrics(data):
    assert_rows(
        gold.monthly_rainy_metrics(data.daily_metrics(), FIXED_CLOCK),
        [
            (202407, 400.0, 500.0, SECOND[0], 1720396800),
            (202408, None, None, FIRST[0], 1720396800),
        ],
    )


def test_quality_checks_fail_only_for_missing_weather(data, warehouse):
    violations = checks.standard_checks(
        data.daily_metrics(), data.mine_days(), data.weather_days()
    )
    assert_rows(violations["weather_coverage"], [(D5, 1)])
    with pytest.raises(checks.ChecksFailed, match="weather_coverage"):
        checks.publish_report(violations, warehouse, strict=True)
    assert_rows(
        warehouse.read("audit", "quality_report"),
        [
            ("utilization_range", 0, True),
            ("non_negative_production", 0, True),
            ("weather_coverage", 1, False),
        ],
    )


def test_range_checks_allow_boundary_values_and_nulls(spark):
    rows = [(D1, value, value) for value in (-0.1, -0.0, 0.0, 1.0, 1.1, None)]
    schema = "date date, equipment_utilization double, total_production_daily double"
    metrics = frame(spark, rows, schema)
    assert_rows(checks.utilization_out_of_range(metrics), [(D1, -0.1), (D1, 1.1)])
    assert_rows(checks.negative_production(metrics), [(D1, -0.1)])


def test_current_logs_ignores_duplicates_row_order_and_stale_versions(spark, small_dir):
    staged = DataFolder(spark, small_dir).table("production_logs")
    stale = staged.withColumns(
        {"load_version": -staged.load_version, "mine_id": -staged.mine_id}
    )
    with_duplicates = stale.union(staged).union(staged).repartition(5)
    assert_rows(bronze.current_logs(with_duplicates), bronze.current_logs(staged))
