"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from siteops.analytics import queries as analytics
from siteops.forecast import queries as forecast
from siteops.functions.dates import in_months
from siteops.models.folder import DataFolder
from siteops.operators.joins import salted_join
from siteops.operators.sequences import find_runs, with_next
from tests.support import configured

ROWS = 60_000


def get_executed_plan(df, capsys) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    with configured(df.sparkSession, {"spark.sql.maxMetadataStringLength": 1000}):
        df.collect()
        df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


def test_daily_metrics_plan_is_parallel_and_jvm_only(spark, small_dir, capsys):
    plan = get_executed_plan(DataFolder(spark, small_dir).daily_metrics(), capsys)
    assert not re.search(
        "Python|InArrow|InPandas|SinglePartition|Cartesian|NestedLoop", plan
    )
    assert plan.count("FileScan") == 3
    # Duplicates and stale versions are pruned map-side before each table's first shuffle.
    assert len(re.findall(r"WindowGroupLimit .*Partial", plan)) == 3
    assert "shift" not in plan
    assert "PushedFilters: [IsNotNull(equipment_id), IsNotNull(read_at)]" in plan


@pytest.mark.parametrize(
    "query, tables",
    [
        (analytics.equipment_status_episodes, 1),
        (analytics.time_weighted_utilization, 1),
        (analytics.fleet_peak_activity, 1),
        (analytics.top_mines_monthly, 2),
        (forecast.future_calendar_regressors, 3),
        (forecast.mine_forecast_fit, 3),
        (forecast.forecast_backtest, 3),
        (forecast.forecast_intervals, 3),
    ],
)
def test_branching_plans_scan_and_dedupe_each_table_once(
    spark, small_dir, capsys, query, tables
):
    plan = get_executed_plan(query(spark, small_dir), capsys)
    assert len(re.findall(r"WindowGroupLimit .*load_version.*Partial", plan)) == tables
    assert plan.count("FileScan") == tables


def test_find_runs_avoids_in_memory_aggregation(spark, capsys):
    df = spark.range(500).selectExpr(
        "id",
        "'a' AS machine",
        "timestamp_ntz'2024-01-01' + id * INTERVAL 1 HOUR AS time",
    )
    runs = find_runs(df, "machine", "time", same=["id"])
    plan = get_executed_plan(runs, capsys)
    assert "Aggregate" not in plan
    # One sort for interior runs, one for runs on slice boundaries and one to merge the latter.
    assert len(re.findall(r"\bSort \[", plan)) == 3
    assert [run.readings for run in runs.collect()] == [1] * 500


def test_consecutive_months_are_pushed_down_as_range_filters(spark, small_dir, capsys):
    predicate = in_months("read_at", {202205, 202312, 202401}, "timestamp_ntz")
    plan = get_executed_plan(
        DataFolder(spark, small_dir).table("equipment_sensors").where(predicate), capsys
    )
    bounds = re.findall(r"\(read_at,([-\d]+)T", plan.partition("PushedFilters")[2])
    assert bounds == ["2022-05-01", "2022-06-01", "2023-12-01", "2024-02-01"]


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: with_next(df, "machine", "time"),
        lambda df: find_runs(df, "machine", "time", same=["id"]),
        lambda df: salted_join(df, df.groupBy("machine").count(), ["machine"], ["id"]),
    ],
    ids=["with_next", "find_runs", "salted_join"],
)
@pytest.mark.parametrize(
    "step", ["5 MINUTES", "1 SECOND"], ids=["over months", "in one day"]
)
def test_skewed_key_is_distributed_across_partitions(spark, operator, step):
    df = spark.range(ROWS).selectExpr(
        "id",
        "IF(id % 100 = 0, 'other', 'busy') AS machine",
        f"timestamp_ntz'2024-01-01' + id * INTERVAL {step} AS time",
    )
    large_scale_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with configured(spark, large_scale_conf):
        partition_ids = (
            operator(df).withColumn("task", spark_partition_id()).toArrow()["task"]
        )
    assert len(partition_ids) == ROWS
    assert partition_ids.to_pandas().value_counts().max() < ROWS / 3
