"""End-to-end job tests covering reruns, restarts, strict mode and incremental updates."""

import re
from functools import partial
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from siteops import tables
from siteops.clock import FIXED_CLOCK, Clock
from siteops.ingest.staging import adopt_history, append_batch, append_history
from siteops.models import bronze, silver
from siteops.models.queries import daily_equipment
from siteops.models.spec_sql import DAILY_PRODUCTION_METRICS
from siteops.plans import incremental, queries
from siteops.plans.build import BUILT_TABLES, Refresh, build_layers, open_warehouse
from siteops.plans.compaction import (
    COMPACTED_SENSORS,
    KEYLESS_READINGS,
    compact_readings,
)
from siteops.plans.deletions import apply_deletions
from siteops.plans.incremental import MachineDays, MineDays
from siteops.plans.nightly import recorded_sources, run_nightly
from siteops.plans.steps import RunStopped
from siteops.plans.updates import update_mine_production
from siteops.quality.checks import ChecksFailed
from siteops.storage.warehouse import Warehouse
from siteops.streaming.production import DailyMineProduction
from tests.odd_rows import EARLY, LATE, LOGS, MIDDLE, EDGE_CASE_ROWS, READINGS
from tests.support import (
    assert_rows,
    at,
    configured,
    day,
    frame,
    collect_sorted_rows,
    write_tables,
)


def test_restarted_run_matches_uninterrupted_run(spark, small_dir, tmp_path):
    baseline, restarted = (
        Warehouse(spark, str(tmp_path / name)) for name in ("a", "b")
    )
    sources = recorded_sources(spark, small_dir)
    for warehouse in (baseline, restarted):
        adopt_history(warehouse, small_dir)
    run_nightly(sources, baseline, FIXED_CLOCK)

    for step, built in (
        ("load_sensors", []),
        ("daily_mine_production", ["daily_mine_production"]),
    ):
        with pytest.raises(RunStopped):
            run_nightly(sources, restarted, FIXED_CLOCK, stop_after=step)
        assert restarted.table_names("silver") == built
    run_nightly(sources, restarted, FIXED_CLOCK)

    for spec in (*BUILT_TABLES, tables.QUALITY_REPORT, tables.COMPANY_FORECAST):
        assert_rows(
            restarted.table(spec).read(), baseline.table(spec).read(), tolerance=1e-6
        )
    reopened = open_warehouse(spark, restarted.folder)
    for name in ("mines", "production_logs", "equipment_sensors", "weather"):
        expected = baseline.read("bronze", name).drop("load_version")
        assert reopened.read("bronze", name).dtypes == frame(spark, [], name).dtypes
        assert_rows(spark.table(f"bronze_{name}").drop("load_version"), expected)


def test_strict_run_reports_failed_check_and_skips_forecast(spark, warehouse, tmp_path):
    logs_without_weather = write_tables(tmp_path / "data", {"production_logs": LOGS})
    with pytest.raises(ChecksFailed, match="weather_coverage"):
        queries.daily_run(spark, logs_without_weather, warehouse.folder, strict=True)
    assert warehouse.table(tables.QUALITY_REPORT).read().count() == 3
    assert not warehouse.table(tables.COMPANY_FORECAST).exists()


def test_full_refresh_removes_stale_date_left_by_upsert(spark, warehouse, tmp_path):
    log = (1, day("2024-06-30"), 1, "Day", 5.0, 4.0, *EARLY)
    adopt_history(
        warehouse, write_tables(tmp_path / "data", {"production_logs": [log]})
    )
    build_layers(warehouse, FIXED_CLOCK)
    corrected = frame(spark, [(1, day("2024-06-29"), *log[2:])], "production_logs")
    append_batch(warehouse.table(tables.STAGED_LOGS), corrected, FIXED_CLOCK)

    expected = {
        Refresh.UPSERT: ["2024-06-29", "2024-06-30"],
        Refresh.FULL: ["2024-06-29"],
    }
    for refresh_mode, dates in expected.items():
        build_layers(warehouse, FIXED_CLOCK, refresh_mode)
        result = warehouse.read("silver", "daily_mine_production")
        assert_rows(result.select("date"), [(day(date),) for date in dates])


def test_incremental_nightly_run_matches_full_refresh(spark, small_dir, warehouse):
    adopt_history(warehouse, small_dir)
    build_layers(warehouse, FIXED_CLOCK, Refresh.INCREMENTAL)
    # New rows are detected by load version, even though this run's clock predates earlier loads.
    clock = Clock(EARLY[0])
    run_nightly(
        recorded_sources(spark, small_dir),
        warehouse,
        clock,
        refresh=Refresh.INCREMENTAL,
    )
    incremental_dfs = [warehouse.table(spec).read() for spec in BUILT_TABLES]
    build_layers(warehouse, clock, Refresh.FULL)
    for spec, df in zip(BUILT_TABLES, incremental_dfs):
        assert_rows(df.drop("version"), warehouse.table(spec).read().drop("version"))


def get_months_written_since(table, revision):
    files = table.read_since(revision).inputFiles()
    return {int(re.search(r"part=(\d+)", file)[1]) for file in files}


def test_build_rewrites_only_affected_month_partitions(spark, warehouse, tmp_path):
    adopt_history(warehouse, write_tables(tmp_path / "data", EDGE_CASE_ROWS))
    mine_table, machine_table, *_ = map(warehouse.table, BUILT_TABLES)
    for _ in range(2):
        build_layers(warehouse, FIXED_CLOCK)
    assert (mine_table.revision(), machine_table.revision()) == (1, 1)

    reading = ("odd", at("2024-03-12 22:00"), "idle", 99.0, *LATE, 9)
    late_readings = frame(spark, [reading], "equipment_sensors")
    renamed_mines = frame(
        spark, [(902, "OD9", "New Name", "", "Active", *LATE)], "mines"
    )
    append_history(warehouse, tables.STAGED_SENSORS, late_readings)
    append_history(warehouse, tables.STAGED_MINES, renamed_mines)
    build_layers(warehouse, FIXED_CLOCK)
    assert get_months_written_since(machine_table, 1) == {202403, 202405}
    assert get_months_written_since(mine_table, 1) == {202402}

    updated_dfs = [warehouse.read(*spec.address) for spec in BUILT_TABLES]
    assert "fuel_date" not in updated_dfs[1].columns
    build_layers(warehouse, FIXED_CLOCK, Refresh.FULL)
    for spec, df in zip(BUILT_TABLES, updated_dfs):
        assert_rows(df, warehouse.read(*spec.address))


@pytest.fixture
def written_plans(monkeypatch, capsys):
    """Capture the physical plan of each DataFrame written to Parquet, in write order."""
    plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain()
        plans.append(capsys.readouterr().out)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return plans


def test_append_history_partitions_by_month_without_shuffle(
    spark, warehouse, written_plans
):
    readings = [("a", at(f"2024-0{n}-12 22:00"), "idle", 1.0, *LATE, n) for n in (3, 4)]
    append_history(
        warehouse, tables.STAGED_SENSORS, frame(spark, readings, "equipment_sensors")
    )
    assert "Exchange" not in written_plans[-1]
    staged = warehouse.table(tables.STAGED_SENSORS)
    assert staged.parts() == {202403, 202404}
    assert_rows(staged.read({202404}).drop("file_id"), readings[1:])


@pytest.mark.parametrize("crowded_rows, shuffles", [(20_000, 1), (1, 3), (0, 3)])
def test_only_skewed_machine_days_require_extra_shuffles(
    spark, monkeypatch, capsys, crowded_rows, shuffles
):
    monkeypatch.setattr(incremental, "CROWDED_ROWS", crowded_rows)
    staged = frame(spark, READINGS, "equipment_sensors")
    result = incremental.all_machine_days(staged)
    assert_rows(result.collect(), silver.machine_days(bronze.current_readings(staged)))
    result.explain()
    plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert plan.count("Exchange hashpartitioning") == shuffles


def test_upsert_shuffles_existing_mine_days_only_for_sorting(
    spark, warehouse, written_plans
):
    logs = spark.range(20_000).selectExpr(
        "id AS log_id",
        "date_add(date'2024-01-01', int(id div 1000)) AS log_date",
        "id % 1000 AS mine_id",
        "'Day' AS shift",
        "5D AS tons_extracted",
        "4D AS quality_grade",
    )
    staged = warehouse.table(tables.STAGED_LOGS)
    upsert = partial(update_mine_production, warehouse, FIXED_CLOCK, Refresh.UPSERT)
    append_history(warehouse, tables.STAGED_MINES, frame(spark, [], "mines"))
    append_batch(staged, logs, FIXED_CLOCK)
    upsert()

    corrected = logs.filter("log_id % 4 = 0").withColumn(
        "tons_extracted", logs.tons_extracted + 1
    )
    append_batch(staged, corrected, FIXED_CLOCK)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        upsert()
    assert "Exchange hashpartitioning(date" not in written_plans[-1]
    assert "Exchange hashpartitioning(part" not in written_plans[-1]
    assert written_plans[-1].count("Exchange rangepartitioning") == 1
    result = warehouse.read("silver", "daily_mine_production")
    assert_rows(
        result.groupBy("total_tons_extracted").count(), [(5.0, 15_000), (6.0, 5000)]
    )


def test_warehouse_build_and_standalone_query_can_share_table(
    spark, warehouse, tmp_path
):
    data_dir = write_tables(tmp_path / "data", EDGE_CASE_ROWS)
    standalone_result = daily_equipment(spark, data_dir, warehouse.folder)
    queries.build_warehouse(spark, data_dir, warehouse.folder)
    assert_rows(warehouse.read("silver", "daily_equipment"), standalone_result)


def test_deleted_log_is_excluded_until_reloaded(spark, warehouse, tmp_path):
    logs = [(n, day(f"2024-06-0{n}"), 1, "Day", 5.0, 4.0, *EARLY) for n in (1, 2, 3)]
    adopt_history(warehouse, write_tables(tmp_path / "data", {"production_logs": logs}))
    daily_table = warehouse.table(tables.DAILY_MINE_PRODUCTION)
    snapshot = frame(spark, logs, "production_logs")

    assert_rows(apply_deletions(snapshot.limit(0), warehouse, FIXED_CLOCK), [])
    for expected_ids in ([(3,)], []):
        deleted = apply_deletions(snapshot.filter("log_id = 2"), warehouse, FIXED_CLOCK)
        assert_rows(deleted.select("log_id"), expected_ids)
        assert daily_table.revision() == 2
    assert_rows(daily_table.read().select("date"), [log[1:2] for log in logs[:2]])
    assert_rows(warehouse.read("bronze", "production_logs"), logs[:2])
    assert_rows(warehouse.read("staging", "production_logs"), logs)

    append_batch(
        warehouse.table(tables.STAGED_LOGS), snapshot.filter("log_id = 3"), FIXED_CLOCK
    )
    update_mine_production(warehouse, FIXED_CLOCK, Refresh.UPSERT)
    assert daily_table.read().count() == 3


def test_compaction_is_idempotent(spark, warehouse):
    first = compact_readings(frame(spark, READINGS, "equipment_sensors"), warehouse)
    assert warehouse.table(KEYLESS_READINGS).read().count() == 2
    second = compact_readings(warehouse.table(COMPACTED_SENSORS).read(), warehouse)
    assert_rows(second, first.withColumn("rows_before", first.rows_after))


def test_repeated_catch_up_writes_no_new_files(spark, warehouse):
    logs = frame(spark, LOGS, "production_logs")
    readings = frame(spark, READINGS, "equipment_sensors")
    mine_job = MineDays(warehouse)
    machine_job = MachineDays(warehouse)
    files = []
    for cutoff in (EARLY[0], LATE[0], None, None):
        mine_job.catch_up(logs, cutoff)
        machine_job.catch_up(readings, cutoff)
        files.append(
            [sorted(job.table.read().inputFiles()) for job in (mine_job, machine_job)]
        )
    assert files[-1] == files[-2] != files[-3]

    assert_rows(
        mine_job.table.read().drop("revision"),
        silver.mine_days(bronze.current_logs(logs)),
    )
    expected = silver.filled_machine_days(bronze.current_readings(readings))
    assert_rows(machine_job.table.read(), expected)


def test_catch_up_recovers_from_partial_failure(spark, warehouse):
    logs = frame(spark, LOGS, "production_logs")
    job = MineDays(warehouse)
    job.catch_up(logs, before=MIDDLE[0])
    with patch.object(job.table, "replace_parts", side_effect=OSError), pytest.raises(
        OSError
    ):
        job.catch_up(logs, before=LATE[0])

    retry = MineDays(warehouse)
    retry.catch_up(logs)
    assert_rows(
        retry.table.read().drop("revision"), silver.mine_days(bronze.current_logs(logs))
    )


def test_streaming_and_batch_jobs_can_share_warehouse(spark, warehouse):
    nightly, streamed = (
        frame(spark, rows, "production_logs") for rows in (LOGS[:4], LOGS[4:])
    )
    batch_job = MineDays(warehouse)
    streaming_job = DailyMineProduction(warehouse)
    batch_job.catch_up(nightly)
    streaming_job.apply(streamed, 0)
    for result, staged in (
        (batch_job.table.read(), nightly),
        (streaming_job.result(), streamed),
    ):
        expected = silver.mine_days(bronze.current_logs(staged)).drop("ingested_at")
        assert_rows(result.select(expected.columns), expected)


def test_dashboard_panels_match_gold_metrics(spark, small_dir, small_sql):
    values = {}
    for panel, label, measure, value in collect_sorted_rows(
        queries.dashboard_refresh(spark, small_dir)
    ):
        values.setdefault((panel, measure), {})[label] = value
    metrics = (
        small_sql.sql(DAILY_PRODUCTION_METRICS).df().set_index("date").sort_index()
    )
    tons = metrics.total_production_daily
    age = (tons.index[-1] - tons.index).days

    assert values["headline", "tons"] == pytest.approx(
        {
            "latest": tons[age < 30].sum(),
            "previous": tons[(age >= 30) & (age < 60)].sum(),
        }
    )
    assert sum(values["monthly", "tons"].values()) == pytest.approx(tons.sum())
    assert len(values["daily", "total_production_daily"]) == tons.count()
    assert sum(values["rain_bands", "days"].values()) == len(tons)
    assert sum(values["outlook", "days"].values()) == 365
