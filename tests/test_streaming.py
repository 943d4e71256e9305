"""Test streaming jobs with out-of-order data and simulated failures."""

import random
from contextlib import suppress

import pytest

from siteops.models import bronze
from siteops.operators.unions import union_by_name
from siteops.sources.csv_files import stream_deliveries
from siteops.storage.files import Files
from siteops.streaming import production, sensors, spec_sql
from siteops.streaming.job import replay
from tests.odd_rows import HEADER, MINES, EDGE_CASE_ROWS
from tests.support import assert_rows, at, connect, day, frame, loaded, write_tables


class SimulatedCrash(Exception):
    pass


@pytest.fixture
def crash_after_each_write(monkeypatch):
    """Return a batch runner that crashes once per table, after its commit, and retries."""
    original_create_text = Files.create_text
    crashed_tables = set()

    def create_text_then_crash(fs, path, text):
        original_create_text(fs, path, text)
        table_path = path.rpartition("/")[0]
        if "data/" in text and table_path not in crashed_tables:
            crashed_tables.add(table_path)
            raise SimulatedCrash

    def apply_with_retries(job, batch_df, batch_id):
        crashed_tables.clear()
        while True:
            with suppress(SimulatedCrash):
                return job.apply(batch_df, batch_id)

    monkeypatch.setattr(Files, "create_text", create_text_then_crash)
    monkeypatch.setattr("siteops.storage.table.APPENDS_PER_COMPACTION", 2)
    return apply_with_retries


@pytest.fixture(scope="module")
def odd_sql(tmp_path_factory):
    return connect(write_tables(tmp_path_factory.mktemp("odd"), EDGE_CASE_ROWS))


def with_weather(warehouse):
    mines_df = bronze.current_mines(frame(warehouse.spark, MINES, "mines"))
    return production.ProductionWithWeather(warehouse, mines_df)


@pytest.mark.parametrize(
    "make_job, inputs, expected",
    [
        (sensors.SensorIngest, ["sensor_files"], spec_sql.LATEST_READINGS),
        (sensors.DailyEquipment, ["equipment_sensors"], spec_sql.STREAMED_MACHINE_DAYS),
        (sensors.EquipmentSessions, ["equipment_sensors"], spec_sql.SESSIONS),
        (
            production.DailyMineProduction,
            ["production_logs"],
            spec_sql.STREAMED_MINE_DAYS,
        ),
        (with_weather, ["production_logs", "site_weather"], spec_sql.LOGS_WITH_WEATHER),
    ],
    ids=["ingest", "equipment", "sessions", "mines", "weather"],
)
def test_result_is_unaffected_by_input_order_and_crashes(
    spark, warehouse, odd_sql, crash_after_each_write, make_job, inputs, expected
):
    rng = random.Random(4)
    shuffled = {
        name: rng.sample(EDGE_CASE_ROWS[name], len(EDGE_CASE_ROWS[name]))
        for name in inputs
    }
    batch_slices = [slice(0, None, 3), slice(0), slice(1, None, 3), slice(2, None, 3)]
    for batch_id, batch_slice in enumerate(batch_slices):
        df = union_by_name(
            frame(spark, rows[batch_slice], name) for name, rows in shuffled.items()
        )
        crash_after_each_write(make_job(warehouse), df, batch_id)
    assert_rows(make_job(warehouse).result(), odd_sql.sql(expected))


def test_hourly_windows_close_after_allowed_lateness(
    spark, warehouse, crash_after_each_write
):
    first_ts = at("2024-03-10 02:30")
    later_ts = at("2024-03-13 02:00")
    batches = [
        [("A", first_ts, "idle", 1.0, *loaded("2024-03-11 00:00"), 1)],
        [
            ("A", first_ts, "active", 3.0, *loaded("2024-03-13 02:30"), 1),
            ("A", first_ts, "idle", 9.0, *loaded("2024-03-13 02:30:01"), 1),
        ],
        [
            ("B", at("2024-03-10 02:59"), None, None, *loaded("2024-03-13 02:58"), 1),
            ("A", later_ts, "idle", None, *loaded("2024-03-13 03:00"), 1),
        ],
    ]
    job = sensors.HourlyFleet(warehouse)
    for batch_id, rows in enumerate(batches):
        crash_after_each_write(job, frame(spark, rows, "equipment_sensors"), batch_id)
    assert_rows(
        job.result(),
        [(at("2024-03-10 02:00"), 2, 1, 2, 3.0), (later_ts, 1, 0, 1, None)],
    )
    assert_rows(warehouse.table(job.TOO_LATE).read(), [batches[1][1]])
    assert_rows(warehouse.table(job.OPEN_READINGS).read(), [batches[2][1]])


def test_redelivered_log_does_not_duplicate_alert_after_restart(spark, warehouse):
    log = (1, day("2024-01-01"), 7, "Day")
    versions = {
        "2024-01-02": -5.0,
        "2024-06-01": -5.0,
        "2024-11-01": -6.0,
        "2024-12-01": 6.0,
    }
    logs = [
        (*log, tons, 4.0, *loaded(loaded_at)) for loaded_at, tons in versions.items()
    ]
    job = production.NegativeTonnageAlerts(warehouse, frame(spark, [], "mines"))
    alerts_df = replay(job, [frame(spark, logs, "production_logs")])
    assert_rows(alerts_df, [(*log[:3], -5.0, None), (*log[:3], -6.0, None)])


def test_files_are_ingested_once_and_backlog_is_processed_in_batches(
    spark, warehouse, tmp_path
):
    inbox = tmp_path / "inbox"
    job = sensors.SensorIngest(warehouse)
    inbox.mkdir()
    for file_names in (["A"], ["B", "B again"]):
        for name in file_names:
            (inbox / f"{name}.csv").write_text(
                f"{HEADER}\n2024-07-01 00:00:00,{name[0]},idle,1\n?"
            )
        job.start(
            stream_deliveries(spark, str(inbox), batch_bytes=100)
        ).awaitTermination()
    assert job.readings.table.last_batch() == 2
    assert_rows(
        warehouse.sql("SELECT equipment_id FROM silver_newest_readings"),
        [("A",), ("B",)],
    )
    assert warehouse.table(job.REJECTS).read().count() == 3


def test_late_reading_rewrites_only_affected_session_partitions(spark, warehouse):
    def make_readings_df(*timestamps):
        rows = [("A", at(timestamp)) for timestamp in timestamps]
        return frame(spark, rows, "equipment_id string, read_at timestamp_ntz")

    job = sensors.EquipmentSessions(warehouse)
    job.apply(make_readings_df("2024-01-10", "2024-02-10", "2024-03-10"), 0)
    sessions = warehouse.table(job.SESSIONS)
    revision = sessions.revision()
    job.apply(make_readings_df("2024-01-10 01:00"), 1)
    assert_rows(
        sessions.read_since(revision),
        [("A", at("2024-01-10"), at("2024-01-10 01:00"), 2)],
    )
    assert job.result().count() == 3
