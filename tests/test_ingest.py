from datetime import timedelta
from decimal import Decimal

import pytest

from siteops import tables
from siteops.clock import FIXED_CLOCK, Clock
from siteops.ingest import extracts, queries, weather
from siteops.ingest.descriptions import table_keys
from siteops.ingest.operational import load_described_snapshots, load_snapshots
from siteops.ingest.sensors import (
    get_line_outcomes,
    load_sensor_files,
    replay_quarantine,
)
from siteops.ingest.staging import RejectedInputError, adopt_history, append_batch
from siteops.models import bronze
from siteops.quality.queries import rejected_input_summary
from siteops.sources.csv_files import read_lines
from siteops.sources.database import ExportedDatabase, JdbcDatabase
from siteops.sources.parquet import read_table
from siteops.sources.weather_service import HttpWeatherService
from tests.odd_rows import VALID_BODY, HEADER, EDGE_CASE_ROWS
from tests.support import (
    assert_rows,
    at,
    configured,
    day,
    frame,
    collect_sorted_rows,
    write_tables,
)


def sensor_files(spark, *bodies):
    rows = [
        (n, "f.csv", at("2024-07-07"), f"{HEADER}\n{body}")
        for n, body in enumerate(bodies)
    ]
    return frame(spark, rows, "sensor_files")


def test_load_version_increases_despite_clock_skew(spark, warehouse):
    table = warehouse.table(tables.STAGED_MINES)
    now = FIXED_CLOCK.epoch_seconds
    offsets = [0, 0, -60, 60]
    clocks = [
        Clock(FIXED_CLOCK.instant + timedelta(seconds=offset)) for offset in offsets
    ]
    versions = [
        append_batch(table, spark.range(1), clock).first().load_version
        for clock in clocks
    ]
    assert versions == [now, now + 1, now + 2, now + 60]


def test_sensor_load_keeps_last_duplicate_and_is_idempotent(spark, warehouse):
    key = "2024-07-01 00:00:00,A"
    files = sensor_files(spark, f"\n\n{key},first,1", f"{key},second,2\n{key},last,")
    for _ in range(2):
        load_sensor_files(files, warehouse, FIXED_CLOCK)
        current = bronze.current_readings(
            warehouse.read("staging", "equipment_sensors")
        )
        assert_rows(current.select("status", "fuel_consumption"), [("last", None)])


def test_adopt_history_appends_after_initial_load(spark, warehouse, tmp_path):
    load_sensor_files(
        sensor_files(spark, "2024-07-01 00:00:00,A,idle,1"), warehouse, FIXED_CLOCK
    )
    adopt_history(
        warehouse,
        write_tables(tmp_path / "data", EDGE_CASE_ROWS),
        tables.STAGED_SENSORS,
    )
    staged = warehouse.read("staging", "equipment_sensors")
    assert staged.count() == len(EDGE_CASE_ROWS["equipment_sensors"]) + 1


def test_sensor_load_keeps_last_duplicate_across_file_splits(
    spark, warehouse, tmp_path
):
    lines = [f'2024-07-01 00:00:00,é{n % 50},"a,""{n}",{n}' for n in range(2, 200)]
    path = tmp_path / "large.csv"
    path.write_bytes("\r\n".join([HEADER, *lines, "", ",A,,", HEADER]).encode())
    time = at("2024-07-01")
    current = [
        (n, "current", f"é{n % 50}", time, f'a,"{n}', float(n)) for n in range(150, 200)
    ]
    rejected = [(n, "bad_timestamp", None, None, None, None) for n in (201, 202)]
    for split_bytes, num_splits in ((1000, 8), (1 << 20, 1)):
        with configured(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
            assert (
                read_lines(spark, str(path)).select("split").distinct().count()
                == num_splits
            )
            load_sensor_files(str(path), warehouse, FIXED_CLOCK)
        assert_rows(get_line_outcomes(warehouse), current + rejected)


def test_header_mismatch_quarantines_entire_large_file(warehouse, tmp_path):
    path = tmp_path / "large.csv"
    path.write_text(f"{HEADER.upper()}\n2024-07-01 00:00:00,A,idle,1\n")
    assert_rows(load_sensor_files(str(path), warehouse, FIXED_CLOCK), [])
    assert_rows(
        get_line_outcomes(warehouse).select("outcome"), [("schema_mismatch",)] * 2
    )
    assert_rows(replay_quarantine(warehouse, FIXED_CLOCK).select("line_no"), [(2,)])


def test_quarantine_replay_is_idempotent_and_preserves_newer_records(spark, warehouse):
    key_a = "2024-07-01 00:00:00,A"
    key_b = "2024-07-01 00:00:00,B"
    contents = [
        f"{HEADER}\n{key_a},first,1",
        f'{HEADER.upper()},note\n{key_a},recovered,"2,5",x\n{key_b},recovered,3,x\n{key_b},idle,"1,2,3",x',
        f"{HEADER}\n{key_b},last,4\nshort",
    ]
    rows = [(n, "f.csv", at("2024-07-07"), text) for n, text in enumerate(contents)]
    load_sensor_files(frame(spark, rows, "sensor_files"), warehouse, FIXED_CLOCK)
    for recovered in ([(2,), (3,)], []):
        assert_rows(
            replay_quarantine(warehouse, FIXED_CLOCK).select("line_no"), recovered
        )
    current = warehouse.read("bronze", "equipment_sensors").select(
        "status", "fuel_consumption"
    )
    assert_rows(current, [("recovered", 2.5), ("last", 4.0)])
    rejected = warehouse.read("quarantine", "sensor_input").select(
        "file_id", "line_no", "reason"
    )
    assert_rows(rejected, [(1, 4, "bad_fuel"), (2, 3, "wrong_field_count")])


def test_strict_load_quarantines_invalid_input_and_stages_nothing(spark, warehouse):
    files = sensor_files(spark, "2024-07-01 00:00:00,A,idle,1\nshort")
    with pytest.raises(RejectedInputError, match="wrong_field_count"):
        load_sensor_files(files, warehouse, FIXED_CLOCK, strict=True)
    responses = frame(spark, EDGE_CASE_ROWS["weather_responses"], "weather_responses")
    with pytest.raises(RejectedInputError, match="unequal_arrays"):
        weather.load_responses(responses, warehouse, FIXED_CLOCK, strict=True)
    assert warehouse.table_names("staging") == []
    assert warehouse.view_names("quarantine") == ["sensor_input", "weather_responses"]


def test_rejected_input_summary_matches_quarantine_after_reload(
    spark, small_dir, warehouse
):
    for _ in range(2):
        queries.load_sensor_csv(spark, small_dir, warehouse.folder)
        queries.load_weather_responses(spark, small_dir, warehouse.folder)
    quarantined_ids = {}
    for source, table in (("sensor_files", "sensor_input"), ("weather_responses",) * 2):
        for row in warehouse.read("quarantine", table).collect():
            quarantined_ids.setdefault((source, row.reason), []).append(row[0])
    expected = [
        (*key, len(ids), len(set(ids)), min(ids))
        for key, ids in quarantined_ids.items()
    ]
    assert_rows(rejected_input_summary(spark, small_dir), expected)


@pytest.mark.parametrize(
    "load, changing",
    [
        (queries.load_operational_tables, ["load_version"]),
        (queries.weather_backfill, ["outcome"]),
        (queries.keyed_ingest, []),
    ],
    ids=["snapshots", "backfill", "extracts"],
)
def test_loads_are_idempotent(spark, small_dir, warehouse, load, changing):
    first, second = (
        load(spark, small_dir, warehouse.folder).drop(*changing) for _ in range(2)
    )
    assert_rows(second, first)


def test_jdbc_snapshots_are_mapped_to_warehouse_schema(
    spark, warehouse, embedded_database
):
    mine = (1, "M1", "One", "Basin", "Active")
    log = (7, day("2024-07-01"), 1, "Day")
    mine_columns = (
        "mine_code string, mine_name string, location string, operational_status string"
    )
    log_columns = (
        "log_id int, date date, mine_id int, shift string, "
        "tons_extracted decimal(10,2), quality_grade decimal(3,1)"
    )
    source_tables = {
        "mines": frame(spark, [mine], f"mine_id int, {mine_columns}"),
        "production_logs": frame(spark, [(*log, Decimal("-0.07"), None)], log_columns),
    }
    load_snapshots(
        JdbcDatabase(spark, embedded_database(source_tables)), warehouse, FIXED_CLOCK
    )

    load_metadata = (at("2024-07-08"), 1720396800)
    for name, row in (("mines", mine), ("production_logs", (*log, -0.07, None))):
        staged = read_table(spark, warehouse.folder, name)
        assert staged.dtypes == frame(spark, [], name).dtypes
        assert_rows(staged, [(*row, *load_metadata)])


def test_table_keys_uses_first_matching_rule(spark):
    columns = [
        ("pri", 2, "run", "int", "NO", "PRI"),
        ("pri", 1, "sample", "int", "NO", "PRI"),
        ("pri", 3, "id", "int", "NO", ""),
        ("id", 1, "pump", "int", "NO", ""),
        ("id", 2, "ID", "int", "YES", "UNI"),
        ("required", 1, "pit", "int", "NO", "MUL"),
        ("required", 2, "ids", "int", "YES", "UNI"),
        ("free", 1, "badge", "int", "YES", ""),
    ]
    assert_rows(
        table_keys(frame(spark, columns, "source_columns")),
        [
            ("pri", "primary", [1, 2], ["sample", "run"]),
            ("id", "id", [2], ["ID"]),
            ("required", "not_null", [1], ["pit"]),
            ("free", "none", None, None),
        ],
    )


def test_snapshots_are_deduplicated_by_inferred_key(spark, warehouse):
    columns = [("keyed", 1, "id", "int", "YES", ""), ("free", 1, "n", "int", "YES", "")]
    metadata = frame(spark, columns, "source_columns")
    for snapshot in ([(1, "old"), (2, "old")], [(1, "new")] * 2):
        df = frame(spark, snapshot, "ID int, value string")
        database = ExportedDatabase(spark, {"keyed": df, "free": df.toDF("n", "value")})
        load_described_snapshots(database, metadata, warehouse, FIXED_CLOCK)
    for name, values in (("keyed", [("new",), ("old",)]), ("free", [("new",)] * 2)):
        assert_rows(warehouse.sql(f"SELECT value FROM bronze_{name}"), values)


def test_typed_tables_cast_valid_values_and_null_invalid_ones(spark, warehouse):
    metadata, raw_df = (
        frame(spark, EDGE_CASE_ROWS[t], t) for t in ("source_columns", "source_rows")
    )
    extracts.write_typed_tables(
        metadata, raw_df.filter("row_id IN (90001, 90003)"), warehouse
    )
    typed = warehouse.read("typed", "../odd table")
    assert typed.columns == ["Id", "iD_2", "a.b `c`", "part", "flag"]
    valid_row = (255, Decimal(2**64 - 1), at("2024-03-10 02:30"), None, None)
    assert_rows(typed, [valid_row, (None, None, None, "", None)])
    assert warehouse.read("typed", "no rows").dtypes == [("day", "date")]


def test_fetch_weather_retries_failures_and_materializes_responses(
    spark, warehouse, tmp_path
):
    # Stub the service with local files. The second response is intentionally malformed.
    responses = {"Öst 1": VALID_BODY, "broken": "<html>"}
    for site, body in responses.items():
        (tmp_path / f"{site}_2.5_2024-07-09.json").write_text(body)
    url_template = tmp_path.as_uri() + "/{site}_{latitude}_{start_date}.json"
    service = HttpWeatherService(url_template, connections=2, backoff_seconds=0)
    rows = [
        (site, day("2024-07-09"), day("2024-07-09"), 2.5)
        for site in [*responses, "silent"]
    ]
    requests = frame(
        spark, rows, "site string, start_date date, end_date date, latitude double"
    )

    fetched = weather.fetch_weather(requests, service, warehouse)
    (tmp_path / "Öst 1_2.5_2024-07-09.json").write_text("changed since")
    assert_rows(
        fetched.select("site", "attempts", "status_code", "succeeded", "entries"),
        [
            ("Öst 1", 1, 200, True, 3),
            ("broken", 3, 200, False, None),
            ("silent", 3, None, False, None),
        ],
    )
    assert (
        len(
            collect_sorted_rows(weather.load_responses(fetched, warehouse, FIXED_CLOCK))
        )
        == 3
    )
    with pytest.raises(weather.RequestsFailed, match="3 weather requests"):
        weather.fetch_weather(requests, service, warehouse, max_attempts=1, strict=True)
