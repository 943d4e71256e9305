import os
from decimal import Decimal
from urllib.error import HTTPError

import pytest
from pyspark.sql.functions import dayofmonth, spark_partition_id

from siteops.sources import weather_service
from siteops.sources.csv_files import read_deliveries, scan_csv
from siteops.sources.database import ExportedDatabase, JdbcDatabase, bind_parameters
from siteops.sources.sensor_csv import (
    accepted_readings,
    parse_sensor_files,
    rejected_lines,
)
from siteops.sources.types import to_warehouse_types, warehouse_type
from siteops.sources.weather_json import parse_responses, explode_weather_entries
from siteops.storage.scratch import cached
from tests.odd_rows import VALID_BODY, HEADER, HOME, EDGE_CASE_ROWS
from tests.support import assert_rows, at, configured, day, frame


def test_scan_csv_infers_schema_from_all_rows(spark, tmp_path):
    header = "count,ratio,flag,seen,a.b,blank\n"
    (tmp_path / "a.csv").write_text(header + "1,2,TRUE,2024-03-10 02:30:00,1,\n" * 3)
    (tmp_path / "b.csv").write_text(header + ',2.5,false,NaN,"x, ""y""",\n')
    df = scan_csv(spark, str(tmp_path))
    expected_types = [
        "bigint",
        "double",
        "boolean",
        "timestamp_ntz",
        "string",
        "string",
    ]
    assert [data_type for _, data_type in df.dtypes] == expected_types
    repeated_row = (1, 2.0, True, at("2024-03-10 02:30"), "1", None)
    assert_rows(df, [repeated_row] * 3 + [(None, 2.5, False, None, 'x, "y"', None)])


@pytest.mark.parametrize(
    "text", ["b,a\n1,2\n", "a,b\n1,x\n"], ids=["other header", "bad value"]
)
def test_scan_csv_fails_on_schema_mismatch(spark, tmp_path, text):
    (tmp_path / "a.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        scan_csv(spark, str(tmp_path), "a int, b int").collect()


def test_scan_csv_reads_quoted_line_breaks_when_enabled(spark, tmp_path):
    (tmp_path / "a.csv").write_text('n,status\n1,"two\nlines"\n2,idle\n')
    df = scan_csv(spark, str(tmp_path), quoted_line_breaks=True)
    assert_rows(df, [(1, "two\nlines"), (2, "idle")])


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_multiline_scan_csv_splits_file_without_quoted_line_breaks(
    spark, tmp_path, end
):
    lines = ["n,status", *(f'{n},"x, ""y"""' for n in range(2000)), "", ""]
    (tmp_path / "a.csv").write_bytes(end.join(lines).encode())
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        df = scan_csv(spark, str(tmp_path), quoted_line_breaks=True)
        assert_rows(df, [(n, 'x, "y"') for n in range(2000)])
        partition_counts = df.groupBy(spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) < 400


@pytest.mark.parametrize(
    "field, value",
    [('"a\nb"', "a\nb"), ('"a""\n""b"', 'a"\n"b'), ('"a\rb"', "a\rb"), ("  ", "  ")],
)
def test_scan_csv_preserves_multiline_or_whitespace_value_at_end_of_file(
    spark, tmp_path, field, value
):
    (tmp_path / "a.csv").write_bytes(
        ("status\n" + "idle\n" * 2000 + f"{field}\n").encode()
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        df = scan_csv(spark, str(tmp_path), quoted_line_breaks=True)
        assert_rows(df, [("idle",)] * 2000 + [(value,)])


def test_file_ids_increase_with_modification_time(spark, tmp_path):
    (tmp_path / "gateway").mkdir()
    for mtime, name in enumerate(
        ["z.csv", "gateway/a.csv", "notes.txt"], start=1720396800
    ):
        (tmp_path / name).write_text(f"é {name}")
        os.utime(tmp_path / name, (mtime, mtime))
    files = read_deliveries(spark, str(tmp_path)).orderBy("file_id").collect()
    assert [file.csv_text for file in files] == ["é z.csv", "é gateway/a.csv"]
    assert files[0].received_at == at("2024-07-08")


def test_invalid_sensor_lines_are_rejected_with_reasons(spark):
    # Synthetic files, intentionally malformed.
    lines = [
        "status,fuel_consumption,equipment_id,timestamp",
        '"fault, 1",NaN,A ,2024-07-01 00:00:00.5',
        "",
        "idle,1,A",
        'idle,1,"",2024-07-01 01:00:00',
        "idle,1,A,2024-06-31 01:00:00",
        "idle,ERR,A,2024-07-01 01:00:00",
    ]
    csv_texts = ["\r\n".join(lines), HEADER.title() + "\n1,2,3,4", None]
    files = [
        (file_id, "f.csv", at("2024-07-07"), text)
        for file_id, text in enumerate(csv_texts)
    ]
    with cached(parse_sensor_files(frame(spark, files, "sensor_files"))) as parsed_df:
        expected_reading = (0, 2, at("2024-07-01 00:00:00.5"), "A ", "fault, 1", None)
        assert_rows(accepted_readings(parsed_df), [expected_reading])
        assert_rows(
            rejected_lines(parsed_df).drop("file_name", "header"),
            [
                (0, 4, "wrong_field_count", lines[3]),
                (0, 5, "missing_equipment_id", lines[4]),
                (0, 6, "bad_timestamp", lines[5]),
                (0, 7, "bad_fuel", lines[6]),
                (1, 1, "schema_mismatch", HEADER.title()),
                (1, 2, "schema_mismatch", "1,2,3,4"),
                (2, 1, "empty", ""),
            ],
        )


def test_invalid_weather_responses_are_rejected_with_reasons(spark):
    df = parse_responses(
        frame(spark, EDGE_CASE_ROWS["weather_responses"], "weather_responses")
    )
    assert [row.reason for row in df.orderBy("response_id").collect()] == [
        None,
        "unequal_arrays",
        "no_daily_arrays",
        "missing_time",
        *["no_daily_arrays"] * 4,
        *["invalid_json"] * 7,
        "bad_status",
        "no_answer",
        "invalid_json",
        None,
    ]
    assert_rows(
        explode_weather_entries(df).drop("response_id"),
        [
            (1, HOME, "2024-07-09", 1.0, 0.1),
            (2, HOME, "2024-07-09", None, 0.001),
            (3, HOME, "soon", -2.5, None),
        ],
    )


def test_only_whitespace_is_allowed_after_json_body(spark):
    # Suffixes crafted to escape any wrapper the parser puts around the body.
    suffixes = [
        '],"x":[1',
        '],"complete":true} junk',
        ',{"seal":""}]',
        ",{}",
        "}",
        " 1",
        " \n",
    ]
    rows = [(200, VALID_BODY + suffix) for suffix in suffixes] + [
        (200, f"[{VALID_BODY}]")
    ]
    parsed_df = parse_responses(frame(spark, rows, "status_code int, body string"))
    expected = [
        (body, None if body.endswith("\n") else "invalid_json") for _, body in rows
    ]
    assert_rows(parsed_df.select("body", "reason"), expected)


def test_long_requests_are_split_without_gaps_or_overlaps(spark):
    start = day("2024-01-01")
    rows = [("a", start, day("2024-01-21")), ("b", start, start)]
    requests_df = frame(spark, rows, "site string, start_date date, end_date date")
    split_df = weather_service.split_requests(requests_df, max_days=10)
    ranges_df = split_df.select(
        "site", dayofmonth("start_date"), dayofmonth("end_date")
    )
    assert_rows(ranges_df, [("a", 1, 10), ("a", 11, 20), ("a", 21, 21), ("b", 1, 1)])


@pytest.mark.parametrize(
    "failure, status",
    [(HTTPError("", 429, "slow down", {}, None), 429), (TimeoutError(), None)],
)
def test_get_returns_response_on_http_error_or_timeout(monkeypatch, failure, status):
    def failing_urlopen(*_, **__):
        raise failure

    monkeypatch.setattr(weather_service, "urlopen", failing_urlopen)
    assert (
        weather_service.get("https://weather.example/", timeout=1)["status_code"]
        == status
    )


WAREHOUSE_TYPES = {
    "tinyint": ["TINYINT", "tinyint(1)"],
    "smallint": ["smallint", "tinyint(3) unsigned"],
    "int": ["mediumint", "int(11)", "Integer", "year", "smallint unsigned"],
    "bigint": ["bigint", "mediumint unsigned", "int(10) unsigned", "integer unsigned"],
    "decimal(20,0)": ["bigint(20) UNSIGNED"],
    "float": ["float", "float unsigned"],
    "double": ["double", "double unsigned", "decimal(10,2)", "numeric(7,2) unsigned"],
    "boolean": ["boolean"],
    "date": ["date"],
    "timestamp_ntz": ["datetime(6)", "timestamp"],
    "binary": [
        "binary(8)",
        "varbinary(9)",
        "bit(1)",
        "tinyblob",
        "blob",
        "mediumblob",
        "longblob",
    ],
    "string": [
        "time",
        "char(8)",
        "longtext",
        "enum('int','a) unsigned')",
        "point",
        "unsigned",
        "",
    ],
}


@pytest.mark.parametrize("stored", WAREHOUSE_TYPES)
def test_database_types_map_to_warehouse_types(stored):
    assert {warehouse_type(source_type) for source_type in WAREHOUSE_TYPES[stored]} == {
        stored
    }


def test_columns_are_cast_to_warehouse_types(spark):
    df = spark.sql(
        "SELECT 1.25 a, CAST(1 AS decimal(20,0)) b, 1Y c, array(1) d, X'00' `e.f`"
    )
    types = [data_type for _, data_type in to_warehouse_types(df).dtypes]
    assert types == ["double", "decimal(20,0)", "tinyint", "string", "binary"]


def test_parameters_are_escaped_and_only_bound_outside_quotes():
    query = "SELECT ':a', \":a\", x::a, 1-:n /* :c */ WHERE s = :a AND d > :day -- :c"
    params = {"a": "it's \\", "n": -1, "day": day("2024-07-01")}
    assert bind_parameters(query, params) == (
        "SELECT ':a', \":a\", x::a, 1-(-1) /* :c */ WHERE s = 'it''s \\' AND d > '2024-07-01' -- :c"
    )
    assert (
        bind_parameters(r"'\':a' = :a", params, backslash_escapes=True)
        == r"'\':a' = 'it''s \\'"
    )
    with pytest.raises(ValueError, match=":missing"):
        bind_parameters(":missing", params)
    with pytest.raises(TypeError):
        bind_parameters(":a", {"a": float("nan")})


TICKETS = [(n, f"it's {{{n % 3}}}", Decimal(n) / 4) for n in range(-20, 80)] + [
    (None, "é", None)
]


@pytest.fixture(params=["jdbc", "export"])
def database(request, spark, embedded_database):
    tickets_df = frame(spark, TICKETS, "id bigint, lane string, tons decimal(10,2)")
    if request.param == "export":
        return ExportedDatabase(spark, {"tickets": tickets_df.repartition(7)})
    return JdbcDatabase(
        spark, embedded_database({"tickets": tickets_df}), connections=7
    )


def test_partitioned_read_does_not_drop_or_duplicate_rows(database):
    df = database.table("tickets", split_on="id")
    assert df.select(spark_partition_id()).distinct().count() > 1
    assert_rows(df, TICKETS)


def test_query_binds_parameters(database):
    query = (
        "SELECT id, tons FROM tickets WHERE lane = :lane AND lane <> '{x}' -- comment"
    )
    df = database.query(query, {"lane": "it's {1}"}, split_on="id")
    assert_rows(
        df,
        [(ticket_id, tons) for ticket_id, lane, tons in TICKETS if lane == "it's {1}"],
    )
    assert_rows(database.query(query, {"lane": "' OR ''='"}, split_on="id"), [])


def test_query_propagates_source_errors(database):
    with pytest.raises(Exception, match="(?i)no_such_column"):
        database.query("SELECT no_such_column FROM tickets").collect()
