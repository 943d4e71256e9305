from datetime import UTC, datetime, timedelta, timezone
from math import inf, nan

import pytest
from pyspark.sql.functions import col, timestamp_seconds, transform

from siteops.clock import Clock
from siteops.functions import dates, measures, parsing
from tests.support import assert_rows, at, configured, day, frame


def apply(spark, column_fn, data_type, values):
    input_df = frame(spark, enumerate(values), f"n int, value {data_type}")
    result_df = input_df.orderBy("n").select(column_fn("value").alias("result"))
    return result_df.toArrow()["result"].to_pylist()


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_ansi_mode(spark, request):
    with configured(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


PARSER_CASES = {
    parsing.parse_whole: {
        "-12": -12,
        "07": 7,
        "+1": None,
        " 1": None,
        "1\n": None,
        "9" * 19: None,
    },
    parsing.parse_decimal: {
        "-12.5": -12.5,
        "7": 7.0,
        "12,5": None,
        "NaN": None,
        "1d": None,
    },
    parsing.parse_flag: {"0": False, "1": True, "2": None, "true": None},
    parsing.parse_date: {
        "2024-02-29": day("2024-02-29"),
        "2023-02-29": None,
        "0000-01-01": None,
    },
    parsing.leading_date: {"2024-03-01T12:00": day("2024-03-01"), " 2024-03-01": None},
    parsing.parse_timestamp: {
        "2024-03-10 02:30:00.25": at("2024-03-10 02:30:00.25"),
        "2024-03-10 02:30": None,
        "2024-03-10 23:59:60": None,
        "10/03/2024 02:30:00": None,
    },
}


@pytest.mark.parametrize("parse", PARSER_CASES, ids=lambda parse: parse.__name__)
def test_parsers_require_exact_format(spark, either_ansi_mode, parse):
    cases = {**PARSER_CASES[parse], "": None, None: None}
    assert apply(spark, parse, "string", cases) == list(cases.values())


def test_csv_lines_split_on_commas_outside_quotes(spark):
    long_text = 'a, "b" ' * 20_000
    cases = {
        "a, b ,,": ["a", " b ", None, None],
        '"a,b","","say ""hi""",c': ["a,b", None, 'say "hi"', "c"],
        ',"x",': [None, "x", None],
        '"' + long_text.replace('"', '""') + '",1': [long_text, "1"],
    }

    def parse_line(line):
        return transform(parsing.csv_fields(line), parsing.csv_value)

    assert apply(spark, parse_line, "string", cases) == list(cases.values())


def test_clamping_and_nan_handling_preserve_nulls(spark):
    assert apply(spark, measures.clamp_negative, "double", [-3.0, 2.0, None]) == [
        0.0,
        2.0,
        None,
    ]
    assert apply(spark, measures.nan_to_null, "double", [nan, 2.0, None]) == [
        None,
        2.0,
        None,
    ]
    finite_flags = apply(spark, measures.is_finite, "double", [nan, -inf, -2.0, None])
    assert finite_flags == [False, False, True, None]


def test_weighted_mean_counts_ungraded_weight_and_is_null_when_undefined(
    spark, either_ansi_mode
):
    rows = [(1, 5.0, 200.0), (1, None, 200.0), (2, 5.0, 0.0), (3, None, 9.0)]
    groups = frame(spark, rows, "id int, grade double, tons double").groupBy("id")
    means = groups.agg(measures.weighted_mean("grade", "tons"))
    assert_rows(means, [(1, 2.5), (2, None), (3, None)])


def test_last_observed_skips_trailing_nulls(spark):
    rows = [(1, 1, 4.0), (1, 2, 3.0), (1, 3, None), (2, 1, None)]
    df = frame(spark, rows, "a int, t int, x double")
    assert_rows(
        df.groupBy("a").agg(measures.last_observed("x", "t")), [(1, 3.0), (2, None)]
    )


def test_timestamp_ntz_arithmetic_ignores_session_dst(spark):
    dst_gap_ts = at("2024-03-10 02:30:00.75")

    def evaluate(column_fn, ts=dst_gap_ts):
        return apply(spark, column_fn, "timestamp_ntz", [ts])[0]

    assert evaluate(dates.hour_start) == at("2024-03-10 02:00")
    assert (
        evaluate(lambda ts: dates.to_seconds(col(ts) - dates.midnight(ts))) == 9000.75
    )
    assert evaluate(dates.epoch_seconds) == 1710037800
    assert evaluate(dates.epoch_seconds, at("1969-12-31 23:59:59.5")) == -1
    local_ts = evaluate(
        lambda ts: dates.format_in_zone(ts, "Asia/Jakarta"), at("2024-03-09 19:30")
    )
    assert local_ts == "2024-03-10 02:30:00"


def test_to_utc_ntz_handles_ambiguous_dst_hour(spark):
    def convert(seconds):
        return dates.to_utc_ntz(timestamp_seconds(seconds))

    expected = [at("2024-11-03 05:30"), at("2024-11-03 06:30")]
    seconds = [int(ts.replace(tzinfo=UTC).timestamp()) for ts in expected]
    assert apply(spark, convert, "bigint", seconds) == expected


def test_month_index_is_contiguous_across_year_boundary(spark):
    december, january, next_january = apply(
        spark, dates.month_index, "int", [202312, 202401, 202501]
    )
    assert (january - december, next_january - january) == (1, 12)


def test_clock_normalises_aware_and_naive_datetimes_to_utc(spark):
    jakarta_clock = Clock(datetime(2024, 7, 8, 7, tzinfo=timezone(timedelta(hours=7))))
    for clock in (jakarta_clock, Clock(datetime(2024, 7, 8))):
        load_metadata = spark.range(1).select(clock.ingested_at(), clock.version())
        assert_rows(load_metadata, [(at("2024-07-08"), 1720396800)])
