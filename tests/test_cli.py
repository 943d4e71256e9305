import pytest

from siteops.cli import available_queries, main
from siteops.sources.parquet import read_table
from tests.odd_rows import HEADER, build_weather_body
from tests.support import assert_rows, day


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(available_queries())
    assert all(line.endswith(".") for line in lines)


def test_nightly_requires_all_three_sources(capsys):
    with pytest.raises(SystemExit):
        main(["nightly", "--warehouse", "unused", "--sensor-dir", "unused"])
    assert "--jdbc-url" in capsys.readouterr().err


def test_initial_nightly_run_end_to_end(
    spark, small_dir, embedded_database, tmp_path, capsys
):
    exports = {"mines": "source_mines", "production_logs": "source_logs"}
    source_tables = {
        name: read_table(spark, small_dir, export) for name, export in exports.items()
    }
    url = embedded_database(source_tables)
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox/a.csv").write_text(
        f"{HEADER}\n2024-07-07 06:00:00,A,active,12\n"
    )
    body = build_weather_body(["2024-07-06", "2024-07-07"], [25, 26], [0, 3])
    (tmp_path / "2024-07-06_2024-07-08.json").write_text(body)

    def run(*args):
        return main([*args, "--warehouse", str(tmp_path / "warehouse")])

    assert run("check") == 1
    weather_url = tmp_path.as_uri() + "/{start_date}_{end_date}.json"
    sources = [
        "--jdbc-url",
        url,
        "--sensor-dir",
        f"{tmp_path}/inbox",
        "--weather-url",
        weather_url,
    ]
    assert (
        run("nightly", *sources, "--start-date", "2024-07-06", "--clock", "2024-07-08")
        == 0
    )
    assert run("forecast", "--days", "3") == 0
    assert run("check", "--strict") == 1
    assert "weather_coverage" in capsys.readouterr().err

    statement = """
        SELECT date(f.date), label, equipment_avg_fuel_consumption
        FROM gold_forecasted_production_metrics f
        LEFT JOIN gold_daily_production_metrics m ON m.date = f.date"""
    assert run("sql", statement, "--output", f"{tmp_path}/out") == 0
    actual = [(day("2024-07-06"), "actual", None), (day("2024-07-07"), "actual", 12.0)]
    predicted = [(day(f"2024-07-{n:02d}"), "predicted", None) for n in (8, 9, 10)]
    assert_rows(spark.read.parquet(f"{tmp_path}/out"), actual + predicted)

    assert main(["query", "fuel_by_status", "--data", f"{tmp_path}/warehouse"]) == 0
    assert "12.0" in capsys.readouterr().out
