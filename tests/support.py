"""Test helpers for building small tables and comparing results."""

import math
from contextlib import contextmanager
from datetime import UTC, date, datetime
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from siteops.schemas import SCHEMAS

day = date.fromisoformat
at = datetime.fromisoformat


def loaded(utc_time: str) -> tuple[datetime, int]:
    """Return the ``ingested_at`` and ``load_version`` for a load at the given UTC time."""
    return at(utc_time), int(at(utc_time).replace(tzinfo=UTC).timestamp())


@contextmanager
def configured(spark, settings: dict):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def build_arrow_table(rows, schema: str) -> pa.Table:
    columns = schema.replace("timestamp_ntz", "timestamp").replace(
        "array<string>", "text[]"
    )
    with duckdb.connect() as db:
        db.execute(f"CREATE TABLE shape ({columns})")
        fields = db.table("shape").to_arrow_table().schema
    return pa.Table.from_pylist(
        [dict(zip(fields.names, row, strict=True)) for row in rows], fields
    )


def frame(spark, rows, schema: str) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a DDL string or a table name in ``SCHEMAS``."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(build_arrow_table(rows, schema), schema)


def write_tables(folder: Path, rows_by_table: dict, base: Path | None = None) -> str:
    """Write each table in ``SCHEMAS`` as Parquet, appending the given rows to any from ``base``."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        table = build_arrow_table(rows_by_table.get(name, []), schema)
        if base:
            base_table = pq.read_table(base / f"{name}.parquet").cast(table.schema)
            table = pa.concat_tables([base_table, table])
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view over each ``SCHEMAS`` table in the folder."""
    db = duckdb.connect()
    for name in SCHEMAS:
        db.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return db


def get_spark_dtypes(result: duckdb.DuckDBPyRelation) -> list[tuple[str, str]]:
    """Return the (column, type) pairs of a DuckDB result, using Spark type names."""
    names = dict(
        varchar="string", integer="int", hugeint="bigint", timestamp="timestamp_ntz"
    )
    types = (str(data_type).lower() for data_type in result.types)
    return [
        (column, names.get(name, name)) for column, name in zip(result.columns, types)
    ]


def to_pandas(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas(date_as_object=False)
    return pdf.sort_values(list(sort_columns), ignore_index=True)


def collect_sorted_rows(result) -> list[tuple]:
    """Collect a DataFrame, DuckDB result or list as tuples in a deterministic order."""
    if isinstance(result, DataFrame):
        result = [tuple(row.values()) for row in result.toArrow().to_pylist()]
    elif not isinstance(result, list):
        result = result.fetchall()
    float_indices = {
        i for row in result for i, value in enumerate(row) if isinstance(value, float)
    }

    def sort_key(row):
        exact = [
            (value is None, value)
            for i, value in enumerate(row)
            if i not in float_indices
        ]
        return exact, [f"{row[i] or 0:.5f}" for i in sorted(float_indices)]

    return sorted(map(tuple, result), key=sort_key)


def assert_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order, within a float tolerance. NaN does not equal null."""

    def is_equal(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            both_nan = math.isnan(a) and math.isnan(b)
            return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
        return a == b

    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(is_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
