"""Operators on daily series: tables with at most one row per entity and date.

The size of a daily series is bounded by its date range, regardless of the raw row count. Only here
is it safe to process a whole entity in one task; use ``siteops.operators.sequences`` for raw rows.
"""

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    last,
    lead,
    row_number,
    unix_date,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from siteops.functions.columns import ColumnOrName
from siteops.functions.dates import explode_date_range


def date_ordered_window(*entity_cols: ColumnOrName) -> WindowSpec:
    """Return a window partitioned by entity and ordered by date. Its aggregates are cumulative."""
    return Window.partitionBy(*entity_cols).orderBy("date")


def calendar_range_window(
    entity_col: str, start_offset: int, end_offset: int
) -> WindowSpec:
    """Return a per-entity range window, with offsets in calendar days from the current row."""
    return (
        Window.partitionBy(entity_col)
        .orderBy(unix_date("date"))
        .rangeBetween(start_offset, end_offset)
    )


def forward_fill(value_col: ColumnOrName, entity_col: str) -> Column:
    """Fill nulls with the entity's last non-null value, with no lookback limit."""
    return last(value_col, ignorenulls=True).over(date_ordered_window(entity_col))


def streak_id(entity_col: str) -> Column:
    """Return an ID shared by an entity's rows on consecutive dates (gaps and islands)."""
    return unix_date("date") - row_number().over(date_ordered_window(entity_col))


def fill_date_gaps(series_df: DataFrame, entity_col: str) -> DataFrame:
    """Forward-fill rows onto missing dates before the entity's next row, flagged by ``is_gap``."""
    end_date = coalesce(
        date_sub(lead("date").over(date_ordered_window(entity_col)), 1), "date"
    )
    exploded_df = series_df.withColumn("_until", end_date).withColumn(
        "_day", explode_date_range("date", "_until")
    )
    day = col("_day")
    return exploded_df.withColumns({"is_gap": day > col("date"), "date": day}).drop(
        "_until", "_day"
    )


def solve_per_series(
    series_df: DataFrame,
    keys: Sequence[str],
    input_cols: Sequence[str],
    solver: Callable[..., Iterable[dict]],
    result_ddl: str,
) -> DataFrame:
    """Run a small iterative calculation on each series, on the executors.

    ``solver`` receives one NumPy array per input column, sorted by date, and yields dicts matching
    the ``result_ddl`` schema. Each dict becomes an output row, prefixed with the series' keys.
    """
    key_fields = [StructField(key, series_df.schema[key].dataType) for key in keys]
    schema = StructType(key_fields + StructType.fromDDL(result_ddl).fields)
    arrow_schema = to_arrow_schema(schema)

    def solve_group(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by("date")
        key_values = {name: value.as_py() for name, value in zip(keys, key)}
        results = solver(*(table[name].to_numpy() for name in input_cols))
        return pa.Table.from_pylist(
            [key_values | row for row in results], schema=arrow_schema
        )

    required_cols = dict.fromkeys([*keys, "date", *input_cols])
    return (
        series_df.select(*required_cols)
        .groupBy(*keys)
        .applyInArrow(solve_group, schema)
    )
