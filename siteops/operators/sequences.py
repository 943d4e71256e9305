"""Order-dependent operators on raw data with an unbounded number of rows per entity.

A window partitioned only by entity would sort the largest entity in a single task. These operators
work within time slices instead, then link the slices using only their first and last rows. A
window partition thus holds one slice of an entity, or two rows per slice. Slice boundaries don't
affect the result. If the input already has ``SLICE_COLUMN``, ``time_col`` can be any sort column.

Entity and time must be non-null, and each (entity, time) pair must be unique.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    equal_null,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    row_number,
    when,
)

from siteops.operators.slices import SLICE_COLUMN, with_slices


def with_next(
    df: DataFrame, entity_col: str, time_col: str, lead_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``time_col`` and ``lead_cols`` from the entity's next row as ``next_<name>`` columns.

    The new columns are null on the entity's last row.
    """

    def build_lead_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            f"next_{name}": lead(name).over(window) for name in (time_col, *lead_cols)
        }

    slice_window = Window.partitionBy(SLICE_COLUMN, entity_col).orderBy(time_col)
    lead_df = (
        with_slices(df, entity_col, time_col)
        .withColumns(
            {
                **build_lead_columns(slice_window),
                "_opens": isnull(lag(time_col).over(slice_window)),
            }
        )
        .withColumn("_closes", isnull(f"next_{time_col}"))
    )
    slice_ends_df = (
        lead_df.filter("_opens OR _closes")
        .withColumns(
            build_lead_columns(Window.partitionBy(entity_col).orderBy(time_col))
        )
        .filter("_closes")
    )
    return (
        lead_df.filter("NOT _closes")
        .unionByName(slice_ends_df)
        .drop(SLICE_COLUMN, "_opens", "_closes")
    )


def find_runs(
    df: DataFrame,
    entity_col: str,
    time_col: str,
    same: Sequence[str] = (),
    max_gap: timedelta | None = None,
) -> DataFrame:
    """Collapse consecutive rows into runs.

    A run continues while the ``same`` columns are unchanged (using null-safe equality) and adjacent
    rows are at most ``max_gap`` apart. The result contains the entity, ``started_at``,
    ``ended_at``, the ``same`` columns and ``readings``, the number of rows in the run.
    """

    def continues_run(window: WindowSpec, start_col: str, end_col: str) -> Column:
        previous_end = lag(end_col).over(window)
        condition = isnotnull(previous_end)
        if max_gap is not None:
            condition &= col(start_col) - previous_end <= max_gap
        for name in same:
            condition &= equal_null(name, lag(name).over(window))
        return condition

    slice_window = Window.partitionBy(SLICE_COLUMN, entity_col).orderBy("ended_at")
    flagged_df = (
        with_slices(df, entity_col, time_col)
        .select(SLICE_COLUMN, entity_col, col(time_col).alias("ended_at"), *same)
        .withColumns(
            {
                "_starts": ~continues_run(slice_window, "ended_at", "ended_at"),
                "_counted": row_number().over(slice_window).cast("bigint"),
                "_closes": isnull(lead("ended_at").over(slice_window)),
            }
        )
    )
    slice_runs_df = _collapse_runs(flagged_df, slice_window, col("ended_at"), lit(1))
    is_boundary_run = col("_closes") | (col("readings") == col("_counted"))

    entity_window = Window.partitionBy(entity_col).orderBy("ended_at")
    is_same_slice = equal_null(SLICE_COLUMN, lag(SLICE_COLUMN).over(entity_window))
    boundary_runs_df = slice_runs_df.filter(is_boundary_run).withColumns(
        {
            "_starts": is_same_slice
            | ~continues_run(entity_window, "started_at", "ended_at"),
            "_counted": F.sum("readings").over(_cumulative_window(entity_window)),
        }
    )
    merged_runs_df = _collapse_runs(
        boundary_runs_df, entity_window, col("started_at"), col("readings")
    )
    columns = [entity_col, "started_at", "ended_at", *same, "readings"]
    return (
        slice_runs_df.filter(~is_boundary_run)
        .select(columns)
        .unionByName(merged_runs_df.select(columns))
    )


def merge_sessions(
    sessions_df: DataFrame, entity_col: str, max_gap: timedelta
) -> DataFrame:
    """Merge sessions from separate datasets that overlap or are at most ``max_gap`` apart.

    Each dataset must already be sessionized by ``max_gap``. Its sessions are then more than
    ``max_gap`` apart, so their count is bounded by the time range and they need no slicing.
    """
    window = Window.partitionBy(entity_col).orderBy(
        "started_at", "ended_at", "readings"
    )
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = coalesce(col("started_at") - max_previous_end > max_gap, lit(True))
    return (
        sessions_df.withColumn("_starts", is_new_session)
        .withColumn("_run", count_if("_starts").over(window))
        .groupBy(entity_col, "_run")
        .agg(*_run_aggregates("started_at", "ended_at", col("readings")))
        .drop("_run")
    )


def _collapse_runs(
    df: DataFrame, window: WindowSpec, start_col: Column, reading_count: Column
) -> DataFrame:
    """Keep each run's last row, with the whole run's ``started_at`` and ``readings``.

    Each row represents ``reading_count`` readings beginning at ``start_col``. ``_starts`` flags a
    run's first row, and ``_counted`` is the cumulative reading count. The rows are already sorted;
    a groupBy would hold all of a task's runs in memory, and there can be as many runs as rows.
    """

    def get_run_start_value(value: Column) -> Column:
        return last(when(col("_starts"), value), ignorenulls=True).over(
            _cumulative_window(window)
        )

    run_cols = {
        "started_at": get_run_start_value(start_col),
        "readings": col("_counted")
        - get_run_start_value(col("_counted") - reading_count),
        "_ends": lead("_starts", default=True).over(window),
    }
    return df.withColumns(run_cols).filter("_ends")


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, 0)


def _run_aggregates(
    start_col: str, end_col: str, reading_count: Column
) -> list[Column]:
    return [
        F.min(start_col).alias("started_at"),
        F.max(end_col).alias("ended_at"),
        F.sum(reading_count).alias("readings"),
    ]
