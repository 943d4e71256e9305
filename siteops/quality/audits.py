"""Staging audits: load statistics, column profiles and reconciliation with the source database."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    equal_null,
    expr,
    inline,
    isnan,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from siteops.functions.columns import changed_columns, quoted
from siteops.functions.dates import calendar_date, epoch_seconds, format_in_zone
from siteops.quality.history import LOG_VALUES
from siteops.settings import LOCAL_ZONE

STAGING_KEYS = {
    "mines": ("mine_id",),
    "production_logs": ("log_id",),
    "equipment_sensors": ("equipment_id", "read_at"),
    "weather": ("time_text",),
}

DELAY_BANDS = (1, 2, 3, 7, 30, 90, 365)


def audit_loads(
    staged: DataFrame, key: Sequence[str], timezone: str = LOCAL_ZONE
) -> DataFrame:
    """Return each load's row count, load time and number of keys whose latest version it holds."""
    loads = staged.groupBy("load_version").agg(
        count("*").alias("staged_rows"), F.max("ingested_at").alias("loaded_at")
    )
    current_counts = (
        staged.dropna(subset=list(key))
        .groupBy(*key)
        .agg(F.max("load_version").alias("load_version"))
        .groupBy("load_version")
        .count()
    )
    return loads.join(current_counts, "load_version", "left").select(
        "load_version",
        "staged_rows",
        coalesce("count", lit(0)).alias("current_rows"),
        epoch_seconds("loaded_at").alias("loaded_epoch"),
        format_in_zone("loaded_at", timezone).alias("loaded_local"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's null, NaN and exact distinct counts, plus min and max for doubles.

    Distinct counts exclude nulls and NaNs. All columns are profiled in one scan by unpivoting each
    cell into a row, with one value column per data type. Equal cells are partially aggregated
    before the shuffle, so a frequent value causes no skew.
    """
    value_cols = {data_type: f"value_{i}" for i, (_, data_type) in enumerate(df.dtypes)}
    value_cols["double"] = "number"

    def build_cell_expr(index: int, name: str, column_type: str) -> str:
        values = [
            f"CAST({quoted(name) if data_type == column_type else 'NULL'} AS {data_type}) AS {value_col}"
            for data_type, value_col in value_cols.items()
        ]
        return f"struct({index} AS index, {', '.join(values)})"

    cell_exprs = [
        build_cell_expr(index, *column) for index, column in enumerate(df.dtypes)
    ]
    value_counts = df.selectExpr(f"inline(array({', '.join(cell_exprs)}))")
    value_counts = value_counts.groupBy(value_counts.columns).count()

    def count_cells_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    is_null = expr(
        " AND ".join(f"{value_col} IS NULL" for value_col in value_cols.values())
    )
    is_nan = isnan("number")
    non_nan_value = when(~is_nan, col("number"))
    profile = value_counts.groupBy("index").agg(
        F.sum("count").alias("row_count"),
        count_cells_where(is_null).alias("null_count"),
        count_cells_where(is_nan).alias("nan_count"),
        count_if(~is_null & ~is_nan).alias("distinct_count"),
        F.min(non_nan_value).alias("min_value"),
        F.max(non_nan_value).alias("max_value"),
    )
    column_names = df.sparkSession.range(1, numPartitions=1).select(
        posexplode(lit(df.columns)).alias("index", "column_name")
    )
    count_cols = ["row_count", "null_count", "nan_count", "distinct_count"]
    return (
        column_names.join(profile, "index", "left").drop("index").fillna(0, count_cols)
    )


def arrival_delays(staged: DataFrame, event_time_col: str) -> DataFrame:
    """Count the rows ingested within N days of their event date, for each N in ``DELAY_BANDS``.

    Use this to choose the allowed lateness, or to decide when to close a month.
    """
    delay = datediff(calendar_date("ingested_at"), calendar_date(event_time_col))
    bands = [
        struct(lit(days).alias("within_days"), count_if(delay <= days).alias("rows"))
        for days in DELAY_BANDS
    ]
    totals = staged.agg(
        count(event_time_col).alias("total"), array(bands).alias("bands")
    )
    return totals.select(inline("bands"), "total").selectExpr(
        "within_days",
        "rows",
        "total - rows AS later_rows",
        "try_divide(rows, total) AS share",
    )


def summarize_rejects(parsed: DataFrame, delivery_col: str) -> DataFrame:
    """Return the rejected row count, distinct delivery count and first delivery per ``reason``."""
    # Drop accepted rows by their zero count, since filtering on the reason would parse them again.
    return (
        parsed.groupBy("reason")
        .agg(
            count("reason").alias("rows"),
            count_distinct(delivery_col).alias("deliveries"),
            F.min(delivery_col).alias("first_delivery"),
        )
        .filter(col("rows") > 0)
    )


def reconcile_logs(source_logs: DataFrame, current_logs: DataFrame) -> DataFrame:
    """Return logs that are new, changed or deleted at the source, relative to current staged logs.

    Loads never propagate deletions, so only this comparison detects them. The source purges old
    logs intentionally, so those dated before its earliest log are not reported.
    """

    def pack_values(df: DataFrame, alias: str) -> DataFrame:
        return df.select("log_id", struct(*LOG_VALUES).alias(alias))

    column_pairs = {
        name: (col(f"staged.{name}"), col(f"source.{name}")) for name in LOG_VALUES
    }
    retention_start = source_logs.agg(F.min("log_date")).scalar()
    change_type = (
        when(isnull("staged"), "new")
        .when(
            isnull("source"), when(col("staged.log_date") >= retention_start, "deleted")
        )
        .when(~equal_null("staged", "source"), "changed")
    )
    changes = when(col("difference") == "changed", changed_columns(column_pairs))
    return (
        pack_values(source_logs, "source")
        .join(pack_values(current_logs, "staged"), "log_id", "full")
        .withColumn("difference", change_type)
        .filter(isnotnull("difference"))
        .select(
            "log_id",
            "difference",
            changes.alias("changed_columns"),
            col("source.tons_extracted").alias("source_tons"),
            col("staged.tons_extracted").alias("staged_tons"),
        )
    )
