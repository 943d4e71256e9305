"""History derived from staging row versions: corrections, SCD Type 2 periods and restatements.

Rows are deduplicated before windowing by key, so each key has at most one row per load.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    equal_null,
    expr,
    isnull,
    lag,
    lead,
    min_by,
    struct,
)

from siteops.functions.columns import changed_columns
from siteops.functions.dates import calendar_date, month_key
from siteops.functions.measures import clamp_negative, nan_to_null, sum_if
from siteops.operators.versions import latest_by_key, nans_to_null

LOG_VALUES = ("log_date", "mine_id", "shift", "tons_extracted", "quality_grade")
MINE_ATTRIBUTES = ("mine_code", "mine_name", "site", "operational_status")

# Grace period, in full days, between the end of a month and its reporting close.
CLOSING_DAYS = 1


def log_corrections(staged_logs: DataFrame) -> DataFrame:
    """Return each log version that differs from the previous one, with the changed columns."""
    versions = _deduplicate_per_load(nans_to_null(staged_logs), "log_id")
    load_window = Window.partitionBy("log_id").orderBy("load_version")
    value_pairs = {
        name: (lag(name).over(load_window), col(name)) for name in LOG_VALUES
    }
    old_tons, new_tons = value_pairs["tons_extracted"]
    return versions.select(
        "log_id",
        "load_version",
        lag("load_version").over(load_window).alias("previous_version"),
        changed_columns(value_pairs).alias("changed_columns"),
        old_tons.alias("old_tons"),
        new_tons.alias("new_tons"),
        "ingested_at",
    ).filter("previous_version IS NOT NULL AND changed_columns != ''")


def mine_periods(staged_mines: DataFrame) -> DataFrame:
    """Collapse each mine's nightly snapshots into SCD Type 2 periods of unchanged attributes.

    A period is valid from its first load until the next period starts. The current period has a
    null ``valid_to``.
    """
    load_window = Window.partitionBy("mine_id").orderBy("load_version")
    attributes = struct(*MINE_ATTRIBUTES)
    periods = (
        _deduplicate_per_load(staged_mines, "mine_id")
        .withColumn(
            "changed", ~equal_null(attributes, lag(attributes).over(load_window))
        )
        .withColumn("period_no", count_if("changed").over(load_window).cast("int"))
        .groupBy("mine_id", "period_no", *MINE_ATTRIBUTES)
        .agg(
            min_by("ingested_at", "load_version").alias("valid_from"),
            count("*").alias("snapshots"),
        )
    )
    valid_to = lead("valid_from").over(
        Window.partitionBy("mine_id").orderBy("period_no")
    )
    return periods.withColumn("valid_to", valid_to).select(
        "mine_id", "period_no", *MINE_ATTRIBUTES, "valid_from", "valid_to", "snapshots"
    )


def restated_months(
    staged_logs: DataFrame, closing_days: int = CLOSING_DAYS
) -> DataFrame:
    """Return each mine's monthly log count and tonnage, both as of month close and as of today.

    To avoid replaying staging once per month, each row is assigned to the first month that closed
    after it was ingested. The latest version so far applies at every close until more rows arrive
    for that log. It counts as reported if it applied at the close of its own month.
    """
    first_close_month = month_key(date_sub(calendar_date("ingested_at"), closing_days))
    version = struct(
        "load_version",
        month_key("log_date").alias("month"),
        "mine_id",
        clamp_negative(nan_to_null("tons_extracted")).alias("tons"),
    )
    logs_with_close = staged_logs.withColumn("known_from", first_close_month)
    latest_per_close = latest_by_key(
        logs_with_close, ["log_id", "known_from"], ["load_version"]
    )
    close_window = Window.partitionBy("log_id").orderBy("known_from")
    effective_versions = latest_per_close.select(
        F.max(version).over(close_window).alias("newest"),
        "known_from",
        lead("known_from").over(close_window).alias("revised_from"),
    ).select("newest.*", "known_from", "revised_from")

    is_current = isnull("revised_from")
    is_reported = expr(
        "month >= known_from AND (revised_from IS NULL OR month < revised_from)"
    )
    return (
        effective_versions.filter(is_reported | is_current)
        .groupBy("month", "mine_id")
        .agg(
            count_if(is_reported).alias("reported_logs"),
            sum_if("tons", is_reported).alias("reported_tons"),
            count_if(is_current).alias("current_logs"),
            sum_if("tons", is_current).alias("current_tons"),
        )
    )


def _deduplicate_per_load(staged_df: DataFrame, key: str) -> DataFrame:
    return latest_by_key(staged_df, [key, "load_version"], ["ingested_at"])
