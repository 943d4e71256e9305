"""Split each entity's rows into time slices small enough for a single task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    hour,
    lit,
    minute,
    try_divide,
    unix_date,
)

from siteops.functions.dates import calendar_date, to_seconds
from siteops.storage.scratch import materialize

SLICE_COLUMN = "_slice"

# An entity-day with more than CROWDED_ROWS rows is split into slices of about ROWS_PER_CUT rows.
CROWDED_ROWS = 20_000
ROWS_PER_CUT = 1_000

# Reserve enough slice IDs for one per microsecond.
_SLICES_PER_DAY = 86_400 * 10**6


def with_slices(
    df: DataFrame, entity_col: str, time: str, counted: DataFrame | None = None
) -> DataFrame:
    """Add ``SLICE_COLUMN`` if missing: a slice ID that is non-decreasing over time per entity.

    A slice covers one day, except that oversized entity-days are split into slices of about
    ``ROWS_PER_CUT`` rows. A row's rank in such a day is estimated from the row counts of earlier
    minutes, plus linear interpolation between the first and last timestamps of its own minute, so
    bursts are split too. ``counted`` can be a DataFrame with the same entities and timestamps that
    is cheaper to count, such as the staging table before deduplication.
    """
    if SLICE_COLUMN in df.columns:
        return df
    bucket_cols = {
        "_day": calendar_date(time),
        "_minute": hour(time) * 60 + minute(time),
    }
    timestamps_df = (
        (df if counted is None else counted)
        .select(entity_col, time)
        .withColumns(bucket_cols)
    )
    daily_counts_df = timestamps_df.groupBy("_day", entity_col).count()
    oversized_days_df = materialize(daily_counts_df.filter(col("count") > CROWDED_ROWS))
    cumulative_rows = F.sum("_rows").over(
        Window.partitionBy("_day", entity_col).orderBy("_minute")
    )
    minute_stats_df = materialize(
        timestamps_df.join(oversized_days_df, ["_day", entity_col], "left_semi")
        .groupBy(entity_col, *bucket_cols)
        .agg(
            count("*").alias("_rows"),
            F.min(time).alias("_first"),
            F.max(time).alias("_last"),
        )
        .withColumn("_before", cumulative_rows - col("_rows"))
    )

    elapsed, duration = (
        to_seconds(col(name) - col("_first")) for name in (time, "_last")
    )
    rank = col("_before") + col("_rows") * coalesce(
        try_divide(elapsed, duration), lit(0)
    )
    slice_offset = coalesce(floor(rank / ROWS_PER_CUT), lit(0))
    slice_id = unix_date("_day").cast("bigint") * _SLICES_PER_DAY + slice_offset
    joined_df = df.withColumns(bucket_cols).join(
        minute_stats_df, [entity_col, *bucket_cols], "left"
    )
    return joined_df.select(*df.columns, slice_id.alias(SLICE_COLUMN))
