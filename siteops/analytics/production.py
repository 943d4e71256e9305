"""Production reports. ``logs`` and ``mines`` are current rows, and negative tons are clamped to 0.

Logs are always pre-aggregated by mine and day or month before any window or join, so high-volume
mines do not cause data skew.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    grouping_id,
    inline,
    isnotnull,
    lit,
    struct,
    translate,
    trim,
    try_divide,
    when,
    year,
)

from siteops.functions.dates import calendar_date, month_index, month_key
from siteops.functions.measures import (
    clamp_negative,
    is_finite,
    mean_if,
    sum_if,
    weighted_mean,
)
from siteops.models.sites import with_site
from siteops.operators.daily import (
    date_ordered_window,
    calendar_range_window,
    fill_date_gaps,
    solve_per_series,
)
from siteops.operators.parallelism import repartition_by_keys
from siteops.operators.ranking import first_rows
from siteops.operators.unions import union_by_name

SHIFTS = ("day", "night")
GRADE_CUTOFFS = (3.0, 3.5, 4.0, 4.5, 5.0, 5.5, 6.0)

# A change point needs this many days on each side, and must explain this fraction of the variance.
MIN_SEGMENT_DAYS = 14
MIN_COST_REDUCTION = 0.02


def mine_months(logs: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate log count, tons, weighted quality and any ``extra_aggs`` per mine and month."""
    tons = clamp_negative("tons_extracted")
    return logs.groupBy("mine_id", month_key("log_date").alias("month")).agg(
        count("*").alias("logs"),
        F.sum(tons).alias("tons"),
        weighted_mean("quality_grade", tons).alias("avg_quality_grade"),
        *extra_aggs,
    )


def production_rollup(logs: DataFrame, mines: DataFrame) -> DataFrame:
    """Roll up totals by mine-month, mine, site and company, with ``grain`` identifying the level.

    Unknown mines are grouped under a null site.
    """
    levels = ["site", "mine_id", "month"]
    grain = lit(["month", "mine", "site", "company"])[bit_count(grouping_id())]
    # A rollup of empty input returns no rows, so add a placeholder to guarantee the company total.
    placeholder = logs.sparkSession.range(1, numPartitions=1).toDF("logs")
    graded_tons = F.sum(col("quality_grade") * clamp_negative("tons_extracted"))
    totals = (
        union_by_name(
            [
                with_site(mine_months(logs, graded_tons.alias("graded_tons")), mines),
                placeholder,
            ]
        )
        .withColumn("mine", col("mine_id"))
        .rollup(*map(col, levels))
        .agg(
            grain.alias("grain"),
            F.sum("logs").alias("logs"),
            count_distinct("mine").alias("mines"),
            F.sum("tons").alias("tons"),
            try_divide(F.sum("graded_tons"), F.sum("tons")).alias("avg_quality_grade"),
        )
        .filter("logs > 0 OR grain = 'company'")
    )
    return totals.select("grain", *levels, "logs", "mines", "tons", "avg_quality_grade")


def shift_comparison(logs: DataFrame) -> DataFrame:
    """Compare day and night log counts and mean tons per mine and month, excluding null tons."""
    tons = clamp_negative("tons_extracted")
    shift = _shift()
    return (
        logs.filter(isnotnull("tons_extracted"))
        .groupBy("mine_id", month_key("log_date").alias("month"))
        .agg(
            *(count_if(shift == name).alias(f"{name}_logs") for name in SHIFTS),
            count_if(~shift.isin(*SHIFTS)).alias("other_logs"),
            *(
                mean_if(tons, shift == name).alias(f"{name}_mean_tons")
                for name in SHIFTS
            ),
        )
        .withColumn("night_to_day", try_divide("night_mean_tons", "day_mean_tons"))
    )


def find_shift_log_problems(logs: DataFrame) -> DataFrame:
    """Find missing or duplicate day and night shift logs between each mine's first and last log."""
    count_aggs = [count_if(_shift() == name).alias(name) for name in SHIFTS]
    daily_counts = logs.groupBy("mine_id", col("log_date").alias("date")).agg(
        *count_aggs
    )
    return (
        fill_date_gaps(daily_counts, "mine_id")
        .unpivot(["mine_id", "date", "is_gap"], list(SHIFTS), "shift", "logs")
        .selectExpr("mine_id", "date", "shift", "IF(is_gap, 0, logs) AS logs")
        .filter("logs != 1")
        .selectExpr("*", "IF(logs = 0, 'missing', 'repeated') AS problem")
    )


def top_mines(logs: DataFrame, mines: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's top mines by tonnage, with their share of the monthly total.

    Tons are rounded to two decimals to match the logs' precision. Ties are broken by smallest id.
    """
    monthly_tons = (
        mine_months(logs).withColumn("tons", F.round("tons", 2)).filter("tons > 0")
    )
    totals = monthly_tons.groupBy("month").agg(F.sum("tons").alias("all_tons"))
    return (
        first_rows(monthly_tons, ["month"], [desc("tons"), "mine_id"], top_n)
        .join(totals, "month")
        .join(mines, "mine_id", "left")
        .selectExpr(
            "month", "place", "mine_id", "mine_name", "tons", "tons / all_tons AS share"
        )
    )


def monthly_growth(logs: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year tonnage ratios per mine, where available."""
    month_window = Window.partitionBy("mine_id").orderBy(month_index("month"))

    def ratio_to_prior(months_ago: int) -> Column:
        prior_tons = F.max("tons").over(
            month_window.rangeBetween(-months_ago, -months_ago)
        )
        return try_divide("tons", prior_tons)

    return mine_months(logs).select(
        "mine_id",
        "month",
        "tons",
        ratio_to_prior(1).alias("to_previous_month"),
        ratio_to_prior(12).alias("to_previous_year"),
    )


def rolling_production(mine_tons: DataFrame) -> DataFrame:
    """Add 7- and 30-day rolling means and MTD and YTD totals. Missing days are not zero-filled."""
    # Repartition by mine once so that all four windows share a single shuffle.
    return mine_tons.repartition("mine_id").withColumns(
        {
            "mean_7d": avg("tons").over(calendar_range_window("mine_id", -6, 0)),
            "mean_30d": avg("tons").over(calendar_range_window("mine_id", -29, 0)),
            "month_to_date": F.sum("tons").over(
                date_ordered_window("mine_id", month_key("date"))
            ),
            "year_to_date": F.sum("tons").over(
                date_ordered_window("mine_id", year("date"))
            ),
        }
    )


def grade_tonnage_curve(
    logs: DataFrame, cutoffs: Sequence[float] = GRADE_CUTOFFS
) -> DataFrame:
    """Compute each mine's graded tons at or above each cutoff, with their share and mean grade."""

    def build_curve_point(cutoff: float) -> Column:
        tons = when(col("quality_grade") >= cutoff, col("tons_extracted"))
        return struct(
            lit(float(cutoff)).alias("cutoff"),
            coalesce(F.sum(tons), lit(0.0)).alias("tons"),
            weighted_mean("quality_grade", tons).alias("avg_quality_grade"),
        )

    curve = array(*map(build_curve_point, cutoffs))
    return (
        logs.filter("tons_extracted > 0 AND quality_grade IS NOT NULL")
        .groupBy("mine_id")
        .agg(F.sum("tons_extracted").alias("all_tons"), curve.alias("curve"))
        .select("mine_id", "all_tons", inline("curve"))
        .selectExpr(
            "mine_id", "cutoff", "tons", "tons / all_tons AS share", "avg_quality_grade"
        )
    )


def negative_tonnage(logs: DataFrame) -> DataFrame:
    """Report log counts, affected days and tons for each mine-month with negative tonnage logs."""
    is_negative = col("tons_extracted") < 0
    # Use a day-of-month bitmask to count distinct days without a second shuffle.
    day_bit = when(is_negative, expr("shiftleft(1L, day(log_date))"))
    return (
        logs.groupBy("mine_id", month_key("log_date").alias("month"))
        .agg(
            count("*").alias("logs"),
            count_if(is_negative).alias("negative_logs"),
            (count_if(is_negative) / count("*")).alias("negative_share"),
            bit_count(bit_or(day_bit)).cast("bigint").alias("anomaly_days"),
            sum_if("tons_extracted", is_negative).alias("negative_tons"),
            F.sum(clamp_negative("tons_extracted")).alias("clamped_tons"),
        )
        .filter("negative_logs > 0")
    )


def production_by_status(mine_days: DataFrame, staged_mines: DataFrame) -> DataFrame:
    """Aggregate logs, days and tons by mine and its last known status as of each day.

    The as-of lookup unions snapshots and production into one timeline per mine and forward-fills
    the latest snapshot, instead of joining every day to every earlier snapshot. The status is
    null before a mine's first snapshot.
    """
    snapshots = staged_mines.groupBy(
        "mine_id", calendar_date("ingested_at").alias("date")
    ).agg(F.max(struct("load_version", "operational_status")).alias("snapshot"))
    latest_snapshot = F.max("snapshot").over(date_ordered_window("mine_id"))
    return (
        mine_days.unionByName(snapshots, allowMissingColumns=True)
        .withColumn("operational_status", latest_snapshot["operational_status"])
        .filter(isnotnull("logs"))
        .groupBy("mine_id", "operational_status")
        .agg(
            F.sum("logs").alias("logs"),
            count("*").alias("days"),
            F.sum("total_tons_extracted").alias("tons"),
        )
    )


def detect_level_shifts(mine_tons: DataFrame) -> DataFrame:
    """Split each mine's history into periods of distinct mean output using binary segmentation."""
    valid_df = repartition_by_keys(mine_tons.filter(is_finite("tons")), "mine_id")
    output_schema = "start_date date, end_date date, days bigint, mean_tons double"
    return solve_per_series(
        valid_df, ["mine_id"], ["date", "tons"], _find_segments, output_schema
    )


def _find_segments(dates: np.ndarray, tons: np.ndarray) -> Iterator[dict]:
    min_gain = (
        MIN_COST_REDUCTION * len(tons) * tons.var() if np.ptp(tons) > 0 else np.inf
    )
    pending = [(0, len(tons))]
    while pending:
        start, end = pending.pop()
        segment, size = tons[start:end], end - start
        splits = np.arange(MIN_SEGMENT_DAYS, size - MIN_SEGMENT_DAYS + 1)
        gains = (
            np.cumsum(segment - segment.mean())[splits - 1] ** 2
            * size
            / (splits * (size - splits))
        )
        if gains.size and gains.max() > min_gain:
            # Choose the earliest split among those tied within floating-point tolerance.
            best_split = start + splits[np.argmax(gains >= gains.max() * (1 - 1e-12))]
            pending += [(start, best_split), (best_split, end)]
        else:
            yield {
                "start_date": dates[start].item(),
                "end_date": dates[end - 1].item(),
                "days": size,
                "mean_tons": segment.mean(),
            }


def _shift() -> Column:
    """Normalize ``shift`` by trimming spaces and lowercasing the ASCII letters in ``SHIFTS``."""
    letters = "".join(sorted(set("".join(SHIFTS))))
    return translate(trim("shift"), letters.upper(), letters)
