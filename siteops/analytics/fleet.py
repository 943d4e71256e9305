"""Fleet activity reports built from the current version of each sensor reading."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    equal_null,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    max_by,
    struct,
    try_divide,
    unix_date,
    xxhash64,
)

from siteops.functions.dates import (
    calendar_date,
    explode_date_range,
    to_hours,
    to_seconds,
    midnight,
)
from siteops.functions.measures import sum_if
from siteops.operators.daily import fill_date_gaps
from siteops.operators.ranking import first_rows
from siteops.operators.sequences import find_runs, with_next
from siteops.settings import ACTIVE, MAINTENANCE, MAX_READING_GAP

SAMPLE_SIZE = 100

# 2^14 buckets give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def with_hold_durations(readings: DataFrame, *lead_cols: str) -> DataFrame:
    """Add ``held``, the duration for which each reading is valid.

    A reading is valid until the machine's next one, capped at ``MAX_READING_GAP``. The last one
    has zero duration. The next reading's ``lead_cols`` are added as ``next_<name>``.
    """
    time_to_next = coalesce("next_read_at", "read_at") - col("read_at")
    with_next_df = with_next(readings, "equipment_id", "read_at", lead_cols)
    return with_next_df.withColumn("held", least(time_to_next, lit(MAX_READING_GAP)))


def get_status_episodes(readings: DataFrame) -> DataFrame:
    """Sessionize each machine's readings on status changes and gaps over ``MAX_READING_GAP``."""
    return find_runs(
        readings, "equipment_id", "read_at", same=["status"], max_gap=MAX_READING_GAP
    )


def find_outages(readings: DataFrame) -> DataFrame:
    """Find gaps longer than ``MAX_READING_GAP`` between a machine's consecutive readings."""
    gap = col("next_read_at") - col("read_at")
    return (
        with_next(readings, "equipment_id", "read_at", ["status"])
        .filter(gap > MAX_READING_GAP)
        .select(
            "equipment_id",
            col("read_at").alias("last_read_at"),
            "next_read_at",
            to_hours(gap).alias("gap_hours"),
            col("status").alias("status_before"),
            col("next_status").alias("status_after"),
        )
    )


def time_weighted_utilization(readings: DataFrame) -> DataFrame:
    """Compute daily utilisation per machine, time-weighted to avoid bias from uneven reporting."""
    duration = col("until") - col("since")
    return (
        _split_at_midnight(with_hold_durations(readings))
        .groupBy("equipment_id", "date")
        .agg(
            to_seconds(F.sum(duration)).alias("observed_seconds"),
            to_seconds(sum_if(duration, _has_status(ACTIVE))).alias("active_seconds"),
        )
        .fillna({"active_seconds": 0.0})
        .selectExpr("*", "active_seconds / observed_seconds AS utilization")
    )


def compute_reliability_metrics(readings: DataFrame) -> DataFrame:
    """Compute each machine's stop count, mean active hours between stops and mean stop duration.

    A stop is a run of maintenance readings, regardless of gaps, and is counted at its last reading.
    """
    is_stop_end = _has_status(MAINTENANCE) & ~equal_null("next_status", "status")
    return (
        with_hold_durations(readings, "status")
        .groupBy("equipment_id")
        .agg(
            count_if(is_stop_end).alias("stops"),
            to_hours(sum_if("held", _has_status(ACTIVE))).alias("active_hours"),
            to_hours(sum_if("held", _has_status(MAINTENANCE))).alias(
                "maintenance_hours"
            ),
        )
        .fillna({"active_hours": 0.0, "maintenance_hours": 0.0})
        .withColumn("hours_between_stops", try_divide("active_hours", "stops"))
        .withColumn("hours_per_stop", try_divide("maintenance_hours", "stops"))
    )


def peak_activity(readings: DataFrame) -> DataFrame:
    """Return each day's peak number of concurrently active machines and when it first occurred.

    Uses a running sum of +1 per interval start and -1 per end. To avoid sorting a whole day's
    events in one task, peaks are computed per minute, then offset by the earlier minutes' total.
    """
    deltas = (
        _split_at_midnight(with_hold_durations(readings).filter(_has_status(ACTIVE)))
        .selectExpr("date", "stack(2, since, 1, until, -1) AS (instant, change)")
        .filter("CAST(instant AS date) = date")
        .groupBy("date", "instant")
        .agg(F.sum("change").alias("change"))
        .filter("change != 0")
        .selectExpr("*", "hour(instant) * 60 + minute(instant) AS minute")
    )
    minute_window = Window.partitionBy("date", "minute").orderBy("instant")
    minute_stats = (
        deltas.withColumn("rise", F.sum("change").over(minute_window))
        .groupBy("date", "minute")
        .agg(F.sum("change").alias("net"), *_peak_aggregates("rise", "instant"))
    )
    offset = F.sum("net").over(Window.partitionBy("date").orderBy("minute")) - col(
        "net"
    )
    return (
        minute_stats.withColumn("working", offset + col("peak_machines"))
        .groupBy("date")
        .agg(*_peak_aggregates("working", "peak_at"))
    )


def build_machine_calendar(machine_days: DataFrame) -> DataFrame:
    """Expand filled machine-days to every date between each machine's first and last reading.

    Missing days get 0 readings and forward-filled fuel consumption, along with its age in days.
    """
    return fill_date_gaps(machine_days, "equipment_id").selectExpr(
        "equipment_id",
        "date",
        "IF(is_gap, 0, total_count) AS readings",
        "avg_fuel_consumption",
        "datediff(date, fuel_date) AS fuel_age_days",
    )


def estimate_active_machine_counts(readings: DataFrame) -> DataFrame:
    """Estimate daily, trailing 30-day and cumulative distinct counts of active machines.

    Readings are aggregated into one HyperLogLog sketch per day. Only the sketches, at most 16 kB
    each, are sorted and merged.
    """
    sketches = (
        readings.filter(_has_status(ACTIVE)).groupBy(
            calendar_date("read_at").alias("date")
        )
        # Hash first so that empty ids are counted; the sketch would otherwise skip them.
        .agg(hll_sketch_agg(xxhash64("equipment_id"), _SKETCH_BITS).alias("machines"))
    )

    def estimate_distinct(frame_start: int) -> Column:
        window = Window.orderBy(unix_date("date")).rangeBetween(frame_start, 0)
        return hll_sketch_estimate(hll_union_agg("machines").over(window))

    return sketches.select(
        "date",
        hll_sketch_estimate("machines").alias("machines_1d"),
        estimate_distinct(-29).alias("machines_30d"),
        estimate_distinct(Window.unboundedPreceding).alias("machines_to_date"),
    )


def sample_readings(
    readings: DataFrame, size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``size`` readings per machine, weighted by inverse sampling rate.

    Rows are selected by a hash of their key and the seed, so input order does not affect the sample.
    """
    sample_hash = xxhash64(lit(seed), "equipment_id", "read_at")
    counts = readings.groupBy("equipment_id").count()
    weight = greatest(col("count") / size, lit(1.0))
    return (
        first_rows(readings, ["equipment_id"], [sample_hash, "read_at"], size)
        .join(counts, "equipment_id")
        .select(
            "equipment_id",
            "read_at",
            "status",
            "fuel_consumption",
            weight.alias("weight"),
        )
    )


def _has_status(status: str) -> Column:
    return col("status") == status


def _split_at_midnight(intervals: DataFrame) -> DataFrame:
    """Split hold intervals into non-empty ``[since, until)`` segments, one per ``date``."""
    end = col("read_at") + col("held")
    return (
        intervals.withColumn(
            "date", explode_date_range(calendar_date("read_at"), calendar_date(end))
        )
        .withColumn("since", greatest("read_at", midnight("date")))
        .withColumn("until", least(end, midnight(date_add("date", 1))))
        .filter("since < until")
    )


def _peak_aggregates(count_col: str, timestamp_col: str) -> list[Column]:
    """Return aggregates for the peak count and its earliest timestamp within a single day."""
    tiebreaker = midnight(timestamp_col) - col(timestamp_col)
    return [
        F.max(count_col).alias("peak_machines"),
        max_by(timestamp_col, struct(count_col, tiebreaker)).alias("peak_at"),
    ]
