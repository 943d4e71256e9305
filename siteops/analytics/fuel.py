"""Fuel reports and meter fault detection. ``fuel_consumption`` is a rate, in litres per hour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    isnotnull,
    percentile_approx,
    try_divide,
    when,
)

from siteops.analytics.fleet import with_hold_durations
from siteops.functions.dates import calendar_date, to_hours, month_key
from siteops.functions.measures import clamp_negative, sum_if
from siteops.operators.cusum import BLOCK_ROWS, cusum_alarms
from siteops.operators.joins import salted_join
from siteops.operators.medians import with_median_deviation
from siteops.operators.ranking import first_rows
from siteops.operators.sequences import find_runs
from siteops.operators.slices import SLICE_COLUMN, with_slices
from siteops.settings import ACTIVE, IDLE
from siteops.storage.scratch import materialize

MIN_STUCK_READINGS = 6

# Iglewicz-Hoaglin modified z-score parameters, and the minimum group size for a reliable score.
MAD_TO_SIGMA = 1.4826
OUTLIER_SCORE = 3.5
MIN_GROUP_READINGS = 30

# The baseline is the mean of a machine's first readings. Consumption above 110% of it counts as
# drift, and an alarm is raised when the cumulative excess reaches the baseline.
BASELINE_READINGS = 20
DRIFT_ALLOWANCE = 1.1
DRIFT_LIMIT = 1.0

PERCENTILES = (50, 90, 99)
_QUANTILE_ACCURACY = 2000


def fuel_per_ton(readings: DataFrame, logs: DataFrame) -> DataFrame:
    """Compute fleet litres, tons and litres per ton for each day with fuel or production data."""
    daily_fuel = (
        _with_litres(readings)
        .groupBy(calendar_date("read_at").alias("date"))
        .agg(F.sum("litres").alias("fuel_litres"))
    )
    daily_tons = logs.groupBy(col("log_date").alias("date")).agg(
        F.sum(clamp_negative("tons_extracted")).alias("tons")
    )
    daily_totals = daily_fuel.join(daily_tons, "date", "full")
    return daily_totals.withColumn("litres_per_ton", try_divide("fuel_litres", "tons"))


def idle_fuel_ranking(readings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's top machines by idle litres, with the idle share of their total fuel."""
    usage = (
        _with_litres(readings)
        .groupBy(month_key("read_at").alias("month"), "equipment_id")
        .agg(
            sum_if("litres", col("status") == IDLE).alias("idle_litres"),
            F.sum("litres").alias("litres"),
        )
        .filter("idle_litres > 0")
    )
    return first_rows(
        usage, ["month"], [desc("idle_litres"), "equipment_id"], top_n
    ).selectExpr(
        "month",
        "place",
        "equipment_id",
        "idle_litres",
        "idle_litres / litres AS idle_share",
    )


def monthly_fuel_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate monthly fuel consumption percentiles of active machines, within 0.05% rank error."""
    fractions = [percent / 100 for percent in PERCENTILES]
    quantiles = percentile_approx("fuel_consumption", fractions, _QUANTILE_ACCURACY)
    return (
        readings.filter((col("status") == ACTIVE) & isnotnull("fuel_consumption"))
        .groupBy(month_key("read_at").alias("month"))
        .agg(
            count("*").alias("readings"),
            *(
                quantiles[i].alias(f"fuel_p{percent}")
                for i, percent in enumerate(PERCENTILES)
            ),
        )
    )


def find_stuck_meters(readings: DataFrame) -> DataFrame:
    """Find runs of six or more consecutive readings per machine with the same positive fuel rate."""
    runs = find_runs(readings, "equipment_id", "read_at", same=["fuel_consumption"])
    return runs.filter(f"fuel_consumption > 0 AND readings >= {MIN_STUCK_READINGS}")


def find_fuel_outliers(readings: DataFrame) -> DataFrame:
    """Find outlier readings per machine and status using the median absolute deviation (MAD).

    Unlike the mean and standard deviation, the median and MAD are robust to the outliers themselves.
    """
    columns = ["equipment_id", "read_at", "status", "fuel_consumption"]
    valid_df = readings.select(columns).dropna()
    return (
        with_median_deviation(
            valid_df, ["equipment_id", "status"], "fuel_consumption", ["read_at"]
        )
        .filter(col("size") >= MIN_GROUP_READINGS)
        .selectExpr(
            *columns,
            "median AS median_fuel",
            "mad",
            f"try_divide(fuel_consumption - median, {MAD_TO_SIGMA}D * mad) AS score",
        )
        .filter(F.abs("score") > OUTLIER_SCORE)
    )


def detect_fuel_drift(readings: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Return CUSUM alarms where an active machine's fuel consumption drifts above its baseline.

    Small excesses accumulate over consecutive readings, which detects wear long before any single
    reading looks anomalous. Later readings never change earlier alarms.
    """
    columns = ["equipment_id", "read_at", SLICE_COLUMN]
    is_active_with_fuel = (col("status") == ACTIVE) & (col("fuel_consumption") > 0)
    sliced_df = with_slices(
        readings.filter(is_active_with_fuel), "equipment_id", "read_at"
    )
    active_df = materialize(sliced_df.select(*columns, "fuel_consumption"))
    baselines = materialize(
        first_rows(active_df, ["equipment_id"], ["read_at"], BASELINE_READINGS)
        .groupBy("equipment_id")
        .agg(
            avg("fuel_consumption").alias("baseline"),
            F.max("read_at").alias("baseline_until"),
        )
    )
    excess = col("fuel_consumption") / col("baseline") - DRIFT_ALLOWANCE
    excess_df = (
        salted_join(active_df, baselines, ["equipment_id"], ["read_at"])
        .filter("read_at > baseline_until")
        .select(*columns, "baseline", excess.alias("surplus"))
    )
    alarms = cusum_alarms(
        excess_df, "equipment_id", "read_at", "surplus", DRIFT_LIMIT, block_rows
    )
    return alarms.drop(SLICE_COLUMN, "surplus")


def _with_litres(readings: DataFrame) -> DataFrame:
    """Add the ``litres`` consumed over each reading's hold duration, or null for negative rates."""
    rate = col("fuel_consumption")
    return with_hold_durations(readings).withColumn(
        "litres", when(rate >= 0, rate * to_hours("held"))
    )
