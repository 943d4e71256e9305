"""Impute missing fuel readings.

The model is multiplicative: the machine's baseline rate for the reading's state, times its ratio
of observed to baseline consumption over a centered three-day window. With few readings in a state,
the baseline shrinks toward the fleet rate for that state, scaled to the machine's size.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    map_from_entries,
    median,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from siteops.functions.dates import calendar_date
from siteops.functions.measures import clamp_negative, is_finite
from siteops.operators.daily import calendar_range_window
from siteops.settings import ACTIVE, IDLE, MAINTENANCE

# Any other status, including free text, maps to "other", so a machine-day has at most four groups.
STATES = (ACTIVE, IDLE, MAINTENANCE)
_CELL_KEY = ["date", "equipment_id", "state"]

# Prior weight of the fleet rate against a machine's own rate, as a pseudo-count of readings.
_FLEET_WEIGHT = 3

# Group rates that differ from the baseline by more than this factor are clipped as outliers.
_MAX_DRIFT = 1.3


def impute_fuel(readings: DataFrame, is_holdout: Column | None = None) -> DataFrame:
    """Return ``estimated_fuel`` for readings that have null fuel or match ``is_holdout``.

    Holdout values are excluded from fitting, so they can evaluate the model without leakage.
    The estimate is null only if there are no training readings at all.
    """
    fuel = col("fuel_consumption")
    state = when(col("status").isin(*STATES), col("status")).otherwise("other")
    flagged = readings.withColumns(
        {
            "date": calendar_date("read_at"),
            "state": state,
            "held_back": fuel.isNotNull()
            & (False if is_holdout is None else is_holdout),
        }
    )
    train_fuel = when(~col("held_back") & is_finite(fuel), clamp_negative(fuel))
    daily_rates = flagged.groupBy(_CELL_KEY).agg(
        avg(train_fuel).alias("rate"), count(train_fuel).alias("known")
    )
    return (
        flagged.filter("held_back OR fuel_consumption IS NULL")
        .join(_estimate_cells(daily_rates), _CELL_KEY, "left")
        .select(
            "equipment_id", "read_at", "held_back", "fuel_consumption", "estimated_fuel"
        )
    )


def _estimate_cells(daily_rates: DataFrame) -> DataFrame:
    state_medians = (
        daily_rates.groupBy("state")
        .agg(percentile_approx("rate", 0.5).alias("rate"))
        .dropna()
    )
    fleet_rates = state_medians.agg(
        map_from_entries(collect_list(struct("*")))
    ).scalar()

    machine_window = Window.partitionBy("equipment_id")
    state_window = Window.partitionBy("equipment_id", "state")
    rolling_window = calendar_range_window("equipment_id", -1, 1)

    def weighted_ratio(observed: str, expected: str, window: WindowSpec) -> Column:
        totals = [
            F.sum(expr(f"known * {rate}")).over(window) for rate in (observed, expected)
        ]
        return coalesce(try_divide(*totals), lit(1.0))

    baseline_sql = f"""
        (coalesce(own_rate * own_known, 0D) + {_FLEET_WEIGHT} * fleet_rate * size)
        / (own_known + {_FLEET_WEIGHT}) AS usual"""
    clipped_rate_sql = (
        f"least(greatest(rate, usual / {_MAX_DRIFT}D), usual * {_MAX_DRIFT}D)"
    )
    return (
        daily_rates.withColumn("fleet", fleet_rates)
        .selectExpr(
            "*", "coalesce(fleet[state], array_max(map_values(fleet))) AS fleet_rate"
        )
        .withColumn("size", weighted_ratio("rate", "fleet_rate", machine_window))
        .withColumn("own_rate", median("rate").over(state_window))
        .withColumn("own_known", F.sum("known").over(state_window))
        .selectExpr("*", baseline_sql)
        .select(
            *_CELL_KEY,
            (
                col("usual") * weighted_ratio(clipped_rate_sql, "usual", rolling_window)
            ).alias("estimated_fuel"),
        )
    )
