"""Predict the probability that an operating machine enters maintenance the next day.

Worn machines consume more fuel for a few days before they stop, so the main feature is the
increase in daily fuel consumption over the machine's own recent baseline.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    exp,
    expr,
    isnull,
    lag,
    lead,
    lit,
    log,
    log1p,
    when,
)

from siteops.functions.dates import calendar_date
from siteops.functions.measures import is_finite
from siteops.operators.daily import date_ordered_window, calendar_range_window
from siteops.settings import ACTIVE, IDLE, MAINTENANCE
from siteops.storage.scratch import materialize

FEATURES = (
    "fuel_rise",
    "previous_fuel_rise",
    "service_age",
    "never_serviced",
    "active_share",
)

BASELINE_DAYS = 28

# Larger deviations of daily log fuel consumption from baseline indicate a meter fault, not wear.
_MAX_RISE = 0.3
_RIDGE = 1e-3


def maintenance_cases(readings: DataFrame) -> DataFrame:
    """Build features and the ``maintenance_next_day`` label for machine-days with a known outcome.

    Each example is a day without maintenance followed by a day with readings. Its features use
    no data from later dates.
    """
    fuel = col("fuel_consumption")
    running_statuses = (ACTIVE, IDLE)
    log_fuel = {
        status: when(
            (col("status") == status) & (fuel > 0) & is_finite(fuel), log(fuel)
        )
        for status in running_statuses
    }
    daily_stats = readings.groupBy(
        "equipment_id", calendar_date("read_at").alias("date")
    ).agg(
        expr(f"bool_or(status <=> '{MAINTENANCE}') AS serviced"),
        expr(f"avg(double(status <=> '{ACTIVE}')) AS active_share"),
        *(avg(value).alias(f"{status}_level") for status, value in log_fuel.items()),
        *(count(value).alias(f"{status}_count") for status, value in log_fuel.items()),
    )

    baseline_window = calendar_range_window("equipment_id", -BASELINE_DAYS, -1)
    rise_columns = {
        f"{status}_rise": col(f"{status}_level")
        - avg(f"{status}_level").over(baseline_window)
        for status in running_statuses
    }
    weighted_sum_sql = " + ".join(
        f"coalesce({s}_rise * {s}_count, 0D)" for s in running_statuses
    )
    weight_sql = " + ".join(
        f"IF({s}_rise IS NULL, 0, {s}_count)" for s in running_statuses
    )
    fuel_rise_sql = f"least(greatest(({weighted_sum_sql}) / (1 + {weight_sql}), -{_MAX_RISE}D), {_MAX_RISE}D)"

    history_window = date_ordered_window("equipment_id")
    last_service = F.max(when(col("serviced"), col("date"))).over(history_window)
    in_use_since = coalesce(last_service, F.min("date").over(history_window))
    window_columns = {
        "previous_fuel_rise": lag("fuel_rise", 1, 0.0).over(history_window),
        "service_age": log1p(datediff("date", in_use_since)),
        "never_serviced": isnull(last_service).cast("double"),
        "next_date": lead("date").over(history_window),
        "maintenance_next_day": lead("serviced").over(history_window),
    }
    return (
        daily_stats.withColumns(rise_columns)
        .withColumn("fuel_rise", expr(fuel_rise_sql))
        .withColumns(window_columns)
        .filter("NOT serviced AND next_date = date + 1")
        .select("equipment_id", "date", "maintenance_next_day", *FEATURES)
    )


def score_maintenance_risk(readings: DataFrame, score_from: date) -> DataFrame:
    """Train on examples before ``score_from`` and predict ``risk`` for those on or after it."""
    examples = materialize(maintenance_cases(readings))
    risk = _fit_risk_model(examples.filter(col("date") < score_from))
    scoring_set = examples.filter(col("date") >= score_from)
    return scoring_set.select(
        "equipment_id", "date", "maintenance_next_day", risk.alias("risk")
    )


def _fit_risk_model(examples: DataFrame) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression.

    Falls back to the smoothed base rate if either class is missing from the training data.
    """
    total, positives = examples.agg(
        count("*"), count_if("maintenance_next_day")
    ).first()
    if not 0 < positives < total:
        return lit((positives + 1) / (total + 2))
    training_set = examples.select(
        array_to_vector(array(*FEATURES)).alias("features"),
        col("maintenance_next_day").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=_RIDGE, tol=1e-4, maxIter=50).fit(training_set)
    terms = [
        col(name) * float(weight) for name, weight in zip(FEATURES, model.coefficients)
    ]
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
