"""Arithmetic on measures that may be missing or invalid. Missing values are null, never 0."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, isnotnull, lit, max_by, nanvl, try_divide, when

from siteops.functions.columns import ColumnOrName, as_column


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null. Spark orders NaN above all numbers, so it passes any lower bound."""
    return nanvl(value, lit(None))


def is_finite(value: ColumnOrName) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(value) < math.inf


def clamp_negative(value: ColumnOrName) -> Column:
    """Clamp negative values to 0. Unlike ``greatest``, this preserves nulls."""
    value = as_column(value)
    return when(value < 0, 0.0).otherwise(value)


def weighted_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Aggregate function: return ``sum(value * weight) / sum(weight)``.

    Weights of null values still count in the denominator, pulling the mean toward 0. This allows
    group means, weighted by each group's total weight, to be rolled up into the overall mean.
    """
    return try_divide(F.sum(as_column(value) * as_column(weight)), F.sum(weight))


def mean_if(value: ColumnOrName, condition: Column) -> Column:
    """Aggregate function: return the mean of rows matching the condition, or null if none do."""
    return avg(when(condition, as_column(value)))


def sum_if(value: ColumnOrName, condition: Column) -> Column:
    """Aggregate function: return the sum of rows matching the condition, or null if none do."""
    return F.sum(when(condition, as_column(value)))


def last_observed(value: ColumnOrName, order_by: ColumnOrName) -> Column:
    """Aggregate function: return the last non-null value, ordered by ``order_by``."""
    return max_by(value, when(isnotnull(value), as_column(order_by)))


def varies(value: ColumnOrName) -> Column:
    """Aggregate function: check whether values differ, without the rounding error of a variance."""
    return F.min(value) < F.max(value)
