"""Exact medians for groups of any size. Keys and values must be non-null.

Spark's built-in ``median`` holds all of a group's distinct values in one task's memory, so it is
only used here for groups of bounded size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, median, percentile_approx

from siteops.operators.joins import salted_join
from siteops.storage.scratch import materialize

SKETCH_ACCURACY = 10_000

# Groups with more rows than this are never processed in a single task.
LARGE_GROUP_ROWS = 100_000


def with_median_deviation(
    df: DataFrame, keys: Sequence[str], value_col: str, salt_cols: Sequence[str]
) -> DataFrame:
    """Add the ``size``, ``median`` and median absolute deviation (``mad``) of each row's group.

    A small group is shuffled once and aggregated in one task. Large groups are materialized and
    scanned in several parallel passes, which need ``salt_cols`` to vary within a group.
    """
    df = materialize(df)
    sizes_df = df.groupBy(*keys).agg(count("*").alias("size"))
    large_groups_df = materialize(sizes_df.filter(col("size") > LARGE_GROUP_ROWS))
    small_result_df = _compute_mad_by_window(
        df.join(large_groups_df, list(keys), "left_anti"), keys, value_col
    )
    if large_groups_df.isEmpty():
        return small_result_df
    large_group_rows_df = materialize(df.join(large_groups_df, list(keys), "left_semi"))
    return small_result_df.unionByName(
        _compute_mad_multipass(
            large_group_rows_df, large_groups_df, keys, value_col, salt_cols
        )
    )


def _compute_mad_by_window(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    window = Window.partitionBy(*keys)
    group_stats = {
        "size": count("*").over(window),
        "median": median(value_col).over(window),
    }
    deviation = F.abs(col(value_col) - col("median"))
    return df.withColumns(group_stats).withColumn("mad", median(deviation).over(window))


def _compute_mad_multipass(
    df: DataFrame,
    sizes_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    salt_cols: Sequence[str],
) -> DataFrame:
    medians_df = materialize(
        exact_median(df, keys, col(value_col), salt_cols).join(sizes_df, list(keys))
    )
    deviation = F.abs(col(value_col) - col("median"))
    mad_df = exact_median(
        salted_join(df, medians_df, keys, salt_cols), keys, deviation, salt_cols
    )
    stats_df = materialize(
        medians_df.join(mad_df.withColumnRenamed("median", "mad"), list(keys))
    )
    return salted_join(df, stats_df, keys, salt_cols)


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: Column,
    salt_cols: Sequence[str],
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Return one row per group with its exact ``median``, computed in two distributed passes.

    A quantile sketch first finds bounds guaranteed to enclose the middle ranks. Clamping values to
    these bounds preserves the median and reduces a group's distinct values to a fraction of about
    ``8 / accuracy``. Cumulative counts of the sorted values then locate the median.
    """
    values_df = df.select(*keys, *salt_cols, value_col.alias("_value"))
    margin = 3 / accuracy
    sketch = percentile_approx("_value", [0.5 - margin, 0.5 + margin], accuracy)
    bounds_df = values_df.groupBy(*keys).agg(sketch.alias("_bounds"))
    value_counts_df = (
        salted_join(values_df, bounds_df, keys, salt_cols)
        .groupBy(
            *keys, expr("least(greatest(_value, _bounds[0]), _bounds[1]) AS _value")
        )
        .count()
    )

    window = Window.partitionBy(*keys)
    midpoint_offset = 2 * F.sum("count").over(window.orderBy("_value")) - F.sum(
        "count"
    ).over(window)
    lower_median = expr("min(_value) FILTER (WHERE _past_half >= 0)")
    upper_median = expr("min(_value) FILTER (WHERE _past_half > 0)")
    return (
        value_counts_df.withColumn("_past_half", midpoint_offset)
        .groupBy(*keys)
        .agg(((lower_median + upper_median) / 2).alias("median"))
    )
