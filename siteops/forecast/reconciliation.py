"""Hierarchical reconciliation of mine, site and company forecasts.

Each level is fitted independently, so the base forecasts don't add up. Weighted least squares
finds the closest coherent forecasts, with larger adjustments for those with higher variance.
Because the hierarchy is a tree, this needs no matrix operations, only a bottom-up aggregation
pass and a top-down adjustment pass.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, datediff, expr, lit, struct

from siteops.forecast.additive import AdditiveModel
from siteops.operators.parallelism import repartition_by_keys
from siteops.operators.unions import union_by_name, union_with_label
from siteops.storage.scratch import materialize

RECONCILED_DAYS = 90

# A mine with no logs for more than this many days is marked dormant and assumed to stay dormant.
DORMANT_DAYS = 30

_MODEL = AdditiveModel(("grain", "site", "mine_id"), "tons", ("rain",))

# Prediction error variance of a linear extrapolation. Noise is floored at 5% of the peak,
# since a very short history fits perfectly and would otherwise get the highest weight.
_VARIANCE_SQL = """
    pow(greatest(noise, 0.05 * peak), 2)
    * (1 + (1 + 12 * pow((unix_date(date) - first_day) / span_days - 0.5, 2)) / fitted_days)"""


def build_base_forecasts(
    series_df: DataFrame,
    weather_df: DataFrame,
    today: date,
    days: int = RECONCILED_DAYS,
) -> DataFrame:
    """Forecast every fitted mine, every site and the company for ``days`` days after ``today``.

    The result has ``grain``, ``site``, ``mine_id``, ``date``, ``base_tons`` and its ``variance``.
    Unknown mines are grouped under a null site. Missing rain is imputed with the series mean (or
    0), so mines without weather data still count toward totals. Dormant series get 0 tons and
    zero variance. Logs dated after ``today`` are used at mine level but excluded from totals.
    """
    mines = series_df.select(
        lit("mine").alias("grain"), "site", "mine_id", "date", "tons", "rain"
    )
    mines = materialize(mines)
    actuals = mines.filter(col("date") <= today)
    sites = actuals.groupBy("site", "date").agg(
        lit("site").alias("grain"),
        F.sum("tons").alias("tons"),
        F.max("rain").alias("rain"),
    )
    company_rain = weather_df.select("date", col("precipitation_sum").alias("rain"))
    company = (
        actuals.groupBy("date")
        .agg(lit("company").alias("grain"), F.sum("tons").alias("tons"))
        .join(company_rain, "date", "left")
    )
    history = repartition_by_keys(union_by_name([mines, sites, company]), *_MODEL.keys)
    mean_rain = avg("rain").over(Window.partitionBy(*_MODEL.keys))
    history = history.withColumn("rain", coalesce("rain", mean_rain, lit(0.0)))

    models = materialize(_MODEL.fit(history))
    # Measure inactivity against the latest log date so a delayed load doesn't mark mines dormant.
    is_dormant = (
        datediff(actuals.agg(F.max("date")).scalar(), "last_date") > DORMANT_DAYS
    )
    flagged_models = models.withColumn("dormant", is_dormant).withColumn(
        "last_date", lit(today)
    )
    return _MODEL.forecast(flagged_models, days).selectExpr(
        *_MODEL.keys,
        "date",
        "IF(dormant, 0D, predicted) AS base_tons",
        f"IF(dormant, 0D, {_VARIANCE_SQL}) AS variance",
    )


def reconcile(forecast_df: DataFrame) -> DataFrame:
    """Add ``reconciled_tons`` to ``build_base_forecasts`` output so each level sums to the next.

    Every site or company total with mines below it gets a row, with null ``base_tons`` if it has
    no base forecast. ``is_dormant`` flags dormant mines and totals whose mines are all dormant.
    """
    # Wrap the site in a struct to make the join key null-safe.
    nodes = forecast_df.withColumn("branch", struct("site")).drop("site")

    def get_level(grain: str, *columns: str) -> DataFrame:
        return nodes.filter(col("grain") == grain).select(
            *columns, "base_tons", "variance"
        )

    mines = get_level("mine", "branch", "date", "mine_id").withColumn(
        "estimate", col("base_tons")
    )
    sites = _pool_bottom_up(
        mines, get_level("site", "branch", "date"), ["branch", "date"]
    )
    company = _pool_bottom_up(sites, get_level("company", "date"), ["date"])

    company = company.withColumn("reconciled_tons", col("estimate"))
    sites = _allocate_top_down(company, sites, ["date"])
    mines = _allocate_top_down(sites, mines, ["branch", "date"])

    levels = union_with_label(
        "grain", {"mine": mines, "site": sites, "company": company}
    )
    tons_cols = "base_tons", "reconciled_tons"
    is_dormant_sql = "variance = 0 AS is_dormant"
    return levels.selectExpr(
        "grain", "branch.site", "mine_id", "date", *tons_cols, is_dormant_sql
    )


def _pool_bottom_up(
    child_df: DataFrame, parent_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Combine each parent's forecast with its children's sum by inverse-variance weighting."""
    child_totals = child_df.groupBy(keys).agg(
        F.sum("estimate").alias("child_tons"), F.sum("variance").alias("child_variance")
    )
    weight_sql = "IF(variance > 0, child_variance / (child_variance + variance), 0D) AS own_weight"
    return (
        child_totals.join(parent_df, keys, "left")
        .selectExpr(*child_totals.columns, "base_tons", weight_sql)
        .selectExpr(
            *child_totals.columns,
            "base_tons",
            "child_tons + coalesce(own_weight * (base_tons - child_tons), 0D) AS estimate",
            "child_variance * (1 - own_weight) AS variance",
        )
    )


def _allocate_top_down(
    parent_df: DataFrame, child_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Allocate the difference between a parent and its children's sum in proportion to variance."""
    gap_sql = (
        "coalesce(try_divide(reconciled_tons - child_tons, child_variance), 0D) AS gap"
    )
    gaps_df = parent_df.selectExpr(*keys, gap_sql)
    reconciled_tons = expr("estimate + gap * variance")
    return (
        child_df.join(gaps_df, keys)
        .withColumn("reconciled_tons", reconciled_tons)
        .drop("gap")
    )
