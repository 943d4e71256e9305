"""Data quality checks on the published tables. Each check returns the rows that violate it."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from siteops import tables
from siteops.operators.unions import union_with_label
from siteops.storage.warehouse import Warehouse


class ChecksFailed(RuntimeError):
    """Raised in strict mode when checks find violations, after the report has been written."""


def utilization_out_of_range(daily_metrics: DataFrame) -> DataFrame:
    """Return days whose equipment utilization is outside [0, 1]. Null values pass."""
    is_out_of_range = ~col("equipment_utilization").between(0, 1)
    return daily_metrics.filter(is_out_of_range).select("date", "equipment_utilization")


def negative_production(daily_metrics: DataFrame) -> DataFrame:
    """Return days whose total production is negative. Zero and null values pass."""
    is_negative = col("total_production_daily") < 0
    return daily_metrics.filter(is_negative).select("date", "total_production_daily")


def mine_days_without_weather(
    mine_days: DataFrame, weather_days: DataFrame
) -> DataFrame:
    """Return mine-days that are missing from the daily metrics because their date has no weather."""
    return mine_days.select("date", "mine_id").join(weather_days, "date", "left_anti")


def unknown_mines(mine_days: DataFrame, mines: DataFrame) -> DataFrame:
    """Return mines that have logs but aren't in the mine table, and so are missing from site totals."""
    mine_totals = mine_days.groupBy("mine_id").agg(
        F.sum("logs").alias("logs"),
        F.sum("total_tons_extracted").alias("tons"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return mine_totals.join(mines, "mine_id", "left_anti")


def standard_checks(
    daily_metrics: DataFrame, mine_days: DataFrame, weather_days: DataFrame
) -> dict[str, DataFrame]:
    """Return the violations of each nightly check, keyed by check name."""
    return {
        "utilization_range": utilization_out_of_range(daily_metrics),
        "non_negative_production": negative_production(daily_metrics),
        "weather_coverage": mine_days_without_weather(mine_days, weather_days),
    }


def count_violations(checks: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per check, with ``check_name``, ``violations`` and ``passed``."""
    counts = {
        name: df.agg(count("*").alias("violations")) for name, df in checks.items()
    }
    return union_with_label("check_name", counts).withColumn(
        "passed", col("violations") == 0
    )


def publish_report(
    checks: Mapping[str, DataFrame], warehouse: Warehouse, strict: bool = False
) -> DataFrame:
    """Run all checks and write the report. In strict mode, raise afterwards if any failed."""
    report = warehouse.replace(tables.QUALITY_REPORT, count_violations(checks))
    if strict and (
        failed_checks := dict(report.filter("NOT passed").drop("passed").collect())
    ):
        raise ChecksFailed(f"data checks found violations: {failed_checks}")
    return report
