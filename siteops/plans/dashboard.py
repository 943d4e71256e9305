"""Build the data extract for the management dashboard."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, datediff, isnotnull, when

from siteops import tables
from siteops.analytics.rain import rain_bands
from siteops.functions.dates import iso_date, month_key
from siteops.functions.measures import weighted_mean
from siteops.operators.unions import union_with_label
from siteops.storage.table import TableSpec
from siteops.storage.warehouse import Warehouse

DASHBOARD = TableSpec("dashboard", "panels", ("panel", "label", "measure"))

HEADLINE_DAYS = 30


def refresh_dashboard(warehouse: Warehouse) -> DataFrame:
    """Rebuild the dashboard table from gold, as ``panel``, ``label``, ``measure`` and ``value``.

    The panels are 'headline' (the last 30 days and the previous 30), 'daily', 'monthly',
    'rain_bands' and 'outlook' (the forecast by month). They share one table so that readers never
    see a partial refresh. Rows with missing values are dropped.
    """
    daily_df = (
        warehouse.table(tables.DAILY_METRICS).read().drop("ingested_at", "version")
    )
    rainy_metrics_df = (
        warehouse.table(tables.MONTHLY_RAINY_METRICS)
        .read()
        .drop("ingested_at", "version")
    )
    forecast_df = warehouse.table(tables.COMPANY_FORECAST).read()

    age_days = datediff(daily_df.agg(F.max("date")).scalar(), "date")
    period = when(age_days < HEADLINE_DAYS, "latest").when(
        age_days < 2 * HEADLINE_DAYS, "previous"
    )
    recent_df = daily_df.withColumn("period", period).filter(isnotnull("period"))
    monthly_df = daily_df.groupBy(month_key("date").alias("month")).agg(
        *_period_aggregates()
    )
    outlook_df = (
        forecast_df.filter("label = 'predicted'")
        .groupBy(month_key("date").alias("month"))
        .agg(
            count("*").alias("days"),
            F.sum("total_production_daily").alias("predicted_tons"),
        )
    )
    panels = {
        "headline": recent_df.groupBy("period").agg(*_period_aggregates()),
        "daily": daily_df.withColumn("date", iso_date("date")),
        "monthly": monthly_df.join(rainy_metrics_df, "month", "left"),
        "rain_bands": rain_bands(daily_df),
        "outlook": outlook_df,
    }
    dashboard_df = union_with_label(
        "panel", {name: _unpivot_to_panel(df) for name, df in panels.items()}
    )
    return warehouse.replace(DASHBOARD, dashboard_df)


def _period_aggregates() -> list[Column]:
    return [
        count("*").alias("days"),
        F.sum("total_production_daily").alias("tons"),
        weighted_mean("average_quality_grade", "total_production_daily").alias(
            "quality_grade"
        ),
        avg("equipment_utilization").alias("utilization"),
        avg("equipment_avg_fuel_consumption").alias("fuel_consumption"),
        F.sum("precipitation_sum").alias("rain"),
    ]


def _unpivot_to_panel(report_df: DataFrame) -> DataFrame:
    """Unpivot a report to one row per label and measure, using its first column as the label."""
    label_col, *measure_cols = report_df.columns
    numeric_cols = [col(name).cast("double") for name in measure_cols]
    labelled_df = report_df.select(
        col(label_col).cast("string").alias("label"), *numeric_cols
    )
    return labelled_df.unpivot("label", measure_cols, "measure", "value").dropna()
