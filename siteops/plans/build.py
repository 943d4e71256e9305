"""Transform job that builds bronze views, silver tables and gold tables from staging."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from siteops import tables
from siteops.clock import Clock
from siteops.functions.dates import month_key
from siteops.ingest.staging import NIGHTLY_STAGING, publish_current
from siteops.models import bronze, gold, silver
from siteops.operators.unions import union_with_label
from siteops.plans.steps import StepRunner
from siteops.plans.updates import (
    Refresh,
    update_daily_equipment,
    update_mine_production,
)
from siteops.storage.table import TableSpec
from siteops.storage.warehouse import Warehouse

# Maps each output table to the measure column summed in its monthly summary.
BUILT_TABLES = {
    tables.DAILY_MINE_PRODUCTION: "total_tons_extracted",
    tables.DAILY_EQUIPMENT: "avg_fuel_consumption",
    tables.DAILY_WEATHER: "precipitation_sum",
    tables.DAILY_METRICS: "total_production_daily",
    tables.MONTHLY_RAINY_METRICS: "rainy_days_production",
}


def open_warehouse(spark: SparkSession, path: str) -> Warehouse:
    """Open an existing warehouse and register all its tables and views for ``spark.sql``."""
    warehouse = Warehouse(spark, path)
    warehouse.attach()
    return warehouse


def build_layers(
    warehouse: Warehouse,
    clock: Clock,
    refresh_mode: Refresh = Refresh.UPSERT,
    runner: StepRunner | None = None,
) -> None:
    """Build each layer from its persisted upstream layer. Daily metrics are always overwritten."""
    runner = runner or StepRunner(warehouse.spark)

    def write_table(
        spec: TableSpec, df: DataFrame, overwrite: bool = refresh_mode != Refresh.UPSERT
    ) -> None:
        table = warehouse.table(spec)
        (table.replace if overwrite else table.upsert)(df)

    def read_table(spec: TableSpec) -> DataFrame:
        return warehouse.table(spec).read()

    for spec in NIGHTLY_STAGING:
        if warehouse.table(spec).exists():
            publish_current(warehouse, spec)
    weather_df = silver.daily_weather(bronze.WEATHER.read(warehouse), clock)
    daily_updates = {
        tables.DAILY_MINE_PRODUCTION: partial(
            update_mine_production, warehouse, clock, refresh_mode
        ),
        tables.DAILY_EQUIPMENT: partial(
            update_daily_equipment, warehouse, clock, refresh_mode
        ),
        tables.DAILY_WEATHER: partial(write_table, tables.DAILY_WEATHER, weather_df),
    }
    runner.run({spec.name: update for spec, update in daily_updates.items()})

    daily_production_df, daily_equipment_df, daily_weather_df = map(
        read_table, daily_updates
    )
    metrics_df = gold.daily_production_metrics(
        daily_weather_df, daily_production_df, daily_equipment_df, clock
    )
    runner.run(
        {
            tables.DAILY_METRICS.name: partial(
                write_table, tables.DAILY_METRICS, metrics_df, True
            )
        }
    )

    monthly_spec = tables.MONTHLY_RAINY_METRICS
    monthly_df = gold.monthly_rainy_metrics(read_table(tables.DAILY_METRICS), clock)
    runner.run({monthly_spec.name: partial(write_table, monthly_spec, monthly_df)})


def summarize_layers(warehouse: Warehouse, *aggregates: Column) -> DataFrame:
    """Return ``table_name``, ``layer``, ``row_count`` and aggregates per built view and table."""
    datasets = {
        f"bronze_{spec.name}": ("bronze", spec.name) for spec in NIGHTLY_STAGING
    }
    datasets |= {spec.name: (spec.layer, spec.name) for spec in BUILT_TABLES}
    row_count = count("*").alias("row_count")
    summaries = {
        label: warehouse.read(layer, name).agg(
            lit(layer).alias("layer"), row_count, *aggregates
        )
        for label, (layer, name) in datasets.items()
    }
    return union_with_label("table_name", summaries)


def summarize_months(warehouse: Warehouse) -> DataFrame:
    """Return each built table's current row count, latest ingestion and measure sum by month."""
    summaries = {}
    for spec, measure_col in BUILT_TABLES.items():
        df = warehouse.read(*spec.address)
        month = month_key("date").alias("month") if "date" in df.columns else "month"
        summaries[spec.name] = df.groupBy(month).agg(
            count("*").alias("row_count"),
            F.max("ingested_at").alias("newest_ingested_at"),
            F.sum(measure_col).alias("measure_sum"),
        )
    return union_with_label("table_name", summaries)
