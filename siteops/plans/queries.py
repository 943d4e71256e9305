"""End-to-end jobs that run on a directory of source and staging tables.

Tables are written to ``warehouse_dir``, or to a new directory in the cluster's shared storage.
"""

from contextlib import suppress
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from siteops import tables
from siteops.clock import FIXED_CLOCK, Clock
from siteops.concurrency import run_concurrently
from siteops.forecast.production import publish_company_forecast
from siteops.ingest.staging import (
    NIGHTLY_STAGING,
    adopt_history,
    append_history,
    filter_loaded_before,
    staging_schema,
)
from siteops.models import bronze, silver
from siteops.operators.unions import union_with_label
from siteops.plans.build import (
    Refresh,
    build_layers,
    summarize_layers,
    summarize_months,
)
from siteops.plans.compaction import compact_readings
from siteops.plans.dashboard import refresh_dashboard
from siteops.plans.deletions import apply_deletions
from siteops.plans.incremental import MachineDays, MineDays
from siteops.plans.nightly import (
    load_sources,
    publish_night,
    recorded_sources,
    run_nightly,
)
from siteops.plans.steps import RunStopped
from siteops.plans.updates import update_mine_production
from siteops.sources.parquet import read_table
from siteops.storage.table import TableSpec, partition_by_month
from siteops.storage.warehouse import Warehouse

MINE_TOTALS = TableSpec(
    "silver", "mine_totals", ("date", "mine_id"), partition_by_month("date")
)

THREE_NIGHTS = Clock(datetime(2024, 6, 24)), Clock(datetime(2024, 7, 2)), FIXED_CLOCK

# Compares the daily metrics stored by the last build with live values from the bronze views.
LIVE_VS_STORED = """
    WITH stored_production AS (
        SELECT date, sum(total_tons_extracted) AS stored_tons
        FROM silver_daily_mine_production GROUP BY date),
    stored_fleet AS (
        SELECT date, sum(total_count) AS stored_readings FROM silver_daily_equipment GROUP BY date),
    stored_weather AS (SELECT date, precipitation_sum AS stored_rain FROM silver_daily_weather),
    live_mine_days AS (
        SELECT log_date AS date, mine_id, count(*) AS logs,
               sum(IF(tons_extracted < 0, 0D, tons_extracted)) AS tons
        FROM bronze_production_logs GROUP BY log_date, mine_id),
    live_production AS (
        SELECT date, sum(tons) AS live_tons, sum(IF(m.mine_id IS NULL, logs, 0)) AS unknown_logs
        FROM live_mine_days d LEFT JOIN bronze_mines m ON m.mine_id = d.mine_id GROUP BY date),
    live_fleet AS (
        SELECT CAST(read_at AS date) AS date, count(*) AS live_readings
        FROM bronze_equipment_sensors GROUP BY 1),
    live_weather AS (
        SELECT try_cast(left(time_text, 10) AS date) AS date, sum(precipitation_sum) AS live_rain
        FROM bronze_weather WHERE time_text RLIKE '^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}' GROUP BY 1)
    SELECT date, stored_tons, live_tons, stored_readings, live_readings, stored_rain, live_rain,
           coalesce(unknown_logs, 0) AS unknown_mine_logs
    FROM stored_production
    FULL JOIN live_production USING (date)
    FULL JOIN stored_fleet USING (date)
    FULL JOIN live_fleet USING (date)
    FULL JOIN stored_weather USING (date)
    FULL JOIN live_weather USING (date)
    WHERE date IS NOT NULL"""


def daily_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    clock: Clock = FIXED_CLOCK,
    strict: bool = False,
) -> DataFrame:
    """Run the nightly job on top of the staged history, and return the daily metrics."""
    warehouse = _init_warehouse_from_history(spark, data_dir, warehouse_dir)
    return run_nightly(
        recorded_sources(spark, data_dir), warehouse, clock, strict
    ).drop("version")


def daily_run_restart(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    clock: Clock = FIXED_CLOCK,
) -> DataFrame:
    """Simulate recovery: interrupt the nightly job twice, complete it and return row counts.

    Attempts share only the state in the warehouse directory. ``fresh_rows`` counts the rows
    ingested by this nightly run.
    """
    warehouse_path = _init_warehouse_from_history(spark, data_dir, warehouse_dir).folder
    sources = recorded_sources(spark, data_dir)
    for step in ("load_sensors", tables.DAILY_MINE_PRODUCTION.name):
        with suppress(RunStopped):
            run_nightly(
                sources, Warehouse(spark, warehouse_path), clock, stop_after=step
            )

    warehouse = Warehouse(spark, warehouse_path)
    run_nightly(sources, warehouse, clock)
    fresh_count = count_if(col("ingested_at") == clock.ingested_at())
    return summarize_layers(warehouse, fresh_count.alias("fresh_rows")).drop("layer")


def consecutive_nightly_runs(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    clocks: tuple[Clock, Clock, Clock] = THREE_NIGHTS,
) -> DataFrame:
    """Run three nightly jobs on one warehouse, summarizing the built tables by month after each.

    The first run loads the history staged before it, the second loads the rest, and the third
    loads the sources. Runs share only the state in the warehouse directory.
    """
    warehouse_path, (first_clock, second_clock, third_clock) = (
        Warehouse(spark, warehouse_dir).folder,
        clocks,
    )
    history = {spec: read_table(spark, data_dir, spec.name) for spec in NIGHTLY_STAGING}

    def run_from_history(clock: Clock, condition: Column) -> DataFrame:
        warehouse = Warehouse(spark, warehouse_path)
        loads = [(spec, staged.filter(condition)) for spec, staged in history.items()]
        run_concurrently(
            spark, [partial(append_history, warehouse, *load) for load in loads]
        )
        publish_night(warehouse, clock)
        return summarize_months(warehouse)

    in_first_run = col("ingested_at") < first_clock.ingested_at()
    summaries = {
        1: run_from_history(first_clock, in_first_run),
        2: run_from_history(second_clock, ~in_first_run),
    }
    run_nightly(
        recorded_sources(spark, data_dir), Warehouse(spark, warehouse_path), third_clock
    )
    return union_with_label(
        "night", {**summaries, 3: summarize_months(Warehouse(spark, warehouse_path))}
    )


def warehouse_sql_query(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    statement: str = LIVE_VS_STORED,
    clock: Clock = FIXED_CLOCK,
) -> DataFrame:
    """Run a SELECT on a warehouse; by default, compare live metrics with the last build's.

    An existing warehouse is not modified. Otherwise one is built from the staged history, and the
    sources are then loaded without a rebuild.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.layers():
        adopt_history(warehouse, data_dir)
        build_layers(warehouse, clock)
        load_sources(recorded_sources(spark, data_dir), warehouse, clock)
    return Warehouse(spark, warehouse.folder).sql(statement)


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    clock: Clock = FIXED_CLOCK,
    refresh: Refresh = Refresh.UPSERT,
) -> DataFrame:
    """Build bronze, silver and gold from staging, and summarize the published tables."""
    warehouse = _init_warehouse_from_history(spark, data_dir, warehouse_dir)
    build_layers(warehouse, clock, refresh)
    return summarize_layers(warehouse, F.max("ingested_at").alias("newest_ingested_at"))


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    clock: Clock = FIXED_CLOCK,
) -> DataFrame:
    """Build the gold tables and the forecast, then refresh the dashboard panels from them."""
    warehouse = _init_warehouse_from_history(spark, data_dir, warehouse_dir)
    build_layers(warehouse, clock)
    publish_company_forecast(
        warehouse.table(tables.DAILY_METRICS).read(), warehouse, clock
    )
    return refresh_dashboard(warehouse)


def compact_sensor_staging(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rewrite sensor staging sorted and deduplicated, and return counts per month."""
    staged = read_table(spark, data_dir, "equipment_sensors")
    return compact_readings(staged, Warehouse(spark, warehouse_dir))


def upsert_mine_production(
    spark: SparkSession, data_dir: str, first_run_at: datetime = datetime(2024, 1, 1)
) -> DataFrame:
    """Write the mine totals as of an earlier run, then upsert the current totals.

    ``outcome`` indicates whether each mine-day was inserted, replaced or kept. The upsert never
    deletes, so a day whose logs have all since been moved keeps its previous values.
    """
    staged = read_table(spark, data_dir, "production_logs")
    key = list(MINE_TOTALS.key)
    table = Warehouse(spark).table(MINE_TOTALS)

    def compute_totals(before: datetime | None) -> DataFrame:
        logs = bronze.current_logs(filter_loaded_before(staged, before))
        return silver.mine_days(logs).select(*key, *silver.PRODUCTION_MEASURES)

    table.upsert(compute_totals(first_run_at).withColumn("outcome", lit("kept")))
    existing = table.read().select(*key, lit("replaced").alias("outcome"))
    table.upsert(
        compute_totals(None).join(existing, key, "left").fillna({"outcome": "inserted"})
    )
    return table.read()


def incremental_mine_production(
    spark: SparkSession, data_dir: str, first_run_at: datetime = datetime(2024, 6, 1)
) -> DataFrame:
    """Build mine-days as of an earlier run, then apply new logs; ``touched`` flags recomputed rows."""
    staged = read_table(spark, data_dir, "production_logs")
    mine_days = MineDays(Warehouse(spark))
    mine_days.catch_up(staged, before=first_run_at)
    is_recomputed = (col("revision") > mine_days.table.last_batch()).alias("touched")
    mine_days.catch_up(staged)
    return mine_days.table.read().select(
        "date", "mine_id", *silver.PRODUCTION_MEASURES, is_recomputed
    )


def incremental_daily_equipment(
    spark: SparkSession, data_dir: str, first_run_at: datetime = datetime(2024, 6, 1)
) -> DataFrame:
    """Build machine-days as of an earlier run, then apply new readings and update filled fuel."""
    staged = read_table(spark, data_dir, "equipment_sensors")
    machine_days = MachineDays(Warehouse(spark))
    machine_days.catch_up(staged, before=first_run_at)
    machine_days.catch_up(staged)
    return machine_days.table.read().select(
        "date", "equipment_id", *silver.EQUIPMENT_MEASURES, "fuel_date"
    )


def apply_source_deletions(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    clock: Clock = FIXED_CLOCK,
) -> DataFrame:
    """Propagate log deletions from the source, and return the resulting state of each mine-day.

    A mine-day with no remaining logs is removed from the stored table, so its measures are null.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    daily_spec = tables.DAILY_MINE_PRODUCTION
    adopt_history(warehouse, data_dir, tables.STAGED_LOGS)
    warehouse.table(tables.STAGED_MINES).create_if_absent(
        staging_schema(tables.STAGED_MINES)
    )
    update_mine_production(warehouse, clock, Refresh.UPSERT)
    key = list(daily_spec.key)
    original_keys = warehouse.read(*daily_spec.address).select(key)
    deleted_logs = apply_deletions(
        read_table(spark, data_dir, "source_logs"), warehouse, clock
    )

    def count_by_mine_day(logs: DataFrame, count_col: str) -> DataFrame:
        return logs.groupBy("log_date", "mine_id").count().toDF(*key, count_col)

    return (
        original_keys.join(count_by_mine_day(deleted_logs, "deleted_logs"), key, "left")
        .join(
            count_by_mine_day(
                warehouse.read("bronze", "production_logs"), "remaining_logs"
            ),
            key,
            "left",
        )
        .fillna(0, ["deleted_logs", "remaining_logs"])
        .join(
            warehouse.read(*daily_spec.address).select(
                *key, *silver.PRODUCTION_MEASURES
            ),
            key,
            "left",
        )
    )


def _init_warehouse_from_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> Warehouse:
    warehouse = Warehouse(spark, warehouse_dir)
    adopt_history(warehouse, data_dir)
    return warehouse
