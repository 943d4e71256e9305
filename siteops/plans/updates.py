"""Incremental updates of the two large silver tables, at a cost that scales with the new data.

Each table checkpoints the staging revisions it reflects in the same commit as its rows. An update
reads the loads since that checkpoint, re-aggregates the affected days and rewrites only their
monthly partitions. It writes nothing without new loads, and is safe to rerun after a crash.
"""

from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit

from siteops import tables
from siteops.clock import Clock
from siteops.functions.dates import in_months
from siteops.models import bronze, silver
from siteops.plans.incremental import all_machine_days, changed_machine_days
from siteops.storage.scratch import materialize
from siteops.storage.table import Table, TableSpec
from siteops.storage.warehouse import Warehouse

_CHECKPOINT_KEY = "read_to"
_MINE_DAY_KEY = ["date", "mine_id"]
_MINE_NAME_COLUMNS = ["mine_id", "mine_code", "mine_name"]


class Refresh(StrEnum):
    """How a build refreshes the silver tables and the monthly table."""

    # Upsert the days affected by new loads. Keys no longer in the data keep their stored values.
    UPSERT = "upsert"
    # Like UPSERT, but also delete keys that the new loads leave without data.
    INCREMENTAL = "incremental"
    # Aggregate all of staging and overwrite the table, which removes every stale key.
    FULL = "full"


def update_daily_equipment(
    warehouse: Warehouse, clock: Clock, refresh: Refresh
) -> None:
    """Apply new readings, and propagate fuel changes to later forward-filled days."""
    table, staging_table = map(
        warehouse.table, (tables.DAILY_EQUIPMENT, tables.STAGED_SENSORS)
    )
    checkpoint = table.note(_CHECKPOINT_KEY)
    current_revisions = _get_revisions(warehouse, staging_table.spec)
    metadata = {_CHECKPOINT_KEY: current_revisions}

    def read_history(months: set[int]) -> DataFrame:
        return staging_table.read(months).filter(
            in_months("read_at", months, "timestamp_ntz")
        )

    if refresh == Refresh.FULL or checkpoint is None:
        days = silver.forward_fill_fuel(all_machine_days(staging_table.read()))
        _upsert_or_replace(
            table,
            silver.daily_equipment(days, clock, *tables.FUEL_LINEAGE_COLUMNS),
            refresh,
            metadata,
        )
    elif checkpoint != current_revisions:
        days = changed_machine_days(
            table,
            staging_table.read_since(checkpoint[staging_table.spec.name]),
            read_history,
        )
        table.upsert(
            silver.daily_equipment(days, clock, *tables.FUEL_LINEAGE_COLUMNS), metadata
        )


def update_mine_production(
    warehouse: Warehouse, clock: Clock, refresh: Refresh
) -> None:
    """Apply new logs, deletions and mine renames. Days emptied by deletions are always removed."""
    table = warehouse.table(tables.DAILY_MINE_PRODUCTION)
    mines = bronze.MINES.read(warehouse)
    checkpoint = table.note(_CHECKPOINT_KEY)
    current_revisions = _get_revisions(
        warehouse, tables.STAGED_LOGS, tables.DELETED_LOGS, tables.STAGED_MINES
    )
    if refresh == Refresh.FULL or checkpoint is None:
        days = silver.mine_days(bronze.LOGS.read(warehouse))
        updates = silver.daily_mine_production(days, mines, clock)
        _upsert_or_replace(
            table, updates, refresh, {_CHECKPOINT_KEY: current_revisions}
        )
        return
    if checkpoint == current_revisions:
        return

    affected_keys = materialize(
        _find_affected_mine_days(warehouse, checkpoint, refresh)
    )
    months = table.parts_of(affected_keys)
    logs = _get_current_logs_for_days(affected_keys, months, warehouse)
    totals = materialize(
        silver.mine_days(logs).join(affected_keys, _MINE_DAY_KEY, "left_semi")
    )
    keys_to_delete = materialize(
        affected_keys.filter("clear").join(totals, _MINE_DAY_KEY, "left_anti")
    )

    previous_mines = warehouse.table(tables.STAGED_MINES).read_as_of(
        checkpoint[tables.STAGED_MINES.name]
    )
    renamed_mines = mines.select(_MINE_NAME_COLUMNS).subtract(
        bronze.current_mines(previous_mines).select(_MINE_NAME_COLUMNS)
    )
    renamed_mines = materialize(renamed_mines)
    months |= table.parts_of(table.read().join(renamed_mines, "mine_id", "left_semi"))

    retained_rows = table.read(months).join(keys_to_delete, _MINE_DAY_KEY, "left_anti")
    rows_to_rename = retained_rows.join(renamed_mines, "mine_id", "left_semi").drop(
        "mine_code", "mine_name"
    )
    renamed_rows = silver.daily_mine_production(rows_to_rename, renamed_mines, clock)
    existing_rows = renamed_rows.unionByName(
        retained_rows.join(renamed_mines, "mine_id", "left_anti")
    )
    updates = silver.daily_mine_production(totals, mines, clock)
    table.replace_parts(
        months, updates, {_CHECKPOINT_KEY: current_revisions}, earlier=existing_rows
    )


def _get_revisions(warehouse: Warehouse, *specs: TableSpec) -> dict[str, int]:
    return {spec.name: warehouse.table(spec).revision() for spec in specs}


def _upsert_or_replace(
    table: Table, df: DataFrame, refresh: Refresh, metadata: dict
) -> None:
    (table.upsert if refresh == Refresh.UPSERT else table.replace)(df, metadata)


def _find_affected_mine_days(
    warehouse: Warehouse, checkpoint: dict, refresh: Refresh
) -> DataFrame:
    """Return the current and previous mine-days of newly loaded or deleted logs.

    ``clear`` flags the days to delete if they have no remaining logs.
    """
    staging_table, deletions_table = map(
        warehouse.table, (tables.STAGED_LOGS, tables.DELETED_LOGS)
    )
    key_cols = col("log_date").alias("date"), "mine_id"
    versions = _get_log_versions(
        staging_table, staging_table.read_since(checkpoint[staging_table.spec.name])
    )
    affected_keys = versions.select(
        *key_cols, lit(refresh == Refresh.INCREMENTAL).alias("clear")
    )
    if deletions_table.exists():
        deleted_logs = deletions_table.read_since(checkpoint[deletions_table.spec.name])
        affected_keys = affected_keys.union(deleted_logs.select(*key_cols, lit(True)))
    return affected_keys.groupBy(_MINE_DAY_KEY).agg(bool_or("clear").alias("clear"))


def _get_current_logs_for_days(
    mine_days: DataFrame, months: set[int], warehouse: Warehouse
) -> DataFrame:
    """Return the current row of each log that has any version on one of the given mine-days.

    The date filter only finds the log IDs. Deduplication then runs over all their versions, so a
    correction that moved a log to another mine-day isn't missed.
    """
    staging_table = warehouse.table(tables.STAGED_LOGS)
    logs_in_months = staging_table.read().filter(in_months("log_date", months, "date"))
    matched = logs_in_months.withColumnRenamed("log_date", "date").join(
        mine_days, _MINE_DAY_KEY, "left_semi"
    )
    return bronze.LOGS.read(
        warehouse,
        _get_log_versions(staging_table, materialize(matched.select("log_id"))),
    )


def _get_log_versions(staging_table: Table, logs: DataFrame) -> DataFrame:
    """Return all staged versions of the given logs. The ID range filter enables file skipping."""
    min_id, max_id = logs.agg(F.min("log_id"), F.max("log_id")).first()
    candidates = staging_table.read().filter(col("log_id").between(min_id, max_id))
    return candidates.join(logs.select("log_id"), "log_id", "left_semi")
