"""Propagate deletes from the operational database to the warehouse.

Loads don't detect deleted rows. Each delete is recorded as a tombstone alongside staging, which
retains every version. The tombstone hides the log until a later load reinserts it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from siteops import tables
from siteops.clock import Clock
from siteops.models import bronze
from siteops.plans.updates import Refresh, update_mine_production
from siteops.storage.scratch import materialize
from siteops.storage.warehouse import Warehouse


def apply_deletions(
    snapshot_df: DataFrame, warehouse: Warehouse, clock: Clock
) -> DataFrame:
    """Soft-delete current logs missing from a full snapshot and return their tombstones.

    Daily production is recomputed for the affected mines and dates. Logs older than the snapshot's
    earliest date were intentionally purged from the source and are kept, so an empty snapshot
    deletes nothing. Applying a snapshot is idempotent.
    """
    update_mine_production(warehouse, clock, Refresh.UPSERT)
    source_keys_df = materialize(snapshot_df.select("log_id", "log_date"))
    is_within_retention = (
        col("log_date") >= source_keys_df.agg(F.min("log_date")).scalar()
    )
    missing_df = (
        bronze.LOGS.read(warehouse)
        .filter(is_within_retention)
        .join(source_keys_df, "log_id", "left_anti")
    )
    tombstone_cols = "log_id", "load_version", "log_date", "mine_id"
    tombstones_df = materialize(
        missing_df.select(*tombstone_cols, clock.ingested_at().alias("deleted_at"))
    )
    if not tombstones_df.isEmpty():
        warehouse.table(tables.DELETED_LOGS).append(tombstones_df)
    update_mine_production(warehouse, clock, Refresh.UPSERT)
    return tombstones_df
