"""Add load metadata to batches and append them to staging."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from siteops import tables
from siteops.clock import Clock
from siteops.functions.dates import timestamp_literal
from siteops.models import bronze
from siteops.operators.unions import union_by_name
from siteops.schemas import SCHEMAS
from siteops.sources.parquet import table_path
from siteops.storage.table import Table, TableSpec
from siteops.storage.views import LatestRowsView
from siteops.storage.warehouse import Warehouse

NIGHTLY_STAGING = (
    tables.STAGED_MINES,
    tables.STAGED_LOGS,
    tables.STAGED_SENSORS,
    tables.STAGED_WEATHER,
)

# Lineage columns added by the loaders. Adopted historical data may not have them.
_LINEAGE_COLUMNS = {
    "equipment_sensors": ["file_id bigint"],
    "weather": ["response_id bigint", "entry_no int"],
    "site_weather": ["response_id bigint", "entry_no int"],
}

# After adding rows that are already versioned, the next load must scan for the maximum version.
_UNKNOWN_VERSION = {"load_version": None}


class RejectedInputError(ValueError):
    """Raised when a load in strict mode encounters invalid input."""


def adopt_history(warehouse: Warehouse, history_dir: str, *specs: TableSpec) -> None:
    """Idempotently register the historical loads in ``history_dir`` in staging, without copying."""
    for spec in specs or NIGHTLY_STAGING:
        history_path = table_path(history_dir, spec.name)
        warehouse.table(spec).adopt(
            staging_schema(spec), history_path, _UNKNOWN_VERSION
        )
        publish_current(warehouse, spec)


def append_history(warehouse: Warehouse, spec: TableSpec, staged: DataFrame) -> None:
    """Append rows staged elsewhere, preserving their ingestion timestamps and load versions.

    Rows are copied per input split, since a shuffle would move several times as many bytes.
    """
    table = warehouse.table(spec)
    table.create_if_absent(staging_schema(spec))
    table.append(
        union_by_name([table.read_as_of(0), staged]), _UNKNOWN_VERSION, gather=False
    )
    publish_current(warehouse, spec)


def staging_schema(spec: TableSpec) -> StructType:
    return StructType.fromDDL(
        ", ".join([SCHEMAS[spec.name], *_LINEAGE_COLUMNS.get(spec.name, [])])
    )


def publish_current(warehouse: Warehouse, spec: TableSpec) -> None:
    """Publish a staging table's current rows as the bronze view of the same name."""
    warehouse.publish_view("bronze", spec.name, bronze.VIEWS[spec.name])


def filter_loaded_before(staged: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Return the staged rows ingested before the UTC ``cutoff``, or all rows if it is None."""
    return (
        staged.filter(col("ingested_at") < timestamp_literal(cutoff))
        if cutoff
        else staged
    )


def next_version(table: Table, clock: Clock) -> int:
    """Return the greater of the clock's epoch seconds and the maximum load version plus one."""
    max_version = table.note("load_version")
    if max_version is None and table.exists():
        max_version = table.read().agg(F.max("load_version")).first()[0]
    return (
        clock.epoch_seconds
        if max_version is None
        else max(clock.epoch_seconds, max_version + 1)
    )


def with_load_metadata(batch: DataFrame, clock: Clock, version: int) -> DataFrame:
    """Add the same ``ingested_at`` and ``load_version`` to every row in a batch."""
    return batch.withColumns(
        {
            "ingested_at": clock.ingested_at(),
            "load_version": lit(version).cast("bigint"),
        }
    )


def append_batch(
    table: Table, batch: DataFrame, clock: Clock, version: int | None = None
) -> DataFrame:
    """Append a batch as the table's latest load version and return the written rows.

    Reloaded rows supersede their earlier versions, so the current rows gain no duplicates.
    """
    version = next_version(table, clock) if version is None else version
    return table.append(
        with_load_metadata(batch, clock, version), {"load_version": version}
    )


def quarantine(
    warehouse: Warehouse,
    address: tuple[str, str],
    view: LatestRowsView,
    rejected: DataFrame,
    clock: Clock,
    strict: bool,
    version: int | None = None,
) -> None:
    """Quarantine rejected records with their ``reason`` and publish a deduplicated view of them.

    In strict mode, raise ``RejectedInputError`` after writing if any records were rejected.
    """
    appended = append_batch(
        warehouse.table(TableSpec(*view.source)), rejected, clock, version
    )
    warehouse.publish_view(*address, view)
    if strict and (reasons := dict(appended.groupBy("reason").count().collect())):
        raise RejectedInputError(
            f"input was rejected and set aside in {'.'.join(address)}: {reasons}"
        )
