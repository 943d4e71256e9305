"""Incremental updates of the daily tables from newly staged rows.

Both tables match a full rebuild regardless of how the rows are ordered or batched, and
reprocessing the same rows changes no measure. Rows come either from ``catch_up``, which
checkpoints its position in staging, or from a stream through ``apply``. A table supports only
one such writer, so each writer needs its own table ``name``.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, lit, struct

from siteops.functions.dates import calendar_date, in_months, timestamp_literal
from siteops.ingest.staging import filter_loaded_before
from siteops.models import bronze, silver
from siteops.operators.slices import CROWDED_ROWS
from siteops.operators.unions import union_by_name
from siteops.operators.versions import latest_by_key, nans_to_null
from siteops.storage.scratch import materialize
from siteops.storage.table import CommitMetadata, Table, TableSpec, partition_by_month
from siteops.storage.versioned import VersionedTable
from siteops.storage.warehouse import Warehouse

_MINE_DAY_KEY = ["log_date", "mine_id"]
_LOG_COLUMNS = [
    "log_id",
    *_MINE_DAY_KEY,
    "tons_extracted",
    "quality_grade",
    "ingested_at",
    "load_version",
]
_FILLED_FUEL_COLUMNS = ["avg_fuel_consumption", "fuel_date"]

HistoryReader = Callable[[Collection[int]], DataFrame]


class MineDays:
    """Daily totals per mine, each tagged with the ``revision`` that last recomputed it.

    A ledger table holds an entry for each applied row's mine-day and for its log's previous
    mine-day, with ``present`` flagging whether the log currently belongs there. Each mine-day can
    thus be aggregated from its own entries, without scanning for corrections that moved its logs.
    """

    def __init__(self, warehouse: Warehouse, name: str = "mine_days"):
        daily_spec = TableSpec(
            "silver", name, ("date", "mine_id"), partition_by_month("date")
        )
        ledger_spec = TableSpec(
            "state",
            f"{name}_ledger",
            ("log_id", *_MINE_DAY_KEY),
            partition_by_month("log_date"),
        )
        self.table = warehouse.table(daily_spec)
        self._ledger = VersionedTable(warehouse.table(ledger_spec), ["revision"])

    def catch_up(self, staged: DataFrame, before: datetime | None = None) -> None:
        """Apply logs staged since the checkpoint, optionally only those loaded ``before`` a UTC time."""
        if pending := _get_pending_rows(
            self._ledger.table, filter_loaded_before(staged, before)
        ):
            self._record(
                pending.rows, self._ledger.table.last_batch() + 1, pending.position
            )
        self._recompute()

    def apply(self, staged: DataFrame, revision: int) -> None:
        """Apply a numbered batch of staged logs, resuming it if it was partially applied."""
        self._record(staged, revision)
        self._recompute()

    def _record(
        self, staged: DataFrame, revision: int, metadata: CommitMetadata | None = None
    ) -> None:
        versions = nans_to_null(staged.select(_LOG_COLUMNS))
        if self._ledger.table.exists():
            # IDs increase over time, so filtering on the minimum lets the scan skip older files.
            in_id_range = col("log_id") >= versions.agg(F.min("log_id")).scalar()
            existing = self._ledger.table.read().filter(col("present") & in_id_range)
            matched = existing.join(
                versions.select("log_id").distinct(), "log_id", "left_semi"
            )
            previous_versions = latest_by_key(matched, ["log_id"], ["revision"])
            versions = versions.unionByName(previous_versions.select(_LOG_COLUMNS))

        latest_version = F.max("load_version").over(Window.partitionBy("log_id"))
        entries = latest_by_key(
            versions, ["log_id", *_MINE_DAY_KEY], ["load_version"]
        ).withColumns(
            {
                "present": col("load_version") == latest_version,
                "revision": lit(revision).cast("bigint"),
            }
        )
        self._ledger.merge(entries, revision, metadata)

    def _recompute(self) -> None:
        """Re-aggregate mine-days with new ledger entries, deleting any with no remaining logs."""
        ledger_table = self._ledger.table
        daily_table = self.table
        revision = ledger_table.last_batch()
        if daily_table.has_applied(revision):
            return

        def aggregate_entries(entries: DataFrame) -> DataFrame:
            logs = self._ledger.resolve(entries).filter("present")
            return silver.mine_days(logs).withColumn(
                "revision", lit(revision).cast("bigint")
            )

        if not daily_table.exists():
            daily_table.replace(
                aggregate_entries(ledger_table.read()), {"batch": revision}
            )
            return

        key = list(daily_table.spec.key)
        changes = ledger_table.read().filter(col("revision") > daily_table.last_batch())
        months = ledger_table.parts_of(changes)
        affected_keys = changes.select(_MINE_DAY_KEY).distinct()
        recomputed = aggregate_entries(
            ledger_table.read(months).join(affected_keys, _MINE_DAY_KEY, "left_semi")
        )
        unchanged = daily_table.read(months).join(
            affected_keys.toDF(*key), key, "left_anti"
        )
        daily_table.replace_parts(
            months, unchanged.unionByName(recomputed), {"batch": revision}
        )


class MachineDays:
    """Daily totals per machine, with missing fuel consumption forward-filled."""

    def __init__(self, warehouse: Warehouse, name: str = "machine_days"):
        spec = TableSpec(
            "silver", name, ("date", "equipment_id"), partition_by_month("date")
        )
        self.table = warehouse.table(spec)

    def catch_up(self, staged: DataFrame, before: datetime | None = None) -> None:
        """Apply readings staged since the checkpoint, optionally only those loaded ``before`` a time."""
        staged = filter_loaded_before(staged, before)

        def read_history(months: Collection[int]) -> DataFrame:
            return staged.filter(in_months("read_at", months, "timestamp_ntz"))

        if pending := _get_pending_rows(self.table, staged):
            self.apply(pending.rows, read_history, pending.position)

    def apply(
        self,
        staged: DataFrame,
        read_history: HistoryReader,
        metadata: CommitMetadata | None = None,
    ) -> None:
        """Apply a batch of staged readings; see ``changed_machine_days``."""
        if self.table.exists():
            self.table.upsert(
                changed_machine_days(self.table, staged, read_history), metadata
            )
        else:
            self.table.replace(
                silver.filled_machine_days(bronze.current_readings(staged)), metadata
            )


def all_machine_days(staged: DataFrame) -> DataFrame:
    """Aggregate all current staged readings into machine-days, without filling missing fuel.

    Deduplication and aggregation share one shuffle. Only skewed machine-days are first
    distributed across tasks by reading key, which costs a second shuffle.
    """
    key = ["date", "equipment_id"]
    readings = _with_reading_date(staged)
    skewed_keys = materialize(
        readings.groupBy(key).count().filter(col("count") > CROWDED_ROWS)
    )
    regular_rows = readings.join(skewed_keys, key, "left_anti").repartition(*key)
    skewed_rows = readings.join(skewed_keys, key, "left_semi")
    dedup_view = replace(bronze.READINGS, key=(*bronze.READING_KEY, "date"))
    return union_by_name(
        silver.aggregate_dated_readings(dedup_view.of(df))
        for df in (regular_rows, skewed_rows)
    )


def changed_machine_days(
    days: Table, staged: DataFrame, read_history: HistoryReader
) -> DataFrame:
    """Return machine-days affected by staged readings, plus stored ones whose filled fuel changes.

    ``read_history`` returns all staged readings for the given months, including the new ones. The
    forward fill runs on stored machine-days, so readings of unaffected days are not re-aggregated.
    """
    key = list(days.spec.key)
    affected_keys = materialize(_with_reading_date(staged).select(key).distinct())
    # A reading's date is derived from its key, so this filter can't exclude a newer version.
    readings = _with_reading_date(read_history(days.parts_of(affected_keys))).join(
        affected_keys, key, "left_semi"
    )
    recomputed = silver.machine_days(bronze.current_readings(readings))
    other_days = (
        days.read()
        .join(affected_keys.select("equipment_id"), "equipment_id", "left_semi")
        .join(affected_keys, key, "left_anti")
        .withColumn("stored_fill", struct(_FILLED_FUEL_COLUMNS))
    )
    refilled = silver.forward_fill_fuel(
        other_days.unionByName(recomputed, allowMissingColumns=True)
    )
    return refilled.filter(
        ~equal_null("stored_fill", struct(_FILLED_FUEL_COLUMNS))
    ).drop("stored_fill")


@dataclass(frozen=True)
class _PendingRows:
    rows: DataFrame
    position: CommitMetadata


def _get_pending_rows(table: Table, staged: DataFrame) -> _PendingRows | None:
    """Return the staged rows after the table's checkpoint, or None if it is up to date.

    A row is pending if its load time or its version exceeds the checkpoint, because a rerun can
    repeat either value or move it backwards.
    """
    if checkpoint := table.note("read_to"):
        load_time = timestamp_literal(datetime.fromisoformat(checkpoint[0]))
        version = checkpoint[1]
        staged = staged.filter(
            (col("ingested_at") > load_time) | (col("load_version") > version)
        )
    load_time, version = staged.agg(F.max("ingested_at"), F.max("load_version")).first()
    if load_time is None:
        return None if table.exists() else _PendingRows(staged, {})
    high_watermark = [load_time.isoformat(timespec="microseconds"), version]
    return _PendingRows(
        staged,
        {"read_to": list(map(max, high_watermark, checkpoint or high_watermark))},
    )


def _with_reading_date(readings: DataFrame) -> DataFrame:
    return readings.filter(bronze.has_reading_key()).withColumn(
        "date", calendar_date("read_at")
    )
