"""Streaming jobs that process sensor files and readings."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
)

from siteops.concurrency import run_concurrently
from siteops.functions.dates import hour_start
from siteops.models import bronze, silver
from siteops.operators.sequences import find_runs, merge_sessions
from siteops.plans.incremental import MachineDays
from siteops.settings import ACTIVE, MAX_READING_GAP
from siteops.sources.sensor_csv import (
    accepted_readings,
    parse_sensor_files,
    rejected_lines,
)
from siteops.storage.scratch import cached, materialize
from siteops.storage.table import TableSpec, partition_by_month
from siteops.storage.versioned import VersionedTable
from siteops.storage.warehouse import Warehouse
from siteops.streaming.job import TableUpdateJob

_READING_KEY = list(bronze.READING_KEY)


class SensorIngest(TableUpdateJob):
    """Ingests a stream of sensor files, keeping the latest reading per machine and timestamp.

    The row with the highest file ID and line number is kept, regardless of arrival order.
    """

    name = "sensor_ingest"
    READINGS = ("silver", "newest_readings")
    VERSIONS = TableSpec(
        "state",
        "streamed_sensor_lines",
        bronze.READING_KEY,
        partition_by_month("read_at"),
    )
    REJECTS = TableSpec("quarantine", "streamed_sensor_input")

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.readings = VersionedTable(
            warehouse.table(self.VERSIONS), ["file_id", "line_no"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(parse_sensor_files(batch_df)) as parsed_df:
            self.warehouse.table(self.REJECTS).append_once(
                rejected_lines(parsed_df), batch_id
            )
            self.readings.merge(accepted_readings(parsed_df), batch_id)
        self.warehouse.publish_view(*self.READINGS, self.readings.view())

    def result(self) -> DataFrame:
        columns = [
            "equipment_id",
            "read_at",
            "status",
            "fuel_consumption",
            "file_id",
            "line_no",
        ]
        return self.warehouse.read(*self.READINGS).select(columns)


class DailyEquipment(TableUpdateJob):
    """Maintains daily utilisation and gap-filled fuel use per machine, with no lateness limit."""

    name = "daily_equipment"
    HISTORY = TableSpec(
        "state", "streamed_readings", partition=partition_by_month("read_at")
    )

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.days = MachineDays(warehouse, "streamed_machine_days")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        history_table = self.warehouse.table(self.HISTORY)
        history_table.append_once(batch_df.filter(bronze.has_reading_key()), batch_id)
        self.days.apply(batch_df, history_table.read)

    def result(self) -> DataFrame:
        return self.days.table.read().select(
            "date", "equipment_id", *silver.EQUIPMENT_MEASURES
        )


class EquipmentSessions(TableUpdateJob):
    """Sessionizes each machine's readings, starting a new session after a long gap.

    New timestamps in a batch are sessionized separately and merged with the stored sessions, so a
    late reading can extend a session or bridge two without re-sorting old readings. Only machines
    in the batch are merged, and only monthly partitions with changed sessions are rewritten.
    """

    name = "equipment_sessions"
    SEEN = TableSpec("state", "seen_times", partition=partition_by_month("read_at"))
    SESSIONS = TableSpec(
        "silver",
        "equipment_sessions",
        ("equipment_id", "started_at"),
        partition_by_month("ended_at"),
    )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        seen_table, sessions_table = map(
            self.warehouse.table, (self.SEEN, self.SESSIONS)
        )
        batch_id_col = lit(batch_id).cast("bigint").alias("batch_id")
        keys_df = batch_df.filter(bronze.has_reading_key()).select(
            *_READING_KEY, batch_id_col
        )
        months = seen_table.parts_of(keys_df)
        seen_table.create_if_absent(keys_df.schema)
        seen_table.append_once(
            keys_df.distinct().join(seen_table.read(months), _READING_KEY, "left_anti"),
            batch_id,
        )
        if sessions_table.has_applied(batch_id):
            return

        new_keys_df = seen_table.read(months).filter(col("batch_id") == batch_id)
        new_sessions_df = materialize(
            find_runs(new_keys_df, "equipment_id", "read_at", max_gap=MAX_READING_GAP)
        )
        sessions_table.create_if_absent(new_sessions_df.schema)
        candidates_df = sessions_table.read(
            self._within_reach(months, sessions_table.parts())
        )
        existing_df = candidates_df.join(new_sessions_df, "equipment_id", "left_semi")
        combined_df = existing_df.unionByName(new_sessions_df)
        merged_df = materialize(
            merge_sessions(combined_df, "equipment_id", MAX_READING_GAP)
        )
        inserts_df = merged_df.join(existing_df, merged_df.columns, "left_anti")
        deletes_df = existing_df.join(merged_df, merged_df.columns, "left_anti")
        changed_partitions = sessions_table.parts_of(inserts_df.unionByName(deletes_df))
        unchanged_df = sessions_table.read(changed_partitions).join(
            deletes_df, merged_df.columns, "left_anti"
        )
        sessions_table.replace_parts(
            changed_partitions,
            unchanged_df.unionByName(inserts_df),
            {"batch": batch_id},
        )

    @staticmethod
    def _within_reach(months: set[int], stored_months: set[int]) -> set[int]:
        """Return the end-month partitions whose sessions could merge with readings in ``months``."""
        if not months:
            return set()
        previous_month = max(
            (month for month in stored_months if month < min(months)),
            default=min(months),
        )
        return months | {month for month in stored_months if month >= previous_month}

    def result(self) -> DataFrame:
        return self.warehouse.table(self.SESSIONS).read()


class HourlyFleet(TableUpdateJob):
    """Aggregates hourly fleet activity from readings that arrive in ``ingested_at`` order.

    A row ingested more than 72 hours after its event time is quarantined, and is neither counted
    nor applied as a correction. Readings stay in state only until their hourly window closes, when
    any further row for it would exceed the allowed lateness. Unlike a watermark, this rule doesn't
    depend on batch boundaries.
    """

    name = "hourly_fleet"
    needs_arrival_order = True
    ALLOWANCE = timedelta(hours=72)
    HOURS = TableSpec("silver", "hourly_fleet", ("hour_start",))
    OPEN_READINGS = TableSpec("state", "open_hour_readings")
    TOO_LATE = TableSpec("quarantine", "late_readings")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        state_table = self.warehouse.table(self.OPEN_READINGS)
        if state_table.has_applied(batch_id):
            return
        state_table.create_if_absent(batch_df.schema)
        prev_max_ingested_at = lit(state_table.note("reached")).cast("timestamp_ntz")
        exceeds_allowed_lateness = col("ingested_at") - col("read_at") > self.ALLOWANCE
        is_late = exceeds_allowed_lateness | self._closed_at(prev_max_ingested_at)
        valid_df = batch_df.filter(bronze.has_reading_key())

        on_time_df = bronze.current_readings(
            state_table.read().unionByName(valid_df.filter(~is_late))
        )
        with cached(on_time_df) as readings_df:
            late_table, hourly_table = map(
                self.warehouse.table, (self.TOO_LATE, self.HOURS)
            )
            progress_df = batch_df.agg(
                greatest(F.max("ingested_at"), prev_max_ingested_at).cast("string")
            )
            actions = [
                progress_df.first,
                partial(late_table.append_once, valid_df.filter(is_late), batch_id),
                partial(hourly_table.upsert, aggregate_hourly_activity(readings_df)),
            ]
            (max_ingested_at,), *_ = run_concurrently(self.warehouse.spark, actions)
            open_readings_df = readings_df.filter(
                ~self._closed_at(lit(max_ingested_at).cast("timestamp_ntz"))
            )
            state_table.replace(
                open_readings_df, {"batch": batch_id, "reached": max_ingested_at}
            )

    def _closed_at(self, ingestion_time: Column) -> Column:
        window_close_time = hour_start("read_at") + (
            timedelta(hours=1) + self.ALLOWANCE
        )
        return coalesce(window_close_time <= ingestion_time, lit(False))

    def result(self) -> DataFrame:
        return self.warehouse.table(self.HOURS).read()


def aggregate_hourly_activity(readings_df: DataFrame) -> DataFrame:
    """Compute total and active reading counts, distinct machines and mean fuel use per hour."""
    return readings_df.groupBy(hour_start("read_at").alias("hour_start")).agg(
        count("*").alias("readings"),
        count_if(col("status") == ACTIVE).alias("active_readings"),
        count_distinct("equipment_id").alias("machines"),
        avg("fuel_consumption").alias("mean_fuel"),
    )
