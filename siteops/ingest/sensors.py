"""Load sensor files and replay quarantined lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, equal_null, lit

from siteops import tables
from siteops.clock import Clock
from siteops.ingest.staging import (
    append_batch,
    next_version,
    publish_current,
    quarantine,
)
from siteops.operators.unions import union_by_name
from siteops.sources import sensor_csv
from siteops.sources.sensor_csv import accepted_readings, rejected_lines
from siteops.storage.scratch import cached, materialize
from siteops.storage.views import LatestRowsView
from siteops.storage.warehouse import Warehouse

# Each load and replay appends its validation results; the view exposes lines that still fail.
QUARANTINE = ("quarantine", "sensor_input")
_STILL_REJECTED = LatestRowsView(
    tables.REJECTED_SENSOR_INPUT.address,
    key=("file_id", "line_no"),
    newest=("load_version", "replays"),
    where="reason IS NOT NULL",
)


def load_sensor_files(
    files: DataFrame | str, warehouse: Warehouse, clock: Clock, strict: bool = False
) -> DataFrame:
    """Quarantine invalid files and lines, append the valid readings to staging and return them.

    ``files`` is a DataFrame of whole files, or the path to one CSV file of any size. Either is
    parsed once, in parallel. In strict mode, any rejection aborts the load before staging.
    """
    if isinstance(files, str):
        return _load(
            sensor_csv.parse_large_file(warehouse.spark, files),
            warehouse,
            clock,
            strict,
        )
    with cached(sensor_csv.parse_sensor_files(files)) as parsed:
        return _load(parsed, warehouse, clock, strict)


def _load(
    parsed: DataFrame, warehouse: Warehouse, clock: Clock, strict: bool
) -> DataFrame:
    staging, rejects = map(
        warehouse.table, (tables.STAGED_SENSORS, tables.REJECTED_SENSOR_INPUT)
    )
    # Rejected lines share the batch's load version so a replay restores their original ordering.
    version = max(next_version(staging, clock), next_version(rejects, clock))
    rejected = rejected_lines(parsed).withColumn("replays", lit(0))
    quarantine(warehouse, QUARANTINE, _STILL_REJECTED, rejected, clock, strict, version)
    appended = append_batch(staging, accepted_readings(parsed), clock, version)
    publish_current(warehouse, staging.spec)
    return appended


def replay_quarantine(warehouse: Warehouse, clock: Clock) -> DataFrame:
    """Reparse quarantined lines with the known repairs; stage and return the recovered readings.

    A recovered line keeps its original load version and position, so it never supersedes a later
    delivery. Staging is written first, so rerunning after a crash only appends duplicates.
    """
    rejected = warehouse.read(*QUARANTINE).withColumnRenamed("reason", "earlier_reason")
    reparsed = materialize(sensor_csv.parse_with_repairs(rejected.drop("ingested_at")))
    changed = reparsed.filter(~equal_null("reason", "earlier_reason")).withColumns(
        {"ingested_at": clock.ingested_at(), "replays": col("replays") + 1}
    )
    recovered = accepted_readings(changed, "ingested_at", "load_version")
    if not recovered.isEmpty():
        warehouse.table(tables.STAGED_SENSORS).append(recovered)
        publish_current(warehouse, tables.STAGED_SENSORS)
    if not changed.isEmpty():
        rejects = warehouse.table(tables.REJECTED_SENSOR_INPUT)
        rejects.append(changed.select(rejects.read().columns))
    return recovered


def get_line_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return 'current' lines with their reading values, and quarantined lines with their reason."""
    value_columns = "equipment_id", "read_at", "status", "fuel_consumption"
    readings = warehouse.read("bronze", tables.STAGED_SENSORS.name)
    current = readings.select(
        "line_no", lit("current").alias("outcome"), *value_columns
    )
    return union_by_name(
        [
            current,
            warehouse.read(*QUARANTINE).selectExpr("line_no", "reason AS outcome"),
        ]
    )
