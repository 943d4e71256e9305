"""Compact staged sensor readings for efficient time-range queries."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from siteops.concurrency import run_concurrently
from siteops.functions.dates import month_key
from siteops.models import bronze
from siteops.storage.table import TableSpec, partition_by_month
from siteops.storage.warehouse import Warehouse

COMPACTED_SENSORS = TableSpec(
    "compacted", "equipment_sensors", bronze.READING_KEY, partition_by_month("read_at")
)
KEYLESS_READINGS = TableSpec("quarantine", "keyless_readings")


def compact_readings(staged_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write deduplicated readings to a new table and return monthly before/after statistics.

    Files are sorted by time and machine with non-overlapping key ranges, so a time filter skips
    most of them. Rows with a missing key are quarantined, and the input is not modified.
    """
    compacted_df, _ = run_concurrently(
        warehouse.spark,
        [
            partial(
                warehouse.replace, COMPACTED_SENSORS, bronze.current_readings(staged_df)
            ),
            partial(
                warehouse.replace,
                KEYLESS_READINGS,
                staged_df.filter(~bronze.has_reading_key()),
            ),
        ],
    )
    month = month_key("read_at").alias("month")
    valid_df = staged_df.filter(bronze.has_reading_key())
    before_stats_df = valid_df.groupBy(month).agg(count("*").alias("rows_before"))
    after_stats_df = compacted_df.groupBy(month).agg(
        count("*").alias("rows_after"),
        count_distinct("equipment_id").alias("machines"),
        F.min("read_at").alias("first_read_at"),
        F.max("read_at").alias("last_read_at"),
        F.sum("fuel_consumption").alias("fuel_sum"),
    )
    return before_stats_df.join(after_stats_df, "month")
