"""Replicate arbitrary operational tables from successive text extract snapshots.

Each replica has a typed staging table and a bronze view of the same name. The view stores the key.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct
from pyspark.sql.types import NumericType

from siteops.clock import Clock
from siteops.functions.columns import quoted
from siteops.ingest.descriptions import (
    DescribedTable,
    iter_described_tables,
    for_each_table,
)
from siteops.ingest.extracts import split_by_table
from siteops.ingest.staging import append_batch
from siteops.storage.table import TableSpec
from siteops.storage.views import LatestRowsView
from siteops.storage.warehouse import Warehouse

_VERSION_COLUMNS = ("source_version", "source_row_id", "load_version")
_METADATA_COLUMNS = (*_VERSION_COLUMNS, "ingested_at")


def load_replicas(
    descriptions: DataFrame, snapshot: DataFrame, warehouse: Warehouse, clock: Clock
) -> None:
    """Append a snapshot to the replica of each described table, ignoring rows of other tables.

    A keyed replica exposes the latest source row per key and retains keys missing from a snapshot.
    A replica without a key exposes its last snapshot, including duplicate rows.
    """
    get_table_rows = split_by_table(snapshot)
    lineage = col("load_version").alias("source_version"), col("row_id").alias(
        "source_row_id"
    )

    def load_table(table: DescribedTable) -> None:
        spec = TableSpec("staging", table.name)
        rows = get_table_rows(table.name).select(*table.typed_cells(), *lineage)
        append_batch(warehouse.table(spec), rows, clock)
        key = [field.stored_name for field in table.fields if field.is_key]
        warehouse.publish_view(
            "bronze", table.name, LatestRowsView(spec.address, key, _VERSION_COLUMNS)
        )

    for_each_table(descriptions, load_table, _METADATA_COLUMNS)


def profile_replicas(descriptions: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the key flag, row count, non-null count and sum for each described replica column."""

    def profile_table(table: DescribedTable) -> DataFrame:
        rows = warehouse.read("bronze", table.name)
        key = warehouse.view("bronze", table.name).key
        column_stats = []
        for field in table.fields:
            column = col(quoted(field.stored_name))
            is_numeric = isinstance(
                rows.schema[field.stored_name].dataType, NumericType
            )
            labels = map(
                lit, (table.name, field.column_no, field.name, field.stored_name in key)
            )
            value_sum = F.sum((column if is_numeric else lit(None)).cast("double"))
            column_stats.append(struct(*labels, count("*"), count(column), value_sum))
        return rows.agg(array(column_stats).alias("entries")).select(inline("entries"))

    empty_profile = descriptions.limit(0).selectExpr(
        "source_table",
        "column_no",
        "field_name",
        "false AS is_key",
        "0L AS current_rows",
        "0L AS filled_cells",
        "0D AS value_sum",
    )
    profiles = map(
        profile_table, iter_described_tables(descriptions, _METADATA_COLUMNS)
    )
    return reduce(DataFrame.union, profiles, empty_profile)
