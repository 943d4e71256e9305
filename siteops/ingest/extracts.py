"""Metadata-driven ingestion of text extracts from arbitrary operational tables.

``descriptions`` uses the ``source_columns`` schema and ``extract_df`` the ``source_rows`` schema.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    get,
    inline,
    lit,
    max_by,
    struct,
    xxhash64,
)

from siteops.clock import Clock
from siteops.concurrency import run_concurrently
from siteops.ingest.descriptions import DescribedTable, for_each_table, table_keys
from siteops.operators.joins import salted_join
from siteops.sources.types import is_cell_convertible, map_to_warehouse_type
from siteops.storage.scratch import materialize
from siteops.storage.table import TableSpec
from siteops.storage.warehouse import Warehouse

STAGED_EXTRACTS = TableSpec("staging", "source_rows")
TABLE_KEYS = TableSpec("staging", "table_keys", ("source_table",))
TYPED_LAYER = "typed"


def record_keys(descriptions: DataFrame, warehouse: Warehouse) -> None:
    """Upsert each described table's key definition, used later to deduplicate its rows."""
    warehouse.table(TABLE_KEYS).upsert(table_keys(descriptions))


def load_extracts(
    descriptions: DataFrame, extract_df: DataFrame, warehouse: Warehouse, clock: Clock
) -> None:
    """Append extract rows to staging, preserving their load versions, and record table keys."""
    append = partial(
        warehouse.table(STAGED_EXTRACTS).append,
        extract_df.select("*", clock.ingested_at()),
    )
    run_concurrently(
        warehouse.spark, [append, partial(record_keys, descriptions, warehouse)]
    )


def get_current_extract_rows(warehouse: Warehouse) -> DataFrame:
    """Return the latest staged row per table and key, with its version count in ``versions``.

    Keys use exact, null-safe string comparison, and ties are broken by the highest ``row_id``.
    Tables without a key are deduplicated on ``row_id``. All tables share one query plan.
    """
    staged_df = warehouse.table(STAGED_EXTRACTS).read()
    keys_df = warehouse.table(TABLE_KEYS).read().drop("key_columns")
    key_value_sql = """
        CASE WHEN key_positions IS NULL THEN array(string(row_id))
             ELSE transform(key_positions, position -> get(cells, position - 1))
        END"""
    sort_key = struct("load_version", "row_id")
    return (
        salted_join(staged_df, keys_df, ["source_table"], ["row_id"])
        .fillna({"key_rule": "none"})
        .groupBy("source_table", "key_rule", expr(key_value_sql).alias("key_value"))
        .agg(
            F.max(sort_key).alias("newest"),
            max_by("cells", sort_key).alias("cells"),
            count_distinct("row_id").alias("versions"),
        )
        .select("source_table", "key_rule", "newest.*", "cells", "versions")
    )


def split_by_table(df: DataFrame) -> Callable[[str], DataFrame]:
    """Partition rows on disk by table, without a shuffle, so each job scans only its partition."""
    partitioned_df = materialize(
        df.withColumn("folder", xxhash64("source_table")), "folder"
    )

    def read_table(table_name: str) -> DataFrame:
        partition_filter = col("folder") == xxhash64(lit(table_name))
        return partitioned_df.filter(
            partition_filter & (col("source_table") == table_name)
        )

    return read_table


def write_typed_tables(
    descriptions: DataFrame, extract_df: DataFrame, warehouse: Warehouse
) -> None:
    """Write each described table with warehouse types; values that fail to cast become null."""
    read_table = split_by_table(extract_df)

    def write_table(table: DescribedTable) -> None:
        typed_df = read_table(table.name).select(table.typed_cells())
        warehouse.table(TableSpec(TYPED_LAYER, table.name)).replace(typed_df)

    for_each_table(descriptions, write_table)


def conversion_report(descriptions: DataFrame, extract_df: DataFrame) -> DataFrame:
    """Report each described column's type, non-null count and failed cast count in one pass."""
    join_keys = ["source_table", "column_no"]
    types_df = descriptions.select(
        *join_keys,
        "field_name",
        map_to_warehouse_type("field_type").alias("warehouse_type")
    )
    schemas_df = types_df.groupBy("source_table").agg(
        collect_list(struct("column_no", "warehouse_type")).alias("fields")
    )
    cell = col("cell")
    cast_failed = cell.isNotNull() & ~is_cell_convertible(cell, col("warehouse_type"))
    counts_df = (
        salted_join(extract_df, materialize(schemas_df), ["source_table"], ["row_id"])
        .select("source_table", "cells", inline("fields"))
        .withColumn("cell", get("cells", col("column_no") - 1))
        .groupBy(join_keys)
        .agg(
            count(cell).alias("filled_cells"),
            count_if(cast_failed).alias("failed_cells"),
        )
    )
    return types_df.join(counts_df, join_keys, "left").fillna(
        0, ["filled_cells", "failed_cells"]
    )
