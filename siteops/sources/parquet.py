"""Read known tables from a directory, stored as ``<name>.parquet`` or warehouse staging tables."""

from pyspark.sql import DataFrame, SparkSession

from siteops.schemas import SCHEMAS
from siteops.sources.database import ExportedDatabase
from siteops.storage.table import TableSpec
from siteops.storage.warehouse import Warehouse


def table_path(base_dir: str, name: str) -> str:
    return f"{str(base_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, which also avoids a schema inference job."""
    staging_table = Warehouse(spark, base_dir).table(TableSpec("staging", name))
    if staging_table.exists():
        return staging_table.read()
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def exported_database(spark: SparkSession, base_dir: str) -> ExportedDatabase:
    """Load the operational database from its ``source_mines`` and ``source_logs`` exports."""
    exports = {"mines": "source_mines", "production_logs": "source_logs"}
    return ExportedDatabase(
        spark,
        {name: read_table(spark, base_dir, export) for name, export in exports.items()},
    )
