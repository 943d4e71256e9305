"""Load full table snapshots from the operational database."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame

from siteops.clock import Clock
from siteops.concurrency import run_concurrently
from siteops.ingest.descriptions import DescribedTable, for_each_table
from siteops.ingest.staging import append_batch
from siteops.models import bronze
from siteops.sources.database import Database
from siteops.sources.types import INTEGRAL_TYPES, to_warehouse_types
from siteops.storage.table import TableSpec
from siteops.storage.views import LatestRowsView
from siteops.storage.warehouse import Warehouse


@dataclass(frozen=True)
class SourceTable:
    """A source table to load. Column names are lowercased in staging.

    ``renames`` maps them to warehouse names where they differ. ``ids`` columns are cast to bigint
    so the staging schema stays compatible if the source widens them later. ``key`` uses staged
    column names; a table without a key exposes its latest snapshot.
    """

    name: str
    split_on: str | None = None
    renames: Mapping[str, str] = field(default_factory=dict)
    ids: tuple[str, ...] = ()
    key: tuple[str, ...] = ()

    @classmethod
    def described(cls, table: DescribedTable) -> "SourceTable":
        """Build from table metadata, partitioning reads on the first integer key column, if any."""
        key_fields = [f for f in table.fields if f.is_key]
        partition_col = next(
            (f.name for f in key_fields if f.data_type in INTEGRAL_TYPES), None
        )
        return cls(
            table.name, partition_col, key=tuple(f.name.lower() for f in key_fields)
        )

    def load(self, database: Database, warehouse: Warehouse, clock: Clock) -> None:
        """Append a snapshot to staging and publish a bronze view of the current rows."""
        spec = TableSpec("staging", self.name)
        append_batch(warehouse.table(spec), self.read(database), clock)
        view = bronze.VIEWS.get(self.name) or LatestRowsView(
            spec.address, self.key, break_ties=True
        )
        warehouse.publish_view("bronze", self.name, view)

    def read(self, database: Database) -> DataFrame:
        df = to_warehouse_types(database.table(self.name, self.split_on))
        renamed_df = df.toDF(
            *(self.renames.get(name, name) for name in map(str.lower, df.columns))
        )
        return renamed_df.withColumns(
            {name: renamed_df[name].cast("bigint") for name in self.ids}
        )


MINES = SourceTable("mines", "mine_id", {"location": "site"}, ids=("mine_id",))
LOGS = SourceTable(
    "production_logs", "log_id", {"date": "log_date"}, ids=("log_id", "mine_id")
)
OPERATIONAL_TABLES = (MINES, LOGS)


def load_snapshots(
    database: Database,
    warehouse: Warehouse,
    clock: Clock,
    sources: Sequence[SourceTable] = OPERATIONAL_TABLES,
) -> None:
    """Append a full snapshot of each table, cast to warehouse types, to its staging table.

    Deletes are not propagated: a row deleted at the source keeps its last staged values. A table
    whose schema has changed since its first load is rejected.
    """
    load_tasks = [
        partial(source.load, database, warehouse, clock) for source in sources
    ]
    run_concurrently(warehouse.spark, load_tasks)


def load_described_snapshots(
    database: Database, descriptions: DataFrame, warehouse: Warehouse, clock: Clock
) -> None:
    """Load every described table as in ``load_snapshots``, inferring keys for unknown tables."""
    sources = {source.name: source for source in OPERATIONAL_TABLES}

    def load_table(table: DescribedTable) -> None:
        sources.get(table.name, SourceTable.described(table)).load(
            database, warehouse, clock
        )

    for_each_table(descriptions, load_table)
