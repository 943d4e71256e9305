"""A merge-on-read table for row-level data that receives small, scattered updates."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from siteops.operators.versions import latest_by_key
from siteops.storage.table import CommitMetadata, Table
from siteops.storage.views import LatestRowsView


@dataclass(frozen=True)
class VersionedTable:
    """Exposes the latest row per key, ordered by the ``newest`` columns.

    With an upsert, one late correction would rewrite a whole monthly partition. Here a merge only
    appends the batch, at a cost independent of table size, and versions are deduplicated on read.
    """

    table: Table
    newest: Sequence[str]

    def merge(
        self, df: DataFrame, batch_id: int, metadata: CommitMetadata | None = None
    ) -> None:
        """Merge a batch idempotently, skipping it if ``batch_id`` was already merged."""
        self.table.compact(self.resolve)
        self.table.append_once(df, batch_id, metadata)

    def current(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Return the latest row per key within the given partitions (all by default)."""
        return self.resolve(self.table.read(partitions))

    def view(self, *hidden_columns: str) -> LatestRowsView:
        """Return a view equivalent to ``current`` that a warehouse can publish."""
        return LatestRowsView(
            self.table.spec.address,
            self.table.spec.key,
            self.newest,
            hidden=hidden_columns,
        )

    def resolve(self, versions_df: DataFrame) -> DataFrame:
        """Deduplicate a subset of the stored versions, keeping the latest row per key."""
        return latest_by_key(versions_df, self.table.spec.key, self.newest)
