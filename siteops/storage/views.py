"""Serializable view definitions that can be stored in the warehouse directory."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import TYPE_CHECKING, Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from siteops.functions.columns import quoted
from siteops.operators.joins import null_safe_anti_join
from siteops.operators.versions import latest_by_key, nans_to_null
from siteops.storage.table import TableSpec

if TYPE_CHECKING:
    from siteops.storage.warehouse import Warehouse


@dataclass(frozen=True)
class LatestRowsView:
    """A view of the latest row per key in ``source``, ordered by the ``newest`` columns.

    Ordering columns missing from the table are ignored, and NaN is converted to null. ``where`` is
    applied after deduplication. ``withdrawals`` is a tombstone table that identifies deleted rows
    by key and ``newest``. Without a key, the view returns the table's most recent load.
    """

    source: Sequence[str]
    key: Sequence[str]
    newest: Sequence[str] = ("load_version",)
    where: str = "true"
    hidden: Sequence[str] = ()
    withdrawals: Sequence[str] | None = None
    break_ties: bool = False

    def of(self, versions_df: DataFrame) -> DataFrame:
        """Return the current rows from any DataFrame of versions with the source schema."""
        order_columns = [name for name in self.newest if name in versions_df.columns]
        df = nans_to_null(versions_df)
        if self.key:
            df = latest_by_key(df, self.key, order_columns, self.break_ties)
        return df.filter(self.where).drop(*self.hidden)

    def read(
        self, warehouse: Warehouse, versions_df: DataFrame | None = None
    ) -> DataFrame:
        """Read the view, optionally only for the keys in ``versions_df``.

        If given, ``versions_df`` must contain every stored version of those keys.
        """
        table = warehouse.table(TableSpec(*self.source))
        versions_df = table.read() if versions_df is None else versions_df
        if not self.key:
            versions_df = versions_df.filter(
                col("load_version") == table.note("load_version")
            )
        current_df = self.of(versions_df)
        if (
            self.withdrawals
            and (
                tombstone_table := warehouse.table(TableSpec(*self.withdrawals))
            ).exists()
        ):
            return null_safe_anti_join(
                current_df, tombstone_table.read(), [*self.key, *self.newest]
            )
        return current_df


@dataclass(frozen=True)
class SqlView:
    """A view defined by a SELECT over other published tables and views."""

    statement: str

    def read(self, warehouse: Warehouse) -> DataFrame:
        return warehouse.sql(self.statement)


View = LatestRowsView | SqlView


def view_to_json(view: View) -> str:
    return json.dumps(asdict(view))


def view_from_json(text: str) -> View:
    fields = json.loads(text)
    return SqlView(**fields) if "statement" in fields else LatestRowsView(**fields)


def run_select(
    spark: SparkSession,
    statement: str,
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a SELECT over named DataFrames without leaving temporary views in the session."""
    dfs_by_placeholder = {
        f"table_{index}": df for index, df in enumerate(tables.values())
    }
    ctes = ", ".join(
        f"{quoted(name)} AS (SELECT * FROM {{{placeholder}}})"
        for name, placeholder in zip(tables, dfs_by_placeholder)
    )
    query = f"SELECT * FROM ({statement.rstrip().rstrip(';')}\n)"
    if dfs_by_placeholder:
        query = f"WITH {ctes} " + query.replace("{", "{{").replace("}", "}}")
    return spark.sql(query, args=dict(parameters or {}), **dfs_by_placeholder)
