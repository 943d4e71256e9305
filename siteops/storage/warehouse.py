"""A file-based warehouse of tables and views, addressed by layer and name."""

from __future__ import annotations

import re
from functools import partial
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from siteops.storage.files import Files
from siteops.storage.scratch import new_scratch_path
from siteops.storage.table import Table, TableSpec
from siteops.storage.views import (
    SqlView,
    View,
    run_select,
    view_from_json,
    view_to_json,
)

_UNNAMED = "%"
_ATTACHED_SETTING = "siteops.attachedWarehouse"


class Warehouse:
    """Manages tables and views under ``folder``, which defaults to a new shared scratch path.

    All state lives in that directory, so every read sees the latest writes from any process.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder or new_scratch_path(spark, "warehouse")).rstrip("/")
        self._files = Files(spark, self.folder)

    def table(self, spec: TableSpec) -> Table:
        refresh = partial(self._refresh_session, spec.address)
        return Table(self.spark, self._path(*spec.address), spec, after_commit=refresh)

    def layers(self) -> list[str]:
        return self._files.names(f"{self.folder}/*")

    def table_names(self, layer: str) -> list[str]:
        """List the tables stored in a layer."""
        return [
            name
            for name in self._names(layer)
            if self.table(TableSpec(layer, name)).exists()
        ]

    def view_names(self, layer: str) -> list[str]:
        return [name for name in self._names(layer) if self.view(layer, name)]

    def view(self, layer: str, name: str) -> View | None:
        """Return a view's latest definition, or None if the view does not exist."""
        definitions_dir = f"{self._path(layer, name)}/definitions"
        latest_file = self._files.last_name(f"{definitions_dir}/*.json")
        return (
            view_from_json(self._files.read_text(f"{definitions_dir}/{latest_file}"))
            if latest_file
            else None
        )

    def read(self, layer: str, name: str) -> DataFrame:
        """Read the current contents of a table or view."""
        if view := self.view(layer, name):
            return view.read(self)
        return self.table(TableSpec(layer, name)).published()

    def publish_view(self, layer: str, name: str, view: View) -> None:
        """Save a view's definition if it is new or has changed. No rows are materialized."""
        existing_view = self.view(layer, name)
        definition = view_to_json(view)
        if existing_view is None or view_to_json(existing_view) != definition:
            definitions_dir = f"{self._path(layer, name)}/definitions"
            version = len(self._files.names(f"{definitions_dir}/*.json")) + 1
            self._files.create_text(
                f"{definitions_dir}/{version:010d}.json", definition
            )
            self._refresh_session((layer, name))

    def sql(self, statement: str) -> DataFrame:
        """Run a SELECT on the current tables and views, referenced as ``<layer>_<name>``."""
        tokens = set(re.findall(r"\w+", statement.lower()))
        referenced_tables = {
            sql_name: self.read(*address)
            for sql_name, address in self._published().items()
            if sql_name in tokens
        }
        return run_select(self.spark, statement, referenced_tables)

    def attach(self) -> None:
        """Register all tables and views as temporary views for ``spark.sql``.

        They refresh on this session's writes; attach again to see writes from other processes.
        ``sql`` always reads current data and does not require attaching.
        """
        self.spark.conf.set(_ATTACHED_SETTING, self.folder)
        for sql_name, address in self._published().items():
            self.read(*address).createOrReplaceTempView(sql_name)

    def replace(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite a table and return its new contents."""
        table = self.table(spec)
        table.replace(df)
        return table.published()

    def upsert(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Upsert into a table by its key and return the full table."""
        table = self.table(spec)
        table.upsert(df)
        return table.published()

    def _path(self, layer: str, name: str) -> str:
        # Names can come from a source database, so escape them to prevent path traversal.
        return f"{self.folder}/{layer}/{quote(name, safe='').replace('.', '%2E') or _UNNAMED}"

    def _names(self, layer: str) -> list[str]:
        dir_names = self._files.names(f"{self.folder}/{layer}/*")
        return [
            "" if dir_name == _UNNAMED else unquote(dir_name) for dir_name in dir_names
        ]

    def _published(self) -> dict[str, tuple[str, str]]:
        return {
            re.sub(r"[^0-9a-z]", "_", f"{layer}_{name}".lower()): (layer, name)
            for layer in self.layers()
            for name in self.table_names(layer) + self.view_names(layer)
        }

    def _refresh_session(self, changed_address: tuple[str, str]) -> None:
        if self.spark.conf.get(_ATTACHED_SETTING, None) != self.folder:
            return
        for sql_name, address in self._published().items():
            view = self.view(*address)
            is_dependent = isinstance(view, SqlView) or (
                view is not None
                and list(changed_address) in (view.source, view.withdrawals)
            )
            if is_dependent or address == changed_address:
                self.read(*address).createOrReplaceTempView(sql_name)
