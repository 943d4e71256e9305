"""Helpers for naming and comparing columns."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, equal_null, when

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote an external identifier so that dots aren't parsed as nested field access."""
    return "`" + name.replace("`", "``") + "`"


def changed_columns(pairs: Mapping[str, tuple[Column, Column]]) -> Column:
    """Return the comma-separated names of columns whose old and new values differ (null-safe)."""
    names = [when(~equal_null(old, new), name) for name, (old, new) in pairs.items()]
    return concat_ws(",", *names)
