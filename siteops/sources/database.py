"""Read the operational database over JDBC or from exported tables.

Queries use named parameters, as in ``WHERE operational_status = :status``.
Source errors always propagate and fail the job.
"""

import math
import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from decimal import Decimal
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession

from siteops.storage.views import run_select

Parameters = Mapping[str, Any]

# Match quoted text and comments first so that colons inside them aren't treated as parameters.
_PARAMETER_PATTERN = (
    r"""{text}|"[^"]*"|`[^`]*`|--[^\n]*|/\*.*?\*/|(?<!:):(?P<name>[A-Za-z_]\w*)"""
)
_STRING_LITERAL_PATTERN = r"'[^']*'"
_ESCAPED_STRING_LITERAL_PATTERN = r"'(?:\\.|[^'\\])*'"

_MYSQL_COLUMNS_QUERY = """
    SELECT table_name, ordinal_position, column_name, column_type, is_nullable, column_key
    FROM information_schema.columns WHERE table_schema = DATABASE()"""


class Database(Protocol):
    def table(self, name: str, split_on: str | None = None) -> DataFrame:
        """Read a full table. ``split_on`` is a numeric or date column that partitions the read."""

    def query(
        self,
        statement: str,
        parameters: Parameters | None = None,
        split_on: str | None = None,
    ) -> DataFrame:
        """Run a SELECT statement and return the result."""


@dataclass(frozen=True)
class JdbcDatabase:
    """A JDBC source. ``options`` are Spark's JDBC options, such as user and password.

    With ``split_on``, the read is range-partitioned on that column across ``connections``
    connections. The outer ranges are unbounded and the first includes nulls, so no row is dropped
    or duplicated. Without it the read runs as a single task, which only suits small tables.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    def table(self, name: str, split_on: str | None = None) -> DataFrame:
        if split_on is None:
            return self._load(name)
        bounds_query = f"(SELECT MIN({split_on}) AS low, MAX({split_on}) AS high FROM {name}) extremes"
        lower_bound, upper_bound = self._load(bounds_query).first()
        if lower_bound is None:
            return self._load(name)
        return self._load(
            name,
            partitionColumn=split_on,
            lowerBound=str(lower_bound),
            upperBound=str(upper_bound),
            numPartitions=str(self.connections),
        )

    def query(
        self,
        statement: str,
        parameters: Parameters | None = None,
        split_on: str | None = None,
    ) -> DataFrame:
        backslash_escapes = self.url.startswith(
            ("jdbc:mysql:", "jdbc:mariadb:", "jdbc:clickhouse:")
        )
        bound_sql = bind_parameters(statement, parameters or {}, backslash_escapes)
        return self.table(f"({bound_sql}\n) selected", split_on)

    def describe(self) -> DataFrame:
        """Return column metadata for the MySQL database, using the ``source_columns`` schema."""
        column_names = [
            "source_table",
            "column_no",
            "field_name",
            "field_type",
            "is_nullable",
            "key_mark",
        ]
        columns_df = self.query(_MYSQL_COLUMNS_QUERY).toDF(*column_names)
        return columns_df.withColumn("column_no", columns_df["column_no"].cast("int"))

    def _load(self, relation: str, **partition_options: str) -> DataFrame:
        options = {
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.options,
            **partition_options,
        }
        return self.spark.read.load(
            format="jdbc", url=self.url, dbtable=relation, **options
        )


@dataclass(frozen=True)
class ExportedDatabase:
    """Exported tables queried with Spark SQL, for a database that the cluster can't reach."""

    spark: SparkSession
    tables: Mapping[str, DataFrame]

    def table(self, name: str, split_on: str | None = None) -> DataFrame:
        return self.tables[name]

    def query(
        self,
        statement: str,
        parameters: Parameters | None = None,
        split_on: str | None = None,
    ) -> DataFrame:
        return run_select(self.spark, statement, self.tables, parameters)


def bind_parameters(
    statement: str, parameters: Parameters, backslash_escapes: bool = False
) -> str:
    """Inline parameters as escaped SQL literals, since Spark's JDBC reader can't bind them."""

    def replace_placeholder(match: re.Match) -> str:
        if match["name"] is None:
            return match[0]
        if match["name"] not in parameters:
            raise ValueError(f"no value was given for the parameter :{match['name']}")
        return _to_sql_literal(parameters[match["name"]], backslash_escapes)

    literal_pattern = (
        _ESCAPED_STRING_LITERAL_PATTERN
        if backslash_escapes
        else _STRING_LITERAL_PATTERN
    )
    return re.sub(
        _PARAMETER_PATTERN.format(text=literal_pattern),
        replace_placeholder,
        statement,
        flags=re.DOTALL,
    )


def _to_sql_literal(value: Any, backslash_escapes: bool) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value).upper()
    if isinstance(value, int | float | Decimal) and math.isfinite(value):
        # Parenthesize negative numbers so that a preceding minus sign can't form a "--" comment.
        return f"({value})" if value < 0 else str(value)
    if isinstance(value, str | date):
        text = str(value).replace("\\", "\\\\") if backslash_escapes else str(value)
        return "'" + text.replace("'", "''") + "'"
    raise TypeError(f"{value!r} can't be a statement parameter")
