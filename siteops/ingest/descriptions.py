"""Derive table schemas and keys from column metadata in the ``source_columns`` schema."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    get,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from siteops.concurrency import MAX_CONCURRENT_ACTIONS, run_concurrently
from siteops.sources.types import convert_cell, warehouse_type

# Key inference rules in priority order, each with the predicate that selects its key columns.
_KEY_RULES = {
    "primary": "key_mark = 'PRI'",
    "id": "field_name IN ('id', 'Id', 'iD', 'ID')",
    "not_null": "is_nullable = 'NO'",
}


@dataclass(frozen=True)
class Field:
    column_no: int
    name: str
    stored_name: str
    data_type: str
    is_key: bool


@dataclass(frozen=True)
class DescribedTable:
    name: str
    fields: tuple[Field, ...]

    def typed_cells(self) -> list[Column]:
        """Cast a text extract's ``cells`` to this table's schema; invalid values become null."""
        return [
            convert_cell(get("cells", f.column_no - 1), f.data_type).alias(
                f.stored_name
            )
            for f in self.fields
        ]


def table_keys(descriptions: DataFrame) -> DataFrame:
    """Return the first matching ``key_rule`` and its key columns for each described table."""
    candidates_df = descriptions.groupBy("source_table").agg(
        *(
            expr(
                f"sort_array(collect_set(struct(column_no, field_name)) FILTER (WHERE {condition}))"
            ).alias(rule)
            for rule, condition in _KEY_RULES.items()
        )
    )
    matches = {rule: size(rule) > 0 for rule in _KEY_RULES}
    key_rule = coalesce(
        *(when(found, rule) for rule, found in matches.items()), lit("none")
    )
    key_fields = coalesce(*(when(found, col(rule)) for rule, found in matches.items()))
    return candidates_df.select(
        "source_table",
        key_rule.alias("key_rule"),
        key_fields["column_no"].alias("key_positions"),
        key_fields["field_name"].alias("key_columns"),
    )


def iter_described_tables(
    descriptions: DataFrame, reserved_names: tuple[str, ...] = ()
) -> Iterator[DescribedTable]:
    """Yield table definitions on the driver, since a job's schema is needed to plan it.

    Empty, duplicate or reserved field names are stored with the column number as a suffix.
    """
    columns = sort_array(collect_list(struct("column_no", "field_name", "field_type")))
    schemas_df = descriptions.groupBy("source_table").agg(columns.alias("fields"))
    for table in schemas_df.join(
        table_keys(descriptions), "source_table"
    ).toLocalIterator():
        # Spark can't store two columns whose names differ only in case.
        fields, used_names = [], set(reserved_names)
        for column_no, name, field_type in table.fields:
            stored_name = name
            while not stored_name or stored_name.lower() in used_names:
                stored_name += f"_{column_no}"
            used_names.add(stored_name.lower())
            is_key = column_no in (table.key_positions or ())
            fields.append(
                Field(column_no, name, stored_name, warehouse_type(field_type), is_key)
            )
        yield DescribedTable(table.source_table, tuple(fields))


def for_each_table(
    descriptions: DataFrame,
    action: Callable[[DescribedTable], object],
    reserved_names: tuple[str, ...] = (),
) -> None:
    """Run an action for every described table, in batches of concurrent calls."""
    table_iter = iter_described_tables(descriptions, reserved_names)
    while batch := list(islice(table_iter, MAX_CONCURRENT_ACTIONS)):
        run_concurrently(
            descriptions.sparkSession, [partial(action, table) for table in batch]
        )
