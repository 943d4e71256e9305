"""Map operational database types to warehouse types."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    map_from_arrays,
    regexp_replace,
    trim,
    try_element_at,
    when,
)

from siteops.functions.columns import quoted
from siteops.functions.parsing import (
    parse_date,
    parse_decimal,
    parse_flag,
    parse_timestamp,
    parse_whole,
)

# MySQL types grouped by their target warehouse type. Unlisted types are stored as strings.
_SOURCE_TYPES_BY_SPARK_TYPE = {
    "tinyint": ("tinyint",),
    "smallint": ("smallint",),
    "int": ("mediumint", "int", "integer", "year"),
    "bigint": ("bigint",),
    "float": ("float",),
    "double": ("double", "decimal", "numeric"),
    "boolean": ("boolean",),
    "date": ("date",),
    "timestamp_ntz": ("datetime", "timestamp"),
    "binary": (
        "binary",
        "varbinary",
        "bit",
        "tinyblob",
        "blob",
        "mediumblob",
        "longblob",
    ),
}

# Spark has no unsigned integers, so each is widened to the next larger type.
_WIDENED_TYPES = {
    "tinyint": "smallint",
    "smallint": "int",
    "int": "bigint",
    "bigint": "decimal(20,0)",
}
INTEGRAL_TYPES = {*_WIDENED_TYPES, *_WIDENED_TYPES.values()}
_SIGNS = ("", " unsigned")


def warehouse_type(field_type: str) -> str:
    """The warehouse type of a MySQL column type such as 'int(10) unsigned'."""
    tokens = re.sub(r"\(.*\)", " ", field_type.lower(), flags=re.DOTALL).split()
    is_unsigned = tokens[-1:] == ["unsigned"]
    base_type = " ".join(tokens[:-1] if is_unsigned else tokens)
    spark_type = next(
        (
            target
            for target, sources in _SOURCE_TYPES_BY_SPARK_TYPE.items()
            if base_type in sources
        ),
        "string",
    )
    return _WIDENED_TYPES.get(spark_type, spark_type) if is_unsigned else spark_type


def map_to_warehouse_type(field_type: str) -> Column:
    """Apply the ``warehouse_type`` mapping to a column of MySQL type names."""
    stripped_type = regexp_replace(lower(field_type), r"(?s)\(.*\)", " ")
    normalized_type = trim(regexp_replace(stripped_type, r"\s+", " "))
    source_types = [
        name + suffix
        for names in _SOURCE_TYPES_BY_SPARK_TYPE.values()
        for name in names
        for suffix in _SIGNS
    ]
    type_map = map_from_arrays(
        lit(source_types), lit(list(map(warehouse_type, source_types)))
    )
    return coalesce(try_element_at(type_map, normalized_type), lit("string"))


def is_cell_convertible(text: Column, data_type: Column) -> Column:
    """Check whether a non-missing value converts to the warehouse type in ``data_type``."""
    type_checks = [
        when(data_type == name, convert_cell(text, name).isNotNull())
        for name in sorted({*_SOURCE_TYPES_BY_SPARK_TYPE, *INTEGRAL_TYPES})
    ]
    return coalesce(*type_checks, lit(True))


def convert_cell(text: Column, data_type: str) -> Column:
    """Convert a value from a text extract to a warehouse type, returning null if it is invalid."""
    if data_type in INTEGRAL_TYPES:
        return parse_whole(text, data_type)
    if data_type in ("float", "double"):
        return parse_decimal(text, data_type)
    if data_type == "boolean":
        return parse_flag(text)
    if data_type == "date":
        return parse_date(text)
    if data_type == "timestamp_ntz":
        return parse_timestamp(text, fraction=False)
    return text.cast(data_type)


def to_warehouse_types(df: DataFrame) -> DataFrame:
    """Cast typed columns to warehouse types: decimals to double and unknown types to string."""

    def get_target_type(data_type: str) -> str:
        return (
            data_type
            if data_type in {*_SOURCE_TYPES_BY_SPARK_TYPE, *INTEGRAL_TYPES}
            else warehouse_type(data_type)
        )

    return df.select(
        [
            col(quoted(name)).cast(get_target_type(dtype)).alias(name)
            for name, dtype in df.dtypes
        ]
    )
