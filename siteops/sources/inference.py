"""Infer warehouse types for schemaless text data.

Each column gets the first of bigint, double, boolean and timestamp_ntz that fits all of its
non-missing values, falling back to string. Empty strings and 'NaN' count as missing. Inference
scans every row, so a load can't fail on a value that sampling would have missed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count, isnotnull, posexplode, size, when

from siteops.functions.columns import quoted
from siteops.functions.parsing import (
    csv_fields,
    csv_value,
    parse_decimal,
    parse_timestamp,
    parse_whole,
    text_lines,
)
from siteops.operators.parallelism import ensure_min_partitions

# One bit flag per value type, so a column's types combine in a single fixed-size aggregate.
_WHOLE = 1
_DECIMAL = 2
_BOOLEAN = 4
_TIMESTAMP = 8
_TEXT = 16


def infer_file_columns(files_df: DataFrame) -> DataFrame:
    """Return the name, non-missing value count and inferred type of each CSV file's columns.

    Lines whose field count differs from the header's are ignored. A file without a header
    produces no rows.
    """
    header = col("lines")[0]
    lines_df = (
        ensure_min_partitions(files_df, "file_id")
        .select("file_id", text_lines("csv_text").alias("lines"))
        .withColumn("width", when(header != "", size(csv_fields(header))))
        .select("file_id", "width", posexplode("lines").alias("position", "line"))
        .withColumn("fields", csv_fields("line"))
    )
    valid_fields = when(size("fields") == col("width"), col("fields"))
    is_header = col("position") == 0
    cells_df = (
        lines_df.select(
            "file_id", "position", posexplode(valid_fields).alias("index", "field")
        )
        .withColumn("value", csv_value("field"))
        .withColumn("cell", when(~is_header, _null_if_missing(col("value"))))
    )
    return cells_df.groupBy("file_id", (col("index") + 1).alias("column_no")).agg(
        F.max(when(is_header, col("value"))).alias("field_name"),
        count("cell").alias("filled_cells"),
        _infer_common_type(col("cell")).alias("inferred_type"),
    )


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast each column of an all-string DataFrame to its inferred type."""
    columns = {name: _null_if_missing(col(quoted(name))) for name in df.columns}
    inferred_types = df.agg(*map(_infer_common_type, columns.values())).first()
    typed_columns = [
        column.cast(data_type)
        for column, data_type in zip(columns.values(), inferred_types)
    ]
    return df.select(typed_columns).toDF(*columns)


def _null_if_missing(cell: Column) -> Column:
    return when(~cell.isin("", "NaN"), cell)


def _infer_common_type(cell: Column) -> Column:
    type_mask = bit_or(
        when(isnotnull(parse_whole(cell)), _WHOLE)
        .when(isnotnull(parse_decimal(cell)), _DECIMAL)
        .when(isnotnull(parse_timestamp(cell)), _TIMESTAMP)
        .when(cell.rlike(r"(?i)\A(true|false)\z"), _BOOLEAN)
        .when(isnotnull(cell), _TEXT)
    )
    return (
        when(type_mask == _WHOLE, "bigint")
        .when(type_mask.isin(_DECIMAL, _DECIMAL | _WHOLE), "double")
        .when(type_mask == _BOOLEAN, "boolean")
        .when(type_mask == _TIMESTAMP, "timestamp_ntz")
        .otherwise("string")
    )
