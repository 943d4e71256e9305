"""Parse and audit CSV files from the sensor gateways."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sha2,
    size,
    sort_array,
    transform,
    translate,
    when,
)

from siteops.functions.parsing import (
    csv_fields,
    csv_value,
    parse_decimal,
    parse_timestamp,
    text_lines,
)
from siteops.operators.joins import salted_join
from siteops.operators.parallelism import ensure_min_partitions
from siteops.sources.csv_files import get_first_line, number_lines, read_lines
from siteops.storage.scratch import materialize

# Required header columns: case-sensitive, in any order.
SENSOR_CSV_COLUMNS = ("timestamp", "equipment_id", "status", "fuel_consumption")
READING_COLUMNS = ("read_at", "equipment_id", "status", "fuel_consumption")


def parse_sensor_files(files_df: DataFrame) -> DataFrame:
    """Parse each file's first line and all subsequent non-empty lines.

    The result keeps all input columns except ``csv_text``, and adds the file's ``outcome``,
    ``line_no``, the typed values and the rejection ``reason``, if any. Rejected lines retain their
    raw ``line`` text and their file's ``header``. If a file is rejected, its outcome is the reason
    for all of its lines.

    Cache the result before filtering it: Spark would otherwise repeat the parsing in the filter.
    """
    split_df = (
        ensure_min_partitions(files_df, "file_id")
        .withColumn("lines", text_lines(coalesce("csv_text", lit(""))))
        .withColumn("header", when(_has_text(), col("lines")[0]))
        .drop("csv_text")
    )
    lines_df = (
        _with_header_layout(split_df, repair=False)
        .select("*", posexplode("lines").alias("index", "line"))
        .filter("index = 0 OR line != ''")
        .withColumn("line_no", col("index").cast("bigint") + 1)
        .drop("lines", "index")
    )
    return _parse_lines(lines_df, col("line_no") == 1, repair=False)


def parse_large_file(spark: SparkSession, path: str) -> DataFrame:
    """Parse one file of any size like ``parse_sensor_files``, processing splits in parallel."""
    lines_df = read_lines(spark, path)
    header = lit(get_first_line(lines_df)).cast("string")
    with_layout_df = _with_header_layout(
        lines_df.withColumn("header", header), repair=False
    )
    # The header row can only be identified once lines have been numbered across all splits.
    parsed_df = number_lines(
        materialize(_parse_lines(with_layout_df, lit(False), repair=False))
    )
    reason = when(expr("line_no > 1 OR outcome != 'accepted'"), col("reason"))
    return parsed_df.withColumn("reason", reason).filter(
        "line_no = 1 OR NOT line <=> ''"
    )


def parse_with_repairs(rejected_df: DataFrame) -> DataFrame:
    """Reparse ``rejected_lines``, tolerating two known gateway formatting issues.

    Headers may use any ASCII case and have extra columns, as long as each of the four required
    columns appears exactly once. Fuel values may use a decimal comma.
    """
    return _parse_lines(
        _with_header_layout(rejected_df, repair=True), col("line_no") == 1, repair=True
    )


def _with_header_layout(df: DataFrame, repair: bool) -> DataFrame:
    """Validate ``header`` and add its ``outcome``, ``width`` and column ``positions``."""
    header = col("header")
    header_names = col("names")
    if repair:
        header = translate(header, ascii_uppercase, ascii_lowercase)
        header_names = F.filter(
            header_names, lambda name: name.isin(*SENSOR_CSV_COLUMNS)
        )
    outcome = (
        when(isnull("header"), "empty")
        .when(sort_array(header_names) == lit(sorted(SENSOR_CSV_COLUMNS)), "accepted")
        .otherwise("schema_mismatch")
    )
    positions = [
        array_position("names", name).cast("int") - 1 for name in SENSOR_CSV_COLUMNS
    ]
    layout_columns = {
        "outcome": outcome,
        "width": size("names"),
        "positions": array(positions),
    }
    with_names_df = df.withColumn("names", transform(csv_fields(header), csv_value))
    return with_names_df.withColumns(layout_columns).drop("names")


def _parse_lines(lines_df: DataFrame, is_header: Column, repair: bool) -> DataFrame:
    fields = {
        name: expr(f"get(fields, positions[{index}])")
        for index, name in enumerate(SENSOR_CSV_COLUMNS)
    }
    fuel_text = translate("fuel_text", ",", ".") if repair else col("fuel_text")
    parsed_df = (
        lines_df.withColumn("is_header", is_header)
        .withColumn("fields", when(col("outcome") == "accepted", csv_fields("line")))
        .withColumns(fields)
        .withColumns({name: csv_value(name) for name in SENSOR_CSV_COLUMNS})
        .withColumnRenamed("fuel_consumption", "fuel_text")
        .withColumn("read_at", parse_timestamp("timestamp"))
        .withColumn("fuel_consumption", parse_decimal(fuel_text))
    )
    reason_expr = """
        CASE WHEN outcome != 'accepted' THEN outcome
             WHEN is_header THEN NULL
             WHEN size(fields) != width THEN 'wrong_field_count'
             WHEN equipment_id IS NULL THEN 'missing_equipment_id'
             WHEN read_at IS NULL THEN 'bad_timestamp'
             WHEN fuel_consumption IS NULL AND fuel_text != 'NaN' THEN 'bad_fuel'
        END AS reason"""
    passthrough_columns = lines_df.drop("width", "positions").columns
    raw_columns = {
        name: when(isnotnull("reason"), col(name)) for name in ("line", "header")
    }
    return parsed_df.selectExpr(
        *passthrough_columns, *READING_COLUMNS, reason_expr
    ).withColumns(raw_columns)


def accepted_readings(parsed_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return valid readings with their source file ID and line number."""
    return parsed_df.filter(_is_reading()).select(
        "file_id", "line_no", *READING_COLUMNS, *extra_columns
    )


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return rejected lines and all lines of rejected files, unchanged so they can be repaired."""
    rejected_df = parsed_df.filter(isnotnull("reason"))
    return rejected_df.select(
        "file_id", "file_name", "line_no", "reason", "line", "header"
    )


def audit_sensor_files(files_df: DataFrame) -> DataFrame:
    """Report each file's header outcome, line counts and the earlier file it duplicates, if any.

    Files are compared by SHA-256 to avoid shuffling their contents.
    """
    hashed_df = files_df.withColumn("digest", when(_has_text(), sha2("csv_text", 256)))
    duplicate_groups_df = (
        hashed_df.groupBy("digest")
        .agg(F.min("file_id").alias("first_id"), count("*").alias("deliveries"))
        .filter("deliveries > 1")
    )
    line_counts_df = (
        parse_sensor_files(hashed_df)
        .groupBy("file_id", "outcome", "digest")
        .agg(
            count_if(col("line_no") > 1).alias("data_lines"),
            count_if(_is_reading()).alias("accepted_lines"),
        )
    )
    return salted_join(
        line_counts_df, duplicate_groups_df, ["digest"], ["file_id"]
    ).selectExpr(
        "file_id",
        "outcome",
        "data_lines",
        "accepted_lines",
        "data_lines - accepted_lines AS rejected_lines",
        "nullif(first_id, file_id) AS copy_of",
    )


def _has_text() -> Column:
    return expr("csv_text IS NOT NULL AND csv_text != ''")


def _is_reading() -> Column:
    return expr("line_no > 1 AND reason IS NULL")
