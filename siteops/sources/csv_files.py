"""Readers that load CSV files as parsed tables, as raw lines or as one row per file."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    instr,
    length,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_replace,
)
from pyspark.sql.types import StructType

from siteops.functions.dates import arrival_id, to_utc_ntz
from siteops.settings import STREAM_BATCH_BYTES
from siteops.sources.inference import with_inferred_types
from siteops.storage.scratch import materialize

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_DELIVERY_OPTIONS = {"pathGlobFilter": "*.csv", "recursiveFileLookup": "true"}

# Match a line whose quotes all enclose whole fields. Possessive quantifiers prevent a stack
# overflow on long lines.
_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\r?\z"


def scan_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType | str | None = None,
    quoted_line_breaks: bool = False,
) -> DataFrame:
    """Read well-formed CSV files of any size that share a header.

    A mismatched header or a malformed record fails the job. Without a schema, types are inferred
    in an extra pass over all rows. Setting ``quoted_line_breaks`` adds a pass to detect multiline
    records. ``multiLine`` is enabled only if needed, because it stops Spark from splitting a file
    across tasks.
    """
    reader = spark.read.options(
        header=True, escape='"', enforceSchema=False, mode="FAILFAST"
    )
    reader = reader.option(
        "multiLine", quoted_line_breaks and not _can_read_line_by_line(spark, paths)
    )
    if schema is not None:
        return reader.schema(schema).csv(paths)
    return with_inferred_types(reader.csv(paths))


def _can_read_line_by_line(spark: SparkSession, paths: str | Sequence[str]) -> bool:
    """Check whether the files are guaranteed to parse the same with and without ``multiLine``.

    Without it, Spark also treats a lone CR as a record delimiter and drops whitespace-only records.
    """
    line = col("value")
    may_need_multiline = (
        (line.contains('"') & ~line.rlike(_RECORD_PATTERN))
        | instr(line, "\r").between(1, length(line) - 1)
        | (line.rlike(r"\A[\x00-\x20]++\z") & (line != "\r"))
    )
    return spark.read.text(paths, lineSep="\n").filter(may_need_multiline).count() == 0


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a single file as one row per ``line``, with its input ``split`` offset.

    ``place`` orders the lines within a split. Lines end in LF or CRLF, and ``file_id`` matches the
    one that ``read_deliveries`` would assign.
    """
    text_df = spark.read.text(path, lineSep="\n")
    if len(text_df.inputFiles()) > 1:
        raise ValueError(f"{path} is more than one file")
    modified_at = to_utc_ntz("_metadata.file_modification_time")
    return text_df.select(
        arrival_id(modified_at, "_metadata.file_path").alias("file_id"),
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place"),
        regexp_replace(make_valid_utf8("value"), r"\r\z", "").alias("line"),
    )


def get_first_line(lines: DataFrame) -> str | None:
    first_row = lines.filter("split = 0").first()
    return first_row.line if first_row else None


def number_lines(lines: DataFrame) -> DataFrame:
    """Add a 1-based ``line_no`` to the output of ``read_lines``, which must be materialized.

    The global window sorts only one row per split.
    """
    splits = lines.groupBy("split").agg(
        count("*").alias("lines"), F.max("place").alias("last")
    )
    offset = F.sum("lines").over(Window.orderBy("split")) - col("last")
    offsets = materialize(splits.select("split", offset.alias("shift")))
    numbered = lines.join(offsets, "split").withColumn(
        "line_no", col("place") + col("shift")
    )
    return numbered.drop("split", "place", "shift")


def read_deliveries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each ``*.csv`` file under a directory as one row with the ``sensor_files`` schema.

    Intended for the many small files sent by gateways, each with its own header and potential
    errors. Files with a later modification time get a higher ``file_id``.
    """
    reader = spark.read.format("binaryFile").options(**_DELIVERY_OPTIONS)
    return _to_deliveries(reader.load(input_dir))


def stream_deliveries(
    spark: SparkSession, input_dir: str, batch_bytes: int = STREAM_BATCH_BYTES
) -> DataFrame:
    """Stream each new file once as a ``read_deliveries`` row, in size-limited micro-batches."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(**_DELIVERY_OPTIONS)
    )
    return _to_deliveries(reader.load(input_dir, maxBytesPerTrigger=batch_bytes))


def _to_deliveries(files: DataFrame) -> DataFrame:
    return files.withColumn("received_at", to_utc_ntz("modificationTime")).select(
        arrival_id("received_at", "path").alias("file_id"),
        col("path").alias("file_name"),
        "received_at",
        make_valid_utf8(col("content").cast("string")).alias("csv_text"),
    )
