"""Validate weather service responses and explode their parallel arrays into rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    equal_null,
    expr,
    from_json,
    get,
    isnotnull,
    lit,
    posexplode,
    sha2,
)

# Read the arrays as variants to preserve each value's JSON type. With typed arrays, Spark would
# accept a number as a time, or the string "NaN" as a measurement.
_BODY_SCHEMA = """
    daily struct<time: variant, temperature_2m_mean: variant, precipitation_sum: variant>,
    unparsed string"""
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}
_NUMERIC_ARRAY_PATTERN = "^ARRAY<(VOID|BIGINT|DOUBLE|DECIMAL[(0-9,)]+)>$"

_REJECTION_REASON_EXPR = f"""
    CASE WHEN status_code IS NULL THEN 'no_answer'
         WHEN status_code != 200 THEN 'bad_status'
         WHEN json.unparsed IS NOT NULL OR NOT is_whole THEN 'invalid_json'
         WHEN schema_of_variant(daily.time) IN ('ARRAY<STRING>', 'ARRAY<VOID>')
          AND schema_of_variant(daily.temperature_2m_mean) RLIKE '{_NUMERIC_ARRAY_PATTERN}'
          AND schema_of_variant(daily.precipitation_sum) RLIKE '{_NUMERIC_ARRAY_PATTERN}'
         THEN CASE WHEN size(time_text) != size(temperature_2m_mean)
                     OR size(time_text) != size(precipitation_sum) THEN 'unequal_arrays'
                   WHEN exists(time_text, time -> time IS NULL) THEN 'missing_time'
              END
         ELSE 'no_daily_arrays'
    END AS reason"""
_ENTRIES_EXPR = (
    "arrays_zip(time_text, temperature_2m_mean, precipitation_sum) AS entries"
)


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Add daily ``entries`` to valid responses and a rejection ``reason`` to invalid ones.

    A response is valid if its status is 200 and its body is a JSON object whose ``daily`` field
    has equal-length arrays for time, mean temperature and precipitation. Short arrays are never
    padded, because the missing days can't be identified.

    Cache the result before filtering it: Spark would otherwise repeat the parsing in the filter.
    """
    return (
        responses_df.withColumn(
            "json", from_json("body", _BODY_SCHEMA, _STRICT_JSON_OPTIONS)
        )
        .select(
            "*", "json.daily", _is_single_json_object(col("body")).alias("is_whole")
        )
        .selectExpr(
            "*",
            "try_cast(daily.time AS array<string>) AS time_text",
            "try_cast(daily.temperature_2m_mean AS array<double>) AS temperature_2m_mean",
            "try_cast(daily.precipitation_sum AS array<double>) AS precipitation_sum",
        )
        .selectExpr(*responses_df.columns, _REJECTION_REASON_EXPR, _ENTRIES_EXPR)
        .withColumn("entries", expr("CASE WHEN reason IS NULL THEN entries END"))
    )


def _is_single_json_object(text: Column) -> Column:
    """Check that the text is a single JSON object with no trailing content.

    Spark ignores anything after a JSON value, so the text is reparsed in an array, followed by a
    sentinel element. The sentinel holds the text's own hash, so the input can't forge it.
    """
    sentinel = sha2(text, 256)
    wrapped_json = concat(lit("["), text, lit(',{"seal":"'), sentinel, lit('"}]'))
    elements = from_json(
        wrapped_json, "array<struct<seal: string>>", _STRICT_JSON_OPTIONS
    )
    return equal_null(get(elements, 1)["seal"], sentinel) & text.isNotNull()


def explode_weather_entries(parsed_df: DataFrame) -> DataFrame:
    """Return one row per entry of each valid response. ``time_text`` is not validated."""
    entries_df = parsed_df.select(
        "response_id", "site", posexplode("entries").alias("index", "entry")
    )
    return entries_df.selectExpr(
        "response_id", "index + 1 AS entry_no", "site", "entry.*"
    )


def get_rejected_responses(parsed_df: DataFrame) -> DataFrame:
    """Return rejected responses with their original columns and rejection ``reason``."""
    return parsed_df.filter(isnotnull("reason")).drop("entries")
