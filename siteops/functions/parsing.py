"""Strict string parsers. Each returns null for malformed input and never raises.

Spark's casts trim whitespace and accept partial dates, so a regex validates the format first and
the cast only checks that the value is valid and in range.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

from siteops.functions.columns import ColumnOrName, as_column

_WHOLE = r"-?[0-9]+"
_DECIMAL = r"-?[0-9]+(\.[0-9]+)?"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
_FRACTION = r"(\.[0-9]{1,6})?"

# Matches a comma and the next field. Possessive quantifiers avoid a stack overflow on long fields.
_CSV_FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'


def _cast_matching(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    text = as_column(text)
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def parse_whole(text: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse an integer with an optional minus sign, within the range of ``data_type``."""
    return _cast_matching(text, _WHOLE, data_type)


def parse_decimal(text: ColumnOrName, data_type: str = "double") -> Column:
    """Parse a plain decimal number such as -12.5 or 7."""
    return _cast_matching(text, _DECIMAL, data_type)


def parse_flag(text: ColumnOrName) -> Column:
    """Parse a boolean encoded as 0 or 1."""
    return _cast_matching(text, "[01]", "boolean")


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid date in yyyy-MM-dd format."""
    return _cast_matching(text, _DATE, "date")


def parse_timestamp(text: ColumnOrName, fraction: bool = True) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' as ``timestamp_ntz``; ``fraction`` allows up to six decimals."""
    return _cast_matching(
        text, f"{_DATE} {_TIME}{_FRACTION if fraction else ''}", "timestamp_ntz"
    )


def leading_date(text: ColumnOrName) -> Column:
    """Parse the date prefix of a date or timestamp string."""
    return parse_date(substring(text, 1, len("yyyy-MM-dd")))


def text_lines(text: ColumnOrName) -> Column:
    """Split text into lines on LF or CRLF."""
    return split(text, r"\r?\n")


def csv_fields(line: ColumnOrName) -> Column:
    """Split a CSV line into any number of fields, preserving quotes; see ``csv_value``."""
    line = as_column(line)
    quote_aware_fields = regexp_extract_all(concat(lit(","), line), lit(_CSV_FIELD))
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def csv_value(field: ColumnOrName) -> Column:
    """Unquote a CSV field without trimming it. Empty fields become null, quoted or not."""
    field = as_column(field)
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.like('"%"'), unquoted)
        .otherwise(field)
    )
