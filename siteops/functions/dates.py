"""Calendar and wall-clock arithmetic on date and ``timestamp_ntz`` columns.

Spark's ``date_trunc``, ``date_format`` and ``timestamp_diff`` convert ``timestamp_ntz`` through
the session time zone, which shifts times in a daylight-saving gap. These helpers avoid that.
"""

from collections.abc import Collection
from datetime import datetime
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    convert_timezone,
    date_add,
    explode,
    floor,
    hour,
    lit,
    make_date,
    make_dt_interval,
    pmod,
    sequence,
    shiftleft,
    substring_index,
    unix_seconds,
    xxhash64,
    year,
)

from siteops.functions.columns import ColumnOrName, as_column

SECONDS_PER_HOUR = 3600
_UNIX_EPOCH = datetime(1970, 1, 1)
_EXACT_SECONDS = "decimal(18,6)"


def timestamp_literal(value: datetime) -> Column:
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def calendar_date(time: ColumnOrName) -> Column:
    return as_column(time).cast("date")


def iso_date(time: ColumnOrName) -> Column:
    """Format a date or timestamp as yyyy-MM-dd."""
    return calendar_date(time).cast("string")


def month_key(time: ColumnOrName) -> Column:
    """Return the month as a yyyyMM integer, such as 202407."""
    return year(time) * 100 + F.month(time)


def in_months(time: ColumnOrName, months: Collection[int], data_type: str) -> Column:
    """Build a filter for the given ``month_key`` values, using ranges for predicate pushdown."""

    def month_start(index: int) -> Column:
        return make_date(lit(index // 12), lit(index % 12 + 1), lit(1)).cast(data_type)

    time, predicate = as_column(time), lit(False)
    indexes = sorted(month // 100 * 12 + month % 100 - 1 for month in months)
    for _, group in groupby(enumerate(indexes), lambda pair: pair[1] - pair[0]):
        span = [index for _, index in group]
        predicate |= (time >= month_start(span[0])) & (time < month_start(span[-1] + 1))
    return predicate


def month_index(key: ColumnOrName) -> Column:
    """Convert a ``month_key`` to a sequential index that is continuous across year boundaries."""
    month = as_column(key)
    return floor(month / 100) * 12 + month % 100


def midnight(time: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the start of the day."""
    return calendar_date(time).cast("timestamp_ntz")


def hour_start(time: ColumnOrName) -> Column:
    return midnight(time) + make_dt_interval(hours=hour(time))


def to_seconds(duration: ColumnOrName) -> Column:
    """Convert a day-time interval to fractional seconds."""
    return as_column(duration).cast(_EXACT_SECONDS).cast("double")


def to_hours(duration: ColumnOrName) -> Column:
    return to_seconds(duration) / SECONDS_PER_HOUR


def epoch_seconds(utc_time: ColumnOrName) -> Column:
    """Convert a UTC ``timestamp_ntz`` to Unix epoch seconds, rounded down."""
    elapsed = as_column(utc_time) - timestamp_literal(_UNIX_EPOCH)
    return floor(elapsed.cast(_EXACT_SECONDS)).cast("bigint")


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a timezone-aware timestamp to a UTC ``timestamp_ntz``, truncated to the second."""
    return timestamp_literal(_UNIX_EPOCH) + make_dt_interval(
        secs=unix_seconds(timestamp)
    )


def format_in_zone(utc_time: ColumnOrName, time_zone: str) -> Column:
    """Convert a UTC timestamp to ``time_zone`` and format it as 'yyyy-MM-dd HH:mm:ss'."""
    local_time = convert_timezone(lit("UTC"), lit(time_zone), utc_time)
    return substring_index(local_time.cast("string"), ".", 1)


def arrival_id(utc_time: ColumnOrName, *key_cols: ColumnOrName) -> Column:
    """Generate a surrogate ID that is ordered by arrival second and stable across retries."""
    return shiftleft(epoch_seconds(utc_time), 31) + pmod(
        xxhash64(*key_cols), lit(2**31)
    )


def explode_date_range(start_date: ColumnOrName, end_date: ColumnOrName) -> Column:
    """Generate one row per date from ``start_date`` to ``end_date``, inclusive."""
    return explode(sequence(start_date, end_date))


def explode_days_after(base_date: ColumnOrName, days: int) -> Column:
    """Generate one row for each of the ``days`` dates after ``base_date``."""
    if days < 1:
        raise ValueError(f"at least one day is needed, not {days}")
    return explode_date_range(date_add(base_date, 1), date_add(base_date, days))
