"""Bronze layer: the latest row per key from append-only staging, with NaN converted to null.

Loads are append-only, so corrections and retries arrive as additional rows. Deduplication keeps
the entire row with the highest ``load_version``, including its nulls, and breaks ties by the
latest position within the load. String keys are matched exactly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from siteops import tables
from siteops.storage.views import LatestRowsView

# The timestamp comes first because ids share long prefixes, which makes sorting on them slow.
READING_KEY = ("read_at", "equipment_id")

_ENTRY_ORIGIN = ("response_id", "entry_no")
_ENTRY_DEDUP_OPTIONS = {
    "newest": ("load_version", *_ENTRY_ORIGIN),
    "hidden": _ENTRY_ORIGIN,
}

MINES = LatestRowsView(tables.STAGED_MINES.address, ("mine_id",))
LOGS = LatestRowsView(
    tables.STAGED_LOGS.address, ("log_id",), withdrawals=tables.DELETED_LOGS.address
)
READINGS = LatestRowsView(
    tables.STAGED_SENSORS.address,
    READING_KEY,
    newest=("load_version", "file_id", "line_no"),
    where="equipment_id IS NOT NULL AND read_at IS NOT NULL",
    hidden=("file_id",),
)
WEATHER = LatestRowsView(
    tables.STAGED_WEATHER.address, ("time_text",), **_ENTRY_DEDUP_OPTIONS
)
SITE_WEATHER = LatestRowsView(
    tables.STAGED_SITE_WEATHER.address, ("site", "time_text"), **_ENTRY_DEDUP_OPTIONS
)

# Each view is named after its staging table.
VIEWS = {
    view.source[1]: view for view in (MINES, LOGS, READINGS, WEATHER, SITE_WEATHER)
}


def current_mines(staging_df: DataFrame) -> DataFrame:
    """Return the latest row per ``mine_id``, regardless of the mine's status."""
    return MINES.of(staging_df)


def current_logs(staging_df: DataFrame) -> DataFrame:
    """Return the latest row per ``log_id``. Corrections may change a log's date, shift or mine."""
    return LOGS.of(staging_df)


def has_reading_key() -> Column:
    return expr(READINGS.where)


def current_readings(staging_df: DataFrame) -> DataFrame:
    """Return the latest row per machine and timestamp, dropping rows where either key is null."""
    return READINGS.of(staging_df)


def current_weather(staging_df: DataFrame) -> DataFrame:
    """Return the latest home-site entry per ``time_text``, compared as an unparsed string."""
    return WEATHER.of(staging_df)


def current_site_weather(staging_df: DataFrame) -> DataFrame:
    """Return the latest entry per site and ``time_text``."""
    return SITE_WEATHER.of(staging_df)
