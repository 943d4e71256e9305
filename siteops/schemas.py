"""Schemas for the staging tables and their raw inputs.

All timestamps are timezone-naive: ``read_at`` is the site's local time and the others are UTC.
"""

_LOAD_METADATA_FIELDS = "ingested_at timestamp_ntz, load_version bigint"
_MINE_FIELDS = "mine_id bigint, mine_code string, mine_name string, site string, operational_status string"
_LOG_FIELDS = "log_id bigint, log_date date, mine_id bigint, shift string"
_READING_FIELDS = (
    "equipment_id string, read_at timestamp_ntz, status string, fuel_consumption double"
)
_WEATHER_FIELDS = (
    "time_text string, temperature_2m_mean double, precipitation_sum double"
)

SCHEMAS = {
    "mines": f"{_MINE_FIELDS}, {_LOAD_METADATA_FIELDS}",
    "production_logs": f"{_LOG_FIELDS}, tons_extracted double, quality_grade double, {_LOAD_METADATA_FIELDS}",
    "equipment_sensors": f"{_READING_FIELDS}, {_LOAD_METADATA_FIELDS}, line_no bigint",
    "weather": f"{_WEATHER_FIELDS}, {_LOAD_METADATA_FIELDS}",
    "site_weather": f"site string, {_WEATHER_FIELDS}, {_LOAD_METADATA_FIELDS}",
    "source_mines": _MINE_FIELDS,
    "source_logs": f"{_LOG_FIELDS}, tons_extracted decimal(10,2), quality_grade decimal(3,1)",
    "sensor_files": "file_id bigint, file_name string, received_at timestamp_ntz, csv_text string",
    "weather_responses": (
        "response_id bigint, site string, start_date date, end_date date, "
        "fetched_at timestamp_ntz, status_code int, body string"
    ),
    "source_columns": (
        "source_table string, column_no int, field_name string, field_type string, "
        "is_nullable string, key_mark string"
    ),
    "source_rows": "row_id bigint, source_table string, cells array<string>, load_version bigint",
}
