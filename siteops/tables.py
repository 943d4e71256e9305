"""Definitions of the tables maintained by the nightly job.

``staging`` holds every row ever loaded, and ``bronze`` has views of the current rows. ``silver``
holds daily aggregates, ``gold`` the reporting tables, and ``audit`` the data quality results.
``quarantine`` exposes input that is still rejected. ``state`` holds internal job state, such as
the full rejection history.
"""

from siteops.storage.table import TableSpec, partition_by_month

STAGED_MINES = TableSpec("staging", "mines")
STAGED_LOGS = TableSpec("staging", "production_logs")
STAGED_SENSORS = TableSpec(
    "staging", "equipment_sensors", partition=partition_by_month("read_at")
)
STAGED_WEATHER = TableSpec("staging", "weather")
STAGED_SITE_WEATHER = TableSpec("staging", "site_weather")
STAGING = (
    STAGED_MINES,
    STAGED_LOGS,
    STAGED_SENSORS,
    STAGED_WEATHER,
    STAGED_SITE_WEATHER,
)

DELETED_LOGS = TableSpec("audit", "deleted_logs")
REJECTED_SENSOR_INPUT = TableSpec("state", "rejected_sensor_input")
REJECTED_RESPONSES = TableSpec("state", "rejected_weather_responses")

DAILY_MINE_PRODUCTION = TableSpec(
    "silver", "daily_mine_production", ("date", "mine_id"), partition_by_month("date")
)
# Extra columns stored with each machine-day so that gap-filled fuel values can be recomputed.
FUEL_LINEAGE_COLUMNS = ("measured_fuel", "fuel_date")
DAILY_EQUIPMENT = TableSpec(
    "silver",
    "daily_equipment",
    ("date", "equipment_id"),
    partition_by_month("date"),
    FUEL_LINEAGE_COLUMNS,
)
DAILY_WEATHER = TableSpec("silver", "daily_weather", ("date",))

DAILY_METRICS = TableSpec("gold", "daily_production_metrics", ("date",))
MONTHLY_RAINY_METRICS = TableSpec("gold", "monthly_rainy_metrics", ("month",))
COMPANY_FORECAST = TableSpec("gold", "forecasted_production_metrics", ("date", "label"))

QUALITY_REPORT = TableSpec("audit", "quality_report")
