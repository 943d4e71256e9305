"""Reference DuckDB SQL for the recipes. Tests compare recipe output against it."""

from siteops.analytics.spec_sql import MINE_TONS
from siteops.forecast.spec_sql import EXTENDED_CALENDAR
from siteops.ingest.spec_sql import CLOCK, LOADED_WEATHER
from siteops.models.spec_sql import (
    CLAMPED_LOGS,
    CURRENT_LOGS,
    CURRENT_MINES,
    CURRENT_READINGS,
    CURRENT_SITE_WEATHER,
    DAILY_WEATHER,
    ENTRY_DATE,
    MACHINE_DAYS,
    MINE_DAYS,
    SITE_DAILY_WEATHER,
    VERSION,
)

COUNTED_TONS = (
    f"SELECT log_id, tons_extracted, tons AS counted_tons FROM ({CLAMPED_LOGS})"
)

IMPLAUSIBLE_READINGS = f"""
SELECT * FROM ({CURRENT_READINGS})
WHERE status IS NULL OR fuel_consumption < 0 OR (status = 'maintenance' AND fuel_consumption > 0)
"""

NAMED_LOGS = f"""
SELECT log_id, log_date, mine_id, mine_code, mine_name
FROM ({CURRENT_LOGS}) LEFT JOIN ({CURRENT_MINES}) USING (mine_id)
"""

DAILY_COVERAGE = f"""
SELECT date, (SELECT count(*) FROM ({MINE_DAYS}) m WHERE m.date = w.date) AS mines,
       (SELECT count(DISTINCT equipment_id) FROM equipment_sensors
        WHERE CAST(read_at AS DATE) = w.date) AS machines
FROM ({DAILY_WEATHER}) w
"""

MACHINE_DAYS_WITHOUT_WEATHER = f"""
SELECT date, equipment_id FROM ({MACHINE_DAYS}) ANTI JOIN ({DAILY_WEATHER}) USING (date)
"""

SITE_MONTHLY_WEATHER = f"""
SELECT site, CAST(strftime(date, '%Y%m') AS INT) AS month, sum(precipitation_sum) AS rain,
       avg(temperature_2m_mean) AS temperature
FROM ({SITE_DAILY_WEATHER}) GROUP BY ALL
"""

MINE_QUALITY = f"""
SELECT mine_id, sum(quality_grade * tons) / nullif(sum(tons), 0) AS avg_quality_grade
FROM ({CLAMPED_LOGS}) GROUP BY mine_id
"""

COMPANY_QUALITY = f"""
SELECT log_date AS date, sum(tons) AS total_production_daily,
       sum(quality_grade * tons) / nullif(sum(tons), 0) AS average_quality_grade
FROM ({CLAMPED_LOGS}) GROUP BY log_date
"""

ANOMALY_DAYS = f"""
SELECT log_date AS date, min(tons_extracted) < 0 AS has_anomaly FROM ({CURRENT_LOGS}) GROUP BY ALL
"""

ACTIVE_RATES = f"""
SELECT date, equipment_id, active_count, total_count, active_rate FROM ({MACHINE_DAYS})
"""

FUEL_BY_STATUS = f"""
SELECT equipment_id, avg(fuel_consumption) FILTER (status = 'active') AS active_fuel,
       avg(fuel_consumption) FILTER (status = 'idle') AS idle_fuel
FROM ({CURRENT_READINGS}) GROUP BY equipment_id
"""

MINE_FRESHNESS = f"""
SELECT mine_id, max(ingested_at) AS ingested_at, {VERSION} AS version
FROM ({CURRENT_LOGS}) GROUP BY mine_id
"""

FILLED_FUEL = (
    f"SELECT date, equipment_id, avg_fuel_consumption, fuel_date FROM ({MACHINE_DAYS})"
)

LAST_KNOWN_FUEL = f"""
SELECT equipment_id, arg_max(fuel_consumption, read_at) AS fuel_consumption
FROM ({CURRENT_READINGS}) GROUP BY equipment_id
"""

LATEST_MINE_DAYS = f"""
SELECT * FROM ({MINE_TONS})
QUALIFY row_number() OVER (PARTITION BY mine_id ORDER BY date DESC) <= 365
"""

SOURCE_LOGS = """
SELECT * REPLACE (CAST(tons_extracted AS DOUBLE) AS tons_extracted,
                  CAST(quality_grade AS DOUBLE) AS quality_grade)
FROM source_logs
"""

STAGED_AND_SOURCE_LOGS = f"""
SELECT 'staged' AS origin, * FROM ({CURRENT_LOGS})
UNION ALL SELECT 'source', *, NULL, NULL FROM ({SOURCE_LOGS})
"""

WEATHER_ENTRY_DATES = (
    f"SELECT site, time_text, {ENTRY_DATE} AS date FROM ({CURRENT_SITE_WEATHER})"
)

LOGS_PER_MONTH = f"SELECT month, count(*) AS logs FROM ({CLAMPED_LOGS}) GROUP BY month"

READINGS_PER_DAY = f"""
SELECT strftime(read_at, '%Y-%m-%d') AS date, count(*) AS readings
FROM ({CURRENT_READINGS}) GROUP BY ALL
"""

LOG_LOAD_EPOCHS = f"""
SELECT log_id, CAST(floor(epoch(ingested_at)) AS BIGINT) AS loaded_epoch FROM ({CURRENT_LOGS})
"""

LOG_LOCAL_LOAD_TIMES = f"""
SELECT log_id, strftime(ingested_at + INTERVAL 7 HOUR, '%Y-%m-%d %H:%M:%S') AS loaded_local
FROM ({CURRENT_LOGS})
"""

FETCHED_WEATHER_ENTRIES = f"SELECT * EXCLUDE (ingested_at) FROM ({LOADED_WEATHER})"

STAGED_LOG_VERSIONS = "SELECT log_id, mine_id, load_version FROM production_logs"

STAMPED_SOURCE_LOGS = f"""
SELECT *, {CLOCK} AS ingested_at, {VERSION} AS load_version FROM ({SOURCE_LOGS})
"""

APPENDED_LOGS = f"""
SELECT * FROM production_logs
UNION ALL
SELECT *, {CLOCK}, (SELECT greatest({VERSION}, max(load_version) + 1) FROM production_logs)
FROM ({SOURCE_LOGS})
"""

UPSERTED_LOGS = f"""
SELECT * FROM ({SOURCE_LOGS})
UNION ALL
SELECT * EXCLUDE (ingested_at, load_version)
FROM ({CURRENT_LOGS}) ANTI JOIN source_logs USING (log_id)
"""

MINE_MONTHS = f"""
SELECT mine_id, month, count(*) AS logs, sum(tons) AS tons,
       sum(quality_grade * tons) / nullif(sum(tons), 0) AS avg_quality_grade
FROM ({CLAMPED_LOGS}) GROUP BY mine_id, month
"""

FORECAST_CALENDAR = f"SELECT mine_id, date, is_future FROM ({EXTENDED_CALENDAR})"

ASSUMED_WEATHER = f"""
SELECT mine_id, date, rain, temperature FROM ({EXTENDED_CALENDAR}) WHERE is_future
"""
