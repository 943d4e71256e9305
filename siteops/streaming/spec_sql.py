"""Reference DuckDB queries that the tests use to verify the streaming jobs' final output."""

from siteops.ingest.spec_sql import LOADED_READINGS
from siteops.models.spec_sql import (
    CURRENT_LOGS,
    CURRENT_MINES,
    CURRENT_READINGS,
    MACHINE_DAYS,
    MINE_DAYS,
    SITE_DAILY_WEATHER,
)

LATEST_READINGS = f"""
SELECT equipment_id, read_at, status, fuel_consumption, file_id, line_no FROM ({LOADED_READINGS})
QUALIFY row_number() OVER (
    PARTITION BY equipment_id, read_at ORDER BY file_id DESC, line_no DESC) = 1
"""

STREAMED_MACHINE_DAYS = (
    f"SELECT * EXCLUDE (ingested_at, fuel_date) FROM ({MACHINE_DAYS})"
)

STREAMED_MINE_DAYS = f"SELECT * EXCLUDE (ingested_at) FROM ({MINE_DAYS})"

SESSIONS = f"""
WITH marked AS (
    SELECT *, read_at > lag(read_at) OVER (PARTITION BY equipment_id ORDER BY read_at)
                        + INTERVAL 6 HOUR AS after_gap
    FROM ({CURRENT_READINGS}))
SELECT equipment_id, min(read_at) AS started_at, max(read_at) AS ended_at, count(*) AS readings
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY equipment_id ORDER BY read_at) AS run
      FROM marked)
GROUP BY equipment_id, run
"""

HOURLY_FLEET = f"""
WITH equipment_sensors AS (
    SELECT * FROM main.equipment_sensors WHERE ingested_at <= read_at + INTERVAL 72 HOUR)
SELECT date_trunc('hour', read_at) AS hour_start, count(*) AS readings,
       count(*) FILTER (status = 'active') AS active_readings,
       count(DISTINCT equipment_id) AS machines, avg(fuel_consumption) AS mean_fuel
FROM ({CURRENT_READINGS}) GROUP BY hour_start
"""

NEGATIVE_TONNAGE_ALERTS = f"""
SELECT DISTINCT log_id, log_date, mine_id, tons_extracted, mine_name
FROM production_logs LEFT JOIN ({CURRENT_MINES}) USING (mine_id) WHERE tons_extracted < 0
"""

LOGS_WITH_WEATHER = f"""
SELECT log_id, log_date, mine_id, tons_extracted, m.site, precipitation_sum AS rain,
       precipitation_sum >= 0.1 AS is_rainy
FROM ({CURRENT_LOGS}) l
LEFT JOIN ({CURRENT_MINES}) m USING (mine_id)
LEFT JOIN ({SITE_DAILY_WEATHER}) w ON w.site = m.site AND w.date = l.log_date
"""
