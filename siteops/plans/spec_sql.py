"""Reference DuckDB queries for the end-to-end jobs. Tests compare job output against them."""

from siteops.ingest.spec_sql import CLOCK, LOADED_READINGS, LOADED_WEATHER
from siteops.models import spec_sql as models

_BUILT_TABLE_QUERIES = {
    ("bronze_mines", "bronze"): models.CURRENT_MINES,
    ("bronze_production_logs", "bronze"): models.CURRENT_LOGS,
    ("bronze_equipment_sensors", "bronze"): models.CURRENT_READINGS,
    ("bronze_weather", "bronze"): models.CURRENT_WEATHER,
    ("daily_mine_production", "silver"): models.DAILY_MINE_PRODUCTION,
    ("daily_equipment", "silver"): models.DAILY_EQUIPMENT,
    ("daily_weather", "silver"): models.DAILY_WEATHER,
    ("daily_production_metrics", "gold"): models.DAILY_PRODUCTION_METRICS,
    ("monthly_rainy_metrics", "gold"): models.MONTHLY_RAINY_METRICS,
}

LAYER_SUMMARY = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, '{layer}' AS layer, count(*) AS row_count,
               max(ingested_at) AS newest_ingested_at FROM ({query})"""
    for (name, layer), query in _BUILT_TABLE_QUERIES.items()
)

# CTEs that shadow the staging tables in the query that follows. New rows supersede staged ones.
_STAGING_AFTER_LOADS = f"""
WITH mines AS (
    SELECT * FROM main.mines UNION ALL SELECT *, {CLOCK}, 2 ** 52 FROM source_mines),
production_logs AS (
    SELECT * FROM main.production_logs UNION ALL SELECT *, {CLOCK}, 2 ** 52 FROM source_logs),
equipment_sensors AS (
    SELECT * FROM main.equipment_sensors
    UNION ALL
    SELECT equipment_id, read_at, status, fuel_consumption, ingested_at, 2 ** 52,
           row_number() OVER (ORDER BY file_id, line_no)
    FROM ({LOADED_READINGS})),
weather AS (
    SELECT * FROM main.weather
    UNION ALL
    SELECT time_text, temperature_2m_mean, precipitation_sum, ingested_at,
           2 ** 52 + row_number() OVER (ORDER BY response_id, entry_no)
    FROM ({LOADED_WEATHER}) WHERE site = 'Quenvarra Basin')
"""

METRICS_AFTER_NIGHTLY_RUN = f"""
{_STAGING_AFTER_LOADS} SELECT * EXCLUDE (version) FROM ({models.DAILY_PRODUCTION_METRICS})
"""

COUNTS_AFTER_NIGHTLY_RUN = _STAGING_AFTER_LOADS + " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS row_count,
               count(*) FILTER (ingested_at = {CLOCK}) AS fresh_rows FROM ({query})"""
    for (name, _), query in _BUILT_TABLE_QUERIES.items()
)

COMPACTION_REPORT = f"""
SELECT CAST(strftime(read_at, '%Y%m') AS INT) AS month, CAST(sum(copies) AS BIGINT) AS rows_before,
       count(*) AS rows_after, count(DISTINCT equipment_id) AS machines,
       min(read_at) AS first_read_at, max(read_at) AS last_read_at,
       sum(fuel_consumption) AS fuel_sum
FROM ({models.CURRENT_READINGS})
JOIN (SELECT equipment_id, read_at, count(*) AS copies FROM equipment_sensors GROUP BY ALL)
    USING (equipment_id, read_at)
GROUP BY month
"""

_MEASURES = "date, mine_id, total_tons_extracted, has_anomaly, avg_quality_grade"

UPSERTED_MINE_TOTALS = f"""
WITH run_1 AS (
    WITH production_logs AS (SELECT * FROM main.production_logs WHERE ingested_at < '2024-01-01')
    SELECT * FROM ({models.MINE_DAYS})),
run_2 AS ({models.MINE_DAYS})
SELECT {_MEASURES}, 'kept' AS outcome FROM run_1 ANTI JOIN run_2 USING (date, mine_id)
UNION ALL
SELECT {_MEASURES}, 'replaced' FROM run_2 SEMI JOIN run_1 USING (date, mine_id)
UNION ALL
SELECT {_MEASURES}, 'inserted' FROM run_2 ANTI JOIN run_1 USING (date, mine_id)
"""

CAUGHT_UP_MINE_DAYS = f"""
WITH arrived AS (SELECT * FROM production_logs WHERE ingested_at >= '2024-06-01'),
earlier AS (
    WITH production_logs AS (SELECT * FROM main.production_logs WHERE ingested_at < '2024-06-01')
    SELECT * FROM ({models.CURRENT_LOGS})),
places AS (
    SELECT log_date AS date, mine_id, true AS hit FROM arrived
    UNION
    SELECT log_date, mine_id, true FROM earlier SEMI JOIN arrived USING (log_id))
SELECT {_MEASURES}, hit IS NOT NULL AS touched
FROM ({models.MINE_DAYS}) LEFT JOIN places USING (date, mine_id)
"""

CAUGHT_UP_MACHINE_DAYS = f"SELECT * EXCLUDE (ingested_at) FROM ({models.MACHINE_DAYS})"

_STAGING_ON_FIRST_NIGHT = "WITH " + ", ".join(
    f"{name} AS (SELECT * FROM main.{name} WHERE ingested_at < '2024-06-24')"
    for name in ("mines", "production_logs", "equipment_sensors", "weather")
)


def _union_by_night(query: str) -> str:
    ctes_by_night = enumerate(
        (_STAGING_ON_FIRST_NIGHT, "", _STAGING_AFTER_LOADS), start=1
    )
    return " UNION ALL ".join(
        f"({ctes} SELECT {night} AS night, * FROM ({query}))"
        for night, ctes in ctes_by_night
    )


MONTHS_AFTER_EACH_NIGHT = f"""
WITH totals AS ({_union_by_night(models.MINE_DAYS)}),
machine_days AS ({_union_by_night(models.MACHINE_DAYS)}),
weather_days AS ({_union_by_night(models.DAILY_WEATHER)}),
mine_days AS (
    SELECT t.* REPLACE (later AS night) FROM totals t JOIN (VALUES (1), (2), (3)) n(later)
        ON t.night <= later
    QUALIFY t.night = max(t.night) OVER (PARTITION BY later, date, mine_id)),
metrics AS (
    SELECT night, date, w.ingested_at, precipitation_sum, sum(total_tons_extracted) AS tons
    FROM weather_days w LEFT JOIN mine_days USING (night, date) GROUP BY ALL),
stored(night, table_name, date, ingested_at, measure) AS (
    SELECT night, 'daily_mine_production', date, ingested_at, total_tons_extracted FROM mine_days
    UNION ALL
    SELECT night, 'daily_equipment', date, ingested_at, avg_fuel_consumption FROM machine_days
    UNION ALL
    SELECT night, 'daily_weather', date, ingested_at, precipitation_sum FROM weather_days
    UNION ALL
    SELECT night, 'daily_production_metrics', date, ingested_at, tons FROM metrics
    UNION ALL
    SELECT night, 'monthly_rainy_metrics', last_day(date), max(ingested_at),
           avg(tons) FILTER (precipitation_sum >= 0.1)
    FROM metrics GROUP BY ALL)
SELECT night, table_name, CAST(strftime(date, '%Y%m') AS INT) AS month, count(*) AS row_count,
       max(ingested_at) AS newest_ingested_at, sum(measure) AS measure_sum
FROM stored GROUP BY ALL
"""

_DAILY_FIGURES = f"""
SELECT date, tons, readings, precipitation_sum AS rain, unknown
FROM (SELECT date, sum(total_tons_extracted) AS tons,
             CAST(sum(logs) FILTER (mine_id NOT IN (SELECT mine_id FROM mines)) AS BIGINT)
                 AS unknown
      FROM ({models.MINE_DAYS}) GROUP BY date)
FULL JOIN (SELECT CAST(read_at AS DATE) AS date, count(*) AS readings
           FROM ({models.CURRENT_READINGS}) GROUP BY ALL) USING (date)
FULL JOIN ({models.DAILY_WEATHER}) USING (date)
"""

STORED_AND_LIVE_FIGURES = f"""
SELECT date, s.tons AS stored_tons, l.tons AS live_tons, s.readings AS stored_readings,
       l.readings AS live_readings, s.rain AS stored_rain, l.rain AS live_rain,
       coalesce(l.unknown, 0) AS unknown_mine_logs
FROM ({_DAILY_FIGURES}) s FULL JOIN ({_STAGING_AFTER_LOADS} {_DAILY_FIGURES}) l USING (date)
"""

MINE_DAYS_AFTER_DELETIONS = f"""
SELECT log_date AS date, mine_id, count(*) FILTER (NOT stays) AS deleted_logs,
       count(*) FILTER (stays) AS remaining_logs, sum(tons) FILTER (stays) AS total_tons_extracted,
       bool_or(tons_extracted < 0) FILTER (stays) AS has_anomaly,
       sum(quality_grade * tons) FILTER (stays) / nullif(total_tons_extracted, 0)
           AS avg_quality_grade
FROM (SELECT *, log_id IN (SELECT log_id FROM source_logs)
                OR coalesce(log_date < (SELECT min(log_date) FROM source_logs), true) AS stays
      FROM ({models.CLAMPED_LOGS}))
GROUP BY log_date, mine_id
"""
