"""Reference DuckDB SQL for the checks and audits. Tests compare job output against it."""

from siteops.models.spec_sql import (
    CLAMPED_LOGS,
    CURRENT_LOGS,
    DAILY_PRODUCTION_METRICS,
    is_nan,
    select_nan_as_null,
)

MINE_DAYS_WITHOUT_WEATHER = f"""
SELECT DISTINCT log_date AS date, mine_id FROM ({CURRENT_LOGS})
WHERE strftime(log_date, '%Y-%m-%d') NOT IN (SELECT left(time_text, 10) FROM weather)
"""

UNKNOWN_MINES = f"""
SELECT mine_id, count(*) AS logs, sum(tons) AS tons, min(log_date) AS first_date,
       max(log_date) AS last_date
FROM ({CLAMPED_LOGS}) ANTI JOIN mines USING (mine_id) GROUP BY mine_id
"""

ARRIVAL_DELAYS = """
WITH delays AS (
    SELECT 'production_logs' AS table_name, CAST(ingested_at AS DATE) - log_date AS delay
    FROM production_logs
    UNION ALL
    SELECT 'equipment_sensors', CAST(ingested_at AS DATE) - CAST(read_at AS DATE)
    FROM equipment_sensors)
SELECT table_name, within_days, count(*) FILTER (delay <= within_days) AS rows,
       count(*) FILTER (delay > within_days) AS later_rows,
       avg(CAST(delay <= within_days AS INT)) AS share
FROM (SELECT *, unnest([1, 2, 3, 7, 30, 90, 365]) AS within_days FROM delays) GROUP BY ALL
"""

QUALITY_REPORT = f"""
WITH metrics AS ({DAILY_PRODUCTION_METRICS})
SELECT *, violations = 0 AS passed FROM (
    SELECT 'utilization_range' AS check_name, count(*) AS violations
    FROM metrics WHERE equipment_utilization NOT BETWEEN 0 AND 1
    UNION ALL
    SELECT 'non_negative_production', count(*) FROM metrics WHERE total_production_daily < 0
    UNION ALL
    SELECT 'weather_coverage', count(*) FROM ({MINE_DAYS_WITHOUT_WEATHER}))
"""

LOAD_AUDIT = """
WITH staged AS (
    SELECT 'mines' AS table_name, CAST(mine_id AS TEXT) AS key, load_version, ingested_at FROM mines
    UNION ALL
    SELECT 'production_logs', CAST(log_id AS TEXT), load_version, ingested_at FROM production_logs
    UNION ALL
    SELECT 'equipment_sensors', epoch_us(read_at) || '/' || equipment_id, load_version, ingested_at
    FROM equipment_sensors
    UNION ALL
    SELECT 'weather', time_text, load_version, ingested_at FROM weather)
SELECT table_name, load_version, count(*) AS staged_rows,
       count(DISTINCT key) FILTER (load_version = newest) AS current_rows,
       CAST(floor(epoch(max(ingested_at))) AS BIGINT) AS loaded_epoch,
       strftime(max(ingested_at) + INTERVAL 7 HOUR, '%Y-%m-%d %H:%M:%S') AS loaded_local
FROM (SELECT *, max(load_version) OVER (PARTITION BY table_name, key) AS newest FROM staged)
GROUP BY table_name, load_version
"""

_PROFILED_COLUMNS = {
    "production_logs": "log_id log_date mine_id shift tons_extracted quality_grade",
    "equipment_sensors": "equipment_id read_at status fuel_consumption line_no",
}
_DOUBLE_COLUMNS = ("tons_extracted", "quality_grade", "fuel_consumption")

COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count(value) AS null_count, count(*) FILTER (is_nan) AS nan_count,
           count(DISTINCT value) FILTER (is_nan IS NOT TRUE) AS distinct_count,
           min(number) FILTER (NOT is_nan) AS min_value,
           max(number) FILTER (NOT is_nan) AS max_value
    FROM (SELECT {column} AS value,
                 CAST({column if column in _DOUBLE_COLUMNS else "NULL"} AS DOUBLE) AS number,
                 {is_nan("number")} AS is_nan
          FROM {table})"""
    for table, columns in _PROFILED_COLUMNS.items()
    for column in [*columns.split(), "ingested_at", "load_version"]
)

_CHANGED_COLUMNS = """
concat_ws(',',
    CASE WHEN a.log_date IS DISTINCT FROM b.log_date THEN 'log_date' END,
    CASE WHEN a.mine_id IS DISTINCT FROM b.mine_id THEN 'mine_id' END,
    CASE WHEN a.shift IS DISTINCT FROM b.shift THEN 'shift' END,
    CASE WHEN a.tons_extracted IS DISTINCT FROM b.tons_extracted THEN 'tons_extracted' END,
    CASE WHEN a.quality_grade IS DISTINCT FROM b.quality_grade THEN 'quality_grade' END)
"""

SOURCE_DIFFERENCES = f"""
WITH source AS (
    SELECT * REPLACE (CAST(tons_extracted AS DOUBLE) AS tons_extracted,
                      CAST(quality_grade AS DOUBLE) AS quality_grade)
    FROM source_logs),
staged AS ({CURRENT_LOGS})
SELECT log_id, 'changed' AS difference, {_CHANGED_COLUMNS} AS changed_columns,
       a.tons_extracted AS source_tons, b.tons_extracted AS staged_tons
FROM source a JOIN staged b USING (log_id) WHERE changed_columns != ''
UNION ALL
SELECT log_id, 'new', NULL, tons_extracted, NULL FROM source ANTI JOIN staged USING (log_id)
UNION ALL
SELECT log_id, 'deleted', NULL, NULL, tons_extracted FROM staged ANTI JOIN source USING (log_id)
WHERE log_date >= (SELECT min(log_date) FROM source)
"""

LOG_CORRECTIONS = f"""
WITH versions AS (
    SELECT DISTINCT {select_nan_as_null("tons_extracted", "quality_grade")}
    FROM production_logs)
SELECT b.log_id, b.load_version, a.load_version AS previous_version,
       {_CHANGED_COLUMNS} AS changed_columns, a.tons_extracted AS old_tons,
       b.tons_extracted AS new_tons, b.ingested_at
FROM versions b ASOF JOIN versions a ON a.log_id = b.log_id AND b.load_version > a.load_version
WHERE changed_columns != ''
"""

MINE_PERIODS = """
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY mine_id ORDER BY load_version)
            - row_number() OVER (PARTITION BY mine_id, mine_code, mine_name, site,
                                              operational_status ORDER BY load_version) AS island
    FROM (SELECT DISTINCT * FROM mines)),
periods AS (
    SELECT mine_id, mine_code, mine_name, site, operational_status, island,
           min(load_version) AS first_version, arg_min(ingested_at, load_version) AS valid_from,
           count(*) AS snapshots
    FROM islands GROUP BY ALL)
SELECT mine_id, CAST(row_number() OVER in_order AS INT) AS period_no, mine_code, mine_name, site,
       operational_status, valid_from, lead(valid_from) OVER in_order AS valid_to, snapshots
FROM periods WINDOW in_order AS (PARTITION BY mine_id ORDER BY first_version)
"""

RESTATED_MONTHS = f"""
WITH closes AS (
    SELECT DISTINCT log_id, date_trunc('month', log_date) AS month_start FROM production_logs),
at_close AS (
    SELECT l.*, month_start, if({is_nan("tons_extracted")}, NULL, tons_extracted) AS tons
    FROM closes JOIN production_logs l USING (log_id)
    WHERE ingested_at < month_start + INTERVAL 1 MONTH + INTERVAL 1 DAY
    QUALIFY row_number() OVER (PARTITION BY log_id, month_start ORDER BY load_version DESC) = 1),
reported AS (
    SELECT CAST(strftime(log_date, '%Y%m') AS INT) AS month, mine_id, count(*) AS logs,
           sum(CASE WHEN tons < 0 THEN 0 ELSE tons END) AS tons
    FROM at_close WHERE date_trunc('month', log_date) = month_start GROUP BY ALL),
today AS (
    SELECT month, mine_id, count(*) AS logs, sum(tons) AS tons FROM ({CLAMPED_LOGS}) GROUP BY ALL)
SELECT month, mine_id, coalesce(r.logs, 0) AS reported_logs, r.tons AS reported_tons,
       coalesce(t.logs, 0) AS current_logs, t.tons AS current_tons
FROM reported r FULL JOIN today t USING (month, mine_id)
"""
