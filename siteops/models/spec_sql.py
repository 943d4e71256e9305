"""Reference DuckDB SQL for the warehouse datasets. Tests compare job output against it."""

VERSION = "CAST(1720396800 AS BIGINT)"


def is_nan(column: str) -> str:
    """Check for NaN as text, since DuckDB's ``isnan`` can miss NaNs that Parquet stats omit."""
    return f"CAST({column} AS TEXT) LIKE '%nan'"


def select_nan_as_null(*columns: str) -> str:
    """Build a select list of all columns, replacing NaN with null in the given ones."""
    return f"* REPLACE ({', '.join(f'if({is_nan(c)}, NULL, {c}) AS {c}' for c in columns)})"


CURRENT_MINES = """
SELECT * FROM mines
QUALIFY row_number() OVER (PARTITION BY mine_id ORDER BY load_version DESC) = 1
"""

CURRENT_LOGS = f"""
SELECT {select_nan_as_null("tons_extracted", "quality_grade")}
FROM production_logs
QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY load_version DESC) = 1
"""

CURRENT_READINGS = f"""
SELECT {select_nan_as_null("fuel_consumption")}
FROM equipment_sensors
WHERE equipment_id IS NOT NULL AND read_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY equipment_id, read_at ORDER BY load_version DESC, line_no DESC) = 1
"""

CURRENT_WEATHER = f"""
SELECT {select_nan_as_null("temperature_2m_mean", "precipitation_sum")}
FROM weather
QUALIFY row_number() OVER (PARTITION BY time_text ORDER BY load_version DESC) = 1
"""

CURRENT_SITE_WEATHER = f"""
SELECT {select_nan_as_null("temperature_2m_mean", "precipitation_sum")}
FROM site_weather
QUALIFY row_number() OVER (PARTITION BY site, time_text ORDER BY load_version DESC) = 1
"""

CLAMPED_LOGS = f"""
SELECT *, CASE WHEN tons_extracted < 0 THEN 0 ELSE tons_extracted END AS tons,
       CAST(strftime(log_date, '%Y%m') AS INT) AS month
FROM ({CURRENT_LOGS})
"""

MINE_DAYS = f"""
SELECT log_date AS date, mine_id, count(*) AS logs, sum(tons) AS total_tons_extracted,
       bool_or(tons_extracted < 0) AS has_anomaly,
       sum(quality_grade * tons) / nullif(sum(tons), 0) AS avg_quality_grade,
       max(ingested_at) AS ingested_at
FROM ({CLAMPED_LOGS}) GROUP BY log_date, mine_id
"""

DAILY_MINE_PRODUCTION = f"""
SELECT date, mine_id, mine_code, mine_name, total_tons_extracted, has_anomaly, avg_quality_grade,
       d.ingested_at, {VERSION} AS version
FROM ({MINE_DAYS}) d LEFT JOIN ({CURRENT_MINES}) m USING (mine_id)
"""

MACHINE_DAYS = f"""
WITH days AS (
    SELECT CAST(read_at AS DATE) AS date, equipment_id,
           count(*) FILTER (status = 'active') AS active_count, count(*) AS total_count,
           avg(fuel_consumption) AS fuel, max(ingested_at) AS ingested_at
    FROM ({CURRENT_READINGS}) GROUP BY ALL)
SELECT d.date, d.equipment_id, d.active_count, d.total_count,
       d.active_count / d.total_count AS active_rate, known.fuel AS avg_fuel_consumption,
       known.date AS fuel_date, d.ingested_at
FROM days d ASOF LEFT JOIN (SELECT * FROM days WHERE fuel IS NOT NULL) known
    ON d.equipment_id = known.equipment_id AND d.date >= known.date
"""

DAILY_EQUIPMENT = (
    f"SELECT * EXCLUDE (fuel_date), {VERSION} AS version FROM ({MACHINE_DAYS})"
)

ENTRY_DATE = """
CASE WHEN regexp_matches(time_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND time_text NOT LIKE '0000%'
     THEN TRY_CAST(left(time_text, 10) AS DATE) END
"""

DAILY_WEATHER = f"""
SELECT date, avg(temperature_2m_mean) AS temperature_2m_mean,
       sum(precipitation_sum) AS precipitation_sum, max(ingested_at) AS ingested_at,
       {VERSION} AS version
FROM (SELECT *, {ENTRY_DATE} AS date FROM ({CURRENT_WEATHER}))
WHERE date IS NOT NULL GROUP BY date
"""

COMPANY_PRODUCTION = f"""
SELECT date, count(*) AS mines, sum(total_tons_extracted) AS total_production_daily,
       sum(avg_quality_grade * total_tons_extracted) / nullif(sum(total_tons_extracted), 0)
           AS average_quality_grade,
       bool_or(has_anomaly) AS has_anomaly
FROM ({MINE_DAYS}) GROUP BY date
"""

FLEET_MEANS = f"""
SELECT date, avg(active_rate) AS equipment_utilization,
       avg(avg_fuel_consumption) AS equipment_avg_fuel_consumption
FROM ({MACHINE_DAYS}) GROUP BY date
"""

DAILY_PRODUCTION_METRICS = f"""
SELECT date, temperature_2m_mean, precipitation_sum, equipment_utilization,
       equipment_avg_fuel_consumption, total_production_daily, average_quality_grade,
       ingested_at, version
FROM ({DAILY_WEATHER}) w
LEFT JOIN ({COMPANY_PRODUCTION}) p USING (date)
LEFT JOIN ({FLEET_MEANS}) e USING (date)
"""

MONTHLY_RAINY_METRICS = f"""
SELECT CAST(strftime(date, '%Y%m') AS INT) AS month,
       avg(total_production_daily) FILTER (precipitation_sum >= 0.1) AS rainy_days_production,
       avg(total_production_daily) FILTER (precipitation_sum < 0.1) AS non_rainy_days_production,
       max(ingested_at) AS ingested_at, {VERSION} AS version
FROM ({DAILY_WEATHER}) w LEFT JOIN ({COMPANY_PRODUCTION}) p USING (date) GROUP BY 1
"""

SITE_DAILY_WEATHER = f"""
SELECT site, date, count(*) AS entries, avg(temperature_2m_mean) AS temperature_2m_mean,
       sum(precipitation_sum) AS precipitation_sum
FROM (SELECT *, {ENTRY_DATE} AS date FROM ({CURRENT_SITE_WEATHER}))
WHERE date IS NOT NULL GROUP BY site, date
"""

SITE_DAILY_METRICS = f"""
SELECT site, date, temperature_2m_mean, precipitation_sum, count(mine_id) AS mines,
       sum(total_tons_extracted) AS total_production_daily,
       sum(avg_quality_grade * total_tons_extracted) / nullif(sum(total_tons_extracted), 0)
           AS average_quality_grade,
       bool_or(has_anomaly) AS has_anomaly
FROM ({SITE_DAILY_WEATHER}) w
LEFT JOIN (SELECT d.*, site FROM ({MINE_DAYS}) d JOIN ({CURRENT_MINES}) m USING (mine_id)) p
    USING (site, date)
GROUP BY site, date, temperature_2m_mean, precipitation_sum
"""

MINE_DAILY_SERIES = f"""
SELECT mine_id, d.date, m.site, total_tons_extracted AS tons, precipitation_sum AS rain,
       temperature_2m_mean AS temperature
FROM ({MINE_DAYS}) d
LEFT JOIN ({CURRENT_MINES}) m USING (mine_id)
LEFT JOIN ({SITE_DAILY_WEATHER}) w ON w.site = m.site AND w.date = d.date
"""
