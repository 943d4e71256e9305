"""What the reports return, in plain DuckDB SQL. The tests compare the jobs with it."""

from siteops.models.spec_sql import (
    CLAMPED_LOGS,
    CURRENT_MINES,
    CURRENT_READINGS,
    DAILY_PRODUCTION_METRICS,
    MINE_DAILY_SERIES,
    SITE_DAILY_METRICS,
    SITE_DAILY_WEATHER,
)

PRODUCTION_ROLLUP = f"""
SELECT CASE grouping(site, mine_id, month)
           WHEN 0 THEN 'month' WHEN 1 THEN 'mine' WHEN 3 THEN 'site' ELSE 'company' END AS grain,
       site, mine_id, month, count(*) AS logs, count(DISTINCT mine_id) AS mines, sum(tons) AS tons,
       sum(quality_grade * tons) / nullif(sum(tons), 0) AS avg_quality_grade
FROM ({CLAMPED_LOGS}) LEFT JOIN ({CURRENT_MINES}) USING (mine_id)
GROUP BY ROLLUP (site, mine_id, month)
"""

SHIFT_COMPARISON = f"""
SELECT mine_id, month, count(*) FILTER (name = 'day') AS day_logs,
       count(*) FILTER (name = 'night') AS night_logs,
       count(*) - day_logs - night_logs AS other_logs,
       avg(tons) FILTER (name = 'day') AS day_mean_tons,
       avg(tons) FILTER (name = 'night') AS night_mean_tons,
       night_mean_tons / nullif(day_mean_tons, 0) AS night_to_day
FROM (SELECT *, lower(trim(shift, ' ')) AS name FROM ({CLAMPED_LOGS}) WHERE tons IS NOT NULL)
GROUP BY mine_id, month
"""

SHIFT_LOG_PROBLEMS = f"""
WITH logged AS (
    SELECT log_id, mine_id, log_date AS date, lower(trim(shift, ' ')) AS shift
    FROM ({CLAMPED_LOGS})),
calendar AS (
    SELECT mine_id, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE)
               AS date
    FROM logged GROUP BY mine_id)
SELECT mine_id, date, shift, count(log_id) AS logs,
       CASE WHEN logs = 0 THEN 'missing' ELSE 'repeated' END AS problem
FROM (SELECT *, unnest(['day', 'night']) AS shift FROM calendar)
LEFT JOIN logged USING (mine_id, date, shift)
GROUP BY mine_id, date, shift HAVING logs != 1
"""

TOP_MINES = f"""
SELECT month,
       CAST(row_number() OVER (PARTITION BY month ORDER BY tons DESC, mine_id) AS INT) AS place,
       mine_id, mine_name, tons, tons / sum(tons) OVER (PARTITION BY month) AS share
FROM (SELECT month, mine_id, round(sum(tons), 2) AS tons FROM ({CLAMPED_LOGS}) GROUP BY ALL)
LEFT JOIN ({CURRENT_MINES}) USING (mine_id)
WHERE tons > 0 QUALIFY place <= 10
"""

MONTHLY_GROWTH = f"""
WITH months AS (SELECT mine_id, month, sum(tons) AS tons FROM ({CLAMPED_LOGS}) GROUP BY ALL)
SELECT m.*, m.tons / nullif(p.tons, 0) AS to_previous_month,
       m.tons / nullif(y.tons, 0) AS to_previous_year
FROM months m
LEFT JOIN months p ON p.mine_id = m.mine_id
                  AND p.month = m.month - CASE WHEN m.month % 100 = 1 THEN 89 ELSE 1 END
LEFT JOIN months y ON y.mine_id = m.mine_id AND y.month = m.month - 100
"""

MINE_TONS = f"""
SELECT mine_id, log_date AS date, sum(tons) AS tons FROM ({CLAMPED_LOGS}) GROUP BY ALL
"""

ROLLING_PRODUCTION = f"""
SELECT *,
       avg(tons) OVER (PARTITION BY mine_id ORDER BY date RANGE INTERVAL 6 DAY PRECEDING)
           AS mean_7d,
       avg(tons) OVER (PARTITION BY mine_id ORDER BY date RANGE INTERVAL 29 DAY PRECEDING)
           AS mean_30d,
       sum(tons) OVER (PARTITION BY mine_id, year(date), month(date) ORDER BY date)
           AS month_to_date,
       sum(tons) OVER (PARTITION BY mine_id, year(date) ORDER BY date) AS year_to_date
FROM ({MINE_TONS})
"""

GRADE_TONNAGE_CURVE = f"""
SELECT mine_id, cutoff, coalesce(sum(reaching), 0) AS tons,
       coalesce(sum(reaching), 0) / sum(tons_extracted) AS share,
       sum(reaching * quality_grade) / sum(reaching) AS avg_quality_grade
FROM (SELECT *, CASE WHEN quality_grade >= cutoff THEN tons_extracted END AS reaching
      FROM (SELECT *, unnest(range(6, 13)) / 2 AS cutoff FROM ({CLAMPED_LOGS})
            WHERE tons_extracted > 0 AND quality_grade IS NOT NULL))
GROUP BY mine_id, cutoff
"""

NEGATIVE_TONNAGE = f"""
SELECT mine_id, month, count(*) AS logs, count(*) FILTER (tons_extracted < 0) AS negative_logs,
       negative_logs / logs AS negative_share,
       count(DISTINCT log_date) FILTER (tons_extracted < 0) AS anomaly_days,
       sum(tons_extracted) FILTER (tons_extracted < 0) AS negative_tons, sum(tons) AS clamped_tons
FROM ({CLAMPED_LOGS}) GROUP BY mine_id, month HAVING negative_logs > 0
"""

PRODUCTION_BY_STATUS = f"""
SELECT mine_id, operational_status, count(*) AS logs, count(DISTINCT log_date) AS days,
       sum(tons) AS tons
FROM (SELECT *, (SELECT arg_max(operational_status, m.load_version) FROM mines m
                 WHERE m.mine_id = l.mine_id AND CAST(m.ingested_at AS DATE) <= l.log_date)
                AS operational_status
      FROM ({CLAMPED_LOGS}) l)
GROUP BY mine_id, operational_status
"""

MINE_RAINY_MONTHS = f"""
SELECT mine_id, CAST(strftime(date, '%Y%m') AS INT) AS month,
       count(tons) FILTER (rain >= 0.1) AS rainy_days,
       count(tons) FILTER (rain < 0.1) AS non_rainy_days,
       avg(tons) FILTER (rain >= 0.1) AS rainy_days_production,
       avg(tons) FILTER (rain < 0.1) AS non_rainy_days_production,
       rainy_days_production / nullif(non_rainy_days_production, 0) AS rainy_to_dry
FROM ({MINE_DAILY_SERIES}) GROUP BY 1, 2
"""

RAIN_BANDS = f"""
SELECT CASE WHEN precipitation_sum >= 20 THEN 'heavy' WHEN precipitation_sum >= 5 THEN 'moderate'
            WHEN precipitation_sum >= 0.1 THEN 'light' WHEN precipitation_sum < 0.1 THEN 'dry'
            ELSE 'unknown' END AS band,
       count(*) AS days, avg(total_production_daily) AS mean_production,
       median(total_production_daily) AS median_production,
       avg(equipment_utilization) AS mean_utilization,
       avg(equipment_avg_fuel_consumption) AS mean_fuel
FROM ({DAILY_PRODUCTION_METRICS}) GROUP BY band
"""

LAGGED_RAIN_CORRELATION = f"""
SELECT mine_id, lag_days, count(precipitation_sum) AS pairs,
       CASE WHEN pairs >= 30 AND count(DISTINCT precipitation_sum) > 1
             AND count(DISTINCT tons) FILTER (precipitation_sum IS NOT NULL) > 1
            THEN corr(tons, precipitation_sum) END AS correlation
FROM (SELECT *, CAST(unnest(range(8)) AS INT) AS lag_days FROM ({MINE_DAILY_SERIES})) s
LEFT JOIN ({SITE_DAILY_WEATHER}) w
    ON w.site = s.site AND w.date = CASE WHEN tons IS NOT NULL THEN s.date - lag_days END
GROUP BY mine_id, lag_days
"""

WET_SPELLS = f"""
WITH days AS ({SITE_DAILY_METRICS}),
spells AS (
    SELECT site, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INT) AS days,
           sum(precipitation_sum) AS total_rain, avg(total_production_daily) AS production_during
    FROM (SELECT *, date - CAST(row_number() OVER (PARTITION BY site ORDER BY date) AS INT) AS run
          FROM days WHERE precipitation_sum >= 0.1)
    GROUP BY site, run HAVING count(*) >= 3)
SELECT *,
       (SELECT avg(total_production_daily) FROM days d
        WHERE d.site = s.site AND d.date BETWEEN start_date - 7 AND start_date - 1)
           AS production_before,
       (SELECT avg(total_production_daily) FROM days d
        WHERE d.site = s.site AND d.date BETWEEN end_date + 1 AND end_date + 7) AS production_after
FROM spells s
"""

WEATHER_GAPS = f"""
SELECT site, min(date) AS start_date, max(date) AS end_date,
       CAST(count(DISTINCT date) AS INT) AS days, count(*) AS mine_days
FROM (SELECT *, date - CAST(dense_rank() OVER (PARTITION BY site ORDER BY date) AS INT) AS run
      FROM ({MINE_DAILY_SERIES}) WHERE site IS NOT NULL AND rain IS NULL)
GROUP BY site, run
"""

READINGS_WITH_NEIGHBOURS = f"""
SELECT *, lag(read_at) OVER machine AS previous_at, lag(status) OVER machine AS previous_status,
       lag(fuel_consumption) OVER machine AS previous_fuel,
       lead(read_at) OVER machine AS next_at, lead(status) OVER machine AS next_status,
       least(coalesce(next_at, read_at), read_at + INTERVAL 6 HOUR) AS held_until,
       (epoch_us(held_until) - epoch_us(read_at)) / 3600e6 AS hours,
       CASE WHEN fuel_consumption >= 0 THEN fuel_consumption * hours END AS litres
FROM ({CURRENT_READINGS}) WINDOW machine AS (PARTITION BY equipment_id ORDER BY read_at)
"""

DAILY_HOLD_INTERVALS = f"""
WITH holds AS (
    SELECT *, CAST(CAST(read_at AS DATE) + 1 AS TIMESTAMP) AS midnight FROM ({READINGS_WITH_NEIGHBOURS}))
SELECT *, CAST(since AS DATE) AS date FROM (
    SELECT equipment_id, status, read_at AS since, least(held_until, midnight) AS until FROM holds
    UNION ALL
    SELECT equipment_id, status, midnight, held_until FROM holds)
WHERE since < until
"""

STATUS_EPISODES = f"""
SELECT equipment_id, min(read_at) AS started_at, max(read_at) AS ended_at, status,
       count(*) AS readings
FROM (SELECT *, count(*) FILTER (status IS DISTINCT FROM previous_status
                                 OR read_at > previous_at + INTERVAL 6 HOUR)
                    OVER (PARTITION BY equipment_id ORDER BY read_at) AS episode
      FROM ({READINGS_WITH_NEIGHBOURS}))
GROUP BY equipment_id, episode, status
"""

OUTAGES = f"""
SELECT equipment_id, read_at AS last_read_at, next_at AS next_read_at,
       (epoch_us(next_at) - epoch_us(read_at)) / 3600e6 AS gap_hours, status AS status_before,
       next_status AS status_after
FROM ({READINGS_WITH_NEIGHBOURS}) WHERE next_at > read_at + INTERVAL 6 HOUR
"""

TIME_WEIGHTED_UTILIZATION = f"""
SELECT equipment_id, date, sum(micros) / 1e6 AS observed_seconds,
       coalesce(sum(micros) FILTER (status = 'active'), 0) / 1e6 AS active_seconds,
       active_seconds / observed_seconds AS utilization
FROM (SELECT *, epoch_us(until) - epoch_us(since) AS micros FROM ({DAILY_HOLD_INTERVALS}))
GROUP BY equipment_id, date
"""

RELIABILITY = f"""
SELECT equipment_id,
       count(*) FILTER (status = 'maintenance' AND previous_status IS DISTINCT FROM status)
           AS stops,
       coalesce(sum(hours) FILTER (status = 'active'), 0) AS active_hours,
       coalesce(sum(hours) FILTER (status = 'maintenance'), 0) AS maintenance_hours,
       active_hours / nullif(stops, 0) AS hours_between_stops,
       maintenance_hours / nullif(stops, 0) AS hours_per_stop
FROM ({READINGS_WITH_NEIGHBOURS}) GROUP BY equipment_id
"""

PEAK_ACTIVITY = f"""
WITH working AS (SELECT * FROM ({DAILY_HOLD_INTERVALS}) WHERE status = 'active')
SELECT i.date, count(*) AS peak_machines, i.since AS peak_at
FROM (SELECT DISTINCT date, since FROM working) i
JOIN working w ON w.date = i.date AND w.since <= i.since AND i.since < w.until
GROUP BY i.date, i.since
QUALIFY row_number() OVER (PARTITION BY i.date ORDER BY peak_machines DESC, peak_at) = 1
"""

MACHINE_CALENDAR = f"""
WITH days AS (
    SELECT equipment_id, CAST(read_at AS DATE) AS date, count(*) AS readings,
           avg(fuel_consumption) AS fuel
    FROM ({CURRENT_READINGS}) GROUP BY ALL),
calendar AS (
    SELECT equipment_id,
           CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
    FROM days GROUP BY equipment_id)
SELECT c.equipment_id, c.date, coalesce(d.readings, 0) AS readings,
       known.fuel AS avg_fuel_consumption, CAST(c.date - known.date AS INT) AS fuel_age_days
FROM calendar c
LEFT JOIN days d ON d.equipment_id = c.equipment_id AND d.date = c.date
ASOF LEFT JOIN (SELECT * FROM days WHERE fuel IS NOT NULL) known
    ON known.equipment_id = c.equipment_id AND c.date >= known.date
"""

FUEL_PER_TON = f"""
SELECT date, fuel_litres, tons, fuel_litres / nullif(tons, 0) AS litres_per_ton
FROM (SELECT CAST(read_at AS DATE) AS date, sum(litres) AS fuel_litres
      FROM ({READINGS_WITH_NEIGHBOURS}) GROUP BY ALL)
FULL JOIN (SELECT date, sum(tons) AS tons FROM ({MINE_TONS}) GROUP BY date) USING (date)
"""

IDLE_FUEL_RANKING = f"""
SELECT month,
       CAST(row_number() OVER (PARTITION BY month ORDER BY idle_litres DESC, equipment_id) AS INT)
           AS place,
       equipment_id, idle_litres, idle_litres / all_litres AS idle_share
FROM (SELECT CAST(strftime(read_at, '%Y%m') AS INT) AS month, equipment_id,
             sum(litres) FILTER (status = 'idle') AS idle_litres, sum(litres) AS all_litres
      FROM ({READINGS_WITH_NEIGHBOURS}) GROUP BY ALL)
WHERE idle_litres > 0 QUALIFY place <= 10
"""

STUCK_METERS = f"""
SELECT equipment_id, min(read_at) AS started_at, max(read_at) AS ended_at, fuel_consumption,
       count(*) AS readings
FROM (SELECT *, count(*) FILTER (fuel_consumption IS DISTINCT FROM previous_fuel)
                    OVER (PARTITION BY equipment_id ORDER BY read_at) AS run
      FROM ({READINGS_WITH_NEIGHBOURS}))
WHERE fuel_consumption > 0 GROUP BY equipment_id, run, fuel_consumption HAVING count(*) >= 6
"""

FUEL_OUTLIERS = f"""
WITH centred AS (
    SELECT equipment_id, read_at, status, fuel_consumption,
           median(fuel_consumption) OVER (PARTITION BY equipment_id, status) AS median_fuel
    FROM ({CURRENT_READINGS}) WHERE fuel_consumption IS NOT NULL AND status IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY equipment_id, status) >= 30)
SELECT *, median(abs(fuel_consumption - median_fuel)) OVER (PARTITION BY equipment_id, status)
           AS mad,
       (fuel_consumption - median_fuel) / (1.4826 * nullif(mad, 0)) AS score
FROM centred QUALIFY abs(score) > 3.5
"""
