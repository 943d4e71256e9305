"""DuckDB reference queries for forecast results expressible in plain SQL, used to test the jobs."""

from siteops.models.spec_sql import MINE_DAILY_SERIES

LAST_OBSERVED = f"""
SELECT mine_id, max(date) AS last_date, arg_max(rain, date) AS rain,
       arg_max(temperature, date) AS temperature
FROM ({MINE_DAILY_SERIES}) GROUP BY mine_id
"""

EXTENDED_CALENDAR = f"""
SELECT mine_id, date, false AS is_future, tons, rain, temperature FROM ({MINE_DAILY_SERIES})
UNION ALL
SELECT mine_id, last_date + CAST(unnest(range(1, 366)) AS INT), true, NULL, rain, temperature
FROM ({LAST_OBSERVED})
"""

RAIN_SCENARIOS = f"""
WITH usable AS (
    SELECT *, CAST(date - DATE '1970-01-01' AS DOUBLE) AS day FROM ({MINE_DAILY_SERIES})
    WHERE tons IS NOT NULL AND rain IS NOT NULL),
fits AS (
    SELECT mine_id, avg(rain) AS mean_rain,
           var_pop(day) * var_pop(rain) - covar_pop(day, rain) ** 2 AS determinant,
           CASE WHEN determinant > 1e-11 * var_pop(day) * var_pop(rain) AND min(rain) < max(rain)
                THEN (covar_pop(rain, tons) * var_pop(day)
                      - covar_pop(day, tons) * covar_pop(day, rain)) / determinant
                ELSE 0 END AS c,
           (covar_pop(day, tons) - c * covar_pop(day, rain)) / var_pop(day) AS b,
           avg(tons) - b * avg(day) - c * avg(rain) AS a
    FROM usable GROUP BY mine_id HAVING count(*) >= 60),
typical AS (SELECT mine_id, month(date) AS season, avg(rain) AS rain FROM usable GROUP BY ALL),
future AS (
    SELECT f.mine_id, date, a, b, c, unnest(['held', 'dry', 'typical']) AS scenario,
           unnest([f.rain, 0, coalesce(t.rain, mean_rain)]) AS rain
    FROM ({EXTENDED_CALENDAR}) f JOIN fits USING (mine_id)
    LEFT JOIN typical t ON t.mine_id = f.mine_id AND t.season = month(f.date)
    WHERE is_future)
SELECT mine_id, scenario, CAST(strftime(date, '%Y%m') AS INT) AS month,
       CAST(count(*) AS INT) AS days, rain,
       sum(a + b * (date - DATE '1970-01-01') + c * rain) AS predicted_tons
FROM future GROUP BY ALL
"""
