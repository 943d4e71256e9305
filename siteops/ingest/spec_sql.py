"""Reference DuckDB SQL for the ingestion jobs, used by the tests to compute expected results."""

from siteops.models.spec_sql import CURRENT_LOGS, CURRENT_MINES, CURRENT_SITE_WEATHER

CLOCK = "TIMESTAMP '2024-07-08 00:00:00'"

_WHOLE = "'-?[0-9]+'"
_DECIMAL = r"'-?[0-9]+(\.[0-9]+)?'"
_DATE = "'[0-9]{4}-[0-9]{2}-[0-9]{2}'"
_SECONDS = "'[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'"
_TIMESTAMP = _SECONDS + r" || '(\.[0-9]{1,6})?'"
_SENSOR_COLUMNS = "['equipment_id', 'fuel_consumption', 'status', 'timestamp']"

CSV_LINES = rf"""
WITH split AS (SELECT file_id, regexp_split_to_array(csv_text, '\r?\n') AS lines FROM sensor_files),
numbered AS (
    SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split),
parsed AS (
    SELECT *, [nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
               FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
    FROM numbered)
SELECT l.*, h.line AS header_line, h.fields AS header,
       list_sort(h.fields) IS NOT DISTINCT FROM {_SENSOR_COLUMNS} AS header_fits
FROM parsed l JOIN parsed h ON h.file_id = l.file_id AND h.line_no = 1
"""


def _readings_sql(lines_sql: str, fuel_expr: str = "fuel_field") -> str:
    return f"""
SELECT file_id, line_no, TRY_CAST(time AS TIMESTAMP) AS read_at, equipment_id, status,
       TRY_CAST(nullif(fuel, 'NaN') AS DOUBLE) AS fuel_consumption, {CLOCK} AS ingested_at
FROM (SELECT file_id, line_no,
             fields[list_position(header, 'timestamp')] AS time,
             fields[list_position(header, 'equipment_id')] AS equipment_id,
             fields[list_position(header, 'status')] AS status,
             fields[list_position(header, 'fuel_consumption')] AS fuel_field, {fuel_expr} AS fuel
      FROM ({lines_sql}) WHERE header_fits AND line_no > 1 AND len(fields) = len(header))
WHERE equipment_id IS NOT NULL
  AND regexp_full_match(time, {_TIMESTAMP}) AND year(TRY_CAST(time AS TIMESTAMP)) > 0
  AND (fuel IS NULL OR fuel = 'NaN' OR regexp_full_match(fuel, {_DECIMAL}))
"""


LOADED_READINGS = _readings_sql(CSV_LINES)

_CASE_INSENSITIVE_CSV_LINES = f"""
SELECT file_id, line_no, fields, folded AS header,
       list_sort([name FOR name IN folded IF name IN {_SENSOR_COLUMNS}]) = {_SENSOR_COLUMNS}
           AS header_fits
FROM (SELECT *, [lower(name) FOR name IN header] AS folded FROM ({CSV_LINES}))
"""
_DECIMAL_COMMA = r"regexp_replace(fuel_field, '([0-9]),([0-9])', '\1.\2')"

RECOVERED_READINGS = f"""
SELECT * EXCLUDE (ingested_at)
FROM (SELECT *, 1 = row_number() OVER (
                PARTITION BY equipment_id, read_at ORDER BY file_id DESC, line_no DESC)
                AS is_current
      FROM ({_readings_sql(_CASE_INSENSITIVE_CSV_LINES, _DECIMAL_COMMA)}))
ANTI JOIN ({LOADED_READINGS}) USING (file_id, line_no)
"""

SENSOR_FILE_AUDIT = f"""
SELECT f.file_id,
       CASE WHEN coalesce(csv_text, '') = '' THEN 'empty'
            WHEN fits THEN 'accepted' ELSE 'schema_mismatch' END AS outcome,
       coalesce(lines, 0) AS data_lines, coalesce(loaded, 0) AS accepted_lines,
       data_lines - accepted_lines AS rejected_lines,
       (SELECT min(file_id) FROM sensor_files o
        WHERE o.csv_text = f.csv_text AND o.csv_text != '' AND o.file_id < f.file_id) AS copy_of
FROM sensor_files f
LEFT JOIN (SELECT file_id, bool_or(header_fits) AS fits,
                  count(*) FILTER (line_no > 1 AND line != '') AS lines
           FROM ({CSV_LINES}) GROUP BY file_id) USING (file_id)
LEFT JOIN (SELECT file_id, count(*) AS loaded FROM ({LOADED_READINGS}) GROUP BY file_id)
    USING (file_id)
"""

INFERRED_TYPES = f"""
WITH cells AS (
    SELECT file_id, line_no, unnest(header) AS field_name, unnest(fields) AS value,
           CAST(generate_subscripts(fields, 1) AS INT) AS column_no
    FROM ({CSV_LINES}) WHERE header_line != '' AND len(fields) = len(header))
SELECT file_id, column_no, field_name, count(cell) AS filled_cells,
       CASE WHEN bool_and(regexp_full_match(cell, {_WHOLE}))
             AND count(TRY_CAST(cell AS BIGINT)) = count(cell) THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell, {_DECIMAL})) THEN 'double'
            WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean'
            WHEN bool_and(regexp_full_match(cell, {_TIMESTAMP}))
             AND count(TRY_CAST(cell AS TIMESTAMP)) = count(cell) THEN 'timestamp_ntz'
            ELSE 'string' END AS inferred_type
FROM (SELECT *, CASE WHEN line_no > 1 THEN nullif(value, 'NaN') END AS cell FROM cells)
GROUP BY file_id, column_no, field_name
"""

_NUMBER_TYPES = "['UBIGINT', 'BIGINT', 'DOUBLE', 'NULL']"

CHECKED_RESPONSES = f"""
SELECT *, daily ->> '$.time[*]' AS times,
       daily ->> '$.temperature_2m_mean[*]' AS temperatures,
       daily ->> '$.precipitation_sum[*]' AS rains,
       coalesce(status_code = 200
           AND json_type(daily, '$.time') = 'ARRAY'
           AND json_type(daily, '$.temperature_2m_mean') = 'ARRAY'
           AND json_type(daily, '$.precipitation_sum') = 'ARRAY'
           AND len(times) = len(temperatures) AND len(times) = len(rains)
           AND list_has_all(['VARCHAR'], json_type(daily, '$.time[*]'))
           AND list_has_all({_NUMBER_TYPES}, json_type(daily, '$.temperature_2m_mean[*]'))
           AND list_has_all({_NUMBER_TYPES}, json_type(daily, '$.precipitation_sum[*]')),
           false) AS accepted
FROM (SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, '$.daily') AS daily
      FROM weather_responses)
"""

LOADED_WEATHER = f"""
SELECT response_id, CAST(generate_subscripts(times, 1) AS INT) AS entry_no, site,
       unnest(times) AS time_text, CAST(unnest(temperatures) AS DOUBLE) AS temperature_2m_mean,
       CAST(unnest(rains) AS DOUBLE) AS precipitation_sum, {CLOCK} AS ingested_at
FROM ({CHECKED_RESPONSES}) WHERE accepted
"""

REQUEST_OUTCOMES = f"""
SELECT site, start_date, end_date, CAST(attempt AS INT) AS attempts, response_id, status_code,
       accepted AS succeeded, CASE WHEN accepted THEN CAST(len(times) AS INT) END AS entries
FROM (SELECT *, row_number() OVER (
                    PARTITION BY site, start_date, end_date ORDER BY fetched_at, response_id)
                AS attempt
      FROM ({CHECKED_RESPONSES}))
WHERE attempt <= 3
QUALIFY row_number() OVER (
    PARTITION BY site, start_date, end_date
    ORDER BY accepted DESC, CASE WHEN accepted THEN attempt ELSE -attempt END) = 1
"""

BACKFILLED_WEATHER = f"""
WITH fetched AS (
    SELECT * FROM ({LOADED_WEATHER})
    QUALIFY row_number() OVER (
        PARTITION BY site, time_text ORDER BY response_id DESC, entry_no DESC) = 1),
stored AS ({CURRENT_SITE_WEATHER})
SELECT site, time_text, f.temperature_2m_mean, f.precipitation_sum,
       CASE WHEN s.load_version IS NULL THEN 'inserted'
            WHEN s.temperature_2m_mean IS NOT DISTINCT FROM f.temperature_2m_mean
             AND s.precipitation_sum IS NOT DISTINCT FROM f.precipitation_sum THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM fetched f LEFT JOIN stored s USING (site, time_text)
UNION ALL
SELECT site, time_text, temperature_2m_mean, precipitation_sum, 'kept'
FROM stored ANTI JOIN fetched USING (site, time_text)
"""

LOGS_AFTER_SNAPSHOT = f"""
WITH logs AS (
    SELECT log_id, log_date, mine_id, shift, CAST(tons_extracted AS DOUBLE) AS tons_extracted,
           CAST(quality_grade AS DOUBLE) AS quality_grade, {CLOCK} AS ingested_at,
           (SELECT greatest(1720396800, max(load_version) + 1) FROM production_logs) AS load_version
    FROM source_logs
    UNION ALL
    SELECT * FROM ({CURRENT_LOGS}) ANTI JOIN source_logs USING (log_id)),
known AS (
    SELECT mine_id, mine_name, operational_status FROM source_mines
    UNION ALL
    SELECT mine_id, mine_name, operational_status
    FROM ({CURRENT_MINES}) ANTI JOIN source_mines USING (mine_id))
SELECT logs.*, mine_name, operational_status FROM logs LEFT JOIN known USING (mine_id)
"""

LOGS_OF_ACTIVE_MINES = """
SELECT log_id, log_date, mine_id, mine_code, mine_name, shift,
       CAST(tons_extracted AS DOUBLE) AS tons_extracted,
       CAST(quality_grade AS DOUBLE) AS quality_grade
FROM source_logs JOIN source_mines USING (mine_id) WHERE operational_status = 'Active'
"""

_VALIDATED_CELLS = rf"""
WITH plain AS (
    SELECT *, trim(regexp_replace(lower(field_type), '\(.*\)', ' ')) AS bare FROM source_columns),
signed AS (
    SELECT *, regexp_replace(bare, ' +unsigned$', '') AS name,
           CASE WHEN name IN ('tinyint', 'smallint', 'bigint', 'float', 'date', 'boolean') THEN name
                WHEN name IN ('mediumint', 'int', 'integer', 'year') THEN 'int'
                WHEN name IN ('double', 'decimal', 'numeric') THEN 'double'
                WHEN name IN ('datetime', 'timestamp') THEN 'timestamp_ntz'
                WHEN regexp_full_match(name, '(var)?binary|bit|(tiny|medium|long)?blob')
                    THEN 'binary'
                ELSE 'string' END AS narrow
    FROM plain),
typed AS (
    SELECT *, CASE WHEN name = bare THEN narrow
                   WHEN narrow = 'tinyint' THEN 'smallint' WHEN narrow = 'smallint' THEN 'int'
                   WHEN narrow = 'int' THEN 'bigint' WHEN narrow = 'bigint' THEN 'decimal(20,0)'
                   ELSE narrow END AS warehouse_type
    FROM signed),
cell_values AS (
    SELECT typed.*, row_id, load_version, cells[column_no] AS cell,
           CASE WHEN regexp_full_match(cell, {_WHOLE}) THEN TRY_CAST(cell AS HUGEINT) END AS whole
    FROM typed LEFT JOIN source_rows USING (source_table))
SELECT *, CASE warehouse_type
           WHEN 'tinyint' THEN whole BETWEEN -128 AND 127
           WHEN 'smallint' THEN whole BETWEEN -32768 AND 32767
           WHEN 'int' THEN TRY_CAST(whole AS INT) IS NOT NULL
           WHEN 'bigint' THEN TRY_CAST(whole AS BIGINT) IS NOT NULL
           WHEN 'decimal(20,0)' THEN TRY_CAST(whole AS DECIMAL(20, 0)) IS NOT NULL
           WHEN 'float' THEN regexp_full_match(cell, {_DECIMAL})
           WHEN 'double' THEN regexp_full_match(cell, {_DECIMAL})
           WHEN 'date' THEN regexp_full_match(cell, {_DATE}) AND year(TRY_CAST(cell AS DATE)) > 0
           WHEN 'timestamp_ntz'
               THEN regexp_full_match(cell, {_SECONDS}) AND year(TRY_CAST(cell AS TIMESTAMP)) > 0
           WHEN 'boolean' THEN cell IN ('0', '1')
           ELSE true END IS TRUE AS fits
FROM cell_values
"""

CONVERSION_REPORT = f"""
SELECT source_table, column_no, field_name, warehouse_type, count(cell) AS filled_cells,
       count(cell) FILTER (NOT fits) AS failed_cells
FROM ({_VALIDATED_CELLS}) GROUP BY ALL
"""

REPLICA_PROFILE = f"""
WITH converted AS (
    SELECT *, CASE WHEN key_mark = 'PRI' THEN 1 WHEN lower(field_name) = 'id' THEN 2
                   WHEN is_nullable = 'NO' THEN 3 END AS rule,
           CASE WHEN NOT fits THEN NULL
                WHEN warehouse_type = 'float' THEN TRY_CAST(cell AS FLOAT)
                WHEN regexp_matches(warehouse_type, 'int|decimal|double')
                    THEN TRY_CAST(cell AS DOUBLE) END AS number,
           CASE WHEN NOT fits THEN NULL
                WHEN regexp_matches(warehouse_type, 'int|decimal') THEN CAST(whole AS TEXT)
                ELSE coalesce(CAST(number + 0 AS TEXT), cell) END AS value
    FROM ({_VALIDATED_CELLS})),
marked AS (
    SELECT *, (rule = min(rule) OVER same_table) IS TRUE AS is_key,
           load_version = max(load_version) OVER same_table AS in_last_load
    FROM converted WINDOW same_table AS (PARTITION BY source_table)),
shown AS (
    SELECT row_id, true AS shows
    FROM (SELECT source_table, row_id, load_version, in_last_load,
                 list(value ORDER BY column_no) FILTER (is_key) AS key_value
          FROM marked WHERE row_id IS NOT NULL GROUP BY ALL)
    QUALIFY if(key_value IS NULL, in_last_load, 1 = row_number() OVER (
        PARTITION BY source_table, key_value ORDER BY load_version DESC, row_id DESC)))
SELECT source_table, column_no, field_name, is_key, count(shows) AS current_rows,
       count(value) FILTER (shows) AS filled_cells, sum(number) FILTER (shows) AS value_sum
FROM marked LEFT JOIN shown USING (row_id) GROUP BY ALL
"""

CURRENT_EXTRACT_ROWS = """
WITH candidates AS (
    SELECT source_table, 1 AS rank, 'primary' AS key_rule, list(column_no) AS positions
    FROM source_columns WHERE key_mark = 'PRI' GROUP BY source_table
    UNION ALL
    SELECT source_table, 2, 'id', list(column_no)
    FROM source_columns WHERE lower(field_name) = 'id' GROUP BY source_table
    UNION ALL
    SELECT source_table, 3, 'not_null', list(column_no)
    FROM source_columns WHERE is_nullable = 'NO' GROUP BY source_table),
keyed AS (
    SELECT r.*, coalesce(key_rule, 'none') AS key_rule, [cells[p] FOR p IN positions] AS key_value,
           CASE WHEN positions IS NULL THEN row_id END AS alone
    FROM source_rows r
    LEFT JOIN (SELECT * FROM candidates QUALIFY rank = min(rank) OVER (PARTITION BY source_table))
        USING (source_table))
SELECT row_id, source_table, key_rule, load_version, count(*) OVER same_key AS versions
FROM keyed WINDOW same_key AS (PARTITION BY source_table, key_value, alone)
QUALIFY row_number() OVER (same_key ORDER BY load_version DESC, row_id DESC) = 1
"""
