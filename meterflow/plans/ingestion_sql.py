"""DuckDB SQL equivalents of the plans in :mod:`meterflow.plans.ingestion`."""

from meterflow.sources.tables import WEATHER_MEASURES


def _number(field: str) -> str:
    trimmed = f"trim({field}, ' ')"
    is_decimal = (
        rf"regexp_full_match({trimmed}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    )
    return f"CASE WHEN {is_decimal} AND isfinite(try_cast({trimmed} AS DOUBLE)) THEN try_cast({trimmed} AS DOUBLE) END"


def _all_parseable_sql(fields: str) -> str:
    return f"len(list_filter({fields}, lambda f: trim(f, ' ') NOT IN ('', 'NaN') AND {_number('f')} IS NULL)) = 0"


def _header_position_sql(column_names: str) -> str:
    return f"list_position(list_transform(header, lambda name: name IN ({column_names})), true)"


def _lines_cte(table: str) -> str:
    return rf"""
files AS (
    SELECT * EXCLUDE (body),
           regexp_split_to_array(regexp_replace(coalesce(body, ''), '^' || chr(65279), ''), '\r?\n') AS texts
    FROM {table}
),
headers AS (SELECT *, string_split(texts[1], ',') AS header FROM files),
lines AS (
    SELECT * FROM (
        SELECT * EXCLUDE (texts), unnest(texts) AS line, generate_subscripts(texts, 1) AS line_no FROM headers
    )
    WHERE line_no > 1 AND line <> ''
)"""


_LOAD_POSITION = _header_position_sql("'use [kW]', 'Usage [kW]'")
_GENERATION_POSITION = _header_position_sql("'gen [kW]', 'Generation [kW]'")

_METER_LINES_CTE = f"""{_lines_cte("meter_files")},
checked AS (
    SELECT *, string_split(line, ',') AS fields, try_strptime(fields[1], '%Y-%m-%d %H:%M:%S') AS ts,
           CASE WHEN len(fields) <> len(header) THEN 'field_count'
                WHEN strftime(ts, '%Y-%m-%d %H:%M:%S') IS DISTINCT FROM fields[1] THEN 'time'
                WHEN {_all_parseable_sql("fields[2:]")} THEN 'good'
                ELSE 'number' END AS outcome
    FROM lines
),
good AS (SELECT * FROM checked WHERE outcome = 'good')"""

METER_FILE_READINGS_SQL = f"""
WITH {_METER_LINES_CTE}
SELECT file_id, line_no, home_id, ts, {_number("use_text")} AS use_kw, {_number("gen_text")} AS gen_kw
FROM (SELECT *, fields[{_LOAD_POSITION}] AS use_text, fields[{_GENERATION_POSITION}] AS gen_text FROM good)
"""

METER_FILE_CELLS_SQL = f"""
WITH {_METER_LINES_CTE}
SELECT file_id, line_no, column_no, home_id, ts, header[column_no] AS circuit, {_number("fields[column_no]")} AS kw
FROM (SELECT *, unnest(range(2, len(fields) + 1))::INT AS column_no FROM good)
"""

CIRCUIT_READINGS_SQL = f"SELECT * REPLACE (translate(circuit, '[]<', '___') AS circuit) FROM ({METER_FILE_CELLS_SQL})"

VALIDATE_METER_FILES_SQL = f"""
WITH {_METER_LINES_CTE},
loads AS (SELECT file_id, {_LOAD_POSITION} IS NOT NULL AS has_load FROM headers)
SELECT file_id, CASE WHEN count(outcome) = 0 THEN 'empty' WHEN has_load THEN 'ok' ELSE 'no_load_column' END AS status,
       count(*) FILTER (outcome = 'good') AS good_lines, count(*) FILTER (outcome = 'field_count') AS bad_field_count,
       count(*) FILTER (outcome = 'time') AS bad_time, count(*) FILTER (outcome = 'number') AS bad_number,
       good_lines - count(DISTINCT ts) FILTER (outcome = 'good') AS repeated_times,
       min(ts) FILTER (outcome = 'good') AS first_ts, max(ts) FILTER (outcome = 'good') AS last_ts
FROM loads LEFT JOIN checked USING (file_id) GROUP BY file_id, has_load
"""

SANITIZE_COLUMN_NAMES_SQL = f"""
WITH {_lines_cte("meter_files")},
names AS (
    SELECT file_id, generate_subscripts(header, 1)::INT AS column_no, unnest(header) AS raw_name
    FROM headers WHERE texts[1] <> ''
)
SELECT *, count(*) OVER (PARTITION BY file_id, clean_name) > 1 AS collides
FROM (SELECT *, translate(raw_name, '[]<', '___') AS clean_name FROM names)
"""

MERGED_READINGS_SQL = f"""
WITH {_METER_LINES_CTE},
arrivals AS (
    SELECT home_id, ts, if(isfinite(use_kw), use_kw, NULL) AS use_kw, 'stored' AS origin, [0, reading_id, 0] AS arrival
    FROM meter_readings
    UNION ALL
    SELECT home_id, ts, {_number("use_text")}, 'file', [1, file_id, line_no]
    FROM (SELECT *, fields[{_LOAD_POSITION}] AS use_text FROM good) WHERE use_text IS NOT NULL
)
SELECT * EXCLUDE (arrival) FROM arrivals QUALIFY row_number() OVER (PARTITION BY home_id, ts ORDER BY arrival) = 1
"""

_MEASURES_SQL = ", ".join(
    f"{_number(f'fields[{index}]')} AS {name}"
    for index, name in enumerate(WEATHER_MEASURES, 4)
)

# After splitting a line on double quotes, even-numbered parts are quoted text, so their commas are masked.
# An empty part between two quoted parts is an escaped quote ("").
WEATHER_FILE_HOURS_SQL = rf"""
WITH {_lines_cte("weather_files")},
parted AS (SELECT *, string_split(line, '"') AS parts FROM lines),
unquoted AS (
    SELECT *, string_split(array_to_string(list_transform(parts, lambda part, i: CASE
                  WHEN i % 2 = 0 THEN replace(part, ',', ';')
                  WHEN part = '' AND i > 1 AND i < len(parts) THEN '"'
                  ELSE part END), ''), ',') AS fields
    FROM parted WHERE len(parts) % 2 = 1
)
SELECT file_id, line_no, station_id, make_timestamp((try_cast(fields[1] AS BIGINT) - 5 * 3600) * 1000000) AS ts,
       {_MEASURES_SQL}
FROM unquoted WHERE len(fields) = 14 AND regexp_full_match(fields[1], '\d{{1,10}}') AND {_all_parseable_sql("fields[4:]")}
"""

FORECAST_FILE_STEPS_SQL = f"""
WITH {_lines_cte("forecast_files")},
steps AS (
    SELECT *, string_split(line, ',') AS fields, fields[list_position(header, 'prediction')] AS prediction
    FROM lines WHERE list_contains(header, 'prediction')
)
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS step_no, home_id, model_name,
       CASE WHEN len(fields) = len(header) THEN {_number("prediction")} END AS prediction_kw
FROM steps
"""

REFRESHED_HOURLY_LOAD_SQL = """
SELECT home_id, date_trunc('hour', ts) AS ts, count(*) AS readings, avg(if(isfinite(use_kw), use_kw, NULL)) AS use_kw,
       date_trunc('week', min(received_at))::DATE AS first_batch,
       date_trunc('week', max(received_at))::DATE AS last_batch
FROM meter_readings GROUP BY ALL
"""
