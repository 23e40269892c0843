"""DuckDB SQL equivalents of the plans in :mod:`meterflow.plans.preparation`."""

from meterflow.plans.fleet_sql import (
    DAYS_CTE,
    HOURLY_LOAD_CTE,
    HOURS_CTE,
    format_per_column,
)
from meterflow.sources.tables import KW_COLUMNS

_WEATHER_COLUMNS_SQL = (
    "temperature, humidity, visibility, pressure_log, wind_speed, wind_bearing, cloud_cover, precip_intensity, "
    "dew_point"
)

DEDUPE_READINGS_SQL = f"""
SELECT home_id, ts, reading_id, received_at, {format_per_column("if(isfinite({0}), {0}, NULL) AS {0}", KW_COLUMNS)},
       count(*) OVER (PARTITION BY home_id, ts) AS copies
FROM meter_readings
QUALIFY row_number() OVER (PARTITION BY home_id, ts ORDER BY reading_id) = 1
"""

READINGS_TIME_SLICES_SQL = """
WITH readings AS (SELECT reading_id, home_id, ts, if(isfinite(use_kw), use_kw, NULL) AS use_kw FROM meter_readings)
SELECT 'instant' AS selection, * FROM readings WHERE ts = TIMESTAMP '2014-11-01 00:30:00'
UNION ALL SELECT 'range', * FROM readings WHERE ts BETWEEN TIMESTAMP '2014-11-01' AND TIMESTAMP '2014-11-15'
UNION ALL SELECT 'day', * FROM readings WHERE ts::DATE = DATE '2014-11-08'
"""

HOURLY_LOAD_WEATHER_SQL = f"""
WITH {HOURS_CTE}
SELECT home_id, ts, use_kw, furnace_kw, fridge_kw, washer_kw, dryer_kw, {_WEATHER_COLUMNS_SQL} FROM hours
"""

DAILY_LOAD_WEATHER_SQL = f"""
WITH {DAYS_CTE}
SELECT home_id, day, use_kw, furnace_kw, fridge_kw, washer_kw, {_WEATHER_COLUMNS_SQL} FROM days
"""

WEEKLY_LOAD_SUMMARY_SQL = f"""
WITH {DAYS_CTE}
SELECT home_id, date_trunc('week', day)::DATE + 6 AS week_end, coalesce(sum(use_kw), 0) AS load_sum,
       count(use_kw) AS load_days, avg(visibility) AS visibility
FROM days GROUP BY ALL
"""

FIRST_AND_LAST_DAYS_SQL = f"""
WITH {HOURLY_LOAD_CTE},
days AS (SELECT home_id, ts::DATE AS day, avg(use_kw) AS use_kw FROM hourly_load GROUP BY ALL)
SELECT home_id, 'head' AS side, row_number() OVER (PARTITION BY home_id ORDER BY day)::INT AS row_no, day, use_kw
FROM days QUALIFY row_no <= 5
UNION ALL
SELECT home_id, 'tail', row_number() OVER (PARTITION BY home_id ORDER BY day DESC)::INT AS row_no, day, use_kw
FROM days QUALIFY row_no <= 28
"""

MIXED_CADENCE_HOURS_SQL = f"""
WITH {HOURS_CTE},
readings AS (
    SELECT home_id, ts, cutover_ts, if(isfinite(use_kw), use_kw, NULL) AS kw
    FROM meter_readings LEFT JOIN homes USING (home_id)
),
stitched AS (
    SELECT home_id, ts, kw FROM readings WHERE cutover_ts IS NULL OR ts <= cutover_ts
    UNION ALL
    SELECT home_id, time_bucket(INTERVAL 30 MINUTE, ts), avg(kw)
    FROM readings WHERE time_bucket(INTERVAL 30 MINUTE, ts) > cutover_ts GROUP BY ALL
),
stitched_hours AS (
    SELECT home_id, date_trunc('hour', ts) AS ts, count(kw) AS n, avg(kw) AS kw FROM stitched GROUP BY ALL
)
SELECT home_id, ts, coalesce(n, 0) AS n_values, kw AS use_kw, {_WEATHER_COLUMNS_SQL}
FROM hours LEFT JOIN stitched_hours USING (home_id, ts)
"""
