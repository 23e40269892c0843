"""DuckDB reference queries for the :mod:`meterflow.plans.chained` results that do not depend on a model."""

from meterflow.plans.fleet import WEATHER_FEATURES
from meterflow.plans.fleet_sql import format_per_column
from meterflow.plans.ingestion_sql import (
    METER_FILE_CELLS_SQL,
    METER_FILE_READINGS_SQL,
    WEATHER_FILE_HOURS_SQL,
)
from meterflow.sources.tables import WEATHER_MEASURES

HOURS_FROM_FILES_SQL = f"""
WITH load_hours AS (
    SELECT home_id, date_trunc('hour', ts) AS ts, avg(use_kw) AS use_kw FROM ({METER_FILE_READINGS_SQL}) GROUP BY ALL
),
circuit_hours AS (
    SELECT home_id, date_trunc('hour', ts) AS ts, circuit, avg(kw) AS kw FROM ({METER_FILE_CELLS_SQL})
    WHERE circuit NOT IN ('use [kW]', 'Usage [kW]') GROUP BY ALL
),
station_hours AS (
    SELECT station_id, date_trunc('hour', ts) AS ts, {format_per_column("avg({0}) AS {0}", WEATHER_MEASURES)},
           CASE WHEN avg(pressure) > 0 THEN ln(avg(pressure)) END AS pressure_log
    FROM ({WEATHER_FILE_HOURS_SQL}) GROUP BY ALL
),
grid AS (
    SELECT home_id, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts FROM load_hours GROUP BY home_id
),
lists AS (
    SELECT home_id, ts, list(circuit ORDER BY circuit) AS circuits, list(kw ORDER BY circuit) AS circuit_kw
    FROM grid JOIN (SELECT DISTINCT home_id, circuit FROM circuit_hours) USING (home_id)
    LEFT JOIN circuit_hours USING (home_id, ts, circuit) GROUP BY ALL
)
SELECT home_id, ts, use_kw, coalesce(circuits, []) AS circuits, coalesce(circuit_kw, []) AS circuit_kw,
       {format_per_column("{0}", WEATHER_FEATURES)}
FROM grid LEFT JOIN load_hours USING (home_id, ts) LEFT JOIN lists USING (home_id, ts)
LEFT JOIN homes USING (home_id) LEFT JOIN station_hours USING (station_id, ts)
"""
