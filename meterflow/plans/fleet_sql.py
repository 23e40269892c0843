"""DuckDB common table expressions (CTEs) for the fleet's hourly and daily views."""

from __future__ import annotations

from collections.abc import Iterable

from meterflow.sources.tables import KW_COLUMNS, WEATHER_MEASURES


def format_per_column(
    template: str, columns: Iterable[str], separator: str = ", "
) -> str:
    """Render a SQL template once per column, substituting the column name for ``{0}``, and join the results."""
    return separator.join(template.format(column) for column in columns)


_MEAN_TEMPLATE = "avg(if(isfinite({0}), {0}::DOUBLE, NULL)) AS {0}"

HOURLY_LOAD_CTE = """
hourly_load AS (
    SELECT home_id, date_trunc('hour', ts) AS ts, avg(use_kw) AS use_kw
    FROM meter_readings WHERE isfinite(use_kw) GROUP BY ALL
),
numbered_load AS (
    SELECT *, row_number() OVER (PARTITION BY home_id ORDER BY ts) AS row_no, count(*) OVER (PARTITION BY home_id) AS n
    FROM hourly_load
)"""

HOURS_CTE = f"""
meter_hours AS (
    SELECT home_id, date_trunc('hour', ts) AS ts, {format_per_column(_MEAN_TEMPLATE, KW_COLUMNS)} FROM meter_readings GROUP BY ALL
),
station_hours AS (
    SELECT *, CASE WHEN pressure > 0 THEN ln(pressure) END AS pressure_log
    FROM (
        SELECT station_id, date_trunc('hour', make_timestamp((epoch_seconds - 5 * 3600) * 1000000)) AS ts,
               {format_per_column(_MEAN_TEMPLATE, WEATHER_MEASURES)}
        FROM weather_hours GROUP BY ALL
    )
),
hour_grid AS (
    SELECT home_id, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts FROM meter_hours GROUP BY home_id
),
hours AS (
    SELECT * FROM hour_grid
    LEFT JOIN meter_hours USING (home_id, ts)
    LEFT JOIN homes USING (home_id)
    LEFT JOIN station_hours USING (station_id, ts)
)"""

DAYS_CTE = f"""{HOURS_CTE},
meter_days AS (SELECT home_id, ts::DATE AS day, {format_per_column(_MEAN_TEMPLATE, KW_COLUMNS)} FROM hours GROUP BY ALL),
station_days AS (SELECT station_id, ts::DATE AS day, {format_per_column(_MEAN_TEMPLATE, WEATHER_MEASURES)} FROM station_hours GROUP BY ALL),
days AS (
    SELECT *, CASE WHEN pressure > 0 THEN ln(pressure) END AS pressure_log
    FROM meter_days LEFT JOIN homes USING (home_id) LEFT JOIN station_days USING (station_id, day)
)"""
