"""DuckDB SQL equivalents of the plans in :mod:`meterflow.plans.profiling`."""

from meterflow.plans.fleet_sql import DAYS_CTE, HOURS_CTE, format_per_column
from meterflow.sources.tables import KW_COLUMNS, WEATHER_MEASURES

_MEASURES = (*KW_COLUMNS, *WEATHER_MEASURES)


def _unpivot_cte(table: str, time_col: str) -> str:
    return f"""
cells AS (
    SELECT home_id, {time_col} AS period, unnest(range({len(_MEASURES)})) AS position,
           unnest([{format_per_column("'{0}'", _MEASURES)}]) AS name, unnest([{format_per_column("{0}", _MEASURES)}]) AS value
    FROM {table}
)"""


_CORRELATIONS_CTE = """
pairs AS (
    SELECT home_id, a.name AS col_a, b.name AS col_b, b.position, a.value + 0 * b.value AS x, b.value + 0 * a.value AS y
    FROM cells a JOIN cells b USING (home_id, period) WHERE a.position > b.position
),
correlations AS (
    SELECT home_id, col_a, col_b, position, count(x) AS hours,
           CASE WHEN max(x) - min(x) >= 1e-9 AND max(y) - min(y) >= 1e-9 THEN corr(x, y) END AS r
    FROM pairs GROUP BY ALL
)"""

METER_PROFILE_SQL = f"""
WITH gaps AS (
    SELECT home_id, (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY home_id ORDER BY ts))) // 1000000 AS gap
    FROM (SELECT DISTINCT home_id, ts FROM meter_readings)
),
cadence AS (
    SELECT home_id, first(gap ORDER BY n DESC, gap) AS usual_gap, max(gap) AS longest_gap
    FROM (SELECT home_id, gap, count(*) AS n FROM gaps WHERE gap IS NOT NULL GROUP BY ALL) GROUP BY ALL
)
SELECT home_id, count(*) AS n_rows, count(DISTINCT ts) AS n_times, min(ts) AS first_ts, max(ts) AS last_ts,
       usual_gap, longest_gap,
       {format_per_column("min(if(isfinite({0}), {0}, NULL)) AS {0}_min, max(if(isfinite({0}), {0}, NULL)) AS {0}_max", KW_COLUMNS)}
FROM meter_readings LEFT JOIN cadence USING (home_id) GROUP BY ALL
"""

MISSING_PROFILE_SQL = f"""
WITH {HOURS_CTE}, {_unpivot_cte("hours", "ts")},
counts AS (
    SELECT home_id, name, position, count(*) AS hours, count(*) - count(value) AS missing FROM cells GROUP BY ALL
)
SELECT home_id, name AS column_name, hours, missing, 100 * missing / hours AS missing_percent,
       row_number() OVER (PARTITION BY home_id ORDER BY missing DESC, position)::INT AS place
FROM counts
"""

CORRELATION_MATRIX_SQL = f"""
WITH {HOURS_CTE}, {_unpivot_cte("hours", "ts")}, {_CORRELATIONS_CTE}
SELECT home_id, col_a, col_b, hours, r FROM correlations
"""

REDUNDANT_FEATURES_SQL = f"""
WITH {DAYS_CTE}, {_unpivot_cte("days", "day")}, {_CORRELATIONS_CTE}
SELECT home_id, col_a AS column_name, col_b AS same_as, r FROM correlations WHERE abs(r) >= 0.9
QUALIFY row_number() OVER (PARTITION BY home_id, col_a ORDER BY position) = 1
"""


def _min_max_sql(table: str, columns: tuple[str, ...]) -> str:
    select_template = (
        f"SELECT '{table}' AS table_name, '{{0}}' AS column_name, lower(typeof(min({{0}}))) AS stored_type, "
        "min(value) AS min_value, max(value) AS max_value "
        f"FROM (SELECT *, if(isfinite({{0}}), {{0}}::DOUBLE, NULL) AS value FROM {table})"
    )
    return format_per_column(select_template, columns, " UNION ALL ")


NARROW_NUMERIC_TYPES_SQL = f"""
WITH extremes AS (
    {_min_max_sql("meter_readings", ("reading_id", "home_id", *KW_COLUMNS))}
    UNION ALL {_min_max_sql("weather_hours", ("station_id", "epoch_seconds", *WEATHER_MEASURES))}
)
SELECT table_name, column_name, replace(stored_type, 'integer', 'int') AS old_type,
       CASE WHEN min_value IS NULL THEN old_type
            WHEN old_type = 'double' AND greatest(-min_value, max_value) < 3.4028234663852886e38 THEN 'float'
            WHEN old_type = 'double' THEN 'double'
            WHEN min_value > -128 AND max_value < 127 THEN 'tinyint'
            WHEN min_value > -32768 AND max_value < 32767 THEN 'smallint'
            WHEN min_value > -2147483648 AND max_value < 2147483647 THEN 'int'
            ELSE 'bigint' END AS new_type,
       min_value, max_value
FROM extremes
"""
