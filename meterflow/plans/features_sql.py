"""DuckDB reference queries for :mod:`meterflow.plans.features`."""

from meterflow.plans.fleet_sql import HOURLY_LOAD_CTE, HOURS_CTE, format_per_column
from meterflow.sources.tables import KW_COLUMNS, WEATHER_MEASURES

_CURRENT_FEATURES_SQL = "furnace_kw, fridge_kw, washer_kw, dryer_kw, visibility"
_WEATHER_HISTORY = (
    "temperature",
    "wind_speed",
    "humidity",
    "pressure_log",
    "cloud_cover",
    "wind_bearing",
    "precip_intensity",
    "dew_point",
)


def _complete_rows_sql(
    source: str,
    labels_sql: str,
    weather_columns: tuple[str, ...] = _WEATHER_HISTORY,
    period: int = 1,
) -> str:
    lag_columns = {
        "load_lags": "use_kw",
        **{f"{name}_lags": name for name in weather_columns},
    }
    lag_exprs = (
        f"[{', '.join(f'lag({column}, {offset * period}) OVER w' for offset in range(8))}] AS {name}"
        for name, column in lag_columns.items()
    )
    return f"""
SELECT * FROM (
    SELECT home_id, ts, {labels_sql} {_CURRENT_FEATURES_SQL}, {", ".join(lag_exprs)}
    FROM {source} WINDOW w AS (PARTITION BY home_id ORDER BY ts)
)
WHERE COLUMNS(*) IS NOT NULL AND {format_per_column("list_count({0}) = 8", lag_columns, " AND ")}"""


NEXT_HOUR_FEATURES_SQL = f"WITH {HOURS_CTE} {_complete_rows_sql('hours', 'lead(use_kw) OVER w AS label_kw,')}"

DAY_AHEAD_FEATURES_SQL = f"WITH {HOURS_CTE}" + _complete_rows_sql(
    "hours",
    "lead(use_kw, 24) OVER w AS label_kw,",
    (*_WEATHER_HISTORY, "precip_probability"),
    period=24,
)

FEATURES_FOR_DAY_SQL = f"WITH {HOURS_CTE} {_complete_rows_sql('hours', '')} AND ts::DATE = DATE '2014-11-08'"

GAPPY_METER_FEATURES_SQL = f"""
WITH {HOURS_CTE},
filled AS (SELECT station_id, ts, pressure_log, {format_per_column("coalesce({0}, 0) AS {0}", WEATHER_MEASURES)} FROM station_hours),
kept AS (
    SELECT * FROM meter_hours LEFT JOIN homes USING (home_id) LEFT JOIN filled USING (station_id, ts)
    WHERE {format_per_column("{0} IS NOT NULL", KW_COLUMNS, " AND ")}
)
{_complete_rows_sql("kept", "lead(ts) OVER w AS target_ts, lead(use_kw) OVER w AS label_kw,")}
"""

CALENDAR_FEATURES_SQL = f"""
WITH {HOURLY_LOAD_CTE}
SELECT home_id, ts, use_kw, (isodow(ts) - 1)::INT AS day_of_week, month(ts)::INT AS month, day(ts)::INT AS day_of_month,
       dayofyear(ts)::INT AS day_of_year, week(ts)::INT AS week, quarter(ts)::INT AS quarter, hour(ts)::INT AS hour,
       round(sin(2 * pi() * hour(ts) / 24), 10) + 0 AS hour_x, round(cos(2 * pi() * hour(ts) / 24), 10) + 0 AS hour_y,
       round(sin(2 * pi() * dayofyear(ts) / 365), 10) + 0 AS day_of_year_x,
       round(cos(2 * pi() * dayofyear(ts) / 365), 10) + 0 AS day_of_year_y
FROM hourly_load
"""

_SPLIT_CTE = f"""{HOURLY_LOAD_CTE},
split_load AS (SELECT *, CASE WHEN row_no > n - ceil(n / 5) THEN 'test' ELSE 'train' END AS split FROM numbered_load)"""

CHRONOLOGICAL_SPLIT_SQL = (
    f"WITH {_SPLIT_CTE} SELECT home_id, ts, use_kw, row_no, split FROM split_load"
)

EXPANDING_FOLDS_SQL = f"""
WITH {HOURLY_LOAD_CTE},
folds AS (
    SELECT home_id, count(*) AS n, list(ts ORDER BY ts) AS times, unnest(range(10))::INT AS fold
    FROM hourly_load GROUP BY home_id HAVING n >= 11
)
SELECT home_id, fold, n - (10 - fold) * (n // 11) AS train_rows, n // 11 AS test_rows, times[train_rows] AS train_end,
       times[train_rows + 1] AS test_start, times[train_rows + test_rows] AS test_end
FROM folds
"""

ROBUST_SCALE_SQL = f"""
WITH {_SPLIT_CTE},
scalers AS (
    SELECT home_id, quantile_cont(use_kw, 0.5) AS median_kw,
           quantile_cont(use_kw, 0.75) - quantile_cont(use_kw, 0.25) AS iqr_kw
    FROM split_load WHERE split = 'train' GROUP BY ALL
)
SELECT home_id, ts, split, use_kw, median_kw, iqr_kw, (use_kw - median_kw) / if(iqr_kw < 1e-9, 1, iqr_kw) AS scaled
FROM split_load JOIN scalers USING (home_id)
"""

PERSISTENCE_BASELINE_SQL = f"""
WITH {HOURLY_LOAD_CTE},
series AS (
    SELECT home_id, 'hour' AS grain, ts, use_kw FROM hourly_load
    UNION ALL SELECT home_id, 'day', date_trunc('day', ts), avg(use_kw) FROM hourly_load GROUP BY ALL
),
errors AS (
    SELECT home_id, grain, abs(use_kw - lag(use_kw, 2) OVER w) AS error, row_number() OVER w AS row_no,
           count(*) OVER (PARTITION BY home_id, grain) AS n
    FROM series WINDOW w AS (PARTITION BY home_id, grain ORDER BY ts)
)
SELECT home_id, grain, count(*) AS n_test, avg(error) AS mae
FROM errors WHERE n >= 3 AND row_no > 4 * n // 5 GROUP BY ALL
"""
