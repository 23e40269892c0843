"""DuckDB SQL equivalents of the plans in :mod:`meterflow.plans.power`."""

POWER_MINUTES_CTE = """
power_minutes AS (
    SELECT building_id, meter_no, date_trunc('minute', ts) AS ts, avg(if(isfinite(watts), watts, NULL)) AS watts
    FROM power_readings GROUP BY ALL
),
mains_minutes AS (
    SELECT building_id, ts, sum(watts) AS mains_watts
    FROM power_minutes JOIN power_meters USING (building_id, meter_no) WHERE is_mains GROUP BY ALL
),
dish_washers AS (
    SELECT building_id, min(meter_no) AS meter_no
    FROM power_meters WHERE NOT is_mains AND lower(trim(appliance, ' ')) = 'dish washer' GROUP BY ALL
),
target_minutes AS (SELECT * FROM power_minutes JOIN dish_washers USING (building_id, meter_no))"""

_PERIOD_SQL = "if(ts < TIMESTAMP '2011-04-30', 'train', 'test')"


def sections_cte(table: str) -> str:
    """Build CTEs that split the power readings in ``table`` into contiguous ``sections``."""
    return f"""
samples AS (
    SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY building_id, meter_no ORDER BY ts) + INTERVAL 120 SECOND, true)
              AS opens
    FROM (SELECT DISTINCT building_id, meter_no, ts FROM {table} WHERE isfinite(watts))
),
sections AS (
    SELECT building_id, meter_no, section_no, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS samples
    FROM (
        SELECT *, (sum(opens::INT) OVER (PARTITION BY building_id, meter_no ORDER BY ts))::BIGINT AS section_no
        FROM samples
    )
    GROUP BY ALL
)"""


POWER_STORE_WINDOWS_SQL = f"""
SELECT building_id, meter_no, {_PERIOD_SQL} AS period, count(*) AS n_rows, count(value) AS n_values, min(ts) AS first_ts,
       max(ts) AS last_ts, max(value) AS max_watts, avg(value) AS mean_watts
FROM (SELECT *, if(isfinite(watts), watts, NULL) AS value FROM power_readings) GROUP BY ALL
"""

APPLIANCE_POWER_SERIES_SQL = f"""
WITH {POWER_MINUTES_CTE},
chosen AS (SELECT building_id, meter_no, lower(trim(appliance, ' ')) AS label FROM power_meters WHERE NOT is_mains),
grid AS (
    SELECT building_id, meter_no, label, unnest(generate_series(min(ts), max(ts), INTERVAL 1 MINUTE)) AS ts
    FROM power_minutes JOIN chosen USING (building_id, meter_no) WHERE label IN ('dish washer', 'microwave')
    GROUP BY building_id, meter_no, label
)
SELECT building_id, meter_no, ts, label AS appliance, watts
FROM grid LEFT JOIN power_minutes USING (building_id, meter_no, ts)
"""

TOP_SUBMETERS_SQL = """
WITH held AS (
    SELECT *, (epoch_us(lead(ts) OVER (PARTITION BY building_id, meter_no ORDER BY ts)) - epoch_us(ts)) / 1e6 AS seconds
    FROM (SELECT building_id, meter_no, ts, avg(watts) AS watts FROM power_readings WHERE isfinite(watts) GROUP BY ALL)
),
energies AS (
    SELECT building_id, meter_no, appliance,
           coalesce(sum(watts * seconds) FILTER (seconds <= 120), 0) / 3600000 AS energy_kwh
    FROM power_meters LEFT JOIN held USING (building_id, meter_no) WHERE NOT is_mains GROUP BY ALL
)
SELECT building_id,
       row_number() OVER (PARTITION BY building_id ORDER BY round(energy_kwh, 9) DESC, meter_no)::INT AS place,
       meter_no, appliance, energy_kwh
FROM energies QUALIFY place <= 5
"""

TOP_SUBMETER_SIGNAL_SQL = f"""
WITH {POWER_MINUTES_CTE},
means AS (
    SELECT *, {_PERIOD_SQL} AS period FROM power_minutes JOIN power_meters USING (building_id, meter_no)
    WHERE NOT is_mains AND watts IS NOT NULL
),
chosen AS (
    SELECT building_id, meter_no, period FROM means GROUP BY building_id, meter_no, period
    QUALIFY row_number() OVER (PARTITION BY building_id, period ORDER BY round(sum(watts), 6) DESC, meter_no) <= 5
)
SELECT building_id, ts, period, sum(watts) AS watts, count(*) AS meters
FROM means JOIN chosen USING (building_id, meter_no, period) GROUP BY ALL
"""

GOOD_SECTIONS_SQL = f"WITH {sections_cte('power_readings')} SELECT *, samples >= 100 AS usable FROM sections"

NORMALIZED_TRAINING_PAIRS_SQL = f"""
WITH {POWER_MINUTES_CTE},
mains_spans AS (
    SELECT building_id, min(ts) AS mains_from, max(ts) AS mains_to, max(mains_watts) AS scale_watts
    FROM mains_minutes WHERE {_PERIOD_SQL} = 'train' GROUP BY ALL
),
target_spans AS (
    SELECT building_id, min(ts) AS target_from, max(ts) AS target_to
    FROM target_minutes WHERE {_PERIOD_SQL} = 'train' GROUP BY ALL
),
grid AS (
    SELECT building_id, scale_watts,
           greatest(mains_from, target_from) AS first_ts, least(mains_to, target_to) AS last_ts,
           unnest(generate_series(first_ts, last_ts, INTERVAL 1 MINUTE)) AS ts
    FROM mains_spans JOIN target_spans USING (building_id) WHERE scale_watts > 0
)
SELECT building_id, ts, scale_watts, coalesce(mains_watts, 0) / scale_watts AS mains_norm,
       coalesce(watts, 0) / scale_watts AS target_norm
FROM grid LEFT JOIN mains_minutes USING (building_id, ts) LEFT JOIN target_minutes USING (building_id, ts)
"""
