"""DuckDB batch queries that reproduce the final results of :mod:`meterflow.plans.streams`."""

from meterflow.plans.appliances_sql import COMPARED_CTE
from meterflow.plans.power_sql import POWER_MINUTES_CTE, sections_cte
from meterflow.plans.provisioning_sql import FIRST_READINGS_CTE, FORECASTS_CTE

HALF_HOUR_DEMAND_SQL = f"""
WITH {FIRST_READINGS_CTE}
SELECT home_id, time_bucket(INTERVAL 30 MINUTE, ts) AS ts, count(*) AS readings, avg(use_kw) AS demand_kw
FROM first_readings GROUP BY ALL
"""

# Over a three-step horizon, a level offsets its switching cost if the first step and at least one other need it.
THREE_STEP_DECISIONS_SQL = f"""
WITH {FORECASTS_CTE},
series AS (SELECT *, coalesce(prediction_kw, 0) AS y FROM forecasts)
SELECT home_id, model_name, step_no, greatest(0, least(y, greatest(lead(y) OVER w, lead(y, 2) OVER w))) AS level_kw
FROM series WINDOW w AS (PARTITION BY home_id, model_name ORDER BY step_no)
QUALIFY lead(step_no, 2) OVER w = step_no + 2
"""

USABLE_SECTIONS_SQL = f"""
WITH {sections_cte("power_readings")}
SELECT * EXCLUDE (section_no) FROM sections WHERE samples >= 100
"""

ESTIMATE_SAMPLE_SCORES_SQL = f"""
WITH {POWER_MINUTES_CTE},
estimates AS (
    SELECT building_id, meter_no, date_trunc('minute', ts) AS ts,
           if(isfinite(watts), watts::DOUBLE, NULL) AS estimate_watts
    FROM appliance_estimates
),
{COMPARED_CTE}
SELECT * FROM sums
"""

APPLIANCE_CURVE_POINTS_SQL = f"""
WITH {POWER_MINUTES_CTE}
SELECT building_id, floor(4 * log2(greatest(mains_watts, 0.5 ** 16)) + 0.5)::BIGINT AS band, count(*) AS pairs,
       avg(mains_watts) AS input_watts, avg(watts) AS target_watts
FROM mains_minutes JOIN target_minutes USING (building_id, ts)
WHERE mains_watts IS NOT NULL AND watts IS NOT NULL GROUP BY ALL
"""
