"""DuckDB SQL equivalents of the plans in :mod:`meterflow.plans.provisioning` that need no optimisation."""

FIRST_READINGS_CTE = """
first_readings AS (
    SELECT home_id, ts, if(isfinite(use_kw), use_kw, NULL) AS use_kw FROM meter_readings
    QUALIFY row_number() OVER (PARTITION BY home_id, ts ORDER BY reading_id) = 1
)"""

STEP_LOADS_CTE = f"""{FIRST_READINGS_CTE},
planned AS (SELECT home_id, plan_start FROM homes WHERE plan_start IS NOT NULL),
step_loads AS (
    SELECT home_id, floor((epoch_us(ts) - epoch_us(plan_start)) / 1800e6)::BIGINT + 1 AS step_no,
           avg(use_kw) AS actual_kw
    FROM first_readings JOIN planned USING (home_id) WHERE use_kw IS NOT NULL GROUP BY ALL
)"""

FORECASTS_CTE = """
forecasts AS (
    SELECT DISTINCT home_id, model_name, step_no, if(isfinite(prediction_kw), prediction_kw, NULL) AS prediction_kw
    FROM load_forecasts
)"""

_DEMAND_CTE = f"""{FIRST_READINGS_CTE},
demand AS (
    SELECT home_id, time_bucket(INTERVAL 30 MINUTE, ts) AS ts, avg(use_kw) AS y
    FROM first_readings WHERE use_kw IS NOT NULL GROUP BY ALL
)"""

PLANNING_PERIOD_DEMAND_SQL = f"""
WITH {STEP_LOADS_CTE},
steps AS (SELECT *, unnest(range(1, 673)) AS step_no FROM planned)
SELECT home_id, step_no, plan_start + to_minutes(30 * (step_no - 1)) AS ts, coalesce(actual_kw, 0) AS demand_kw,
       actual_kw IS NOT NULL AS measured
FROM steps LEFT JOIN step_loads USING (home_id, step_no)
"""

PROVISION_STATIC_SQL = f"""
WITH {_DEMAND_CTE},
levels AS (
    SELECT home_id, greatest(list(y ORDER BY y DESC)[count(*) // 10 + 2], 0) AS level_kw FROM demand GROUP BY home_id
)
SELECT home_id, count(*) AS n_steps, level_kw,
       2 * level_kw + sum(0.2 * level_kw + 2 * greatest(0, y - level_kw)) AS cost
FROM demand JOIN levels USING (home_id) GROUP BY home_id, level_kw
"""

PROVISION_POINTWISE_SQL = f"""
WITH {_DEMAND_CTE},
steps AS (SELECT *, row_number() OVER (PARTITION BY home_id ORDER BY ts) AS t FROM demand),
priced AS (SELECT *, unnest(range(1, 11))::INT AS shortfall_price FROM steps),
levels AS (SELECT *, if(t > 1 AND shortfall_price > 4.4, greatest(y, 0), 0) AS x FROM priced)
SELECT home_id, shortfall_price, sum(x) AS provisioned_kw, sum(4.4 * x + shortfall_price * greatest(0, y - x)) AS cost
FROM levels GROUP BY ALL
"""

# Over a five-step horizon, a level offsets its switching cost if the first step and at least one other need it.
PROVISION_RHC_SQL = f"""
WITH {FORECASTS_CTE},
series AS (SELECT *, coalesce(prediction_kw, 0) AS forecast_kw FROM forecasts),
levels AS (
    SELECT home_id, model_name, step_no, forecast_kw,
           greatest(0, least(forecast_kw, max(forecast_kw) OVER w)) AS level_kw
    FROM series WINDOW w AS (PARTITION BY home_id, model_name ORDER BY step_no ROWS BETWEEN 1 FOLLOWING AND 4 FOLLOWING)
    QUALIFY count(*) OVER w = 4
)
SELECT *, 0.2 * level_kw + 2 * greatest(0, forecast_kw - level_kw) + 2 * abs(level_kw - lag(level_kw, 1, 0) OVER w)
       AS step_cost
FROM levels WINDOW w AS (PARTITION BY home_id, model_name ORDER BY step_no)
"""

SCHEDULE_COSTS_SQL = f"""
WITH {STEP_LOADS_CTE}, {FORECASTS_CTE},
steps AS (
    SELECT home_id, model_name, step_no, coalesce(prediction_kw, 0) AS x, coalesce(actual_kw, 0) AS y
    FROM forecasts JOIN planned USING (home_id) LEFT JOIN step_loads USING (home_id, step_no)
),
moves AS (SELECT *, abs(x - lag(x, 1, 0) OVER (PARTITION BY home_id, model_name ORDER BY step_no)) AS move FROM steps)
SELECT home_id, model_name, count(*) AS n_steps, sum(0.2 * x) AS energy_cost,
       sum(2 * greatest(0, y - x)) AS shortfall_cost, sum(2 * move) AS switching_cost,
       energy_cost + shortfall_cost + switching_cost AS cost,
       sum(0.2 * x + 2 * greatest(0, y - x + 2 * move)) AS nested_cost
FROM moves GROUP BY home_id, model_name
"""
