"""DuckDB reference queries for :mod:`meterflow.plans.delivered`."""

from meterflow.plans.provisioning_sql import FORECASTS_CTE, STEP_LOADS_CTE

BLEND_FORECASTS_SQL = f"""
WITH {FORECASTS_CTE},
presets(preset, weights) AS (VALUES
    ('hourly_1', [0.05, 0.05, 0.045, 0.1, 0.15, 0.001, 0.1, 0, 0.0005, 0.0005, 0.5]),
    ('hourly_2', [0.15, 0.5, 0.045, 0.1, 0.15, 0.001, 0.01, 0, 0.0005, 0.005, 0.01]),
    ('hourly_3', [0.15, 0, 0, 0, 0.2, 0.5, 0.2, 0, 0, 0, 0]),
    ('daily_1', [0.05, 0, 0, 0.1, 0.15, 0.001, 0.1, 0.15, 0.015, 0.005, 0.5]),
    ('daily_2', [0.05, 0, 0, 0.1, 0.15, 0.01, 0.1, 0.15, 0.015, 0.005, 0.4]),
    ('daily_3', [0.05, 0, 0, 0.1, 0.15, 0.01, 0.1, 0.15, 0.01, 0.05, 0.4])
),
weights AS (
    SELECT preset, len(list_filter(weights, lambda weight: weight <> 0)) AS needed, unnest(weights) AS weight,
           unnest(['ridge', 'lasso', 'elastic_net', 'kernel', 'boost_robust', 'boost_shallow', 'boost_subsampled',
                   'adaboost', 'extra_trees', 'bagging', 'stack']) AS model_name
    FROM presets
)
SELECT preset, home_id, step_no, sum(weight * prediction_kw) AS blend_kw
FROM forecasts JOIN weights USING (model_name) WHERE weight <> 0
GROUP BY ALL HAVING count(prediction_kw) = max(needed)
"""

ACTUAL_VS_PREDICTED_SQL = f"""
WITH {STEP_LOADS_CTE}, {FORECASTS_CTE}
SELECT home_id, model_name, step_no, plan_start + to_minutes(30 * (step_no - 1)) AS ts, prediction_kw, actual_kw
FROM forecasts JOIN planned USING (home_id) LEFT JOIN step_loads USING (home_id, step_no)
"""

FORECAST_LEADERBOARD_SQL = f"""
WITH {STEP_LOADS_CTE}, {FORECASTS_CTE},
common AS (
    SELECT * FROM forecasts
    QUALIFY count(prediction_kw) OVER (PARTITION BY home_id, step_no)
            = count(DISTINCT model_name) OVER (PARTITION BY home_id)
),
earlier AS (SELECT home_id, step_no + 2 AS step_no, actual_kw AS earlier_kw FROM step_loads),
scores AS (
    SELECT home_id, model_name, count(*) AS n_steps, avg(abs(prediction_kw - actual_kw)) AS mae,
           avg(abs(earlier_kw - actual_kw)) AS baseline_mae
    FROM common JOIN step_loads USING (home_id, step_no) JOIN earlier USING (home_id, step_no) GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY home_id ORDER BY round(mae, 9), model_name)::INT AS place FROM scores
"""
