"""DuckDB reference queries for the :mod:`meterflow.plans.appliances` results that do not depend on a model."""

from meterflow.plans.power_sql import POWER_MINUTES_CTE, sections_cte

_ESTIMATE_MINUTES_CTE = """
estimate_minutes AS (
    SELECT building_id, meter_no, date_trunc('minute', ts) AS ts,
           avg(if(isfinite(watts), watts::DOUBLE, NULL)) AS estimate_watts
    FROM appliance_estimates GROUP BY ALL
)"""

# Joins actual power to an ``estimates`` table and derives on/off states and per-meter aggregates.
COMPARED_CTE = """
compared AS (
    SELECT building_id, meter_no, ts, estimate_watts, watts AS true_watts,
           if(estimate_watts < if(isfinite(on_threshold), on_threshold, 10) - 1e-6, 0, 1) AS estimate_on,
           if(watts < if(isfinite(on_threshold), on_threshold, 10) - 1e-6, 0, 1) AS true_on
    FROM estimates
    LEFT JOIN power_minutes USING (building_id, meter_no, ts)
    LEFT JOIN power_meters USING (building_id, meter_no)
),
sums AS (
    SELECT building_id, meter_no, count(*) AS samples,
           count(*) FILTER (estimate_on + true_on = 2) AS tp, count(*) FILTER (estimate_on + true_on = 0) AS tn,
           count(*) FILTER (estimate_on > true_on) AS fp, count(*) FILTER (estimate_on < true_on) AS fn,
           sum(e) AS estimate_sum, sum(t) AS true_sum, avg(abs(e - t)) AS mae, sqrt(avg((e - t) ** 2)) AS rmse
    FROM (SELECT *, coalesce(estimate_watts, 0) AS e, coalesce(true_watts, 0) AS t FROM compared) GROUP BY ALL
)"""

_ALIGNED_CTE = f"""{POWER_MINUTES_CTE}, {_ESTIMATE_MINUTES_CTE},
grid AS (
    SELECT building_id, meter_no, unnest(generate_series(min(ts), max(ts), INTERVAL 1 MINUTE)) AS ts
    FROM estimate_minutes GROUP BY building_id, meter_no
),
estimates AS (SELECT * FROM grid LEFT JOIN estimate_minutes USING (building_id, meter_no, ts)),
{COMPARED_CTE}"""

ALIGN_ESTIMATES_SQL = f"WITH {_ALIGNED_CTE} SELECT * FROM compared"

ESTIMATE_SCORES_SQL = f"""
WITH {_ALIGNED_CTE}
SELECT building_id, meter_no, samples AS minutes, tp, tn, fp, fn,
       tp / nullif(tp + fn, 0) AS recall, tp / nullif(tp + fp, 0) AS "precision", (tp + tn) / samples AS accuracy,
       2 * "precision" * recall / nullif("precision" + recall, 0) AS f1,
       abs(estimate_sum - true_sum) / nullif(greatest(estimate_sum, true_sum), 0) AS energy_error, mae, rmse
FROM sums
"""

ESTIMATE_STORE_SQL = f"""
WITH {POWER_MINUTES_CTE}, {_ESTIMATE_MINUTES_CTE},
present AS (SELECT * FROM estimate_minutes WHERE estimate_watts IS NOT NULL)
SELECT building_id, 'estimate' AS kind, meter_no, ts, greatest(estimate_watts, 0)::FLOAT AS watts FROM present
UNION ALL
SELECT building_id, 'input', 1, ts, mains_watts::FLOAT
FROM (SELECT DISTINCT building_id, ts FROM present) LEFT JOIN mains_minutes USING (building_id, ts)
"""

ESTIMATE_RUN_METADATA_SQL = f"""
WITH {sections_cte("appliance_estimates")}
SELECT * EXCLUDE (samples), 60 AS sample_period, 'power' AS quantity, 'active' AS ac_type FROM sections
"""
