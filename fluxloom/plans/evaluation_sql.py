"""DuckDB SQL equivalents of the evaluation jobs."""

from fluxloom.plans.inputs_sql import (
    FORECASTS_CTE,
    MINUTES_CTE,
    flare_class_sql,
    log_flux_sql,
)

POINTS_CTE = f"""{FORECASTS_CTE}, {MINUTES_CTE},
predictions AS (
    SELECT run_id, ts, avg(long_flux_pred) AS predicted FROM forecasts GROUP BY ALL HAVING predicted IS NOT NULL),
actuals AS (SELECT sensor_id, ts, avg(long_flux) AS actual FROM timed GROUP BY ALL HAVING actual IS NOT NULL),
points AS (
    SELECT *, {log_flux_sql("predicted")} - {log_flux_sql("actual")} AS error, {flare_class_sql("predicted")} AS predicted_class,
           {flare_class_sql("actual")} AS actual_class, predicted_class = actual_class AS is_match,
           date_sub('minute', first_ts, ts) AS lead_minutes
    FROM forecast_runs JOIN spans USING (run_id) JOIN predictions USING (run_id) JOIN actuals USING (sensor_id, ts))"""

_LOSSES_CTE = f"""{POINTS_CTE},
losses AS (
    SELECT model_name, run_id, ts, lead_minutes % 60 + 1 AS place,
           ({log_flux_sql("actual")} - means[place]) / scales[place] AS y,
           ({log_flux_sql("predicted")} - means[place]) / scales[place] AS p, exp(y) * pow(p - y, 2) AS loss
    FROM (SELECT *, 'block_y' AS scaler FROM points) JOIN model_scalers USING (scaler))"""

LABEL_ACCURACY_SQL = f"""
WITH {FORECASTS_CTE}, {MINUTES_CTE}
SELECT run_id, sensor_id, model_name, count(timed.ts) AS n_compared,
       count(*) FILTER (goes_class_pred = goes_class) AS n_matched, n_matched / nullif(n_compared, 0) AS accuracy
FROM forecast_runs LEFT JOIN forecasts USING (run_id) LEFT JOIN timed USING (sensor_id, ts)
GROUP BY run_id, sensor_id, model_name
"""

HOURLY_ACCURACY_SQL = f"""
WITH {FORECASTS_CTE}, {MINUTES_CTE}
SELECT run_id, model_name, count(predicted + actual) AS n_hours,
       count(predicted + actual) FILTER ({flare_class_sql("predicted")} = {flare_class_sql("actual")}) AS n_matched,
       n_matched / nullif(n_hours, 0) AS accuracy
FROM forecast_runs
LEFT JOIN (SELECT run_id, date_trunc('hour', ts) AS hour_start, avg(long_flux_pred) AS predicted
           FROM forecasts GROUP BY ALL) USING (run_id)
LEFT JOIN (SELECT sensor_id, date_trunc('hour', ts) AS hour_start, avg(long_flux) AS actual
           FROM timed GROUP BY ALL) USING (sensor_id, hour_start)
GROUP BY run_id, model_name
"""

WEIGHTED_LOSS_SQL = f"""
WITH {_LOSSES_CTE}
SELECT run_id, model_name, count(*) AS n_points, avg(loss) AS weighted_loss, avg(pow(p - y, 2)) AS plain_loss
FROM losses GROUP BY ALL
"""

EPOCH_LOSS_SQL = f"""
WITH {_LOSSES_CTE},
batches AS (
    SELECT model_name, count(*) AS n, avg(loss) AS batch_loss
    FROM (SELECT *, (row_number() OVER (PARTITION BY model_name ORDER BY run_id, ts) - 1) // 128 AS batch FROM losses)
    GROUP BY model_name, batch)
SELECT model_name, sum(n)::BIGINT AS n_points, count(*) AS n_batches, avg(batch_loss) AS epoch_loss,
       sum(n * batch_loss) / sum(n) AS point_loss
FROM batches GROUP BY model_name
"""

CONFUSION_MATRIX_SQL = f"""
WITH {POINTS_CTE},
cells AS (
    SELECT model_name, actual_class, predicted_class, count(ts) AS n_points
    FROM (SELECT *, unnest(['A', 'B', 'C', 'M', 'X']) AS predicted_class
          FROM (SELECT DISTINCT model_name, unnest(['A', 'B', 'C', 'M', 'X']) AS actual_class FROM points))
    LEFT JOIN points USING (model_name, actual_class, predicted_class) GROUP BY ALL)
SELECT *, n_points / nullif(sum(n_points) OVER (PARTITION BY model_name, actual_class), 0) AS share_of_actual,
       n_points / nullif(sum(n_points) OVER (PARTITION BY model_name, predicted_class), 0) AS share_of_predicted
FROM cells
"""

ERRORS_BY_LEAD_SQL = f"""
WITH {POINTS_CTE}
SELECT model_name, (lead_minutes // 60)::INT AS lead_hour, count(*) AS n_points, avg(error) AS bias,
       avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse, avg(is_match::INT) AS accuracy
FROM points GROUP BY ALL
"""

MODEL_COMPARISON_SQL = f"""
WITH {POINTS_CTE},
newest AS (
    SELECT * FROM points
    QUALIFY row_number() OVER (PARTITION BY sensor_id, ts, model_name ORDER BY issued_at DESC, run_id DESC) = 1)
SELECT sensor_id, ts::DATE AS flux_date, count(*) AS n_points, avg(abs(o.error)) AS one_step_mae,
       avg(abs(b.error)) AS block_mae, count(*) FILTER (o.is_match) AS one_step_matches,
       count(*) FILTER (b.is_match) AS block_matches,
       CASE sign(one_step_matches - block_matches) WHEN 1 THEN 'one_step' WHEN -1 THEN 'block' ELSE 'tie' END AS winner
FROM newest o JOIN newest b USING (sensor_id, ts)
WHERE o.model_name = 'one_step' AND b.model_name = 'block'
GROUP BY sensor_id, flux_date
"""

PERSISTENCE_SKILL_SQL = f"""
WITH {POINTS_CTE},
baselines AS (
    SELECT run_id, max(ts) AS baseline_ts, arg_max(actual, ts) AS baseline_flux
    FROM forecast_runs JOIN spans USING (run_id) JOIN actuals USING (sensor_id) WHERE ts < first_ts GROUP BY run_id)
SELECT run_id, model_name, count(*) AS n_points, baseline_ts, baseline_flux, avg(error * error) AS model_mse,
       avg(pow({log_flux_sql("baseline_flux")} - {log_flux_sql("actual")}, 2)) AS baseline_mse,
       1 - model_mse / nullif(baseline_mse, 0) AS skill
FROM points JOIN baselines USING (run_id) GROUP BY run_id, model_name, baseline_ts, baseline_flux
"""

WARNING_SKILL_SQL = f"""
WITH {POINTS_CTE},
cases AS (
    SELECT model_name, min_class, bool_or(predicted >= threshold) AS warned, bool_or(actual >= threshold) AS observed
    FROM (SELECT *, unnest(['C', 'M', 'X']) AS min_class, unnest([1e-6, 1e-5, 1e-4]) AS threshold FROM points)
    GROUP BY model_name, min_class, run_id, date_trunc('hour', ts))
SELECT model_name, min_class, count(*) FILTER (warned AND observed) AS hits,
       count(*) FILTER (NOT warned AND observed) AS misses, count(*) FILTER (warned AND NOT observed) AS false_alarms,
       count(*) FILTER (NOT warned AND NOT observed) AS quiet, avg(warned::INT) FILTER (observed) AS detection_rate,
       avg((NOT observed)::INT) FILTER (warned) AS false_alarm_ratio
FROM cases GROUP BY ALL
"""

ACCURACY_TREND_SQL = f"""
WITH {POINTS_CTE},
days AS (
    SELECT model_name, ts::DATE AS flux_date, count(*) AS n_points, avg(is_match::INT) AS accuracy
    FROM points GROUP BY ALL)
SELECT days.*, count(*) AS week_points, avg(is_match::INT) AS week_accuracy
FROM days JOIN points USING (model_name) WHERE ts::DATE BETWEEN flux_date - 6 AND flux_date
GROUP BY ALL
"""
