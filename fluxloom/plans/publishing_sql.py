"""DuckDB SQL equivalents of the forecast validation and publishing jobs."""

from fluxloom.plans.inputs_sql import (
    FORECASTS_CTE,
    MINUTES_CTE,
    flare_class_sql,
    finite_or_null_sql,
    resample_hourly_sql,
)

_HOURS_CTE = f"{FORECASTS_CTE}, hours AS ({resample_hourly_sql('forecasts', 'run_id', 'long_flux_pred')})"

CHECKED_RUNS_SQL = f"""
SELECT run_id, model_name IS NOT NULL AS is_listed, count(r.run_id) AS n_rows, count(DISTINCT ts) AS n_times,
       1440 - count(DISTINCT ts) FILTER (micros % 60_000_000 = 0 AND micros < 86_400_000_000) AS n_absent,
       count(r.run_id) FILTER (flux IS NULL OR flux <= 0) AS n_bad_flux,
       count(r.run_id) FILTER (goes_class_pred IS DISTINCT FROM {flare_class_sql("flux")}) AS n_wrong_label,
       is_listed AND n_rows = 1440 AND n_absent + n_bad_flux + n_wrong_label = 0 AS is_complete
FROM (SELECT *, {finite_or_null_sql("long_flux_pred")} AS flux,
             epoch_us(ts) - epoch_us(min(ts) OVER (PARTITION BY run_id)) AS micros
      FROM forecast_rows) r
FULL JOIN forecast_runs USING (run_id)
GROUP BY run_id, is_listed
"""

HOURLY_FORECASTS_SQL = f"""
WITH {_HOURS_CTE} SELECT run_id, hour_start, n_rows, mean_flux AS long_flux_pred, mean_class AS goes_class_pred FROM hours
"""

PUBLISHED_FORECASTS_SQL = """
SELECT sensor_id,
       'forecast_' || model_name || strftime(first_ts, '_%Y_%m_%d') || strftime(last_ts, '-%Y_%m_%d') AS output_name,
       run_id, first_ts, last_ts, n_rows, count(*) OVER (PARTITION BY sensor_id, output_name) - 1 AS n_replaced
FROM forecast_runs
JOIN (SELECT run_id, min(ts) AS first_ts, max(ts) AS last_ts, count(ts) AS n_rows FROM forecast_rows GROUP BY run_id)
     USING (run_id)
WHERE n_rows > 0
QUALIFY row_number() OVER (PARTITION BY sensor_id, output_name ORDER BY issued_at DESC, run_id DESC) = 1
"""

OVERLAY_LINES_SQL = f"""
WITH {FORECASTS_CTE}, {MINUTES_CTE},
points AS (
    SELECT run_id, 'forecast' AS line, ts, long_flux_pred AS value FROM forecasts JOIN forecast_runs USING (run_id)
    UNION ALL
    SELECT run_id, 'actual', ts, long_flux FROM forecast_runs JOIN spans USING (run_id) JOIN timed USING (sensor_id)
    WHERE ts BETWEEN first_ts AND last_ts)
SELECT run_id, line, ts, avg(value) AS flux, CASE WHEN flux > 0 THEN log10(flux) END AS axis_value
FROM points GROUP BY run_id, line, ts
"""

_HOUR_LIST_EXPR = """list({'hour_of_day': hour(hour_start)::INT, 'long_flux': mean_flux, 'goes_class': mean_class}
                     ORDER BY hour_start)"""

DAY_DOCUMENTS_SQL = f"""
WITH {FORECASTS_CTE}, {MINUTES_CTE},
predicted AS (SELECT *, ts::DATE AS report_date FROM forecasts),
measured AS (SELECT *, ts::DATE AS report_date FROM timed)
SELECT run_id, report_date, sensor_id, coalesce(hourly_actual, []) AS hourly_actual, hourly_pred
FROM (SELECT run_id, report_date, {_HOUR_LIST_EXPR} AS hourly_pred
      FROM ({resample_hourly_sql("predicted", "run_id, report_date", "long_flux_pred")}) GROUP BY ALL)
JOIN forecast_runs USING (run_id)
LEFT JOIN (SELECT sensor_id, report_date, {_HOUR_LIST_EXPR} AS hourly_actual
           FROM ({resample_hourly_sql("measured", "sensor_id, report_date", "long_flux")}) GROUP BY ALL)
     USING (sensor_id, report_date)
"""

DASHBOARD_HOURS_SQL = f"""
WITH {_HOURS_CTE},
covering AS (
    SELECT *, hour_start::DATE AS forecast_date FROM hours JOIN forecast_runs USING (run_id)
    QUALIFY count(*) OVER (PARTITION BY run_id, forecast_date) = 24)
SELECT sensor_id, forecast_date, hour(hour_start)::INT AS hour_of_day, run_id,
       strftime(hour_start, '%-I%p') AS time_label, mean_class || '-Class' AS class_label,
       (instr('ABCMX', mean_class) - 1)::INT AS class_index,
       first(mean_class) OVER (PARTITION BY run_id, forecast_date ORDER BY hour_start) || '-Class' AS headline
FROM covering
QUALIFY rank() OVER (PARTITION BY sensor_id, forecast_date ORDER BY issued_at DESC, run_id DESC) = 1
"""
