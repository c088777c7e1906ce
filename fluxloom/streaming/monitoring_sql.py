"""DuckDB reference queries for the monitoring streams' tables after all input has been processed."""

from fluxloom.plans.evaluation_sql import POINTS_CTE
from fluxloom.plans.inputs_sql import VALID_RECORDS_CTE, flare_class_sql, log_flux_sql

FLARE_ALERTS_SQL = f"""
WITH {VALID_RECORDS_CTE}
SELECT sensor_id, date_trunc('hour', ts) AS hour_start, alert_class, min(ts) AS first_ts, max(flux) AS peak_flux,
       min(fetched_at) AS raised_at
FROM (SELECT *, unnest(['M', 'X']) AS alert_class, unnest([1e-5, 1e-4]) AS threshold FROM valid)
WHERE channel = 'long' AND flux >= threshold GROUP BY ALL
"""

LATE_DELIVERIES_SQL = f"""
WITH {VALID_RECORDS_CTE},
judged AS (
    SELECT *, max(ts) OVER (PARTITION BY sensor_id ORDER BY fetched_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
              AS newest_before
    FROM valid)
SELECT sensor_id, fetched_at, newest_before, count(*) AS n_records,
       count(*) FILTER (ts < newest_before - INTERVAL 10 MINUTE) AS n_late,
       min(ts) FILTER (ts < newest_before - INTERVAL 10 MINUTE) AS oldest_late
FROM judged GROUP BY ALL
"""

RUNNING_SCORES_SQL = f"""
WITH {POINTS_CTE}
SELECT run_id, model_name, count(*) AS n_compared,
       count(*) FILTER ({flare_class_sql("predicted")} = {flare_class_sql("long_flux")}) AS n_matched,
       n_matched / n_compared AS accuracy, avg(abs({log_flux_sql("predicted")} - {log_flux_sql("long_flux")})) AS mae,
       max(ts) AS last_ts
FROM forecast_runs JOIN predictions USING (run_id) JOIN timed USING (sensor_id, ts)
WHERE long_flux IS NOT NULL GROUP BY run_id, model_name
"""
