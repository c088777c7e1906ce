"""DuckDB SQL equivalents of the day report steps that do not require a model."""

from fluxloom.plans.inputs_sql import PAIRS_CTE, REPORT_DATE_EXPR

_SLICES_CTE = f"""{PAIRS_CTE},
requests AS (SELECT *, {REPORT_DATE_EXPR} AS report_date FROM report_requests),
slices AS (
    SELECT sensor_id, report_date, ts, if(ts::DATE = report_date, 'actual', 'seed') AS slice_name,
           long_flux, short_flux, goes_class
    FROM (SELECT DISTINCT sensor_id, report_date FROM requests) JOIN pairs USING (sensor_id)
    WHERE ts::DATE IN (report_date, report_date - 1) AND ts::TIME <= TIME '23:59:59')"""

DAY_SLICES_SQL = f"WITH {_SLICES_CTE} SELECT * FROM slices"

CHECKED_REQUESTS_SQL = f"""
WITH {_SLICES_CTE},
sizes AS (
    SELECT sensor_id, report_date, count(*) FILTER (slice_name = 'seed') AS n_seed,
           count(*) FILTER (slice_name = 'actual') AS n_actual
    FROM slices GROUP BY ALL)
SELECT request_id, sensor_id,
       CASE WHEN report_date IS NULL THEN 'bad_date' WHEN n_seed >= 720 THEN 'ok' ELSE 'not_enough_seed' END AS status,
       report_date, report_date - 1 AS seed_date, if(report_date IS NULL, NULL, coalesce(n_seed, 0)) AS n_seed_rows,
       if(report_date IS NULL, NULL, coalesce(n_actual, 0)) AS n_actual_rows
FROM requests LEFT JOIN sizes USING (sensor_id, report_date)
"""
