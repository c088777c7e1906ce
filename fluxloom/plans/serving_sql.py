"""DuckDB SQL equivalents of the serving jobs."""

from fluxloom.plans.collection_sql import MINUTE_TABLE_SQL
from fluxloom.plans.inputs_sql import REPORT_DATE_EXPR

SERVED_MINUTES_SQL = f"""
WITH spans AS (
    SELECT sensor_id, start_time AS span_start, least(end_time, run_at) AS span_end
    FROM collect_requests WHERE end_time IS NOT NULL
    UNION
    SELECT sensor_id, ({REPORT_DATE_EXPR})::TIMESTAMP AS span_start, span_start + INTERVAL 86399 SECOND FROM report_requests)
SELECT sensor_id, span_start, span_end, ts, long_flux, short_flux, goes_class
FROM spans JOIN ({MINUTE_TABLE_SQL}) USING (sensor_id)
WHERE ts BETWEEN span_start AND span_end
"""
