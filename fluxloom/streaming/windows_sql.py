"""DuckDB reference queries for the watermarked streams' output after all input has been processed in fetch order."""

from fluxloom.plans.inputs_sql import VALID_RECORDS_CTE, flare_class_sql

TIMELY_READINGS_SQL = f"""
WITH {VALID_RECORDS_CTE}
SELECT DISTINCT sensor_id, ts, channel, flux FROM valid WHERE ts <= fetched_at AND ts > fetched_at - INTERVAL 12 HOUR
"""

_WATERMARKED = f"(SELECT *, max(ts) OVER () - INTERVAL 12 HOUR AS watermark FROM ({TIMELY_READINGS_SQL}))"
_MEAN_EXPRESSIONS = f"""avg(flux) FILTER (channel = 'long') AS long_flux, avg(flux) FILTER (channel = 'short') AS short_flux,
       {flare_class_sql("long_flux")} AS goes_class"""

MINUTE_WINDOWS_SQL = f"""
SELECT sensor_id, minute AS ts, count(*) AS n_readings, {_MEAN_EXPRESSIONS}
FROM (SELECT *, date_trunc('minute', ts) AS minute FROM {_WATERMARKED})
WHERE minute + INTERVAL 1 MINUTE <= watermark
GROUP BY sensor_id, minute
"""

CLOSED_HOURS_SQL = f"""
SELECT sensor_id, date_trunc('hour', ts) AS hour_start, count(*) AS n_readings,
       count(DISTINCT date_trunc('minute', ts)) AS n_minutes, {_MEAN_EXPRESSIONS}
FROM {_WATERMARKED}
WHERE hour_start + INTERVAL 1 HOUR <= watermark
GROUP BY sensor_id, hour_start
"""
