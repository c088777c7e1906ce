"""DuckDB reference queries for the ingest streams' tables after all input has been processed."""

from fluxloom.plans.feed_sql import PAYLOAD_RECORDS_CTE
from fluxloom.plans.inputs_sql import (
    ACCEPTED_READINGS_CTE,
    CHANNEL_EXPR,
    LATEST_RECORDS_CTE,
    PAIRS_CTE,
    VALID_RECORDS_CTE,
    flare_class_sql,
)

PAYLOAD_VALUES_SQL = f"""
WITH {PAYLOAD_RECORDS_CTE},
valid AS (SELECT *, {CHANNEL_EXPR} AS channel FROM records WHERE ts IS NOT NULL AND channel IS NOT NULL), {LATEST_RECORDS_CTE}
SELECT * FROM latest
"""

MINUTE_MEANS_SQL = f"""
WITH {ACCEPTED_READINGS_CTE}
SELECT sensor_id, ts, avg(long_flux) AS long_flux, avg(short_flux) AS short_flux, count(*) AS n_samples,
       {flare_class_sql("avg(long_flux)")} AS goes_class
FROM accepted GROUP BY sensor_id, ts
"""

DISTINCT_READINGS_SQL = (
    f"WITH {VALID_RECORDS_CTE} SELECT DISTINCT sensor_id, ts, channel, flux FROM valid"
)

TIMESTAMPED_PAIRS_SQL = f"""
WITH {PAIRS_CTE}
SELECT pairs.*, max(arrived_at) AS paired_at
FROM pairs JOIN (SELECT sensor_id, ts, channel, min(fetched_at) AS arrived_at FROM valid GROUP BY ALL)
     USING (sensor_id, ts)
GROUP BY ALL
"""

HOURLY_CLASSES_SQL = f"""
WITH {PAIRS_CTE}
SELECT sensor_id, date_trunc('hour', ts) AS hour_start, count(*) AS n_pairs, avg(long_flux) AS long_flux,
       {flare_class_sql("avg(long_flux)")} AS goes_class
FROM pairs GROUP BY sensor_id, hour_start
"""

# Assumes the input arrived in a single batch, so no reading arrived after its minute window had closed.
CLOSED_MINUTES_SQL = f"""
WITH {VALID_RECORDS_CTE}, {LATEST_RECORDS_CTE}
SELECT sensor_id, minute AS ts, avg(flux) FILTER (channel = 'long') AS long_flux,
       avg(flux) FILTER (channel = 'short') AS short_flux, {flare_class_sql("long_flux")} AS goes_class
FROM (SELECT sensor_id, date_trunc('minute', ts) AS minute, channel, flux,
             max(least(ts, fetched_at)) OVER (PARTITION BY sensor_id) AS watermark
      FROM latest)
WHERE minute + INTERVAL 11 MINUTE <= watermark
GROUP BY sensor_id, minute
"""
