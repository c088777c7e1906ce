"""DuckDB SQL equivalents of the collection jobs."""

from fluxloom.plans.inputs_sql import (
    ACCEPTED_READINGS_CTE,
    PAIRS_CTE,
    flare_class_sql,
    log_flux_sql,
    resample_hourly_sql,
)

_RANGES_CTE = """
ranges AS (
    SELECT *, coalesce(end_time >= start_time, false) AS is_valid, least(end_time, run_at) AS range_end,
           run_at - INTERVAL 7 DAY AS cutoff, least(range_end, cutoff - INTERVAL 1 SECOND) AS archive_end,
           is_valid AND start_time <= archive_end AS has_archive,
           is_valid AND greatest(start_time, cutoff) <= range_end AS has_feed
    FROM collect_requests)"""

_MINUTE_TABLE_CTE = f"""{ACCEPTED_READINGS_CTE}, {PAIRS_CTE},
minutes AS (
    SELECT sensor_id, ts, avg(long) AS long_flux, avg(short) AS short_flux, {flare_class_sql("long_flux")} AS goes_class,
           count(*) FILTER (is_archive) AS n_archive, count(*) FILTER (NOT is_archive) AS n_feed
    FROM (SELECT sensor_id, ts, long_flux AS long, short_flux AS short, true AS is_archive FROM accepted
          UNION ALL SELECT sensor_id, date_trunc('minute', ts), long_flux, short_flux, false FROM pairs)
    GROUP BY sensor_id, ts)"""

ROUTED_REQUESTS_SQL = f"""
WITH {_RANGES_CTE}
SELECT request_id,
       CASE WHEN NOT is_valid THEN 'rejected' WHEN has_archive AND has_feed THEN 'both'
            WHEN has_archive THEN 'archive' WHEN has_feed THEN 'feed' ELSE 'none' END AS route,
       if(has_archive, start_time, NULL) AS archive_from, if(has_archive, archive_end, NULL) AS archive_to,
       if(has_feed, greatest(start_time, cutoff), NULL) AS feed_from, if(has_feed, range_end, NULL) AS feed_to,
       count(file_id) AS n_files, count(*) FILTER (NOT readable) AS n_unreadable
FROM ranges r LEFT JOIN archive_files f
     ON r.sensor_id = f.sensor_id AND has_archive AND file_day BETWEEN start_time::DATE AND archive_end::DATE
GROUP BY ALL
"""

COLLECTED_MINUTES_SQL = f"""
WITH {_RANGES_CTE}, {ACCEPTED_READINGS_CTE}, {PAIRS_CTE},
readings AS (
    SELECT request_id, sensor_id, start_time, range_end, ts, long_flux AS long, short_flux AS short
    FROM ranges JOIN accepted USING (sensor_id)
    WHERE has_archive AND file_day BETWEEN start_time::DATE AND archive_end::DATE
    UNION ALL
    SELECT request_id, sensor_id, start_time, range_end, date_trunc('minute', ts), long_flux, short_flux
    FROM ranges JOIN pairs USING (sensor_id)
    WHERE is_valid AND date_trunc('minute', ts) >= cutoff)
SELECT request_id, ts, sensor_id, avg(long) AS long_flux, avg(short) AS short_flux,
       {flare_class_sql("long_flux")} AS goes_class
FROM readings WHERE ts BETWEEN start_time AND range_end
GROUP BY request_id, ts, sensor_id
"""

DATASET_MINUTES_SQL = f"""
SELECT dataset, sensor_id, ts, request_id, long_flux, short_flux, goes_class
FROM ({COLLECTED_MINUTES_SQL}) JOIN collect_requests USING (request_id, sensor_id)
WHERE dataset IN ('training', 'prediction', 'actual')
QUALIFY row_number() OVER (PARTITION BY dataset, sensor_id, ts ORDER BY run_at DESC, request_id DESC) = 1
"""

ARCHIVE_MINUTES_SQL = f"""
WITH {ACCEPTED_READINGS_CTE}
SELECT sensor_id, ts, avg(long_flux) AS long_flux, avg(short_flux) AS short_flux, count(*) AS n_samples,
       count(DISTINCT file_id) AS n_files
FROM accepted GROUP BY ALL
"""

MERGED_ARCHIVE_SQL = f"""
WITH {ACCEPTED_READINGS_CTE}
SELECT sensor_id, ts, avg(long_flux) AS long_flux, avg(short_flux) AS short_flux, count(*) AS n_samples,
       CASE WHEN max(published_at) < '2024-03-03' THEN 'kept' WHEN min(published_at) >= '2024-03-03' THEN 'inserted'
            ELSE 'updated' END AS last_action
FROM accepted GROUP BY sensor_id, ts
"""

MINUTE_TABLE_SQL = f"WITH {_MINUTE_TABLE_CTE} SELECT * FROM minutes"

TIER_OVERLAP_SQL = f"""
WITH {ACCEPTED_READINGS_CTE}, {PAIRS_CTE},
shared AS (
    SELECT *, abs({log_flux_sql("archive")} - {log_flux_sql("feed")}) AS gap
    FROM (SELECT sensor_id, ts, avg(long_flux) AS archive FROM accepted GROUP BY ALL)
    JOIN (SELECT sensor_id, date_trunc('minute', ts) AS ts, avg(long_flux) AS feed FROM pairs GROUP BY ALL)
         USING (sensor_id, ts))
SELECT sensor_id, ts::DATE AS flux_date, count(*) AS n_minutes, avg(gap) AS mean_log_gap, max(gap) AS max_log_gap,
       count(*) FILTER ({flare_class_sql("archive")} <> {flare_class_sql("feed")}) AS n_class_differs
FROM shared WHERE gap IS NOT NULL GROUP BY ALL
"""

HOURLY_ACTUALS_SQL = f"""
WITH {_MINUTE_TABLE_CTE}, dated AS (SELECT *, ts::DATE AS flux_date FROM minutes)
SELECT sensor_id, hour_start, n_values AS n_minutes, mean_flux AS long_flux, mean_class AS goes_class
FROM ({resample_hourly_sql("dated", "sensor_id, flux_date", "long_flux")})
"""

_PEAK_COLUMNS = f"""max(long_flux) AS peak_flux, first(ts ORDER BY long_flux DESC, ts) AS peak_ts,
       {flare_class_sql("peak_flux")} AS peak_class"""

DAILY_SUMMARY_SQL = f"""
WITH {_MINUTE_TABLE_CTE}
SELECT sensor_id, ts::DATE AS flux_date, count(*) AS n_minutes, avg(long_flux) AS mean_flux, {_PEAK_COLUMNS},
       {", ".join(f"count(*) FILTER (goes_class = '{name}') AS minutes_{name.lower()}" for name in "ABCMX")}
FROM minutes WHERE long_flux IS NOT NULL GROUP BY sensor_id, flux_date
"""

FLARE_EPISODES_SQL = f"""
WITH {_MINUTE_TABLE_CTE}
SELECT sensor_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_minutes, {_PEAK_COLUMNS}
FROM (SELECT *, ts - to_minutes(row_number() OVER (PARTITION BY sensor_id ORDER BY ts)) AS episode
      FROM minutes WHERE long_flux >= 1e-5)
GROUP BY sensor_id, episode
"""
