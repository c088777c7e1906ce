"""DuckDB SQL equivalents of the minute file jobs."""

from fluxloom.plans.inputs_sql import (
    CLEAN_SERIES_CTE,
    GRID_CTE,
    LOG_SERIES_CTE,
    MINUTES_CTE,
    NEIGHBOURS_CTE,
    flare_class_sql,
    log_flux_sql,
)

TYPED_MINUTES_SQL = f"WITH {MINUTES_CTE} SELECT * REPLACE (nullif(goes_class, '') AS goes_class) FROM typed"

MINUTE_AUDIT_SQL = f"""
WITH {MINUTES_CTE}
SELECT sensor_id, count(*) AS n_rows, count(*) - count(ts) AS n_bad_time, count(ts) - count(DISTINCT ts) AS n_repeated,
       count(*) FILTER (date_diff('second', earliest, ts) % 60 <> 0) AS n_off_grid,
       count(ts) FILTER (long_flux IS NULL) AS n_bad_long, count(ts) FILTER (short_flux IS NULL) AS n_bad_short,
       count(ts) FILTER (long_flux IS NOT NULL AND goes_class IS DISTINCT FROM {flare_class_sql("long_flux")})
           AS n_wrong_label,
       n_bad_time + n_repeated + n_off_grid + n_bad_long + n_bad_short + n_wrong_label = 0 AS is_clean
FROM (SELECT *, min(ts) OVER (PARTITION BY sensor_id) AS earliest FROM typed)
GROUP BY sensor_id
"""

MINUTE_GRID_SQL = f"WITH {GRID_CTE} SELECT * FROM grid"

CLEAN_SERIES_SQL = f"WITH {CLEAN_SERIES_CTE} SELECT * EXCLUDE (row_no) FROM clean"

FORWARD_FILLED_SERIES_SQL = f"""
WITH {NEIGHBOURS_CTE}
SELECT sensor_id, ts, coalesce(long_before, long_after) AS long_flux, coalesce(short_before, short_after) AS short_flux,
       row_no - coalesce(long_before_row, long_after_row) AS long_age,
       row_no - coalesce(short_before_row, short_after_row) AS short_age
FROM neighbours
"""

GAPS_SQL = f"""
WITH {GRID_CTE},
sized AS (SELECT *, max(row_no) OVER (PARTITION BY sensor_id) AS last_row FROM grid),
holes AS (
    SELECT *, row_no - row_number() OVER (PARTITION BY sensor_id, channel ORDER BY ts) AS gap
    FROM (SELECT *, 'long' AS channel FROM sized WHERE long_flux IS NULL
          UNION ALL SELECT *, 'short' FROM sized WHERE short_flux IS NULL))
SELECT sensor_id, channel, min(ts) AS gap_start, max(ts) AS gap_end, count(*) AS n_minutes,
       CASE WHEN count(*) = last_row + 1 THEN 'whole' WHEN min(row_no) = 0 THEN 'leading'
            WHEN max(row_no) = last_row THEN 'trailing' ELSE 'interior' END AS kind
FROM holes GROUP BY sensor_id, channel, gap, last_row
"""

SEED_READINESS_SQL = f"""
WITH {CLEAN_SERIES_CTE},
extents AS (
    SELECT sensor_id, count(ts) AS n_minutes, min(ts) AS first_ts, max(ts) AS last_ts,
           count(long_flux) > 0 AND count(short_flux) > 0 AS has_channels
    FROM (SELECT DISTINCT sensor_id FROM minute_rows) LEFT JOIN clean USING (sensor_id) GROUP BY sensor_id)
SELECT sensor_id, model_name,
       CASE WHEN n_minutes < needed THEN 'too_short' WHEN NOT has_channels THEN 'no_channel' ELSE 'ready' END AS status,
       n_minutes, first_ts, last_ts, if(status = 'ready', last_ts + INTERVAL 1 MINUTE, NULL) AS forecast_start,
       if(status = 'ready', last_ts + INTERVAL 1440 MINUTE, NULL) AS forecast_end
FROM (SELECT *, unnest(['one_step', 'block']) AS model_name, unnest([720, 1440]) AS needed FROM extents)
"""

SEED_WINDOWS_SQL = f"""
WITH {LOG_SERIES_CTE}
SELECT sensor_id, (row_no - n + 720)::INT AS slot, ts, log_long, log_short FROM series WHERE n >= 720 AND slot >= 0
"""

STANDARDISED_SERIES_SQL = f"""
WITH {CLEAN_SERIES_CTE}
SELECT sensor_id, ts, ({log_flux_sql("long_flux")} - means[1]) / scales[1] AS z_long,
       ({log_flux_sql("short_flux")} - means[2]) / scales[2] AS z_short,
       pow(10, z_long * scales[1] + means[1]) AS restored_long,
       pow(10, z_short * scales[2] + means[2]) AS restored_short
FROM (SELECT *, 'block_x' AS scaler FROM clean) JOIN model_scalers USING (scaler)
"""
