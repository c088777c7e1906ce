"""DuckDB common table expressions (CTEs) for the shared input views."""


def flare_class_sql(flux: str) -> str:
    """Return SQL for the flare class of a finite or null flux."""
    return (
        f"CASE WHEN {flux} >= 1e-4 THEN 'X' WHEN {flux} >= 1e-5 THEN 'M' WHEN {flux} >= 1e-6 THEN 'C'"
        f" WHEN {flux} >= 1e-7 THEN 'B' ELSE 'A' END"
    )


def log_flux_sql(flux: str) -> str:
    """Return SQL that clips a finite flux to the flux floor and takes its log10, preserving nulls."""
    return f"CASE WHEN {flux} IS NOT NULL THEN log10(greatest({flux}, 1e-12)) END"


def finite_or_null_sql(flux: str) -> str:
    """Return SQL that replaces a non-finite flux with null."""
    return f"CASE WHEN isfinite({flux}) THEN {flux} END"


def parse_flux_sql(text: str) -> str:
    """Return SQL that parses a flux string, yielding null if it is malformed or non-finite."""
    value = f"try_cast(trim({text}, ' ') AS DOUBLE)"
    return rf"CASE WHEN regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') THEN {finite_or_null_sql(value)} END"


_DATE_PATTERN = r"([1-9]\d\d\d|0[1-9]\d\d|00[1-9]\d|000[1-9])-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"([01]\d|2[0-3]):[0-5]\d"

INSTANT_EXPR = rf"""
    CASE WHEN regexp_full_match(time_tag, '{_DATE_PATTERN}T{_HOUR_MINUTE_PATTERN}:[0-5]\d(\.\d{{1,6}})?(Z|[+-]{_HOUR_MINUTE_PATTERN})')
         THEN CASE WHEN time_tag LIKE '%Z' THEN try_cast(time_tag[:-2] AS TIMESTAMP)
                   ELSE try_cast(time_tag[:-7] AS TIMESTAMP)
                        - to_minutes(if(time_tag[-6] = '-', -1, 1)
                                     * (try_cast(time_tag[-5:-4] AS INT) * 60 + try_cast(time_tag[-2:] AS INT))) END
    END"""

CHANNEL_EXPR = (
    "CASE energy WHEN '0.1-0.8nm' THEN 'long' WHEN '0.05-0.4nm' THEN 'short' END"
)

REPORT_DATE_EXPR = f"CASE WHEN regexp_full_match(date_iso, '{_DATE_PATTERN}') THEN try_cast(date_iso AS DATE) END"

VALID_RECORDS_CTE = f"""
valid AS (
    SELECT * FROM (
        SELECT download_id, sensor_id, fetched_at, time_tag, {INSTANT_EXPR} AS ts, {CHANNEL_EXPR} AS channel,
               {finite_or_null_sql("flux")} AS flux
        FROM feed_records)
    WHERE ts IS NOT NULL AND channel IS NOT NULL)"""

LATEST_RECORDS_CTE = """
latest AS (
    SELECT sensor_id, ts, channel, flux, fetched_at FROM valid
    QUALIFY row_number() OVER (
        PARTITION BY sensor_id, ts, channel ORDER BY fetched_at DESC, flux DESC NULLS LAST) = 1)"""

PAIRS_CTE = f"""{VALID_RECORDS_CTE}, {LATEST_RECORDS_CTE},
pairs AS (
    SELECT sensor_id, ts, l.flux AS long_flux, s.flux AS short_flux, {flare_class_sql("l.flux")} AS goes_class
    FROM latest l JOIN latest s USING (sensor_id, ts)
    WHERE l.channel = 'long' AND s.channel = 'short')"""

ACCEPTED_READINGS_CTE = f"""
accepted AS (
    SELECT file_id, s.sensor_id, date_trunc('minute', sample_time) AS ts, file_day, published_at,
           {finite_or_null_sql("xrsb")} AS long_flux, {finite_or_null_sql("xrsa")} AS short_flux
    FROM archive_samples s JOIN archive_files USING (file_id)
    WHERE readable AND sample_time IS NOT NULL)"""

MINUTES_CTE = rf"""
typed AS (
    SELECT sensor_id,
           CASE WHEN regexp_full_match(ts, '{_DATE_PATTERN} {_HOUR_MINUTE_PATTERN}:[0-5]\d') THEN try_cast(ts AS TIMESTAMP) END AS ts,
           {parse_flux_sql("long_flux")} AS long_flux, {parse_flux_sql("short_flux")} AS short_flux, goes_class
    FROM minute_rows),
timed AS (SELECT * FROM typed WHERE ts IS NOT NULL)"""

GRID_CTE = f"""{MINUTES_CTE},
slots AS (
    SELECT sensor_id, unnest(generate_series(min(ts), max(ts), INTERVAL 1 MINUTE)) AS ts FROM timed GROUP BY sensor_id),
grid AS (
    SELECT sensor_id, ts, row_number() OVER (PARTITION BY sensor_id ORDER BY ts) - 1 AS row_no,
           count(timed.sensor_id) AS n_rows, avg(long_flux) AS long_flux, avg(short_flux) AS short_flux
    FROM slots LEFT JOIN timed USING (sensor_id, ts)
    GROUP BY sensor_id, ts)"""


def _neighbours_sql(channel: str) -> str:
    flux = f"{channel}_flux"
    return f"""
           last_value({flux} IGNORE NULLS) OVER so_far AS {channel}_before,
           max(row_no) FILTER ({flux} IS NOT NULL) OVER so_far AS {channel}_before_row,
           first_value({flux} IGNORE NULLS) OVER from_here AS {channel}_after,
           min(row_no) FILTER ({flux} IS NOT NULL) OVER from_here AS {channel}_after_row"""


def _interpolate_sql(channel: str) -> str:
    fraction = f"(row_no - {channel}_before_row) / ({channel}_after_row - {channel}_before_row)"
    return f"coalesce({channel}_flux, {channel}_before + ({channel}_after - {channel}_before) * {fraction}, {channel}_before, {channel}_after)"


NEIGHBOURS_CTE = f"""{GRID_CTE},
neighbours AS (
    SELECT *, {_neighbours_sql("long")}, {_neighbours_sql("short")}
    FROM grid
    WINDOW so_far AS (PARTITION BY sensor_id ORDER BY ts ROWS UNBOUNDED PRECEDING),
           from_here AS (PARTITION BY sensor_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))"""

CLEAN_SERIES_CTE = f"""{NEIGHBOURS_CTE},
clean AS (
    SELECT sensor_id, ts, row_no, {_interpolate_sql("long")} AS long_flux, {_interpolate_sql("short")} AS short_flux,
           neighbours.long_flux IS NOT NULL AS long_measured, neighbours.short_flux IS NOT NULL AS short_measured
    FROM neighbours)"""

LOG_SERIES_CTE = f"""{CLEAN_SERIES_CTE},
series AS (
    SELECT sensor_id, ts, row_no, count(*) OVER (PARTITION BY sensor_id) AS n,
           {log_flux_sql("long_flux")} AS log_long, {log_flux_sql("short_flux")} AS log_short
    FROM clean WHERE long_flux IS NOT NULL AND short_flux IS NOT NULL)"""

FORECASTS_CTE = f"""
forecasts AS (
    SELECT run_id, ts, {finite_or_null_sql("long_flux_pred")} AS long_flux_pred, goes_class_pred
    FROM forecast_rows WHERE ts IS NOT NULL),
spans AS (SELECT run_id, min(ts) AS first_ts, max(ts) AS last_ts FROM forecasts GROUP BY run_id)"""


def resample_hourly_sql(relation: str, keys: str, flux: str) -> str:
    """Return a query for hourly counts and mean flux, covering every hour from each key's first to its last."""
    return f"""
    SELECT {keys}, hour_start, count(ts) AS n_rows, count({flux}) AS n_values, avg({flux}) AS mean_flux,
           {flare_class_sql("mean_flux")} AS mean_class
    FROM (SELECT {keys}, unnest(generate_series(date_trunc('hour', min(ts)), max(ts), INTERVAL 1 HOUR)) AS hour_start
          FROM {relation} GROUP BY {keys})
    LEFT JOIN (SELECT *, date_trunc('hour', ts) AS hour_start FROM {relation}) USING ({keys}, hour_start)
    GROUP BY {keys}, hour_start"""
