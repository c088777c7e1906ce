"""DuckDB SQL equivalents of the feed jobs."""

from fluxloom.plans.inputs_sql import (
    CHANNEL_EXPR,
    INSTANT_EXPR,
    LATEST_RECORDS_CTE,
    PAIRS_CTE,
    VALID_RECORDS_CTE,
    flare_class_sql,
    finite_or_null_sql,
)

PAYLOAD_RECORDS_CTE = f"""
downloads AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS parsed,
           CASE WHEN http_status IS NULL THEN 'no_response'
                WHEN http_status >= 400 THEN 'http_error'
                WHEN json_type(parsed) IS DISTINCT FROM 'ARRAY' THEN 'malformed'
                WHEN json_array_length(parsed) = 0 THEN 'empty'
                WHEN list_distinct(json_type(parsed, '$[*]')) <> ['OBJECT'] THEN 'malformed'
                ELSE 'ok' END AS status
    FROM feed_payloads),
elements AS (
    SELECT payload_id, sensor_id, fetched_at, unnest(range(json_array_length(parsed)::INT)) AS record_no,
           unnest(json_extract(parsed, '$[*]')) AS element
    FROM downloads WHERE status = 'ok'),
fields AS (
    SELECT *, CASE WHEN json_type(element, '$.time_tag') = 'VARCHAR' THEN element ->> 'time_tag' END AS time_tag,
           CASE WHEN json_type(element, '$.energy') = 'VARCHAR' THEN element ->> 'energy' END AS energy,
           CASE WHEN json_type(element, '$.flux') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN try_cast(element ->> 'flux' AS DOUBLE) END AS number
    FROM elements),
records AS (
    SELECT payload_id, record_no::INT AS record_no, sensor_id, fetched_at, time_tag, {INSTANT_EXPR} AS ts, energy,
           {finite_or_null_sql("number")} AS flux
    FROM fields)"""

PAYLOAD_RECORDS_SQL = f"WITH {PAYLOAD_RECORDS_CTE} SELECT * FROM records"

DOWNLOAD_STATUS_SQL = f"""
WITH {PAYLOAD_RECORDS_CTE}
SELECT payload_id, d.sensor_id, status, count(record_no) AS n_records, count(valid_ts) AS n_valid,
       min(valid_ts) AS first_ts, max(valid_ts) AS last_ts
FROM downloads d
LEFT JOIN (SELECT *, CASE WHEN {CHANNEL_EXPR} IS NOT NULL THEN ts END AS valid_ts FROM records) USING (payload_id)
GROUP BY ALL
"""

QUARANTINED_RECORDS_SQL = f"""
SELECT download_id, sensor_id, fetched_at, time_tag, energy,
       CASE WHEN {INSTANT_EXPR} IS NULL THEN 'bad_time'
            WHEN {CHANNEL_EXPR} IS NULL THEN 'unknown_energy'
            WHEN {finite_or_null_sql("flux")} IS NULL THEN 'missing_flux' END AS reason
FROM feed_records WHERE reason IS NOT NULL
"""

ALIGNED_CHANNELS_SQL = f"""
WITH {VALID_RECORDS_CTE}
SELECT download_id, sensor_id, date_trunc('minute', l.ts) AS ts, l.flux AS long_flux, s.flux AS short_flux,
       {flare_class_sql("l.flux")} AS goes_class
FROM valid l JOIN valid s USING (download_id, sensor_id, time_tag)
WHERE l.channel = 'long' AND s.channel = 'short'
"""

CURRENT_PAIRS_SQL = f"WITH {PAIRS_CTE} SELECT * FROM pairs"

UNPAIRED_INSTANTS_SQL = f"""
WITH {VALID_RECORDS_CTE}
SELECT sensor_id, ts, if(min(channel) = 'long', 'short', 'long') AS absent_channel,
       count(DISTINCT download_id) AS n_downloads, min(fetched_at) AS first_fetched_at
FROM valid GROUP BY sensor_id, ts HAVING count(DISTINCT channel) = 1
"""

UPSERTED_VALUES_SQL = f"""
WITH {VALID_RECORDS_CTE}, {LATEST_RECORDS_CTE}
SELECT latest.*, CASE WHEN fetched_at < '2024-03-01' THEN 'kept' WHEN earliest >= '2024-03-01' THEN 'inserted'
                      ELSE 'updated' END AS last_action
FROM latest JOIN (SELECT sensor_id, ts, channel, min(fetched_at) AS earliest FROM valid GROUP BY ALL)
     USING (sensor_id, ts, channel)
"""

REVISIONS_SQL = f"""
WITH {VALID_RECORDS_CTE},
versions AS (
    SELECT sensor_id, ts, channel, fetched_at, max(flux) AS flux FROM valid WHERE flux IS NOT NULL GROUP BY ALL)
SELECT v.*, p.fetched_at AS previous_fetched_at, p.flux AS previous_flux,
       CASE WHEN v.channel = 'long' THEN {flare_class_sql("v.flux")} <> {flare_class_sql("p.flux")} END AS class_changed
FROM versions v ASOF JOIN versions p
     ON v.sensor_id = p.sensor_id AND v.ts = p.ts AND v.channel = p.channel AND v.fetched_at > p.fetched_at
WHERE v.flux <> p.flux
"""
