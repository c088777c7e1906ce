"""DuckDB SQL equivalents of the sample and scaler jobs, computed over fully expanded samples."""

from fluxloom.plans.inputs_sql import LOG_SERIES_CTE


def _sample_rows_sql(
    window: int, rows_after: int, start_offset: int, n_rows: int
) -> str:
    """Return a query for `n_rows` rows per sample, starting `start_offset` rows from its anchor, indexed by `place`."""
    return f"""(
    SELECT sensor_id, anchors.ts, place, log_long, log_short
    FROM (SELECT sensor_id, ts, place, row_no + {start_offset} + place AS row_no
          FROM (SELECT *, unnest(range({n_rows})) AS place FROM series
                WHERE row_no BETWEEN {window} AND n - 1 - {rows_after})) anchors
    JOIN series USING (sensor_id, row_no))"""


def _unpivot_channels_sql(relation: str) -> str:
    return f"(SELECT *, unnest(['long', 'short']) AS channel, unnest([log_long, log_short]) AS value FROM {relation})"


def _moments_sql(column: str) -> str:
    return f"favg({column}) AS mean_value, if(min({column}) = max({column}), 1, stddev_pop({column})) AS scale_value"


_ONE_STEP_INPUTS = _sample_rows_sql(720, 1, -720, 720)
_ONE_STEP_LABELS = _sample_rows_sql(720, 1, 1, 1)
_BLOCK_INPUTS = _sample_rows_sql(1440, 60, -1440, 1440)
_BLOCK_TARGETS = _sample_rows_sql(1440, 60, 0, 60)
_INPUT_CHECKSUM_EXPR = "sum(log_long * (2 * place + 1) + log_short * (2 * place + 2))"

ONE_STEP_SAMPLES_SQL = f"""
WITH {LOG_SERIES_CTE}
SELECT * FROM (SELECT sensor_id, ts, log_long AS label FROM {_ONE_STEP_LABELS})
JOIN (SELECT sensor_id, ts, arg_min(log_long, place) AS first_feature, arg_max(log_short, place) AS last_feature,
             {_INPUT_CHECKSUM_EXPR} AS feature_check
      FROM {_ONE_STEP_INPUTS} GROUP BY ALL) USING (sensor_id, ts)
"""

BLOCK_SAMPLES_SQL = f"""
WITH {LOG_SERIES_CTE}
SELECT * FROM (SELECT sensor_id, ts, arg_min(log_long, place) AS first_target, arg_max(log_long, place) AS last_target
               FROM {_BLOCK_TARGETS} GROUP BY ALL)
JOIN (SELECT sensor_id, ts, {_INPUT_CHECKSUM_EXPR} AS input_check FROM {_BLOCK_INPUTS} GROUP BY ALL) USING (sensor_id, ts)
JOIN (SELECT sensor_id, ts, sum(log_long * (place + 1)) AS target_check FROM {_BLOCK_TARGETS} GROUP BY ALL)
     USING (sensor_id, ts)
"""

LAG_SCALER_SQL = f"""
WITH {LOG_SERIES_CTE}
SELECT (2 * place + (channel = 'short')::INT)::INT AS feature, channel, (720 - place)::INT AS lag_minutes,
       count(*) AS n_samples, {_moments_sql("value")}
FROM {_unpivot_channels_sql(_ONE_STEP_INPUTS)} GROUP BY place, channel
"""

CHANNEL_SCALER_SQL = f"""
WITH {LOG_SERIES_CTE}
SELECT channel, count(*) AS n_values, {_moments_sql("value")} FROM {_unpivot_channels_sql(_BLOCK_INPUTS)} GROUP BY channel
"""

TARGET_SCALERS_SQL = f"""
WITH {LOG_SERIES_CTE}
SELECT model_name, place::INT AS target_no, count(*) AS n_samples, {_moments_sql("log_long")}
FROM (SELECT 'one_step' AS model_name, * FROM {_ONE_STEP_LABELS} UNION ALL SELECT 'block', * FROM {_BLOCK_TARGETS})
GROUP BY model_name, place
"""
