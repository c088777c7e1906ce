"""DuckDB reference query for the seed buffers after all input has been processed."""

from fluxloom.plans.inputs_sql import PAIRS_CTE, log_flux_sql

SEED_BUFFERS_SQL = f"""
WITH {PAIRS_CTE}
SELECT sensor_id, ts, (row_number() OVER (PARTITION BY sensor_id ORDER BY ts DESC) - 1)::INT AS age_rank,
       {log_flux_sql("long_flux")} AS log_long, {log_flux_sql("short_flux")} AS log_short,
       count(*) OVER (PARTITION BY sensor_id) >= 720 AS is_full
FROM pairs QUALIFY age_rank < 720
"""
