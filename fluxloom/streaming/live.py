"""Streaming jobs that buffer each sensor's latest readings and forecast from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fluxloom.functions.clock import MINUTES_PER_DAY
from fluxloom.models.forecaster import FLOOR_SHORT
from fluxloom.models.shapes import ONE_STEP
from fluxloom.operators import feed, forecasting
from fluxloom.operators.rows import KeySet
from fluxloom.session import new_scratch_path, repartition_across_cores
from fluxloom.sources.kept_tables import (
    DEFAULT_BUCKETS,
    LayeredTable,
    MergedTable,
    partition_by_bucket,
    cached,
    upsert_by_key,
)
from fluxloom.sources.model_store import load_model
from fluxloom.streaming.runner import Pace, follow_table

_FORECASTS_SCHEMA = "sensor_id bigint, origin_ts timestamp_ntz, seed array<double>, log_flux_pred array<double>"


def _buffers_table(
    spark: SparkSession, output: str, window: int, buckets: int
) -> LayeredTable:
    def merge_and_prune(instants: DataFrame) -> DataFrame:
        return feed.prune_instants(feed.merge_instants(instants), window)

    by_sensor = partition_by_bucket(spark, output, "sensor_id", buckets)
    return LayeredTable(
        spark,
        f"{output}/buffers",
        feed.INSTANTS_SCHEMA,
        by_sensor,
        aggregate=merge_and_prune,
    )


def _get_latest_instants(records: DataFrame, window: int) -> DataFrame:
    return feed.prune_instants(
        feed.aggregate_instants(feed.parse_valid_records(records)), window
    )


def stream_seed_buffers(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    pace: Pace = Pace(),
    window: int = ONE_STEP.window,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Maintain each sensor's latest `window` readings (720 by default) in `buffers` to seed forecasts.

    `buckets` is the number of sensor buckets. It is fixed on the first run, so size it for the number of sensors.
    """
    output = output or new_scratch_path(spark, "buffer-stream")
    buffers = _buffers_table(spark, output, window, buckets)

    def process_batch(load_id: str, records: DataFrame) -> None:
        buffers.add(load_id, _get_latest_instants(records, window))

    follow_table(spark, tables, "feed_records", output, pace, process_batch)
    latest_pairs = forecasting.get_latest_pairs(
        feed.build_pairs(feed.merge_instants(buffers.layers())), ["sensor_id"], window
    )
    return latest_pairs.withColumn(
        "is_full", F.count("*").over(Window.partitionBy("sensor_id")) == window
    )


def stream_live_forecast(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    pace: Pace = Pace(),
    horizon: int = MINUTES_PER_DAY,
    models: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Upsert a sensor's forecast into `forecasts` whenever the live feed changes its latest readings.

    Each forecast is stored as one row with its seed, so only sensors whose seed changed are recomputed and only their
    buckets are rewritten. `buckets` is fixed on the first run, so size it for the number of sensors.
    """
    output = output or new_scratch_path(spark, "forecast-stream")
    model = load_model(spark, models or tables, ONE_STEP)
    buffers = _buffers_table(spark, output, model.window, buckets)
    forecasts = MergedTable(
        spark, f"{output}/forecasts", _FORECASTS_SCHEMA, buffers.layout
    )
    log_flux_pred = forecasting.rollout_expr(model, horizon, FLOOR_SHORT)["long"]

    def process_batch(load_id: str, records: DataFrame) -> None:
        with cached(_get_latest_instants(records, model.window)) as changes:
            buffers.add(load_id, changes)
            affected_partitions = buffers.partitions_of(changes)
            instants = feed.merge_instants(
                KeySet.of(changes.select("sensor_id")).restrict(
                    buffers.layers(affected_partitions)
                )
            )
            seeds = forecasting.build_seeds_from_pairs(
                feed.build_pairs(instants), ["sensor_id"], model.window
            )
            changed_seeds = repartition_across_cores(
                seeds.join(
                    forecasts.read(affected_partitions), seeds.columns, "left_anti"
                ),
                "sensor_id",
            )
            with cached(
                changed_seeds.withColumn("log_flux_pred", log_flux_pred)
            ) as updated_forecasts:
                forecasts.merge(load_id, updated_forecasts, upsert_by_key("sensor_id"))

    follow_table(spark, tables, "feed_records", output, pace, process_batch)
    return forecasting.explode_forecast_steps(
        forecasts.read(), F.col("log_flux_pred")
    ).select("sensor_id", "ts", "step", "long_flux_pred", "goes_class_pred")
