"""Streaming jobs that monitor flares, late records and forecast accuracy."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxloom.operators import monitoring, scoring
from fluxloom.operators.feed import VALUES_SCHEMA, parse_valid_records
from fluxloom.operators.loads import of_last_batch, with_batch
from fluxloom.operators.minute_files import parse_valid_minutes
from fluxloom.operators.rows import KeySet, repeat_rows, salted_join
from fluxloom.plans.inputs import read_forecasts
from fluxloom.session import checkpoint, new_scratch_path
from fluxloom.sources.kept_tables import (
    DEFAULT_BUCKETS,
    AppendOnlyTable,
    PartitionedTable,
    LayeredTable,
    MergedTable,
    partition_by_bucket,
    partition_by_day,
    cached,
    merge_by_aggregation,
    upsert_by_key,
)
from fluxloom.streaming.runner import Pace, follow_table

_ALERTS_SCHEMA = (
    "sensor_id bigint, hour_start timestamp_ntz, alert_class string, first_ts timestamp_ntz, peak_flux double,"
    " raised_at timestamp_ntz"
)
_ARRIVALS_SCHEMA = f"{VALUES_SCHEMA}, copies bigint"
_LATE_SCHEMA = f"{VALUES_SCHEMA}, newest_before timestamp_ntz"
_DELIVERIES_SCHEMA = (
    "sensor_id bigint, fetched_at timestamp_ntz, newest_before timestamp_ntz, n_records bigint, n_late bigint,"
    " oldest_late timestamp_ntz, batch bigint"
)
_WATERMARKS_SCHEMA = "sensor_id bigint, fetched_at timestamp_ntz, newest timestamp_ntz"
_RUN_COLUMNS = "run_id bigint, model_name string, issued_at timestamp_ntz"
_PREDICTIONS_SCHEMA = (
    f"{_RUN_COLUMNS}, sensor_id bigint, ts timestamp_ntz, predicted double"
)
_SCORES_SCHEMA = f"{_RUN_COLUMNS}, n_compared bigint, n_matched bigint, total_error double, last_ts timestamp_ntz"


def stream_flare_alerts(
    spark: SparkSession, tables: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Upsert one alert per sensor, hour and class into `alerts` as soon as the live feed reaches class M or X."""
    output = output or new_scratch_path(spark, "alert-stream")
    alerts = MergedTable(
        spark, f"{output}/alerts", _ALERTS_SCHEMA, partition_by_day("hour_start")
    )

    def process_batch(load_id: str, records: DataFrame) -> None:
        alerts.merge(
            load_id,
            monitoring.detect_flare_alerts(parse_valid_records(records)),
            merge_by_aggregation(monitoring.merge_alerts),
        )

    follow_table(spark, tables, "feed_records", output, pace, process_batch)
    return alerts.read()


def _since(table: LayeredTable, sensors: DataFrame) -> DataFrame:
    """Read each given sensor's rows fetched at or after its `since` timestamp, pruning earlier day partitions."""
    first_day = table.partitions_of(sensors.withColumnRenamed("since", "fetched_at"))[0]
    recent_rows = table.layers([day for day in table.partitions() if day >= first_day])
    sensor_rows = salted_join(
        KeySet.of(sensors.select("sensor_id")).restrict(recent_rows),
        sensors,
        ["sensor_id"],
        "fetched_at",
    )
    return table.aggregate(
        sensor_rows.filter("fetched_at >= since").select(table.columns)
    )


def _filter_to_changed_sensors(stored: DataFrame, changes: DataFrame) -> DataFrame:
    return KeySet.of(changes.select("sensor_id")).restrict(stored)


def stream_late_records(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    pace: Pace = Pace(),
    late_after_minutes: int = monitoring.LATE_AFTER_MINUTES,
) -> DataFrame:
    """Detect feed records more than `late_after_minutes` (10 by default) behind their sensor's high watermark.

    Each batch is checked against one watermark row per sensor in `marks`, and appends only its own rows to
    `deliveries`, the `late_records` side output and `arrivals` (deduplicated records with their counts). A sensor is
    reprocessed only when a fetch arrives out of order, starting from that fetch. Reprocessing can mark more of its
    records as late, but never fewer.
    """
    output = output or new_scratch_path(spark, "lateness-stream")
    by_fetch_day = partition_by_day("fetched_at")
    by_sensor = partition_by_bucket(spark, output, "sensor_id", DEFAULT_BUCKETS)
    is_late = monitoring.is_late(late_after_minutes)
    keep_latest = partial(of_last_batch, key=monitoring.DELIVERY_KEY)
    late_records = AppendOnlyTable(
        spark, f"{output}/late_records", _LATE_SCHEMA, by_fetch_day
    )
    deliveries = LayeredTable(
        spark,
        f"{output}/deliveries",
        _DELIVERIES_SCHEMA,
        by_fetch_day,
        aggregate=keep_latest,
    )
    arrivals = AppendOnlyTable(
        spark, f"{output}/arrivals", _ARRIVALS_SCHEMA, by_fetch_day
    )
    watermarks = LayeredTable(
        spark,
        f"{output}/marks",
        _WATERMARKS_SCHEMA,
        by_sensor,
        aggregate=monitoring.as_one_delivery,
    )

    def assign_watermarks(
        new_records: DataFrame, sensor_watermarks: DataFrame
    ) -> DataFrame:
        records = new_records.withColumn("was_late", F.lit(False))
        if not (
            out_of_order := monitoring.find_out_of_order_sensors(
                new_records, sensor_watermarks
            )
        ).isEmpty():
            out_of_order = checkpoint(out_of_order)
            stored_deliveries = _since(deliveries, out_of_order)
            stored_records = monitoring.with_was_late(
                _since(arrivals, out_of_order), stored_deliveries, is_late
            )
            records = checkpoint(records.unionByName(stored_records))
            sensor_watermarks = checkpoint(
                upsert_by_key("sensor_id")(
                    sensor_watermarks,
                    monitoring.get_prior_watermarks(out_of_order, stored_deliveries),
                )
            )
        return monitoring.with_high_watermark(records, sensor_watermarks)

    def process_batch(load_id: str, records: DataFrame) -> None:
        # Write each table before the tables it is derived from, so a replayed batch produces the same rows.
        with cached(
            monitoring.deduplicate_with_counts(parse_valid_records(records))
        ) as new_records:
            if not deliveries.has_load(load_id):
                with watermarks.stored_beside(
                    new_records, _filter_to_changed_sensors
                ) as stored_watermarks:
                    watermarked = assign_watermarks(
                        new_records, monitoring.as_one_delivery(stored_watermarks)
                    )
                with cached(watermarked):
                    late_records.add(
                        load_id,
                        repeat_rows(
                            watermarked.filter(is_late & ~F.col("was_late")), "copies"
                        ),
                    )
                    deliveries.add(
                        load_id,
                        with_batch(
                            monitoring.summarise_deliveries(watermarked, is_late),
                            load_id,
                        ),
                    )
            arrivals.add(load_id, new_records)
            watermarks.add(
                load_id,
                monitoring.as_one_delivery(
                    new_records.withColumnRenamed("ts", "newest")
                ),
            )

    follow_table(spark, tables, "feed_records", output, pace, process_batch)
    return deliveries.read().drop("batch")


def stream_forecast_accuracy(
    spark: SparkSession, tables: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Incrementally update each issued forecast's score in `scores` as per-minute actuals arrive.

    On startup, forecasts are written to `predictions` partitioned by day, so each batch scans only the days it covers.
    """
    output = output or new_scratch_path(spark, "score-stream")
    predictions = PartitionedTable(
        spark, f"{output}/predictions", _PREDICTIONS_SCHEMA, partition_by_day("ts")
    )
    predictions.replace(scoring.run_predictions(*read_forecasts(spark, tables)))
    scores = MergedTable(
        spark, f"{output}/scores", _SCORES_SCHEMA, partition_by_day("issued_at")
    )

    def process_batch(load_id: str, minute_rows: DataFrame) -> None:
        with cached(
            parse_valid_minutes(minute_rows).select("sensor_id", "ts", "long_flux")
        ) as actuals:
            batch_scores = scoring.running_scores(
                predictions.read(predictions.partitions_of(actuals)), actuals
            )
            scores.merge(
                load_id,
                batch_scores,
                merge_by_aggregation(scoring.merge_running_scores),
            )

    follow_table(spark, tables, "minute_rows", output, pace, process_batch)
    return scores.read().select(
        "run_id",
        "model_name",
        "n_compared",
        "n_matched",
        (F.col("n_matched") / F.col("n_compared")).alias("accuracy"),
        (F.col("total_error") / F.col("n_compared")).alias("mae"),
        "last_ts",
    )
