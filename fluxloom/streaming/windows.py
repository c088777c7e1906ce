"""Streaming jobs that can run indefinitely: appended results are final and state is bounded by a watermark.

Rejected records are quarantined in `set_aside` with a reason: either one from `validate_records`, or
`behind_watermark` for an on-time record whose file arrived so far out of order that the watermark had passed it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxloom.operators import event_time
from fluxloom.operators.event_time import WATERMARK_DELAY_MINUTES
from fluxloom.operators.feed import READINGS_SCHEMA
from fluxloom.session import new_scratch_path
from fluxloom.sources.folders import get_size_bytes
from fluxloom.sources.kept_tables import AppendOnlyTable, partition_by_day, cached
from fluxloom.sources.schemas import SCHEMAS
from fluxloom.sources.tables import locate_table, stream_table
from fluxloom.streaming.runner import Pace, late_until, run_to_end

_MEAN_COLUMNS = "long_flux double, short_flux double, goes_class string"
_MINUTES_SCHEMA = (
    f"sensor_id bigint, ts timestamp_ntz, n_readings bigint, {_MEAN_COLUMNS}"
)
_HOURS_SCHEMA = f"sensor_id bigint, hour_start timestamp_ntz, n_readings bigint, n_minutes bigint, {_MEAN_COLUMNS}"
_QUARANTINE_SCHEMA = f"{SCHEMAS['feed_records']}, ts timestamp_ntz, reason string"

# Spark's default state store keeps all state on the heap, where it takes about 100 times the size of the records.
_ROCKSDB_THRESHOLD_BYTES = 4 * 2**20
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


def _get_state_store_settings(spark: SparkSession, tables: str) -> dict[str, str]:
    """Return the RocksDB settings if the feed is large. A resumed stream keeps its original state store provider."""
    folder, file_format = locate_table(spark, tables, "feed_records")
    return (
        _ROCKSDB_SETTINGS
        if get_size_bytes(spark, f"{folder}/feed_records.{file_format}")
        > _ROCKSDB_THRESHOLD_BYTES
        else {}
    )


def _run_readings_stream(
    tables: str,
    output: str,
    pace: Pace,
    delay_minutes: int,
    sink: AppendOnlyTable,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `transform` to the deduplicated readings, append the results to `sink` and quarantine rejected records.

    Spark silently drops records behind the watermark. To capture them, a second branch carrying all records bypasses
    the stateful operators, and the batch handler identifies the dropped ones using the same watermark.
    """
    spark = sink.spark
    quarantine = AppendOnlyTable(
        spark, f"{output}/set_aside", _QUARANTINE_SCHEMA, partition_by_day("fetched_at")
    )
    validated = event_time.validate_records(
        stream_table(spark, tables, "feed_records", pace.files_per_batch), delay_minutes
    )
    results = transform(event_time.deduplicate_readings(validated, delay_minutes))
    combined = validated.unionByName(
        results.select(F.struct(*sink.columns).alias("result")),
        allowMissingColumns=True,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        reason = F.coalesce(
            "reason",
            F.when(
                F.col("ts") <= late_until(spark, output, batch_id), "behind_watermark"
            ),
        )
        with cached(
            batch_df.withColumn("reason", reason).filter(
                "result IS NOT NULL OR reason IS NOT NULL"
            )
        ) as output_df:
            # State is only committed if the batch is fully evaluated, even on a replay whose output is already written.
            n_results, n_quarantined = output_df.agg(
                F.count("result"), F.count("reason")
            ).first()
            if n_results:
                sink.add(
                    str(batch_id),
                    output_df.filter("result IS NOT NULL").select("result.*"),
                )
            if n_quarantined:
                quarantine.add(str(batch_id), output_df.filter("reason IS NOT NULL"))

    writer = combined.writeStream.outputMode("append").foreachBatch(process_batch)
    run_to_end(writer, output, pace, _get_state_store_settings(spark, tables))
    return sink.read()


def stream_timely_readings(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    pace: Pace = Pace(),
    delay_minutes: int = WATERMARK_DELAY_MINUTES,
) -> DataFrame:
    """Append deduplicated on-time feed readings to `readings`, keeping at most the last day of them in state.

    A record is on time if its event time is no later than its fetch time and less than `delay_minutes` before it.
    All other records are quarantined in `set_aside` with a reason.
    """
    output = output or new_scratch_path(spark, "timely-reading-stream")
    readings = AppendOnlyTable(
        spark, f"{output}/readings", READINGS_SCHEMA, partition_by_day("ts")
    )
    return _run_readings_stream(
        tables, output, pace, delay_minutes, readings, lambda df: df
    )


def stream_minute_windows(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    pace: Pace = Pace(),
    delay_minutes: int = WATERMARK_DELAY_MINUTES,
) -> DataFrame:
    """Append each sensor's final minute means to `minutes` once event time is `delay_minutes` past the window end.

    Records are validated, deduplicated and quarantined as in `stream_timely_readings`.
    """
    output = output or new_scratch_path(spark, "minute-window-stream")
    minutes = AppendOnlyTable(
        spark, f"{output}/minutes", _MINUTES_SCHEMA, partition_by_day("ts")
    )
    return _run_readings_stream(
        tables, output, pace, delay_minutes, minutes, event_time.minute_means
    )


def stream_closed_hours(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    pace: Pace = Pace(),
    delay_minutes: int = WATERMARK_DELAY_MINUTES,
) -> DataFrame:
    """Append each sensor's final hourly flux and class to `hours` once event time is `delay_minutes` past the hour.

    Records are validated, deduplicated and quarantined as in `stream_timely_readings`. All readings are weighted
    equally.
    """
    output = output or new_scratch_path(spark, "closed-hour-stream")
    hours = AppendOnlyTable(
        spark, f"{output}/hours", _HOURS_SCHEMA, partition_by_day("hour_start")
    )
    return _run_readings_stream(
        tables, output, pace, delay_minutes, hours, event_time.hour_means
    )
