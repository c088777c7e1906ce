"""Flare alerting and late-record detection for the live feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fluxloom.functions.clock import (
    HOUR,
    MINUTE,
    floor_timestamp,
    add_minutes,
    add_seconds,
)
from fluxloom.functions.flux import CLASS_THRESHOLDS
from fluxloom.operators.rows import with_preceding_max, salted_join

ALERT_CLASSES = ("M", "X")
LATE_AFTER_MINUTES = 10

DELIVERY_KEY = ["sensor_id", "fetched_at"]


def merge_alerts(alerts: DataFrame) -> DataFrame:
    """Merge alerts into one row per sensor, hour and class."""
    return alerts.groupBy("sensor_id", "hour_start", "alert_class").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("peak_flux").alias("peak_flux"),
        F.min("raised_at").alias("raised_at"),
    )


def detect_flare_alerts(records: DataFrame) -> DataFrame:
    """Return one alert per sensor, clock hour and class in `ALERT_CLASSES` reached by a long-channel record."""
    flux = F.col("flux")
    classes_reached = F.array_compact(
        F.array(
            *(F.when(flux >= CLASS_THRESHOLDS[name], name) for name in ALERT_CLASSES)
        )
    )
    return merge_alerts(
        records.filter(
            (F.col("channel") == "long") & (flux >= CLASS_THRESHOLDS[ALERT_CLASSES[0]])
        ).select(
            "sensor_id",
            floor_timestamp(F.col("ts"), HOUR).alias("hour_start"),
            F.explode(classes_reached).alias("alert_class"),
            F.col("ts").alias("first_ts"),
            flux.alias("peak_flux"),
            F.col("fetched_at").alias("raised_at"),
        )
    )


def mark_closed(
    records: DataFrame, seen_records: DataFrame, delay_minutes: int
) -> DataFrame:
    """Add `is_closed`: whether the sensor's watermark is at least `delay_minutes` past the end of the record's minute.

    The watermark is the latest event time in `seen_records`. Event times are capped at their fetch time, so a
    future-dated record cannot close minutes prematurely.
    """
    watermarks = seen_records.groupBy("sensor_id").agg(
        F.max(F.least("ts", "fetched_at")).alias("watermark")
    )
    is_closed = add_minutes(
        floor_timestamp(F.col("ts"), MINUTE), 1 + delay_minutes
    ) <= F.col("watermark")
    joined = salted_join(records, watermarks, ["sensor_id"], "ts", "left")
    return joined.withColumn("is_closed", F.coalesce(is_closed, F.lit(False))).drop(
        "watermark"
    )


def deduplicate_with_counts(records: DataFrame) -> DataFrame:
    """Deduplicate records within each fetch, counting their occurrences in `copies`."""
    return records.groupBy(*DELIVERY_KEY, "ts", "channel", "flux").agg(
        F.count("*").alias("copies")
    )


def as_one_delivery(deliveries: DataFrame) -> DataFrame:
    """Return each sensor's latest fetch time and event time (`newest`), the only state that lateness checks need."""
    return deliveries.groupBy("sensor_id").agg(
        F.max("fetched_at").alias("fetched_at"), F.max("newest").alias("newest")
    )


def with_high_watermark(records: DataFrame, prior_watermarks: DataFrame) -> DataFrame:
    """Add `newest_before`: the latest event time in the sensor's earlier fetches.

    `prior_watermarks` summarises the fetches that precede all of `records`, in the format of `as_one_delivery`.
    """
    deliveries = (
        records.groupBy(*DELIVERY_KEY)
        .agg(F.max("ts").alias("newest"))
        .unionByName(prior_watermarks)
    )
    watermarks = with_preceding_max(
        deliveries, "sensor_id", ["fetched_at"], "newest", "newest_before"
    )
    return records.join(watermarks.drop("newest"), DELIVERY_KEY)


def find_out_of_order_sensors(records: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Return the sensors whose earliest fetch in `records` (`since`) is at or before their watermark's last fetch."""
    first_fetches = records.groupBy("sensor_id").agg(F.min("fetched_at").alias("since"))
    return (
        first_fetches.join(watermarks, "sensor_id")
        .filter("since <= fetched_at")
        .select(first_fetches.columns)
    )


def get_prior_watermarks(
    out_of_order_sensors: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return each out-of-order sensor's watermark just before `since`, in the format of `as_one_delivery`.

    The sensor's first delivery summary at or after `since` already holds that watermark in `newest_before`.
    """
    watermarks = deliveries.groupBy("sensor_id").agg(
        F.min_by("newest_before", "fetched_at").alias("newest")
    )
    return out_of_order_sensors.select(
        "sensor_id", add_seconds(F.col("since"), -1).alias("fetched_at")
    ).join(watermarks, "sensor_id")


def with_was_late(
    records: DataFrame, deliveries: DataFrame, late_condition: Column
) -> DataFrame:
    """Add `was_late`: whether a record met `late_condition` when its delivery was last summarised."""
    was_late = F.coalesce(late_condition, F.lit(False)).alias("was_late")
    return records.join(deliveries, DELIVERY_KEY).select(*records.columns, was_late)


def is_late(after_minutes: int = LATE_AFTER_MINUTES) -> Column:
    """Return whether a record is more than `after_minutes` behind the watermark added by `with_high_watermark`."""
    return add_minutes(F.col("ts"), after_minutes) < F.col("newest_before")


def summarise_deliveries(records: DataFrame, late_condition: Column) -> DataFrame:
    """Compute the record count, late-record count and oldest late timestamp for each sensor and fetch."""
    return records.groupBy(*DELIVERY_KEY, "newest_before").agg(
        F.sum("copies").alias("n_records"),
        F.sum(F.when(late_condition, F.col("copies")).otherwise(0)).alias("n_late"),
        F.min(F.when(late_condition, F.col("ts"))).alias("oldest_late"),
    )
