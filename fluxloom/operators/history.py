"""Historical summaries: daily statistics, flare episodes, quantiles, coverage and archive/feed reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fluxloom.functions.clock import DAY, MINUTE, day_of, from_second, to_second
from fluxloom.functions.flux import (
    CHANNELS,
    CLASS_THRESHOLDS,
    FLARE_CLASSES,
    flare_class,
    log_error,
    is_same_class,
)
from fluxloom.session import repartition_by_input_size

FLUX_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# Quantile rank error is at most 1/5,000; distinct count error is about 0.8 percent (2^14 HLL registers).
_QUANTILE_SKETCH_ACCURACY = 5_000
_HLL_LG_CONFIG_K = 14


def _peak_sort_key() -> Column:
    """Return a sort key whose maximum is the minute with the highest flux, breaking ties by earliest timestamp."""
    return F.struct(
        F.col("long_flux").alias("flux"), (-to_second(F.col("ts"))).alias("earliness")
    )


def _peak_columns() -> list[Column]:
    return [
        F.col("peak.flux").alias("peak_flux"),
        from_second(-F.col("peak.earliness")).alias("peak_ts"),
        flare_class(F.col("peak.flux")).alias("peak_class"),
    ]


def summarise_days(minutes: DataFrame) -> DataFrame:
    """Aggregate the minute table by sensor and day into coverage, mean, peak and minute counts per class."""
    class_counts = {
        f"minutes_{name.lower()}": F.count_if(F.col("goes_class") == name)
        for name in FLARE_CLASSES
    }
    return (
        minutes.filter(F.col("long_flux").isNotNull())
        .groupBy("sensor_id", day_of(F.col("ts")).alias("flux_date"))
        .agg(
            F.count("*").alias("n_minutes"),
            F.avg("long_flux").alias("mean_flux"),
            F.max(_peak_sort_key()).alias("peak"),
            *(count.alias(name) for name, count in class_counts.items()),
        )
        .select(
            "sensor_id",
            "flux_date",
            "n_minutes",
            "mean_flux",
            *_peak_columns(),
            *class_counts,
        )
    )


def find_episodes(minutes: DataFrame, min_class: str = "M") -> DataFrame:
    """Find maximal runs of consecutive minutes at or above `min_class`, each with its peak.

    A gaps-and-islands pass first finds the runs within each day. Only islands at a day boundary, at most two
    per day, are then compared across a sensor's days and merged.
    """
    start, end = F.col("start"), F.col("end")
    day_window = Window.partitionBy("sensor_id", "day").orderBy("second")
    daily_islands = (
        minutes.filter(F.col("long_flux") >= CLASS_THRESHOLDS[min_class])
        .withColumns({"second": to_second(F.col("ts")), "day": day_of(F.col("ts"))})
        .withColumn("piece", F.col("second") - F.row_number().over(day_window) * MINUTE)
        .groupBy("sensor_id", "day", "piece")
        .agg(
            F.min("second").alias("start"),
            F.max("second").alias("end"),
            F.max(_peak_sort_key()).alias("peak"),
        )
    )
    at_day_boundary = (start % DAY == 0) | (end % DAY == DAY - MINUTE)
    merge_window = Window.partitionBy("sensor_id", "alone_from").orderBy(start)
    is_continuation = (F.lag(end).over(merge_window) + MINUTE).eqNullSafe(start)
    return (
        daily_islands.withColumn("alone_from", F.when(~at_day_boundary, start))
        .withColumn("begins", F.when(~is_continuation, start))
        .withColumn("episode", F.max("begins").over(merge_window))
        .groupBy("sensor_id", "alone_from", "episode")
        .agg(
            F.min(start).alias("start"),
            F.max(end).alias("end"),
            F.max("peak").alias("peak"),
        )
        .select(
            "sensor_id",
            from_second(start).alias("start_ts"),
            from_second(end).alias("end_ts"),
            (F.floor((end - start) / MINUTE) + 1).alias("n_minutes"),
            *_peak_columns(),
        )
    )


def compare_tiers(tiers: DataFrame) -> DataFrame:
    """Compare archive and feed flux per sensor and day, over the `union_tiers` minutes present in both."""

    def mean_long_flux(in_tier: Column) -> Column:
        return F.try_divide(
            *(
                F.sum(F.when(in_tier, F.col(name)))
                for name in ("long_sum", "long_count")
            )
        )

    archive_flux = F.col("archive")
    feed_flux = F.col("feed")
    abs_log_error = F.abs(log_error(archive_flux, feed_flux))
    return (
        repartition_by_input_size(tiers, "sensor_id", "ts")
        .groupBy("sensor_id", "ts")
        .agg(
            mean_long_flux(F.col("file_id").isNotNull()).alias("archive"),
            mean_long_flux(F.isnull("file_id")).alias("feed"),
        )
        .filter(archive_flux.isNotNull() & feed_flux.isNotNull())
        .groupBy("sensor_id", day_of(F.col("ts")).alias("flux_date"))
        .agg(
            F.count("*").alias("n_minutes"),
            F.avg(abs_log_error).alias("mean_log_gap"),
            F.max(abs_log_error).alias("max_log_gap"),
            F.count_if(~is_same_class(archive_flux, feed_flux)).alias(
                "n_class_differs"
            ),
        )
    )


def estimate_flux_quantiles(readings: DataFrame) -> DataFrame:
    """Compute the exact range and approximate `FLUX_QUANTILES` of non-null flux per sensor and channel."""
    quantiles = F.percentile_approx(
        "flux", list(FLUX_QUANTILES.values()), _QUANTILE_SKETCH_ACCURACY
    )
    return (
        readings.unpivot(
            "sensor_id",
            [F.col(f"{name}_flux").alias(name) for name in CHANNELS],
            "channel",
            "flux",
        )
        .filter(F.col("flux").isNotNull())
        .groupBy("sensor_id", "channel")
        .agg(
            F.count("*").alias("n_values"),
            F.min("flux").alias("min_flux"),
            F.max("flux").alias("max_flux"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(FLUX_QUANTILES)
            ),
        )
    )


def estimate_minute_coverage(
    archive_sums: DataFrame, feed_records: DataFrame
) -> DataFrame:
    """Estimate distinct sensors and sensor minutes per day for the archive, the feed and both combined (`any`).

    HLL sketches are built once per source; `any` is the union of those sketches and needs no extra scan.
    """
    distinct_keys = {
        "approx_minutes": F.xxhash64(
            "sensor_id", F.floor(to_second(F.col("ts")) / MINUTE)
        ),
        "approx_sensors": F.col("sensor_id"),
    }
    return (
        archive_sums.select(
            F.lit("archive").alias("source"), "sensor_id", "ts", "n_samples"
        )
        .unionByName(
            feed_records.select(
                F.lit("feed").alias("source"),
                "sensor_id",
                "ts",
                F.lit(1).alias("n_samples"),
            )
        )
        .groupBy("source", day_of(F.col("ts")).alias("flux_date"))
        .agg(
            F.sum("n_samples").alias("n_rows"),
            *(
                F.hll_sketch_agg(value, _HLL_LG_CONFIG_K).alias(name)
                for name, value in distinct_keys.items()
            ),
        )
        .withColumn("source", F.explode(F.array("source", F.lit("any"))))
        .groupBy("source", "flux_date")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in distinct_keys
            ),
        )
    )
