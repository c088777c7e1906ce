"""Aggregate archive samples and feed pairs to one row per sensor and minute.

Means are kept as sums and counts until the final step. These are additive across files, sources and loads, so
every reading has equal weight and raw samples can be pre-aggregated before they are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fluxloom.functions.clock import MINUTE, day_of, floor_timestamp
from fluxloom.functions.flux import CHANNELS, flare_class, finite_or_null
from fluxloom.operators.rows import KeySet
from fluxloom.session import repartition_by_input_size, estimate_partition_count

MINUTE_KEY = ("sensor_id", "ts")
SUM_COLUMNS = ("long_sum", "long_count", "short_sum", "short_count", "n_samples")
MINUTES_SCHEMA = (
    "sensor_id bigint, ts timestamp_ntz, long_flux double, short_flux double, goes_class string,"
    " long_sum double, long_count bigint, short_sum double, short_count bigint, n_samples bigint"
)


def parse_archive_readings(samples: DataFrame) -> DataFrame:
    """Return timestamped archive samples with channel columns renamed and non-finite flux replaced with null."""
    return samples.filter(F.col("sample_time").isNotNull()).select(
        "file_id",
        "sensor_id",
        F.col("sample_time").alias("ts"),
        finite_or_null(F.col("xrsb")).alias("long_flux"),
        finite_or_null(F.col("xrsa")).alias("short_flux"),
    )


def get_accepted_readings(samples: DataFrame, files: DataFrame) -> DataFrame:
    """Return the archive readings whose file is marked as readable."""
    return KeySet.of(files.filter("readable").select("file_id")).restrict(
        parse_archive_readings(samples)
    )


def reading_sum_aggs() -> list[Column]:
    """Return the aggregate expressions that compute `SUM_COLUMNS` from readings."""
    channel_aggs = [
        agg_func(f"{channel}_flux").alias(f"{channel}_{suffix}")
        for channel in CHANNELS
        for suffix, agg_func in (("sum", F.sum), ("count", F.count))
    ]
    return [*channel_aggs, F.count("*").alias("n_samples")]


def aggregate_minute_sums(
    readings: DataFrame, *extra_keys: str, n_portions: int | None = None
) -> DataFrame:
    """Aggregate readings into `SUM_COLUMNS` by sensor, minute `ts` and any `extra_keys`."""
    floored = readings.withColumn("ts", floor_timestamp(F.col("ts"), MINUTE))
    return (
        repartition_by_input_size(floored, *MINUTE_KEY, n_portions=n_portions)
        .groupBy(*extra_keys, *MINUTE_KEY)
        .agg(*reading_sum_aggs())
    )


def aggregate_archive_sums(
    samples: DataFrame, files: DataFrame, n_portions: int | None = None
) -> DataFrame:
    """Compute the minute sums of each readable file, with its `file_day`. Samples are aggregated before the join.

    A file list that fits in one partition is broadcast. Otherwise the sums are repartitioned, as the join sorts them.
    """
    readable_files = files.filter("readable").select("file_id", "file_day")
    sums = aggregate_minute_sums(
        parse_archive_readings(samples), "file_id", n_portions=n_portions
    )
    if estimate_partition_count(files) == 1:
        return sums.join(F.broadcast(readable_files), "file_id")
    return repartition_by_input_size(sums, "file_id", n_portions=n_portions).join(
        readable_files, "file_id"
    )


def merge_sum_aggs() -> list[Column]:
    """Return the aggregate expressions that merge partial minute sums."""
    return [F.sum(name).alias(name) for name in SUM_COLUMNS]


def with_means(sums: DataFrame) -> DataFrame:
    """Add each channel's mean flux and the long channel's flare class to minute sums."""
    mean_cols = {
        f"{channel}_flux": F.try_divide(f"{channel}_sum", f"{channel}_count")
        for channel in CHANNELS
    }
    return sums.withColumns(mean_cols).withColumn(
        "goes_class", flare_class(F.col("long_flux"))
    )


def combine_minutes(
    sums: DataFrame, *extra_aggs: Column, n_portions: int | None = None
) -> DataFrame:
    """Merge partial sums into one row per sensor and minute, with any `extra_aggs`, the means and the flare class."""
    per_minute = repartition_by_input_size(
        sums, *MINUTE_KEY, n_portions=n_portions
    ).groupBy(*MINUTE_KEY)
    return with_means(per_minute.agg(*merge_sum_aggs(), *extra_aggs))


def pivot_channels(readings: DataFrame) -> DataFrame:
    """Add a flux column per channel to long-format readings, null unless it matches the row's `channel`."""
    flux_cols = {
        f"{channel}_flux": F.when(F.col("channel") == channel, F.col("flux"))
        for channel in CHANNELS
    }
    return readings.withColumns(flux_cols)


def compute_channel_means(readings: DataFrame) -> DataFrame:
    """Compute minute means from long-format readings (one row per `channel`), including unpaired ones."""
    return with_means(aggregate_minute_sums(pivot_channels(readings)))


def union_tiers(samples: DataFrame, files: DataFrame, pairs: DataFrame) -> DataFrame:
    """Union the archive and feed minute sums; `file_id` is null for feed rows."""
    return aggregate_archive_sums(samples, files).unionByName(
        aggregate_minute_sums(pairs), allowMissingColumns=True
    )


def build_minute_table(tiers: DataFrame) -> DataFrame:
    """Build the canonical minute table from `union_tiers` output, with the reading count from each tier.

    Rows are partitioned by sensor and day, so hourly or daily summaries pre-aggregate well before their shuffle.
    """
    n_archive = F.sum(
        F.when(F.col("file_id").isNotNull(), F.col("n_samples")).otherwise(0)
    ).alias("n_archive")
    partitioned = repartition_by_input_size(
        tiers.withColumn("_day", day_of(F.col("ts"))), "sensor_id", "_day"
    )
    return with_means(
        partitioned.groupBy("_day", *MINUTE_KEY).agg(*merge_sum_aggs(), n_archive)
    ).select(
        "sensor_id",
        "ts",
        "long_flux",
        "short_flux",
        "goes_class",
        "n_archive",
        (F.col("n_samples") - F.col("n_archive")).alias("n_feed"),
    )
